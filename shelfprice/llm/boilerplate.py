"""Removing the lines that a site repeats across its pages. Built-in functions only."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_contains,
    array_distinct,
    array_join,
    array_remove,
    array_size,
    btrim,
    col,
    collect_list,
    count,
    explode,
    get,
    lit,
    lower,
    nullif,
    regexp_extract,
    regexp_replace,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from shelfprice.functions.columns import let
from shelfprice.operators.joins import skew_aware_join, make_unique_column_name
from shelfprice.session import materialize

_TRIM_CHARACTERS = " \t\r\f\v"

# Up to this length, scanning a site's list of lines is faster than a binary search.
SCANNED_LINES = 128

_HOST_PATTERN = r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?(\[[^\]]*\]|[^/?#:]*)"
_HIDDEN_HTML_PATTERN = (
    r"(?is)<!--.*?(?:-->|\z)|<script\b.*?(?:</script>|\z)|<style\b.*?(?:</style>|\z)"
)
# The HTML elements that begin or end a line.
_BLOCK_TAGS = (
    "address article aside blockquote br dd div dl dt figure footer form h1 h2 h3 h4 h5 h6 header "
    "hr li main nav ol p pre section table td th title tr ul"
)


def extract_host(url: Column) -> Column:
    """The lower-case host of a URL, without user or port; null if it names none."""
    return nullif(lower(regexp_extract(url, _HOST_PATTERN, 1)), lit(""))


def extract_visible_text(html: Column) -> Column:
    """A page's text, with a line for each block element and without markup or empty lines."""
    shown = regexp_replace(html, _HIDDEN_HTML_PATTERN, "")
    broken = regexp_replace(
        shown, rf"(?i)</?(?:{_BLOCK_TAGS.replace(' ', '|')})\b[^<>]*>", "\n"
    )
    plain = regexp_replace(broken, "<[^<>]*>", "")
    return array_join(array_remove(split(plain, "\n"), ""), "\n")


def strip_boilerplate(
    pages: DataFrame,
    site: str,
    max_share: float = 0.05,
    min_pages: int = 5,
    with_counts: bool = True,
) -> DataFrame:
    """Drop from ``text`` each line that more than ``max_share`` of its site's pages contain.

    A line must also be on ``min_pages`` pages, so that a tiny site does not lose everything. Lines
    end at line feeds and are compared without the white space around them. Blank lines stay. All
    columns are kept; ``with_counts`` adds ``n_lines`` and ``n_dropped``, or replaces them.

    Only line hashes are shuffled, already counted per task, so neither a huge site nor a line on
    every page gathers in one place. A site has at most its mean lines per page over ``max_share``
    such lines, however many pages it has; they are searched as one sorted array.

    Rows with a null site form one site. A null text stays null, has no lines, and counts as a page.
    A line counts once per page, and repeated rows are pages of their own. A share of exactly
    ``max_share`` is kept. A page may lose all its lines but stays; no pages give no rows.
    """
    key, banned, lines, kept = (
        make_unique_column_name(name, pages)
        for name in ("site_key", "banned", "lines", "kept")
    )
    # A struct is equal to another also where both hold null.
    keyed = pages.withColumns({key: struct(site), lines: split("text", "\n")})
    hashes = array_distinct(transform(lines, _line_hash))
    frequent = (
        keyed.select(key, explode(hashes).alias("line"))
        .filter(col("line") != _line_hash(lit("")))
        .groupBy(key, "line")
        .agg(count("*").alias("with_line"))
        .filter(col("with_line") >= min_pages)
    )
    totals = keyed.groupBy(key).agg(count("*").alias("in_all"))
    boilerplate = (
        skew_aware_join(materialize(frequent), materialize(totals), key)
        .filter(col("with_line") / col("in_all") > max_share)
        .groupBy(key)
        .agg(sort_array(collect_list("line")).alias(banned))
    )

    def stays(line: Column) -> Column:
        return col(banned).isNull() | ~_sorted_contains(col(banned), _line_hash(line))

    cleaned = skew_aware_join(keyed, materialize(boilerplate), key).withColumn(
        kept, F.filter(lines, stays)
    )
    changes = {"text": array_join(kept, "\n")}
    if with_counts:
        n_lines, n_kept = (
            zeroifnull(array_size(name)).cast("long") for name in (lines, kept)
        )
        changes |= {"n_lines": n_lines, "n_dropped": n_lines - n_kept}
    return cleaned.withColumns(changes).drop(key, banned, lines, kept)


def _line_hash(line: Column) -> Column:
    return xxhash64(btrim(line, lit(_TRIM_CHARACTERS)))


def _sorted_contains(ascending: Column, value: Column) -> Column:
    """Membership in logarithmic time. A few copies of a long page make all its lines frequent."""
    steps = lit([1 << bit for bit in reversed(range(31))])

    def search(wanted: Column) -> Column:
        def advance(place: Column, step: Column) -> Column:
            return when(get(ascending, place + step) <= wanted, place + step).otherwise(
                place
            )

        return get(ascending, aggregate(steps, lit(0), advance)) == wanted

    is_short = size(ascending) <= SCANNED_LINES
    return when(is_short, array_contains(ascending, value)).otherwise(
        let(value, search)
    )
