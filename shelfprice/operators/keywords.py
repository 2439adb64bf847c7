"""Match a keyword dictionary against catalog text and assign product categories."""

import logging
from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_intersect,
    array_min,
    broadcast,
    coalesce,
    col,
    concat,
    explode,
    flatten,
    lit,
    lower,
    regexp_like,
    regexp_replace,
    size,
    split,
    transform,
)

from shelfprice.functions import patterns
from shelfprice.functions.columns import constant_array, let, record
from shelfprice.functions.patterns import WORD_CHARACTERS, WORD_END, WORD_START
from shelfprice.functions.text import lower_or_empty
from shelfprice.operators.joins import fits_broadcast, skew_aware_join
from shelfprice.session import collect_small, materialize

log = logging.getLogger(__name__)

DEFAULT_CATEGORY = "Other"
MAX_STOP_WORDS = 100_000

# Dictionaries up to this size are inlined as a literal in the matching expression.
IN_ROW_KEYWORDS = 1000


def get_stop_words(word_lists: DataFrame, language: str) -> list[str]:
    """Return the lowercased stop words for ``language`` from the dictionary table."""
    stop_words_df = word_lists.filter(
        (col("list_kind") == "stop") & (col("list_name") == language)
    )
    rows = collect_small(
        stop_words_df.select(lower("term")), "stop words", MAX_STOP_WORDS
    )
    if not rows:
        log.warning("no stop words are listed for %s", language)
    return sorted({word for (word,) in rows})


def get_category_keywords(word_lists: DataFrame) -> DataFrame:
    """Return distinct ``category`` and lowercased ``keyword``, with the category's min ``rank``."""
    terms_df = word_lists.filter(col("list_kind") == "category").select(
        col("list_name").alias("category"), lower("term").alias("keyword"), "list_rank"
    )
    ranks = terms_df.groupBy("category").agg(F.min("list_rank").alias("rank"))
    keywords = (
        terms_df.filter(col("keyword") != "").select("category", "keyword").distinct()
    )
    return materialize(keywords.join(ranks, "category"))


def find_keyword_matches(
    products: DataFrame,
    keys: Sequence[str],
    keywords: DataFrame,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Return the products' ``keys`` and ``carry`` columns with each matching dictionary row.

    A keyword matches if it occurs literally with no adjacent word character. Its first word must
    then be a token of the text, which turns the search into an equi-join on that word. Only
    phrases and keywords with punctuation need an additional check against the full text.
    """
    text = col("_text")
    word = col("_word")
    keyword = col("keyword")
    indexed_keywords = _with_first_word(keywords)
    texts = products.select(
        *keys, *carry, lower_or_empty(col("catalog_content")).alias("_text")
    )
    words = texts.withColumn("_word", explode(array_distinct(_words(text))))
    is_in_text = _contains_whole_word(text, keyword)
    output_cols = [*keys, *carry, *keywords.columns]
    if fits_broadcast(indexed_keywords):
        candidates = words.join(broadcast(indexed_keywords), "_word")
        return candidates.filter((keyword == word) | is_in_text).select(*output_cols)

    # Drop the text to avoid shuffling a copy of it with every word, and join it back afterwards.
    candidates = materialize(
        skew_aware_join(words.drop("_text"), indexed_keywords, "_word", "inner")
    )
    phrase_matches = (
        candidates.filter(keyword != word)
        .join(texts.drop(*carry), list(keys))
        .filter(is_in_text)
    )
    return (
        candidates.filter(keyword == word)
        .select(*output_cols)
        .union(phrase_matches.select(*output_cols))
    )


def with_category(
    products: DataFrame,
    keys: Sequence[str],
    keywords: DataFrame,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Assign each product the category with the most keyword matches in its text.

    Returns ``keys``, ``carry``, ``category`` and the match count as ``score``. Ties are broken by
    lowest rank, then by category name. A small dictionary is inlined and matched without a
    shuffle. A large one is joined, which requires ``products`` to be unique on ``keys``.
    """
    entries = _with_first_word(keywords).take(IN_ROW_KEYWORDS + 1)
    if len(entries) <= IN_ROW_KEYWORDS:
        best_category = let(
            lower_or_empty(col("catalog_content")),
            lambda text: _select_best_category(text, entries),
        )
        categorized_df = products.withColumn("_best", best_category)
    else:
        scores = (
            find_keyword_matches(products, keys, keywords)
            .groupBy(*keys, "category", "rank")
            .count()
        )
        sort_key = _category_sort_key(col("count"), col("rank"), col("category"))
        best_category = scores.groupBy(*keys).agg(F.min(sort_key).alias("_best"))
        categorized_df = products.join(best_category, list(keys), "left")
    return categorized_df.select(
        *keys,
        *carry,
        coalesce("_best.category", lit(DEFAULT_CATEGORY)).alias("category"),
        coalesce(-col("_best.deficit"), lit(0)).cast("int").alias("score"),
    )


def _select_best_category(text: Column, entries: Sequence[Row]) -> Column:
    entries_by_word = defaultdict(list)
    for entry in entries:
        entries_by_word[entry["_word"]].append(entry.asDict())
    entry_schema = "category string, keyword string, rank int, _word string"
    lookup_map = constant_array(
        [entries_by_word], f"map<string, array<struct<{entry_schema}>>>"
    )[0]
    first_words = array_intersect(
        _words(text), constant_array(entries_by_word, "string")
    )
    candidates = flatten(transform(first_words, lambda word: lookup_map[word]))

    def is_match(entry: Column) -> Column:
        return (entry["keyword"] == entry["_word"]) | _contains_whole_word(
            text, entry["keyword"]
        )

    def select_best(matches: Column) -> Column:
        def build_sort_key(match: Column) -> Column:
            category_matches = F.filter(
                matches, lambda other: other["category"] == match["category"]
            )
            return _category_sort_key(
                size(category_matches), match["rank"], match["category"]
            )

        return array_min(transform(matches, build_sort_key))

    return let(F.filter(candidates, is_match), select_best)


def _category_sort_key(score: Column, rank: Column, category: Column) -> Column:
    return record(deficit=-score, rank=rank, category=category)


def _with_first_word(keywords: DataFrame) -> DataFrame:
    first_word = patterns.extract(col("keyword"), f"[{WORD_CHARACTERS}]+", 0)
    return keywords.withColumn("_word", first_word)


def _words(text: Column) -> Column:
    # The trailing space adds an empty token to every text: the join key for keywords like "++".
    return split(concat(text, lit(" ")), f"[^{WORD_CHARACTERS}]+")


def _contains_whole_word(text: Column, keyword: Column) -> Column:
    escaped_keyword = regexp_replace(keyword, r"\p{Punct}", r"\\$0")
    is_whole_word = regexp_like(
        text, concat(lit(WORD_START), escaped_keyword, lit(WORD_END))
    )
    return text.contains(keyword) & is_whole_word
