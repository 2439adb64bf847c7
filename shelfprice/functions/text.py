"""Cleaning, section extraction and tokenization for catalog text.

Null text is treated as empty throughout.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    greatest,
    java_method,
    length,
    lit,
    lower,
    octet_length,
    replace,
    substring_index,
    trim,
    when,
)

from shelfprice.functions import patterns
from shelfprice.functions.columns import let
from shelfprice.functions.patterns import WORD_CHARACTERS, whole_word

# A URL starts with one of these prefixes and extends to the next whitespace.
URL_PREFIXES = ("http", "www")

# Unit abbreviation patterns and their expansions, applied in order.
UNIT_REPLACEMENTS = {
    whole_word("fl", r"\s*oz"): "fluid_ounce",
    whole_word("oz"): "ounce",
    whole_word("lb", "s?"): "pound",
    whole_word("ct"): "count",
}

# Section delimiters in catalog text: the start label, followed by the possible end labels.
TITLE_LABELS = ("item name:", "bullet point", "product description")
DESCRIPTION_LABELS = ("product description:", "value:", "unit:")


def or_empty(text: Column) -> Column:
    return coalesce(text, lit(""))


def lower_or_empty(text: Column) -> Column:
    return lower(or_empty(text))


def collapse_whitespace(text: Column) -> Column:
    """Collapse runs of whitespace to single spaces and trim both ends."""
    return trim(patterns.replace(text, r"\s(?:\s++|(?<! ))", " "))


def normalize(text: Column) -> Column:
    """Lowercase the text and collapse whitespace."""
    return collapse_whitespace(lower_or_empty(text))


def clean(text: Column) -> Column:
    """Lowercase the text, remove URLs and punctuation, and collapse whitespace."""
    return _keep_characters(_remove_urls(text), WORD_CHARACTERS)


def clean_for_prices(text: Column) -> Column:
    """Like ``clean``, but expand unit abbreviations and keep ``$`` and ``.``."""
    text = _remove_urls(text)
    for abbreviation, unit in UNIT_REPLACEMENTS.items():
        text = patterns.replace(text, abbreviation, unit)
    return _keep_characters(text, WORD_CHARACTERS + "$.")


def extract_section(text: Column, labels: Sequence[str]) -> Column:
    """Extract the untrimmed text between case-insensitive labels; empty if the start label is missing."""
    start_label, *end_labels = labels
    # Consume whole runs of characters that cannot begin an end label.
    first_chars = "".join(label[0] for label in end_labels)
    body_pattern = rf"(?:[^{first_chars}\n]++|(?!{'|'.join(end_labels)}|\n\z).)*+"
    return patterns.extract(text, f"(?is){start_label}({body_pattern})")


def title(text: Column) -> Column:
    """Extract the item name, falling back to the first line if the label is missing."""
    text = or_empty(text)
    return _extract_section_or_default(
        text, TITLE_LABELS, substring_index(text, "\n", 1)
    )


def extract_description(text: Column) -> Column:
    """Extract the product description, falling back to all lines after the first if the label is missing."""
    text = or_empty(text)
    remaining_lines = replace(
        patterns.extract(text, r"(?s)\n(.*)"), lit("\n"), lit(" ")
    )
    return _extract_section_or_default(text, DESCRIPTION_LABELS, remaining_lines)


def strip_accents(text: Column) -> Column:
    """Decompose letters and ligatures (NFKD) and drop the combining marks.

    Spark has no built-in function for this, but it bundles the ICU library for collations.
    """

    def remove_diacritics(original: Column) -> Column:
        normalizer_class = lit("com.ibm.icu.text.Normalizer")
        use_compatibility = lit(True)
        decomposed = java_method(
            normalizer_class, lit("decompose"), original, use_compatibility
        )
        is_ascii = octet_length(original) == length(original)
        return when(is_ascii, original).otherwise(
            patterns.replace(decomposed, r"\p{M}", "")
        )

    return let(or_empty(text), remove_diacritics)


def tokenize_words(text: Column, min_length: int = 2) -> Column:
    """Split text into lowercase tokens of at least ``min_length`` word characters, in order."""
    return _extract_words(lower_or_empty(text), min_length)


def tokenize_unaccented(text: Column, min_length: int = 1) -> Column:
    """Like ``tokenize_words``, but strip accents and keep tokens of any length by default."""
    return _extract_words(strip_accents(lower_or_empty(text)), min_length)


def remove_stop_words(tokens: Column, stop_words: Sequence[str]) -> Column:
    """Remove stop words from a token array, preserving order and duplicates."""
    if not stop_words:
        return tokens
    return F.filter(tokens, lambda token: ~token.isin(*stop_words))


def _extract_words(text: Column, min_length: int) -> Column:
    return patterns.find_all(text, f"[{WORD_CHARACTERS}]{{{min_length},}}")


def _remove_urls(text: Column) -> Column:
    def strip_urls(lower_text: Column) -> Column:
        has_url = greatest(*map(lower_text.contains, URL_PREFIXES))
        url_pattern = rf"(?:{'|'.join(URL_PREFIXES)})\S+"
        return when(has_url, patterns.replace(lower_text, url_pattern, "")).otherwise(
            lower_text
        )

    return let(lower_or_empty(text), strip_urls)


def _keep_characters(text: Column, char_class: str) -> Column:
    return trim(patterns.replace(text, f"[^{char_class}]+", " "))


def _extract_section_or_default(
    text: Column, labels: Sequence[str], default: Column
) -> Column:
    has_label = patterns.matches(text, f"(?i){labels[0]}")
    return patterns.strip(
        when(has_label, extract_section(text, labels)).otherwise(default)
    )
