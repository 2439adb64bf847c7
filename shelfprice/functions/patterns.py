r"""Regular expression helpers with Unicode semantics.

In these helpers ``\s`` matches any Unicode whitespace, including no-break spaces. Word characters
are letters, numbers and the underscore; Java's ``\w`` and ``\b`` would also include combining marks.

Java tries a pattern at every position in the text, which is 20 to 100 times slower than
``contains``. Some helpers therefore prefilter on a ``cue``: a literal substring required for a match.
"""

import re

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    length,
    lit,
    nullif,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    when,
)

# The characters with Unicode's White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

WORD_CHARACTERS = r"\p{L}\p{N}_"
# Java lookbehind counts UTF-16 code units, and a letter outside the BMP takes two.
WORD_START = rf"(?<![{WORD_CHARACTERS}]{{1,2}})"
WORD_END = rf"(?![{WORD_CHARACTERS}])"

# Match a full run of digits, or of digits and decimal points. Neither can start mid-run or
# backtrack, so matching stays linear even with thousands of consecutive digits.
DIGITS = r"[0-9](?<![0-9]{2})[0-9]*+"
DIGITS_AND_POINTS = r"[0-9.](?<![0-9.]{2})[0-9.]*+"

_UNICODE = "(?U)"


def whole_word(prefix: str, suffix_pattern: str = "") -> str:
    """Build a regex matching the literal ``prefix`` and then ``suffix_pattern`` as a whole word."""
    literal = re.escape(prefix)
    return (
        rf"{literal}(?<![{WORD_CHARACTERS}]{{1,2}}{literal}){suffix_pattern}{WORD_END}"
    )


def matches(text: Column, pattern: str) -> Column:
    return text.rlike(_UNICODE + pattern)


def extract(
    text: Column, pattern: str, group: int = 1, cue: str | None = None
) -> Column:
    """Extract a group from the leftmost match, or an empty string if there is no match."""
    extracted = regexp_extract(text, _UNICODE + pattern, group)
    return (
        extracted if cue is None else when(text.contains(cue), extracted).otherwise("")
    )


def find(text: Column, pattern: str, group: int = 1, cue: str | None = None) -> Column:
    """Like ``extract``, but return null if there is no match, for use with ``coalesce``."""
    return nullif(extract(text, pattern, group, cue), lit(""))


def find_all(text: Column, pattern: str, group: int = 0) -> Column:
    return regexp_extract_all(text, lit(_UNICODE + pattern), group)


def replace(text: Column, pattern: str, replacement: str) -> Column:
    return regexp_replace(text, _UNICODE + pattern, replacement)


def count_matches(text: Column, pattern: str) -> Column:
    return regexp_count(text, lit(_UNICODE + pattern))


def count_whole_word(text: Column, phrase: str) -> Column:
    """Count whole-word occurrences of the literal ``phrase`` in ``text``."""
    return when(
        text.contains(phrase), count_matches(text, whole_word(phrase))
    ).otherwise(0)


def count_chars_in_class(text: Column, char_class: str) -> Column:
    """Count the code points in ``text`` that match the character class ``[char_class]``."""
    return length(replace(text, f"[^{char_class}]+", ""))


def strip(text: Column) -> Column:
    """Strip leading and trailing Unicode whitespace; ``trim`` only removes ASCII spaces."""
    return btrim(text, lit(WHITE_SPACE))
