"""Extract product attributes from free text: pack size, brand, amount, size, material and weight.

Each attribute has a list of regex patterns in priority order. The first pattern that yields a valid
value is used, regardless of its position in the text; only its leftmost match is considered.
"""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_compact,
    array_min,
    coalesce,
    get,
    greatest,
    initcap,
    least,
    lit,
    replace,
    size,
    transform,
    when,
)

from shelfprice.functions import patterns
from shelfprice.functions.columns import let, record
from shelfprice.functions.patterns import (
    DIGITS,
    DIGITS_AND_POINTS,
    WORD_CHARACTERS,
    WORD_END,
)
from shelfprice.functions.text import lower_or_empty

UNKNOWN = "Unknown"
MAX_PACK_SIZE = 100

_COUNT = f"({DIGITS})"
_AMOUNT = f"({DIGITS_AND_POINTS})"

# Pack quantity patterns, keyed by cue (a literal substring required for a match).
PACK_PATTERNS = {
    "pack of": rf"pack of {_COUNT}",
    "pack": rf"{_COUNT}[-\s]pack",
    "pcs": rf"{_COUNT}\s*pcs",
    "pieces": rf"{_COUNT}\s*pieces",
    "count": rf"{_COUNT}\s*count",
    "ct": rf"{_COUNT}\s*ct",
    "pk": rf"{_COUNT}\s*pk",
    "set of": rf"set of {_COUNT}",
    "set": rf"{_COUNT}\s*set",
    "qty": rf"{_COUNT}\s*qty",
    "quantity:": rf"quantity:\s*{_COUNT}",
    "qty:": rf"qty:\s*{_COUNT}",
    "count:": rf"count:\s*{_COUNT}",
    "value:": rf"value:\s*{_COUNT}",
}

# Prefixes that precede a brand name, mapped to the character class of the name's first character.
BRAND_PREFIXES = {
    r"brand:\s*": "A-Za-z0-9",
    r"by\s+": "A-Za-z",
    r"from\s+": "A-Za-z",
    r"item name:\s*": "A-Za-z",
}
BRAND_CHARACTERS = r"A-Za-z0-9\s&\-"

# Patterns for length, width and height, keyed by cue.
_DIMENSION_SEPARATOR = r"\s*+x\s*+"
_DIMENSION = r"([0-9](?<![0-9]\.?[0-9])[0-9.]*+)"
_DIMENSION_UNIT = r'\s*+(?:inch|in|"|cm)?'
_THREE_DIMENSIONS = _DIMENSION_SEPARATOR.join([_AMOUNT] * 3)
# Skip to the first labelled amount on this line, or else the last, whose number may be on the next
# line. If the first fails to match, so do those in between; backtracking over them takes cubic time.
_SKIP_TO_LABEL = r"(?:(?>[^\n]*?{0}:\s*(?=[0-9.]))|(?>[^\n]*{0}:\s*(?=[0-9.])))"
_LENGTH_THEN_WIDTH = rf"(?<![^\n]){_SKIP_TO_LABEL.format('length')}{_AMOUNT}{_SKIP_TO_LABEL.format('width')}"
DIMENSION_PATTERNS = {
    "dimensions:": rf"dimensions:\s*{_THREE_DIMENSIONS}",
    "size:": rf"size:\s*{_THREE_DIMENSIONS}",
    "measurements:": rf"measurements:\s*{_THREE_DIMENSIONS}",
    "x": rf"{_DIMENSION}{_DIMENSION_UNIT}{_DIMENSION_SEPARATOR}{_DIMENSION}{_DIMENSION_UNIT}{_DIMENSION_SEPARATOR}{_DIMENSION}",
    "height:": rf"{_LENGTH_THEN_WIDTH}{_AMOUNT}[^\n]*?height:\s*{_AMOUNT}",
    "h:": rf"l{_DIMENSION_SEPARATOR}w{_DIMENSION_SEPARATOR}h:\s*{_THREE_DIMENSIONS}",
}

# Prefixes that precede a material, and the materials that are recognised without a prefix.
MATERIAL_PREFIXES = (
    r"material:\s*",
    r"made of\s+",
    r"made from\s+",
    r"constructed of\s+",
    r"constructed from\s+",
    r"premium\s+",
    r"high[- ]quality\s+",
)
MATERIALS = (
    "wood",
    "plastic",
    "metal",
    "steel",
    "iron",
    "aluminum",
    "cotton",
    "polyester",
    "silk",
    "leather",
    "glass",
    "ceramic",
    "rubber",
    "nylon",
    "stainless steel",
    "fabric",
    "wool",
    "acrylic",
    "canvas",
    "crystal",
    "silicone",
)

# Conversion factors to kilograms by unit. A labelled weight without a unit defaults to pounds.
KILOGRAMS_PER_POUND = 0.453592
WEIGHT_UNITS = {
    "lbs?|pounds?": KILOGRAMS_PER_POUND,
    "kg": 1.0,
    "grams?|g": 0.001,
    "oz|ounces?": 0.0283495,
}
_WEIGHT = rf"{DIGITS_AND_POINTS}\s*+(?:{'|'.join(WEIGHT_UNITS)}){WORD_END}"
WEIGHT_PATTERNS = (rf"weight:\s*({_WEIGHT})", rf"({_WEIGHT})", rf"weight:\s*{_AMOUNT}")


def pack_quantity(text: Column) -> Column:
    """Extract the units per pack, clipped to the range 1 to 100. Defaults to 1."""

    def find_quantity(lower_text: Column) -> Column:
        return coalesce(
            *(
                patterns.find(lower_text, pattern, cue=cue)
                for cue, pattern in PACK_PATTERNS.items()
            )
        )

    quantity = let(lower_or_empty(text), find_quantity).cast("double")
    return least(greatest(quantity, lit(1)), lit(MAX_PACK_SIZE)).cast("int")


def brand(text: Column) -> Column:
    """Extract the brand after a prefix such as "by".

    Falls back to the first word of the item name, then of the text, if that word is capitalised.
    """
    item_name = patterns.extract(text, r"(?i)item name:([^,\n]+)")
    first_word = patterns.extract(text, r"\A\s*+(\S{2,})")
    return coalesce(
        *_extract_name_candidates(
            text, _build_brand_patterns(BRAND_PREFIXES, BRAND_CHARACTERS)
        ),
        patterns.find(item_name, r"\A\s*+(\p{Lu}\S+)"),
        patterns.find(first_word, r"\A(\p{Lu}.*|(?=.*\p{Lu})\P{Ll}+)\z"),
        lit(UNKNOWN),
    )


def extended_brand(text: Column) -> Column:
    """Like ``brand``, but the name may contain apostrophes, start the text or be lowercase."""
    regexes = _build_brand_patterns(
        BRAND_PREFIXES | {r"\A": "A-Za-z"}, BRAND_CHARACTERS + "'"
    )
    item_name = patterns.extract(text, r"Item Name:([^\n]*?)(?:\n|Item Name:|\z)")
    return coalesce(
        *_extract_name_candidates(text, regexes),
        patterns.find(item_name, r"\A\s*+(\S{2,})"),
        lit(UNKNOWN),
    )


def extract_value(text: Column) -> Column:
    """Extract the number after "Value:", defaulting to 1 if it is missing or malformed."""
    return coalesce(
        patterns.find(text, rf"Value:\s*{_AMOUNT}").try_cast("double"), lit(1.0)
    )


def extract_unit(text: Column) -> Column:
    """Extract the word after "Unit:", defaulting to "Count"."""
    return coalesce(
        patterns.find(text, rf"Unit:\s*([{WORD_CHARACTERS}]+)"), lit("Count")
    )


def dimensions(text: Column) -> Column:
    """Extract a struct of length, width, height and volume, without unit conversion.

    Missing dimensions are null. The volume is -1 unless all three are positive.
    """

    def match_dimensions(lower_text: Column, cue: str, pattern: str) -> Column:
        def parse_match(match: Column) -> Column:
            groups = array(
                *(patterns.extract(match, pattern, group) for group in (1, 2, 3))
            )
            parsed = array_compact(groups.try_cast("array<double>"))
            return when((match != "") & (size(parsed) == 3), parsed)

        return let(patterns.extract(lower_text, pattern, 0, cue), parse_match)

    def to_struct(dims: Column) -> Column:
        volume = when(array_min(dims) > 0, dims[0] * dims[1] * dims[2]).otherwise(-1.0)
        return record(length=dims[0], width=dims[1], height=dims[2], volume=volume)

    def find_dimensions(lower_text: Column) -> Column:
        return coalesce(
            *(
                match_dimensions(lower_text, *entry)
                for entry in DIMENSION_PATTERNS.items()
            )
        )

    return let(let(lower_or_empty(text), find_dimensions), to_struct)


def material(text: Column) -> Column:
    """Extract the material after a prefix such as "made of", or the first known one, in title case."""
    regexes = [rf"{prefix}([a-z0-9\s&'-]+)" for prefix in MATERIAL_PREFIXES]

    def find_material(lower_text: Column) -> Column:
        keyword_matches = [
            when(patterns.count_whole_word(lower_text, name) > 0, name)
            for name in MATERIALS
        ]
        return coalesce(
            *_extract_name_candidates(lower_text, regexes), *keyword_matches
        )

    return coalesce(_title_case(let(lower_or_empty(text), find_material)), lit(UNKNOWN))


def weight_kg(text: Column) -> Column:
    """Extract the weight in kilograms, or null if none is found."""

    def to_kilograms(match: Column) -> Column:
        factors = [
            when(patterns.matches(match, rf"[^a-z](?:{unit})\z"), factor)
            for unit, factor in WEIGHT_UNITS.items()
        ]
        amount = patterns.find(match, _AMOUNT).try_cast("double")
        return amount * coalesce(*factors, lit(KILOGRAMS_PER_POUND))

    def find_weight(lower_text: Column) -> Column:
        candidates = array(
            *(patterns.extract(lower_text, pattern) for pattern in WEIGHT_PATTERNS)
        )
        return get(array_compact(transform(candidates, to_kilograms)), 0)

    return let(lower_or_empty(text), find_weight)


def _build_brand_patterns(prefixes: dict[str, str], char_class: str) -> list[str]:
    return [
        f"(?i){prefix}([{first_chars}][{char_class}]+)"
        for prefix, first_chars in prefixes.items()
    ]


def _extract_name_candidates(text: Column, regexes: Iterable[str]) -> list[Column]:
    """Return each regex's trimmed capture group, or null if it is not 2 to 29 characters long."""
    return [
        patterns.find(patterns.extract(text, pattern), r"(?s)\A\s*+(\S.{0,27}\S)\s*+\z")
        for pattern in regexes
    ]


def _title_case(name: Column) -> Column:
    """Capitalise every run of letters. ``initcap`` only splits on spaces, so insert temporary ones."""
    delimited = patterns.replace(name, "[a-z]+", "| $0")
    return replace(initcap(delimited), lit("| "), lit(""))
