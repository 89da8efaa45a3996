"""String column expressions."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_position,
    btrim,
    coalesce,
    equal_null,
    length,
    lit,
    lower,
    nullif,
    octet_length,
    upper,
    when,
)

# Placeholder for missing categorical values.
UNKNOWN = "Unknown"

# The characters with the Unicode property White_Space.
_ASCII_WHITE_SPACE = "\t\n\v\f\r "
WHITE_SPACE = _ASCII_WHITE_SPACE + ("\x85\xa0                　")


def as_text(cell: Column) -> Column:
    """Cast a value of any type to string."""
    return cell.cast("string")


def strip(text: Column) -> Column:
    """Strip leading and trailing Unicode whitespace; ``trim`` alone would remove only spaces."""
    # Trim cost is proportional to the size of the character set, and most values need only the smaller ASCII set.
    is_ascii = length(text) == octet_length(text)
    return btrim(text, when(is_ascii, _ASCII_WHITE_SPACE).otherwise(WHITE_SPACE))


def normalize_code(text: Column) -> Column:
    """Strip and uppercase a code, such as an experience level."""
    return upper(strip(text))


def or_unknown(category: Column) -> Column:
    """Cast the category to string, replacing null with ``Unknown``."""
    return coalesce(as_text(category), lit(UNKNOWN))


def match_flag(left: Column, right: Column) -> Column:
    """Return 1 if the strings are equal ignoring case and surrounding whitespace, or both null; otherwise 0."""
    return equal_null(lower(strip(left)), lower(strip(right))).cast("bigint")


def level_rank(text: Column, levels: Sequence[str]) -> Column:
    """Return the 1-based position of ``text`` in the ordered ``levels``, or null if not found."""
    return nullif(array_position(lit(list(levels)), text), lit(0))
