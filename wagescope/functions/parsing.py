"""Parsers for raw string cells. Invalid values become null regardless of the session's ANSI mode."""

import math

from pyspark.sql import Column
from pyspark.sql.functions import get, lit, nanvl, regexp_extract_all, when

# Strings that spreadsheets, databases and DataFrame libraries use to represent missing values.
MISSING_MARKERS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# Spark's casts also accept strings such as "12d", "0x1p3" and "2024-05", so validate the format before casting.
_INTEGER_PATTERN = r"[+-]?[0-9]{1,18}"
_NUMBER_PATTERN = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"
_ISO_DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"


def is_missing_marker(cell: Column) -> Column:
    """Return whether the cell exactly matches a missing-value marker, or null for null input."""
    return cell.isin(*MISSING_MARKERS)


def null_if_marker(cell: Column) -> Column:
    """Replace cells that exactly match a missing-value marker with null."""
    return when(~is_missing_marker(cell), cell)


def is_integer(cell: Column) -> Column:
    """Return whether the stripped cell is an integer of at most 18 digits, which always fits in a bigint."""
    return _extract_if_matches(cell, _INTEGER_PATTERN).isNotNull()


def parse_number(cell: Column) -> Column:
    """Parse the stripped cell as a finite double in decimal or scientific notation."""
    # Modulo infinity leaves finite values unchanged and turns overflowed values into NaN.
    return nanvl(
        _extract_if_matches(cell, _NUMBER_PATTERN).cast("double") % math.inf, lit(None)
    )


def parse_date(cell: Column) -> Column:
    """Parse the stripped cell as a ``YYYY-MM-DD`` date."""
    return _extract_if_matches(cell, _ISO_DATE_PATTERN).try_cast("date")


def _extract_if_matches(cell: Column, pattern: str) -> Column:
    """Return the stripped cell if it matches, else null. One regex strips and matches to keep generated code small."""
    anchored_pattern = rf"\A\p{{IsWhite_Space}}*+({pattern})\p{{IsWhite_Space}}*+\z"
    return get(regexp_extract_all(cell, lit(anchored_pattern), 1), 0)
