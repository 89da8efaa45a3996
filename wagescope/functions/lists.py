"""Column expressions for comma-separated lists."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    coalesce,
    lit,
    regexp_extract_all,
    size,
    sort_array,
)

# An item starts and ends with a character that is neither a comma nor whitespace.
_ITEM_PATTERN = r"[^,\p{IsWhite_Space}](?:[^,]*(?<!\p{IsWhite_Space}))?"


def split_list(text: Column) -> Column:
    """Split on commas into stripped, non-empty items, keeping duplicates. Null input yields an empty array."""
    return regexp_extract_all(coalesce(text, lit("")), lit(_ITEM_PATTERN), 0)


def list_count(text: Column) -> Column:
    """Count the items in a comma-separated list, including duplicates."""
    return size(split_list(text)).cast("bigint")


def item_set(text: Column) -> Column:
    """Return the distinct items in a comma-separated list."""
    return array_distinct(split_list(text))


def join_sorted(items: Column) -> Column:
    """Sort a string array by code point and join it into a comma-separated string."""
    return array_join(sort_array(items), ", ")
