"""Numeric column expressions."""

import json
import math
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    floor,
    format_string,
    from_json,
    lit,
    log2,
    rint,
    size,
    try_divide,
    when,
)


def double_array_literal(values: Iterable[float]) -> Column:
    """Build a constant array of doubles that takes a single query plan node regardless of its length."""
    return from_json(
        lit(json.dumps([float(value) for value in values])), "array<double>"
    )


def is_finite(value: Column) -> Column:
    """Return whether the value is finite, or null for null input. Relies on Spark ordering NaN above infinity."""
    return F.abs(value.cast("double")) < math.inf


def finite(value: Column) -> Column:
    """Cast to double, replacing NaN and infinite values with null."""
    number = value.cast("double")
    return when(F.abs(number) < math.inf, number)


def clip(value: Column, low: Column, high: Column) -> Column:
    """Clip a value to a range. Preserves nulls, which ``least`` and ``greatest`` would replace with a bound."""
    return when(value < low, low).when(value > high, high).otherwise(value)


def count_true(conditions: Iterable[Column]) -> Column:
    """Count the conditions that are true for each row. Conditions must not be null."""
    return size(array_remove(array(*conditions), False))


def percent(part: Column, total: Column) -> Column:
    """Return ``part`` as a percentage of ``total``, or null if ``total`` is 0."""
    return try_divide(part * 100.0, total)


def rounded_percent(part: Column, total: Column) -> Column:
    """Return a percentage rounded half to even to two decimals. Dividing only once keeps rounding ties exact."""
    return rint(try_divide(part * 10_000.0, total)) / 100


def round_two_decimals(value: Column) -> Column:
    """Round to two decimal places using half-to-even rounding."""
    return rint(value * 100) / 100


def round_significant(value: Column) -> Column:
    """Round to 12 significant digits so that equivalent sums compare equal regardless of summation order."""
    return format_string("%.11e", value).try_cast("double")


def magnitude_bucket(value: Column, buckets_per_doubling: int) -> Column:
    """Return a log-scale bucket ID, with ``buckets_per_doubling`` buckets per power of two.

    The data range need not be known, and outliers do not reduce resolution. Bucket IDs do not follow value order.
    """
    log_bucket = floor(log2(F.abs(value.cast("double"))) * buckets_per_doubling)
    return log_bucket * 2 + (value < 0).cast("int")
