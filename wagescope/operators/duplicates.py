"""Duplicate detection and deduplication. All comparisons treat nulls as equal."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    get,
    lit,
    min_by,
    posexplode,
    struct,
    when,
)

from wagescope.operators.columns import column, union_by_name


def keep_first(
    df: DataFrame,
    keys: Sequence[str],
    order_col: str | Column,
    *,
    count_as: str | None = None,
) -> DataFrame:
    """Keep the row with the smallest ``order_col`` per key; ``count_as`` optionally names a per-key row count column.

    Partial aggregation runs before the shuffle, so even a heavily skewed key shuffles only one row per task.
    Streaming DataFrames are also supported.
    """
    value_cols = [name for name in df.columns if name not in keys]
    first_rows = df.groupBy(*map(column, keys)).agg(
        min_by(struct(*map(column, value_cols)), order_col).alias("_first"),
        count("*").alias("_copies"),
    )
    output_cols = [
        column(name) if name in keys else col("_first")[name].alias(name)
        for name in df.columns
    ]
    return first_rows.select(
        *output_cols, *([col("_copies").alias(count_as)] if count_as else [])
    )


def distinct_rows(df: DataFrame, order_col: str) -> DataFrame:
    """Deduplicate on all columns except ``order_col``, keeping its minimum and adding the row count as ``copies``."""
    key_cols = [column(name) for name in df.columns if name != order_col]
    deduplicated = df.groupBy(*key_cols).agg(
        F.min(order_col).alias(order_col), count("*").alias("copies")
    )
    return deduplicated.select(order_col, "copies", *key_cols)


def duplicate_counts(
    df: DataFrame, key_sets: Mapping[str, Sequence[str]], subsets: Mapping[str, Column]
) -> DataFrame:
    """Return ``row_count`` per ``subset``, plus a duplicate count (rows minus distinct keys) named after each key set.

    ``subsets`` maps names to filter conditions. Subsets may overlap; each key is still shuffled only once.
    """
    flag_cols = [f"in_{i}" for i in range(len(subsets))]
    totals = ", ".join(
        f"struct(coalesce(sum({name}), 0) AS rows, count_if({name} > 0) AS keys)"
        for name in flag_cols
    )

    def count_keys(key_set: str) -> DataFrame:
        keys = [f"key_{i}" for i in range(len(key_sets[key_set]))]
        flagged = df.select(*map(column, key_sets[key_set]), *subsets.values()).toDF(
            *keys, *flag_cols
        )
        per_key = flagged.groupBy(*keys).agg(
            *(count_if(name).alias(name) for name in flag_cols)
        )
        return per_key.select(
            lit(key_set).alias("key_set"), expr(f"array({totals}) AS totals")
        )

    counts = union_by_name(map(count_keys, key_sets)).select(
        "key_set", posexplode("totals").alias("at", "total")
    )
    num_duplicates = expr("total.rows - total.keys")
    return counts.groupBy(get(lit(list(subsets)), "at").alias("subset")).agg(
        F.max("total.rows").alias("row_count"),
        *(
            F.max(when(col("key_set") == name, num_duplicates)).alias(name)
            for name in key_sets
        ),
    )
