"""Lookup joins, salting for skewed keys, and group partitioning. All joins are null-safe: null keys match."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    equal_null,
    explode,
    greatest,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    xxhash64,
)

from wagescope.runtime.bounded import pin, materialize_if_small

# A key is hot if it exceeds both this row count and this fraction of all rows, which bounds the number of hot keys.
HOT_KEY_ROWS = 500_000
HOT_KEY_SHARE = 1e-4


def join_lookup(rows: DataFrame, lookup: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Left join ``rows`` to ``lookup`` on ``keys``.

    A small lookup is broadcast to avoid shuffling ``rows``. With no join keys, the lookup must have at most one row,
    whose values are added as literals (nulls if it is empty).
    """
    if not keys:
        values = lookup.first() or [None] * len(lookup.columns)
        return rows.withColumns(
            {
                field.name: lit(value).cast(field.dataType)
                for field, value in zip(lookup.schema, values)
            }
        )
    lookup, is_small = materialize_if_small(lookup)
    return (
        left_join(rows, broadcast(lookup), keys)
        if is_small
        else join_large_lookup(rows, lookup, keys)
    )


def join_large_lookup(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    sizes: DataFrame | None = None,
) -> DataFrame:
    """Left join a large lookup with a sort-merge join, salting hot keys and replicating their lookup rows per salt.

    Pass precomputed ``sizes`` (the key columns followed by a row count) to avoid counting the rows again.
    """
    sizes = (rows.groupBy(*keys).count() if sizes is None else sizes).toDF(
        *keys, "_rows"
    )
    if sizes.isStreaming or sizes.where(col("_rows") > HOT_KEY_ROWS).count() == 0:
        return left_join(rows, lookup.hint("merge"), keys)
    limit = greatest(
        lit(HOT_KEY_ROWS), sizes.agg(F.sum("_rows")).scalar() * HOT_KEY_SHARE
    )
    hot_keys = _find_oversized_groups(sizes, limit, "_salt")
    # Salt by partition ID because, unlike a random number, it is stable across task retries.
    sides = (
        left_join(side, broadcast(hot_keys) if hot_keys.isLocal() else hot_keys, keys)
        for side in (rows, lookup)
    )
    salted_rows, replicated_lookup = _apply_salt(*sides, spark_partition_id(), "_salt")
    return left_join(
        salted_rows, replicated_lookup.hint("merge"), [*keys, "_salt"]
    ).drop("_salt")


def inner_join_lookup(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Inner join ``rows`` to ``lookup`` using ``join_lookup``, returning one row per match."""
    return (
        join_lookup(rows, lookup.withColumn("_matched", lit(True)), keys)
        .where("_matched")
        .drop("_matched")
    )


def left_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Perform a null-safe left join on key columns that have the same names on both sides."""
    key_aliases = {key: f"_right_{key}" for key in keys}
    join_conditions = [equal_null(key, alias) for key, alias in key_aliases.items()]
    return left.join(
        right.withColumnsRenamed(key_aliases), join_conditions, "left"
    ).drop(*key_aliases.values())


def salt_large_groups(
    rows: DataFrame,
    other: DataFrame,
    keys: Sequence[str],
    *,
    spread_by: str,
    limit: int,
    output: str,
) -> tuple[DataFrame, DataFrame]:
    """Salt two DataFrames before a cogroup, capping each group at roughly ``limit`` records from ``rows``.

    In oversized groups, ``rows`` is salted by a hash of ``spread_by`` and ``other`` is replicated for every salt
    value. The salt is added to both DataFrames as the column ``output``.
    """
    oversized = _find_oversized_groups(
        rows.groupBy(*keys).agg(count("*").alias("_rows")), lit(limit), output
    )
    if oversized.isEmpty():
        return rows.withColumn(output, lit(0)), other.withColumn(output, lit(0))
    return _apply_salt(
        join_lookup(rows, oversized, keys),
        join_lookup(other, oversized, keys),
        xxhash64(spread_by),
        output,
    )


def group_in_tasks(
    df: DataFrame, keys: Sequence[str], group_id: Column, num_partitions: int
) -> GroupedData:
    """Group rows for compute-heavy work, assigning groups to a fixed number of partitions by ``group_id``.

    Spark's size-based coalescing would otherwise leave too few tasks. The columns are re-aliased so that both sides
    of a cogroup can derive from the same DataFrame.
    """
    assigned = df.toDF(*df.columns).withColumn(
        "task", pmod(group_id, lit(num_partitions)).cast("int")
    )
    return assigned.repartitionById(num_partitions, "task").groupBy("task", *keys)


def _find_oversized_groups(sizes: DataFrame, limit: Column, output: str) -> DataFrame:
    """Return the groups with more than ``limit`` rows, with the number of salt values each needs as ``output``."""
    num_salts = ceil(col("_rows") / limit).cast("int")
    return pin(sizes.withColumn(output, num_salts).where(col(output) > 1).drop("_rows"))


def _apply_salt(
    rows: DataFrame, other: DataFrame, salt_source: Column, output: str
) -> tuple[DataFrame, DataFrame]:
    """Replace the salt count in ``output`` with one salt per row in ``rows``, and replicate ``other`` per salt."""
    num_salts = coalesce(output, lit(1))
    salted_rows = rows.withColumn(output, pmod(salt_source, num_salts).cast("int"))
    return salted_rows, other.withColumn(
        output, explode(sequence(lit(0), num_salts - 1))
    )
