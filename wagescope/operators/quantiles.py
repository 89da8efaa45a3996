"""Exact order statistics and quantiles for groups of any size.

Spark's ``percentile`` holds all distinct values of a group in one task, and ``percentile_approx`` is not exact. This
module instead builds a fine-grained histogram using a ``groupBy`` with partial aggregation. Cumulative counts identify
the bucket containing each target rank, and that bucket's minimum or maximum is often the answer. Otherwise, another
scan subdivides only that bucket. A group's raw values are never sorted or collected, so skew is not a problem.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, coalesce, col, expr, inline, lit

from wagescope.functions.numeric import finite, magnitude_bucket
from wagescope.operators.columns import map_columns, unpivot_columns
from wagescope.operators.joins import join_lookup
from wagescope.runtime.bounded import pin
from wagescope.runtime.storage import checkpoint

# The first scan resolves values to three significant digits. Each further scan adds nearly five more.
BUCKETS_PER_DOUBLING = 2**11
PARTS_PER_BUCKET = 2**16

QUARTILES = (0.25, 0.5, 0.75)

# Each element of ``spots`` is the bucket containing a target rank; ``below`` is the rank's offset within that bucket.
_HAS_UNRESOLVED_RANKS = "exists(spots, spot -> spot.low < spot.high AND spot.below BETWEEN 1 AND spot.size - 2)"
_RANK_VALUES_EXPR = (
    "transform(spots, spot -> if(spot.below = 0, spot.low, spot.high)) AS picks"
)


def order_statistics(
    df: DataFrame,
    columns: Sequence[str],
    ranks: Sequence[str],
    by: Sequence[str] = (),
    *,
    many_groups: bool = False,
) -> DataFrame:
    """Return the values at the given ranks for each group and column. Nulls are ignored; other values must be finite.

    ``ranks`` are zero-based SQL expressions that may reference ``value_count``, the number of values. Out-of-range
    ranks are clamped. The result has one row per non-empty group and ``column_name``, with ``value_count`` and the
    selected values in the array ``picks``. Set ``many_groups`` to skip trying to keep the result in memory.
    """
    keys = [*by, "column_name"]
    materialize = checkpoint if many_groups else pin

    def unpivot_non_null(names: Sequence[str]) -> DataFrame:
        return unpivot_columns(df, names, by).where("value IS NOT NULL")

    rank_buckets = materialize(
        _locate_rank_buckets(unpivot_non_null(columns), keys, ranks)
    )
    while unresolved_cols := _column_names(
        rank_buckets.where(_HAS_UNRESOLVED_RANKS), rank_buckets.isLocal()
    ):
        refined = _refine_rank_buckets(
            unpivot_non_null(unresolved_cols),
            rank_buckets.where(_HAS_UNRESOLVED_RANKS),
            keys,
        )
        rank_buckets = materialize(
            rank_buckets.where(f"NOT {_HAS_UNRESOLVED_RANKS}").unionByName(refined)
        )
    return rank_buckets.select(*keys, "value_count", expr(_RANK_VALUES_EXPR))


def quantiles(
    df: DataFrame,
    columns: Sequence[str],
    probabilities: Sequence[float],
    by: Sequence[str] = (),
    *,
    many_groups: bool = False,
) -> DataFrame:
    """Compute exact, linearly interpolated quantiles of the finite values in each group and column.

    Returns ``value_count`` and ``quantiles`` (one per probability) per group and ``column_name`` with finite values.
    """
    positions = [
        f"((value_count - 1) * {float(probability)!r}D)"
        for probability in probabilities
    ]
    ranks = [
        f"{round_fn}{position}"
        for position in positions
        for round_fn in ("floor", "ceil")
    ]
    interpolation_sql = ", ".join(
        f"picks[{2 * i}] + (picks[{2 * i + 1}] - picks[{2 * i}]) * ({position} % 1)"
        for i, position in enumerate(positions)
    )
    order_stats = order_statistics(
        map_columns(df, columns, finite), columns, ranks, by, many_groups=many_groups
    )
    return order_stats.select(
        *by,
        "column_name",
        "value_count",
        expr(f"array({interpolation_sql}) AS quantiles"),
    )


def table_quantile(
    df: DataFrame, columns: Sequence[str], probability: float
) -> dict[str, float]:
    """Compute one quantile per column over the whole DataFrame, omitting columns with no finite values."""
    return {
        row.column_name: row.quantiles[0]
        for row in quantiles(df, columns, [probability]).take(len(columns))
    }


def join_column_statistics(
    df: DataFrame,
    statistics: DataFrame,
    value: Column,
    columns: Sequence[str],
    by: Sequence[str],
) -> tuple[DataFrame, dict[str, str]]:
    """Pivot a per-group statistic on ``column_name`` and join it to the rows of each group.

    Returns the joined DataFrame and a mapping from each of ``columns`` to the name of its added statistic column.
    """
    stat_cols = {
        name: f"_statistic_{position}" for position, name in enumerate(columns, 1)
    }
    position = array_position(lit(list(columns)), col("column_name"))
    aggs = [
        expr(f"max(if(_position = {i}, _value, NULL)) AS {name}")
        for i, name in enumerate(stat_cols.values(), 1)
    ]
    pivoted = (
        statistics.withColumns({"_position": position, "_value": value})
        .groupBy(*by)
        .agg(*aggs)
    )
    return join_lookup(df, pivoted, by), stat_cols


def _locate_rank_buckets(
    values: DataFrame, keys: Sequence[str], ranks: Sequence[str]
) -> DataFrame:
    """Build each group's initial histogram and find the bucket containing each target rank."""
    buckets = _count_buckets(
        values, *keys, magnitude_bucket(col("value"), BUCKETS_PER_DOUBLING)
    ).withColumns(
        {
            "earlier": _count_preceding_values(keys),
            "value_count": F.sum("size").over(Window.partitionBy(*keys)),
        }
    )
    clamped_ranks = ", ".join(
        f"greatest(0L, least({rank}, value_count - 1))" for rank in ranks
    )
    return _select_rank_buckets(
        buckets.selectExpr("*", f"posexplode(array({clamped_ranks})) AS (wish, below)"),
        keys,
    )


def _refine_rank_buckets(
    values: DataFrame, rank_buckets: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Subdivide each group's current buckets and find the sub-bucket containing each target rank."""
    buckets = rank_buckets.select(*keys, "value_count", inline("spots"))
    candidates = join_lookup(values, buckets, keys).where("value BETWEEN low AND high")
    sub_bucket_id = expr(
        f"floor(try_divide(value - low, high - low) * {PARTS_PER_BUCKET})"
    )
    sub_buckets = _count_buckets(
        candidates, *keys, "value_count", "wish", "below", sub_bucket_id
    ).repartition(*keys)
    return _select_rank_buckets(
        sub_buckets.withColumn("earlier", _count_preceding_values([*keys, "wish"])),
        keys,
    )


def _count_buckets(values: DataFrame, *grouping: str | Column) -> DataFrame:
    return values.groupBy(*grouping).agg(
        *map(expr, ("count(*) AS size", "min(value) AS low", "max(value) AS high"))
    )


def _count_preceding_values(keys: Sequence[str]) -> Column:
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy("low")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return coalesce(F.sum("size").over(preceding_window), lit(0))


def _select_rank_buckets(buckets: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one row per group, listing exactly one bucket for each target rank."""
    bucket_list = expr(
        "sort_array(collect_list(struct(wish, below - earlier AS below, size, low, high))) AS spots"
    )
    return (
        buckets.where("below - earlier BETWEEN 0 AND size - 1")
        .groupBy(*keys, "value_count")
        .agg(bucket_list)
    )


def _column_names(groups: DataFrame, is_local: bool) -> list[str]:
    names = groups.select("column_name")
    return sorted(
        {name for (name,) in (names if is_local else names.distinct()).collect()}
    )
