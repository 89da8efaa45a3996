"""Size checks applied before data is collected or broadcast."""

from collections.abc import Sequence
from weakref import WeakSet

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    count,
    lit,
    map_keys,
    map_values,
    octet_length,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from wagescope.runtime.storage import checkpoint

# A DataFrame within both limits is safe to collect and broadcast.
SMALL_ROWS = 20_000
SMALL_BYTES = 16 * 2**20

# A plan whose inputs are no larger than this is cheaper to recompute than to checkpoint.
CHEAP_INPUT_BYTES = 32 * 2**20

# In-memory copies that have passed the size check and do not need to be collected again.
_checked: WeakSet[DataFrame] = WeakSet()


def materialize_if_small(df: DataFrame) -> tuple[DataFrame, bool]:
    """Return a DataFrame to use in place of ``df`` and whether it is small. If small, it is an in-memory copy.

    A plan over large inputs is checkpointed so that it runs only once, and is measured before any rows are collected.
    """
    if df in _checked:
        return df, True
    if _estimate_input_bytes(df) <= CHEAP_INPUT_BYTES:
        arrow_table = df.limit(SMALL_ROWS + 1).toArrow()
    else:
        df = _ensure_materialized(df)
        arrow_table = df.toArrow() if is_small(df) else None
    if (
        arrow_table is None
        or arrow_table.num_rows > SMALL_ROWS
        or arrow_table.nbytes > SMALL_BYTES
    ):
        return df, False
    local_df = df.sparkSession.createDataFrame(arrow_table, df.schema)
    _checked.add(local_df)
    return local_df, True


def collect_if_small(df: DataFrame) -> DataFrame | None:
    """Return an in-memory copy of ``df``, or None if it exceeds the size limits."""
    result_df, within_limits = materialize_if_small(df)
    return result_df if within_limits else None


def is_small(df: DataFrame) -> bool:
    """Check whether a materialized DataFrame is within the size limits, without collecting potentially large rows."""
    renamed = df.toDF(*(f"column_{index}" for index in range(len(df.columns))))
    sizes = renamed.select(
        _estimate_value_bytes(F.struct("*"), renamed.schema).alias("bytes")
    ).limit(SMALL_ROWS + 1)
    row_count, total_bytes = sizes.agg(count("*"), F.sum("bytes")).first()
    return row_count <= SMALL_ROWS and (total_bytes or 0) <= SMALL_BYTES


def pin(df: DataFrame) -> DataFrame:
    """Materialize a typically small DataFrame for reuse: in memory if it is small, otherwise as a checkpoint."""
    result_df, within_limits = materialize_if_small(df)
    return checkpoint(df) if result_df is df and not within_limits else result_df


def collect_bounded(df: DataFrame, limit: int, description: str) -> pa.Table:
    """Collect model parameters. Raise ValueError rather than truncate if there are more than ``limit`` rows."""
    arrow_table = df.limit(limit + 1).toArrow()
    if arrow_table.num_rows > limit:
        raise ValueError(f"There are more than {limit:,} {description}.")
    return arrow_table


def create_local_df(
    spark: SparkSession, rows: Sequence[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame that Spark can read without starting Python workers."""
    struct = StructType.fromDDL(schema)
    columns = {
        name: [row[index] for row in rows] for index, name in enumerate(struct.names)
    }
    return spark.createDataFrame(pa.table(columns), struct)


def _estimate_input_bytes(df: DataFrame) -> int:
    """Return Spark's estimate of the total size of the plan's inputs."""
    inputs = df._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        inputs.apply(index).computeStats().sizeInBytes()
        for index in range(inputs.size())
    )


def _ensure_materialized(df: DataFrame) -> DataFrame:
    """Return ``df`` unchanged if its plan is a plain scan, otherwise checkpoint it."""
    return (
        df
        if df._jdf.queryExecution().analyzed().children().isEmpty()
        else checkpoint(df)
    )


def _estimate_value_bytes(value: Column, kind: DataType) -> Column:
    """Estimate the in-memory size of a value in bytes."""
    zero = lit(0).cast("bigint")
    match kind:
        case StringType() | BinaryType():
            return coalesce(octet_length(value), zero) + 4
        case StructType():
            return sum(
                (
                    _estimate_value_bytes(value[field.name], field.dataType)
                    for field in kind
                ),
                zero,
            )
        case ArrayType():
            element_bytes = aggregate(
                value,
                zero,
                lambda acc, x: acc + _estimate_value_bytes(x, kind.elementType),
            )
            return coalesce(element_bytes, zero) + 4
        case MapType():
            key_bytes = _estimate_value_bytes(map_keys(value), ArrayType(kind.keyType))
            return key_bytes + _estimate_value_bytes(
                map_values(value), ArrayType(kind.valueType)
            )
    return zero + 8
