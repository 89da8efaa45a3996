"""Helpers for selecting, aligning and reshaping DataFrame columns."""

from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, explode, inline, isnull, lit, struct
from pyspark.sql.types import DataType, DoubleType, FloatType, NumericType, StringType

from wagescope.functions.numeric import count_true, finite
from wagescope.functions.parsing import null_if_marker
from wagescope.functions.text import WHITE_SPACE


def column(name: str) -> Column:
    """Reference a column by its literal name, even if the name contains dots or backticks."""
    escaped = name.replace("`", "``")
    return col(f"`{escaped}`")


def existing_columns(df: DataFrame, candidates: Iterable[str]) -> list[str]:
    """Return the candidate column names that exist in ``df``."""
    names = set(df.columns)
    return [name for name in candidates if name in names]


def columns_of_type(df: DataFrame, *types: type[DataType]) -> list[str]:
    """Return the names of columns matching any of the given types, in schema order."""
    return [field.name for field in df.schema if isinstance(field.dataType, types)]


def numeric_columns(df: DataFrame) -> list[str]:
    """Return the names of the integer, floating-point and decimal columns."""
    return columns_of_type(df, NumericType)


def text_columns(df: DataFrame) -> list[str]:
    """Return the names of the string columns."""
    return columns_of_type(df, StringType)


def map_columns(
    df: DataFrame, names: Iterable[str], transform: Callable[[Column], Column]
) -> DataFrame:
    """Apply ``transform`` to each named column, skipping any that are missing from ``df``."""
    return df.withColumns(
        {name: transform(column(name)) for name in existing_columns(df, names)}
    )


def markers_to_null(df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Replace missing-value markers with null in all string columns except those in ``keep``."""
    return map_columns(
        df, [name for name in text_columns(df) if name not in keep], null_if_marker
    )


def non_finite_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN and infinite values with null in all floating-point columns."""
    return map_columns(df, columns_of_type(df, DoubleType, FloatType), finite)


def count_nulls_per_row(df: DataFrame) -> Column:
    """Return an expression that counts the nulls in each row."""
    return count_true(isnull(column(name)) for name in df.columns)


def strip_column_names(df: DataFrame) -> DataFrame:
    """Strip leading and trailing whitespace from column names."""
    return df.toDF(*(name.strip(WHITE_SPACE) for name in df.columns))


def ensure_columns(df: DataFrame, names: Iterable[str], default: Column) -> DataFrame:
    """Add any named columns that are missing, filled with ``default`` (a literal or another column)."""
    return df.withColumns({name: default for name in names if name not in df.columns})


def sort_columns(df: DataFrame) -> DataFrame:
    """Order the columns by name."""
    return df.select(*map(column, sorted(df.columns)))


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def unpivot_columns(
    df: DataFrame, names: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot the named columns into ``column_name`` and ``value``, with ``keep`` as the identifier columns."""
    return df.unpivot(
        [*map(column, keep)], [*map(column, names)], "column_name", "value"
    )


def with_total_group(
    df: DataFrame, group_col: str, total_label: str, output: str
) -> DataFrame:
    """Emit each row twice, with ``output`` set once to its own group and once to ``total_label``."""
    return df.withColumn(output, explode(array(column(group_col), lit(total_label))))


def aggregate_columns(
    df: DataFrame,
    names: Sequence[str],
    build_aggs: Callable[[str], Mapping[str, Column]],
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute the same aggregates for many columns in one scan, returning one row per group and ``column_name``."""
    agg_structs = [
        struct(
            lit(name).alias("column_name"),
            *(expr.alias(alias) for alias, expr in build_aggs(name).items()),
        )
        for name in names
    ]
    return (
        df.groupBy(*by)
        .agg(array(*agg_structs).alias("figures"))
        .select(*by, inline("figures"))
    )
