"""Feature preprocessing: numeric imputation, standardization and one-hot encoding."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, coalesce, col, concat, concat_ws, lit, stddev_pop

from wagescope.functions.numeric import finite
from wagescope.functions.text import level_rank, or_unknown
from wagescope.operators.columns import (
    aggregate_columns,
    column,
    map_columns,
    unpivot_columns,
)
from wagescope.operators.joins import join_lookup
from wagescope.operators.quantiles import table_quantile
from wagescope.operators.ranking import rank_rows
from wagescope.runtime.bounded import pin


def compute_medians(df: DataFrame, columns: Sequence[str]) -> dict[str, float]:
    """Return the exact median of each column's finite values, or 0 if the column has none."""
    medians = table_quantile(df, columns, 0.5)
    return {name: medians.get(name, 0.0) for name in columns}


def impute_numeric(fill_values: Mapping[str, float]) -> dict[str, Column]:
    """Return each named column as a double, replacing null, NaN and infinite values with its fill value."""
    return {
        name: coalesce(finite(column(name)), lit(fill_value))
        for name, fill_value in fill_values.items()
    }


def z_scores(df: DataFrame, exprs: Mapping[str, Column]) -> dict[str, Column]:
    """Standardize expressions by their mean and population standard deviation in ``df``. Assumes no missing values."""
    return standardize(exprs, compute_means_and_stddevs(df, exprs))


def compute_means_and_stddevs(
    df: DataFrame, exprs: Mapping[str, Column]
) -> dict[str, list[float]]:
    """Return the mean and population standard deviation of each expression. Assumes no missing values."""

    def build_aggs(name: str) -> dict[str, Column]:
        return {"mean": avg(exprs[name]), "deviation": stddev_pop(exprs[name])}

    return {
        name: stats
        for name, *stats in aggregate_columns(df, list(exprs), build_aggs).take(
            len(exprs)
        )
    }


def standardize(
    exprs: Mapping[str, Column], scaling: Mapping[str, Sequence[float]]
) -> dict[str, Column]:
    """Convert expressions to z-scores using the given (mean, stddev) pairs. A zero or null stddev yields 0."""
    return {
        name: (exprs[name] - mean) / stddev if stddev else lit(0.0)
        for name, (mean, stddev) in scaling.items()
    }


def distinct_categories(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the distinct (``column_name``, ``value``) pairs, with null mapped to ``Unknown``."""
    return unpivot_columns(map_columns(df, columns, or_unknown), columns).distinct()


def fit_indicators(
    df: DataFrame, columns: Sequence[str], first_slot: int = 0
) -> DataFrame:
    """Build a one-hot encoding table with a row per category: column_name, value, ``name``, ``slot`` (feature index).

    Slots follow the given column order, then value order. The result is a DataFrame, so cardinality is not limited.
    """
    ranked = rank_rows(
        distinct_categories(df, columns),
        [level_rank(col("column_name"), columns), "value"],
    )
    return ranked.select(
        "column_name",
        "value",
        concat_ws("_", "column_name", "value").alias("name"),
        (col("rank") + (first_slot - 1)).alias("slot"),
    )


def with_indicator_slots(
    df: DataFrame, indicators: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Add ``<column>_slot``, the feature index of the active one-hot indicator, or null for an unseen category."""
    # Combine column name and value into one join key so that all joins reuse a single broadcast of a small lookup.
    lookup = pin(
        indicators.select(
            _category_key(col("column_name"), col("value")), col("slot").alias("_slot")
        )
    )
    for name in columns:
        keyed = df.select("*", _category_key(lit(name), or_unknown(column(name))))
        df = (
            join_lookup(keyed, lookup, ["_category"])
            .drop("_category")
            .withColumnRenamed("_slot", f"{name}_slot")
        )
    return df


def _category_key(column_name: Column, value: Column) -> Column:
    return concat(column_name, lit("\0"), value).alias("_category")
