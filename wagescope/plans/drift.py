"""Data drift between new sources and the archive used to train the models."""

from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    expr,
    inline,
    lit,
    struct,
    try_divide,
    when,
)

from wagescope.functions.numeric import finite
from wagescope.operators.columns import map_columns, unpivot_columns, union_by_name
from wagescope.operators.joins import join_lookup
from wagescope.operators.ranking import running_totals
from wagescope.plans.preparation import prepare_postings, union_sources
from wagescope.runtime.bounded import create_local_df, pin
from wagescope.runtime.concurrency import run_concurrently
from wagescope.schema import CATEGORICAL_FEATURES, NUMERIC_FEATURES, SALARY, SOURCE
from wagescope.sources.tables import read_postings, read_raw_sources

_ARCHIVE = "archive"
_NUMERIC_COLUMNS = (SALARY, *NUMERIC_FEATURES)


def source_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each raw source's drift from the archive for salary and every model feature.

    ``distance`` is exact: the Kolmogorov-Smirnov statistic for numeric columns and the total variation distance
    for categorical columns. ``unseen_count`` counts the values outside the archive's range or categories.
    """
    sources = read_raw_sources(spark, data_dir)
    columns = [*_NUMERIC_COLUMNS, *CATEGORICAL_FEATURES]
    archive = read_postings(spark, data_dir).withColumn(SOURCE, lit(_ARCHIVE))
    tables = archive, prepare_postings(union_sources(sources))
    combined = union_by_name(
        map_columns(df.select(SOURCE, *columns), _NUMERIC_COLUMNS, finite)
        for df in tables
    )
    drift_metrics = run_concurrently(
        spark,
        lambda: _numeric_drift(combined, list(sources)),
        lambda: _categorical_drift(combined, list(sources)),
    )
    report_keys = create_local_df(
        spark, list(product(sources, columns)), f"{SOURCE} string, column_name string"
    )
    report = join_lookup(report_keys, union_by_name(drift_metrics), report_keys.columns)
    return report.fillna(0, ["archive_count", "source_count", "unseen_count"])


def _value_counts(
    df: DataFrame, columns: tuple[str, ...], sources: list[str]
) -> DataFrame:
    """Count rows per ``column_name`` and non-null ``value`` for the archive and each source."""
    grouped = (
        unpivot_columns(df, columns, [SOURCE])
        .where("value IS NOT NULL")
        .groupBy("column_name", "value")
    )
    return grouped.agg(
        *(
            count_if(col(SOURCE) == dataset).alias(dataset)
            for dataset in (_ARCHIVE, *sources)
        )
    )


def _numeric_drift(df: DataFrame, sources: list[str]) -> DataFrame:
    cumulative = running_totals(
        _value_counts(df, _NUMERIC_COLUMNS, sources),
        ["value"],
        [_ARCHIVE, *sources],
        ["column_name"],
    )
    is_out_of_range = expr(
        f"running_{_ARCHIVE} = 0 OR running_{_ARCHIVE} - {_ARCHIVE} = total_{_ARCHIVE}"
    )
    return _summarize(
        cumulative,
        {source: F.max(_abs_share_diff(source, "running_")) for source in sources},
        is_out_of_range,
    )


def _categorical_drift(df: DataFrame, sources: list[str]) -> DataFrame:
    counts = pin(_value_counts(df, CATEGORICAL_FEATURES, sources))
    totals = counts.groupBy("column_name").agg(
        *(F.sum(dataset).alias(f"total_{dataset}") for dataset in (_ARCHIVE, *sources))
    )
    distances = {source: F.sum(_abs_share_diff(source)) / 2 for source in sources}
    return _summarize(
        join_lookup(counts, totals, ["column_name"]), distances, col(_ARCHIVE) == 0
    )


def _abs_share_diff(source: str, prefix: str = "") -> Column:
    source_share, archive_share = (
        try_divide(f"{prefix}{dataset}", f"total_{dataset}")
        for dataset in (source, _ARCHIVE)
    )
    return F.abs(source_share - archive_share)


def _summarize(
    counts: DataFrame, distances: dict[str, Column], is_unseen: Column
) -> DataFrame:
    metrics = [
        struct(
            lit(source).alias(SOURCE),
            F.sum(_ARCHIVE).alias("archive_count"),
            F.sum(source).alias("source_count"),
            when(distance > 1, 1.0).otherwise(distance).alias("distance"),
            F.sum(when(is_unseen, col(source))).alias("unseen_count"),
        )
        for source, distance in distances.items()
    ]
    by_column = counts.groupBy("column_name").agg(array(*metrics).alias("figures"))
    return by_column.select("column_name", inline("figures"))
