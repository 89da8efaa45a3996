"""Data quality checks on the raw sources, and an audit of the changes made by cleaning."""

from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    col,
    count,
    count_if,
    equal_null,
    isnull,
    lit,
    size,
    when,
)

from wagescope.functions.lists import join_sorted
from wagescope.functions.numeric import percent
from wagescope.functions.parsing import null_if_marker, parse_date, parse_number
from wagescope.functions.text import as_text, normalize_code, strip
from wagescope.operators.columns import (
    map_columns,
    markers_to_null,
    existing_columns,
    unpivot_columns,
)
from wagescope.operators.duplicates import duplicate_counts, keep_first
from wagescope.operators.joins import join_lookup
from wagescope.operators.outliers import FENCE_TOLERANCE
from wagescope.operators.summaries import describe
from wagescope.plans.cleaning import (
    ABSENT,
    align_sources,
    backfill_local_salary,
    clean_sources,
)
from wagescope.plans.preparation import (
    prepare_postings,
    parse_raw_column,
    union_sources,
)
from wagescope.plans.quality import REPEATED_KEYS
from wagescope.runtime.bounded import create_local_df
from wagescope.schema import (
    CAPPED_COLUMNS,
    DATE_COLUMNS,
    EDUCATION,
    EDUCATION_LEVELS,
    EXPERIENCE,
    EXPERIENCE_LEVELS,
    JOB_ID,
    RAW_NUMERIC_COLUMNS,
    POSTING_COLUMNS,
    ROW_ORDER,
    SOURCE,
)
from wagescope.sources.tables import read_raw_sources

MEASURED_COLUMNS = (*RAW_NUMERIC_COLUMNS, "skills_count", "days_to_deadline")

_SUMMARY_FIGURES = ("mean", "std", "min", "p25", "median", "p75", "max")
_CELL_CLASSES = ("missing", "blank", "invalid", "valid")
_SOURCE_AND_COLUMN = f"{SOURCE} string, column_name string"


def raw_column_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the missing, blank, invalid and valid values in every column of the raw sources."""
    sources = read_raw_sources(spark, data_dir)
    unpivoted = unpivot_columns(
        map_columns(union_sources(sources), POSTING_COLUMNS, as_text),
        POSTING_COLUMNS,
        [SOURCE],
    )
    counts = (
        unpivoted.withColumn("class", _classify_cell(col("column_name"), col("value")))
        .groupBy(SOURCE, "column_name")
        .agg(
            count("*").alias("row_count"),
            *(
                count_if(col("class") == name).alias(f"{name}_count")
                for name in _CELL_CLASSES
            ),
        )
    )
    source_columns = [
        (source, name)
        for source, df in sources.items()
        for name in existing_columns(df, POSTING_COLUMNS)
    ]
    spine = create_local_df(spark, source_columns, _SOURCE_AND_COLUMN)
    audit = join_lookup(spine, counts, spine.columns).fillna(0)
    return audit.withColumn(
        "missing_pct", percent(col("missing_count"), col("row_count"))
    )


def raw_duplicate_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate rows by content, by job ID and by source and job ID, within each raw source and across both."""
    sources = read_raw_sources(spark, data_dir)
    rows = markers_to_null(union_sources(sources), keep=[SOURCE])
    subsets = {name: col(SOURCE) == name for name in sources} | {"both": lit(True)}
    counts = duplicate_counts(
        rows, {"duplicate_rows": POSTING_COLUMNS, **REPEATED_KEYS}, subsets
    )
    return counts.withColumnRenamed("subset", "dataset")


def raw_distribution_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the parseable numeric values of each raw source, to compare distributions before cleaning."""
    stats = describe(
        prepare_postings(union_sources(read_raw_sources(spark, data_dir))),
        MEASURED_COLUMNS,
        [SOURCE],
    )
    return stats.selectExpr(
        SOURCE,
        "column_name",
        "count AS value_count",
        *(f"{name} AS {name}_value" for name in _SUMMARY_FIGURES),
    )


def cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the fill value, dropped rows, fences and imputed and clipped counts per source and capped column."""
    sources = read_raw_sources(spark, data_dir)
    raw = backfill_local_salary(align_sources(sources)).select(
        SOURCE, ROW_ORDER, ABSENT, JOB_ID, *CAPPED_COLUMNS
    )
    null_columns = array(
        *(when(isnull(parse_raw_column(name)), name) for name in CAPPED_COLUMNS)
    )
    cleaning = clean_sources(raw.withColumn("gaps", null_columns))

    spine = create_local_df(
        spark, list(product(sources, CAPPED_COLUMNS)), _SOURCE_AND_COLUMN
    )
    keys, value = spine.columns, col("value")
    aggregates = {
        "kept_rows": count("*"),
        "dropped_rows": F.sum(col("copies") - 1),
        "filled_count": count_if(
            array_contains("gaps", col("column_name")) & value.isNotNull()
        ),
        "clipped_low": count_if(col("low_fence") - value > FENCE_TOLERANCE),
        "clipped_high": count_if(value - col("high_fence") > FENCE_TOLERANCE),
    }
    unpivoted = join_lookup(
        unpivot_columns(cleaning.kept, CAPPED_COLUMNS, [SOURCE, "copies", "gaps"]),
        cleaning.fences,
        keys,
    )
    counts = unpivoted.groupBy(*keys).agg(
        *(expr.alias(name) for name, expr in aggregates.items())
    )
    audit = join_lookup(
        join_lookup(join_lookup(spine, counts, keys).fillna(0), cleaning.medians, keys),
        cleaning.fences,
        keys,
    )
    return audit.select(
        *keys,
        "kept_rows",
        "dropped_rows",
        "fill_value",
        "filled_count",
        "q1",
        "q3",
        "low_fence",
        "high_fence",
        "clipped_low",
        "clipped_high",
    )


def shared_job_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each job ID in both raw sources, compare its first row in each and list the columns that differ."""
    sources = read_raw_sources(spark, data_dir)
    compared_cols = [
        name
        for name in existing_columns(
            sources["a"], existing_columns(sources["b"], POSTING_COLUMNS)
        )
        if name != JOB_ID
    ]

    def deduplicate_source(source: str) -> DataFrame:
        rows = markers_to_null(
            sources[source].select(JOB_ID, ROW_ORDER, *compared_cols)
        ).dropna(subset=JOB_ID)
        deduplicated = keep_first(rows, [JOB_ID], ROW_ORDER, count_as=f"rows_{source}")
        return map_columns(deduplicated, compared_cols, strip).alias(source)

    differing_cols = array_compact(
        array(
            *(
                when(~equal_null(f"a.{name}", f"b.{name}"), name)
                for name in compared_cols
            )
        )
    )
    joined = (
        deduplicate_source("a")
        .join(deduplicate_source("b"), JOB_ID)
        .withColumn("differing", differing_cols)
    )
    return joined.select(
        JOB_ID,
        "rows_a",
        "rows_b",
        size("differing").alias("differing_count"),
        join_sorted(col("differing")).alias("differing_columns"),
    )


def _classify_cell(column_name: Column, value: Column) -> Column:
    is_invalid = (
        when(column_name.isin(*RAW_NUMERIC_COLUMNS), isnull(parse_number(value)))
        .when(column_name.isin(*DATE_COLUMNS), isnull(parse_date(value)))
        .when(
            column_name == EXPERIENCE, ~normalize_code(value).isin(*EXPERIENCE_LEVELS)
        )
        .when(column_name == EDUCATION, ~strip(value).isin(*EDUCATION_LEVELS))
    )
    return (
        when(isnull(null_if_marker(value)), "missing")
        .when(strip(value) == "", "blank")
        .when(is_invalid, "invalid")
        .otherwise("valid")
    )
