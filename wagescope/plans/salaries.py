"""Salary statistics by experience level, employer and peer group."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from wagescope.functions.numeric import is_finite, round_significant
from wagescope.operators.joins import join_lookup, join_large_lookup
from wagescope.operators.outliers import outlier_rows, quartile_fences
from wagescope.operators.ranking import rank_rows, running_totals
from wagescope.operators.summaries import group_stats
from wagescope.plans.cleaning import ABSENT, align_sources, clean_sources
from wagescope.runtime.concurrency import run_concurrently
from wagescope.schema import (
    EXPERIENCE,
    EXPERIENCE_LEVELS,
    JOB_ID,
    LOCATION,
    ROW_ORDER,
    SALARY,
    SOURCE,
)
from wagescope.sources.tables import read_postings, read_raw_sources

_SALARY_STATS = (
    "count AS salary_count",
    "mean AS mean_salary",
    "median AS median_salary",
    "min AS min_salary",
    "max AS max_salary",
)


def cleaned_salary_by_experience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the raw sources and compute salary statistics per experience level, ranked by descending mean."""
    raw = align_sources(read_raw_sources(spark, data_dir)).select(
        SOURCE, ROW_ORDER, ABSENT, JOB_ID, SALARY, EXPERIENCE
    )
    level_stats = group_stats(clean_sources(raw).rows, SALARY, [EXPERIENCE])
    ranked = rank_rows(
        level_stats, [round_significant(col("mean")).desc_nulls_last(), EXPERIENCE]
    )
    return ranked.selectExpr(EXPERIENCE, "rank", *_SALARY_STATS)


def employer_salary_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute salary statistics for every employer, however skewed the number of postings per employer."""
    employer_stats = group_stats(
        read_postings(spark, data_dir), SALARY, ["company_name"], many_groups=True
    )
    return employer_stats.selectExpr("company_name", "row_count", *_SALARY_STATS)


def salary_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the postings whose salary is outside the IQR fences for their experience level."""
    postings = read_postings(spark, data_dir).select(
        ROW_ORDER, JOB_ID, EXPERIENCE, SALARY
    )
    return outlier_rows(
        postings.where(col(EXPERIENCE).isin(*EXPERIENCE_LEVELS)), SALARY, [EXPERIENCE]
    )


def salary_benchmarks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each salary with its percentile rank and the quartiles for its location and experience level."""
    group_keys = [LOCATION, EXPERIENCE]
    df = (
        read_postings(spark, data_dir)
        .select(ROW_ORDER, *group_keys, SALARY)
        .dropna()
        .where(is_finite(col(SALARY)))
    )
    running_counts, quartiles = run_concurrently(
        spark,
        lambda: running_totals(
            df.groupBy(*group_keys, SALARY).count(), [SALARY], ["count"], group_keys
        ),
        lambda: quartile_fences(df, [SALARY], group_keys).select(
            *group_keys, "q1", "median", "q3"
        ),
    )
    return join_large_lookup(
        df, join_lookup(running_counts, quartiles, group_keys), [*group_keys, SALARY]
    ).selectExpr(
        *df.columns,
        "total_count AS peer_count",
        "q1 AS peer_p25",
        "median AS peer_median",
        "q3 AS peer_p75",
        "running_count / total_count AS share_at_or_below",
    )
