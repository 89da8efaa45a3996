"""Monthly job market trends and pay ratios adjusted for posting features."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    avg,
    col,
    concat,
    count,
    expr,
    inline,
    lit,
    struct,
    transform,
    trunc,
)

from wagescope.functions.lists import item_set
from wagescope.functions.numeric import is_finite
from wagescope.functions.parsing import parse_date
from wagescope.functions.text import or_unknown
from wagescope.models.linear import LeastSquares
from wagescope.models.training import TrainingSet
from wagescope.operators.joins import join_lookup, left_join
from wagescope.operators.summaries import group_stats
from wagescope.plans.features import SalaryData, ensure_features
from wagescope.runtime.storage import checkpoint
from wagescope.schema import EXPERIENCE, LOCATION, SALARY, SKILLS
from wagescope.sources.tables import read_postings

TREND_DIMENSIONS = (EXPERIENCE, LOCATION, "industry")
SALARY_RANKING_COLUMNS = ("company_name", "job_title")


def monthly_market_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly posting counts and salary statistics with year-over-year ratios.

    Results are reported overall and by experience level, country, industry and skill.
    """
    postings = read_postings(spark, data_dir).withColumn(
        "month", trunc(parse_date(col("posting_date")), "month")
    )
    dimensions = {
        "all": lit(""),
        **{name: or_unknown(col(name)) for name in TREND_DIMENSIONS},
    }
    keys = ["dimension", "member", "month"]
    exploded = postings.where("month IS NOT NULL").select(
        _explode_dimensions(dimensions), "month", SALARY
    )
    monthly_stats = checkpoint(group_stats(exploded, SALARY, keys, many_groups=True))

    totals = monthly_stats.where("dimension = 'all'").selectExpr(
        "month", "row_count AS month_rows"
    )
    prior_year = monthly_stats.selectExpr(
        "dimension",
        "member",
        "add_months(month, 12) AS month",
        "row_count AS rows_before",
        "median AS median_before",
    )
    return join_lookup(
        left_join(monthly_stats, prior_year, keys), totals, ["month"]
    ).selectExpr(
        "dimension",
        "member AS value",
        "left(string(month), 7) AS posting_month",
        "row_count",
        "row_count / month_rows AS share",
        "count AS salary_count",
        "mean AS mean_salary",
        "median AS median_salary",
        "try_divide(row_count, rows_before) AS count_ratio",
        "try_divide(median, median_before) AS salary_ratio",
    )


def adjusted_pay_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ratio of mean salary to a linear model's mean prediction per employer, title and skill."""
    postings = read_postings(spark, data_dir)
    data = SalaryData.of(postings)
    labelled = ensure_features(postings).where(is_finite(col(SALARY)))
    if data.count:
        model = LeastSquares().fit(
            TrainingSet.of(data.examples(classify=False), [lit(True)])
        )
        scored = model.predict(data.encoding.encode(labelled).withColumn("fit", lit(0)))
    else:
        scored = labelled.withColumn("score", col(SALARY))
    exploded = scored.select(
        _explode_dimensions({name: col(name) for name in SALARY_RANKING_COLUMNS}),
        SALARY,
        "score",
    )
    grouped = exploded.where("member IS NOT NULL").groupBy(
        "dimension", col("member").alias("value")
    )
    means = grouped.agg(
        count("*").alias("row_count"),
        avg(SALARY).alias("mean_salary"),
        avg("score").alias("expected_salary"),
    )
    return means.withColumn(
        "pay_ratio",
        expr("if(expected_salary >= 1, mean_salary / expected_salary, NULL)"),
    )


def _explode_dimensions(dimensions: dict[str, Column]) -> Column:
    """Explode a posting into one (``dimension``, ``member``) row per given dimension and per distinct skill."""

    def build_struct(dimension: str, value: Column) -> Column:
        return struct(lit(dimension).alias("dimension"), value.alias("member"))

    skills = transform(
        item_set(col(SKILLS)), lambda skill: build_struct("skill", skill)
    )
    return inline(
        concat(
            array(*(build_struct(name, value) for name, value in dimensions.items())),
            skills,
        )
    )
