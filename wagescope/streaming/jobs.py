"""Streaming jobs that incrementally update tables as postings arrive.

Each job processes all available messages and returns its output table. Rerunning with the same ``output_dir`` resumes
from the checkpoint. Results are independent of batch size, message order, redeliveries and restarts.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    expr,
    isnull,
    stddev_samp,
    struct,
    to_date,
)

from wagescope.functions.numeric import count_true
from wagescope.functions.parsing import null_if_marker
from wagescope.functions.text import or_unknown
from wagescope.models.linear import LeastSquares
from wagescope.operators.baskets import item_counts, item_support, to_baskets
from wagescope.operators.duplicates import keep_first
from wagescope.plans.archive import KEY, STORED_DETAILS, has_id
from wagescope.plans.preparation import prepare_postings, parse_raw_column
from wagescope.plans.scoring import SavedModel
from wagescope.schema import (
    DATE_COLUMNS,
    EXPERIENCE,
    RAW_NUMERIC_COLUMNS,
    POSTING_COLUMNS,
    SALARY,
    SKILLS,
    SOURCE,
)
from wagescope.sources.results import ResultFolder
from wagescope.sources.tables import ARRIVALS, read_postings, table_path
from wagescope.streaming.arrivals import ARRIVAL_ID, deduplicate_arrivals, read_arrivals
from wagescope.streaming.sinks import AppendTable, UpsertTable, process_available_input

LATE_AFTER_HOURS = 24


def stream_prepare_postings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse, clean and enrich incoming postings, and append them to a table."""
    folder = ResultFolder.open(spark, output_dir, "stream_prepare_postings")
    prepared_df = prepare_postings(
        deduplicate_arrivals(_read_arrival_stream(spark, data_dir).drop("received_at"))
    )
    return process_available_input(AppendTable(prepared_df, folder, "prepared"))


def stream_first_postings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the earliest version of each posting by ``sent_at``, regardless of arrival order.

    Messages without a job ID are quarantined.
    """
    folder = ResultFolder.open(spark, output_dir, "stream_first_postings")
    arrivals_df = _read_arrival_stream(spark, data_dir)
    detail_cols = [parse_raw_column(name).alias(name) for name in STORED_DETAILS]
    messages_df = deduplicate_arrivals(
        arrivals_df.where(has_id()).select(*KEY, ARRIVAL_ID, "sent_at", *detail_cols)
    )
    sort_key = struct(isnull("sent_at"), "sent_at", ARRIVAL_ID)
    first_postings_df = keep_first(
        messages_df, KEY, sort_key, count_as="version_count"
    ).select(*KEY, ARRIVAL_ID, "sent_at", "version_count", *STORED_DETAILS)
    return process_available_input(
        UpsertTable(first_postings_df, folder, "first_postings", KEY),
        AppendTable(
            deduplicate_arrivals(arrivals_df.where(~has_id())), folder, "quarantine"
        ),
    )


def stream_salary_by_experience(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain running salary statistics per source and experience level."""
    messages_df = _read_arrival_stream(spark, data_dir).select(
        ARRIVAL_ID,
        SOURCE,
        or_unknown(parse_raw_column(EXPERIENCE)).alias(EXPERIENCE),
        parse_raw_column(SALARY).alias(SALARY),
    )
    stats_df = (
        deduplicate_arrivals(messages_df)
        .groupBy(SOURCE, EXPERIENCE)
        .agg(
            count("*").alias("message_count"),
            count(SALARY).alias("salary_count"),
            avg(SALARY).alias("mean_salary"),
            stddev_samp(SALARY).alias("std_salary"),
            F.min(SALARY).alias("min_salary"),
            F.max(SALARY).alias("max_salary"),
        )
    )
    folder = ResultFolder.open(spark, output_dir, "stream_salary_by_experience")
    return process_available_input(
        UpsertTable(stats_df, folder, "salaries", [SOURCE, EXPERIENCE])
    )


def stream_daily_quality(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count redeliveries, late messages, missing values and unparseable values per source and send date."""
    missing_flags = {
        name: isnull(null_if_marker(col(name))) for name in POSTING_COLUMNS
    }
    unparseable_flags = [
        ~missing_flags[name] & isnull(parse_raw_column(name))
        for name in (*RAW_NUMERIC_COLUMNS, *DATE_COLUMNS)
    ]
    deliveries_df = _read_arrival_stream(spark, data_dir).select(
        ARRIVAL_ID,
        SOURCE,
        to_date(coalesce("sent_at", "received_at")).alias("sent_day"),
        expr(f"received_at > sent_at + INTERVAL {LATE_AFTER_HOURS} HOURS").alias(
            "late"
        ),
        count_true(missing_flags.values()).alias("missing"),
        count_true(unparseable_flags).alias("unreadable"),
    )
    # Add a row with only the grouping keys for each delivery, so one aggregation counts both messages and deliveries.
    combined_df = deduplicate_arrivals(deliveries_df).unionByName(
        deliveries_df.select(SOURCE, "sent_day"), allowMissingColumns=True
    )
    daily_metrics_df = combined_df.groupBy(SOURCE, "sent_day").agg(
        count(ARRIVAL_ID).alias("message_count"),
        (count_if(isnull(ARRIVAL_ID)) - count(ARRIVAL_ID)).alias("redelivered_count"),
        count_if("late").alias("late_count"),
        F.sum("missing").alias("missing_cells"),
        F.sum("unreadable").alias("unreadable_cells"),
    )
    folder = ResultFolder.open(spark, output_dir, "stream_daily_quality")
    return process_available_input(
        UpsertTable(daily_metrics_df, folder, "daily_quality", [SOURCE, "sent_day"])
    )


def stream_skill_support(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain running skill counts and return each skill's support (the fraction of baskets that contain it)."""
    messages_df = deduplicate_arrivals(
        _read_arrival_stream(spark, data_dir).select(
            ARRIVAL_ID, parse_raw_column(SKILLS).alias(SKILLS)
        )
    )
    folder = ResultFolder.open(spark, output_dir, "stream_skill_support")
    counts_df = process_available_input(
        UpsertTable(
            item_counts(to_baskets(messages_df, SKILLS)),
            folder,
            "skill_counts",
            ["item"],
        )
    )
    return item_support(counts_df).withColumnRenamed("item", "skill")


def stream_salary_estimates(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate the salary of each incoming posting with a linear model trained once on the archive."""
    folder = ResultFolder.open(spark, output_dir, "stream_salary_estimates")
    model_folder = folder.subfolder("model")
    if not SavedModel.exists(model_folder):
        SavedModel.train(
            read_postings(spark, data_dir), LeastSquares(), model_folder, classify=False
        )
    scored_df = SavedModel.load(model_folder).score(
        _read_arrival_stream(spark, data_dir), ARRIVAL_ID
    )
    return process_available_input(
        AppendTable(
            deduplicate_arrivals(scored_df.withColumnRenamed("score", "estimate")),
            folder,
            "estimates",
        )
    )


def _read_arrival_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_arrivals(spark, table_path(spark, data_dir, ARRIVALS))
