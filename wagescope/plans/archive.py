"""Incrementally merge batches of new postings into an archive deduplicated by source and job ID."""

from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    date_from_unix_date,
    lit,
    struct,
    to_date,
    unix_date,
)

from wagescope.functions.numeric import finite
from wagescope.functions.parsing import null_if_marker
from wagescope.operators.duplicates import keep_first
from wagescope.plans.preparation import parse_raw_column
from wagescope.runtime.bounded import is_small
from wagescope.runtime.concurrency import run_concurrently
from wagescope.runtime.storage import checkpoint
from wagescope.schema import JOB_ID, ROW_ORDER, SALARY, SOURCE
from wagescope.sources.results import ResultFolder
from wagescope.sources.tables import ARRIVALS, read_postings, read_table

ARCHIVE = "archive"
KEY = [SOURCE, JOB_ID]
STORED_DETAILS = ("job_title", "company_name", SALARY)


def has_id() -> Column:
    """Return a predicate for postings that have a job ID. The rest are quarantined instead of archived."""
    return null_if_marker(col(JOB_ID)).isNotNull()


def initialize_archive(postings: DataFrame, folder: ResultFolder) -> None:
    """Overwrite the archive with the first posting for each key."""
    rows = postings.where(has_id()).select(
        *KEY, ROW_ORDER, lit(None).cast("bigint").alias("arrival_id"), *STORED_DETAILS
    )
    folder.write_table(
        ARCHIVE,
        keep_first(rows.withColumn(SALARY, finite(col(SALARY))), KEY, ROW_ORDER),
    )


def merge_batch(arrivals: DataFrame, folder: ResultFolder) -> None:
    """Append the earliest received record for each key that is not already in the archive.

    Only the archive's keys are read and nothing is rewritten. The merge is idempotent: rerunning a batch, even after
    a partial failure, adds only the rows that are still missing.
    """
    detail_cols = [parse_raw_column(name).alias(name) for name in STORED_DETAILS]
    rows = arrivals.where(has_id()).select(
        *KEY,
        lit(None).cast("bigint").alias(ROW_ORDER),
        "arrival_id",
        *detail_cols,
        "received_at"
    )
    deduplicated = checkpoint(
        keep_first(rows, KEY, struct("received_at", "arrival_id")).drop("received_at")
    )
    existing = folder.spark.read.schema(deduplicated.schema).parquet(
        folder.path(ARCHIVE)
    )
    if is_small(deduplicated):
        # Broadcast a small batch's keys to avoid shuffling all of the archive's keys.
        existing = existing.join(broadcast(deduplicated.select(*KEY)), KEY, "left_semi")
    deduplicated.join(existing, KEY, "left_anti").write.mode("append").parquet(
        folder.path(ARCHIVE)
    )


def merge_new_postings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, batches: int = 3
) -> DataFrame:
    """Initialize the archive and merge the arrivals in date-range batches. Rows without a job ID are quarantined."""
    folder = ResultFolder.open(spark, output_dir, "merge_new_postings")
    postings = read_postings(spark, data_dir)
    arrivals = read_table(spark, data_dir, ARRIVALS)
    epoch_day = unix_date(to_date("received_at"))
    (first_day, last_day), *_ = run_concurrently(
        spark,
        lambda: arrivals.agg(F.min(epoch_day), F.max(epoch_day)).fillna(0).first(),
        lambda: initialize_archive(postings, folder),
        lambda: folder.write_table("quarantine/postings", postings.where(~has_id())),
        lambda: folder.write_table(
            "quarantine/arrivals", arrivals.where(~has_id()).distinct()
        ),
    )
    boundaries = [
        first_day + (last_day + 1 - first_day) * index // batches
        for index in range(batches + 1)
    ]
    # Cast the bounds to the column's type so predicate pushdown can skip the other days.
    received_at = col("received_at")
    timestamp_type = arrivals.schema["received_at"].dataType
    for start, end in pairwise(
        date_from_unix_date(lit(boundary)).cast(timestamp_type)
        for boundary in boundaries
    ):
        merge_batch(
            arrivals.where((received_at >= start) & (received_at < end)), folder
        )
    return folder.read_table(ARCHIVE)
