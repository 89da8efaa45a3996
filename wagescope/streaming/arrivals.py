"""Streaming source for posting messages delivered as Parquet files."""

import re

from pyspark.sql import DataFrame, SparkSession

from wagescope.schema import POSTING_COLUMNS, SOURCE
from wagescope.sources.tables import require_path

ARRIVAL_ID = "arrival_id"
ARRIVAL_SCHEMA = (
    f"{ARRIVAL_ID} bigint, sent_at timestamp_ntz, received_at timestamp_ntz, "
    + ", ".join(f"{name} string" for name in (SOURCE, *POSTING_COLUMNS))
)

# A backlog is processed in micro-batches of about this many bytes per core.
BATCH_BYTES_PER_CORE = 256 * 2**20


def read_arrivals(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet file or directory as a stream of messages, including redeliveries."""
    # Spark can only stream a single file if its path is a glob pattern.
    parent, separator, basename = require_path(spark, path).rstrip("/").rpartition("/")
    glob_pattern = (
        re.sub(r"([*?\[\]{}\\])", r"\\\1", parent) + f"{separator}{{{basename}}}"
    )
    batch_bytes = BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
    return (
        spark.readStream.schema(ARRIVAL_SCHEMA)
        .option("maxBytesPerTrigger", batch_bytes)
        .parquet(glob_pattern)
    )


def deduplicate_arrivals(messages_df: DataFrame) -> DataFrame:
    """Deduplicate messages by arrival ID.

    Duplicates can arrive arbitrarily late, so there is no watermark and the state store retains every ID.
    """
    return messages_df.dropDuplicates([ARRIVAL_ID])
