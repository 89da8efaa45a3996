"""Streaming sinks that write to tables in a result folder.

Each stream's offsets and state are checkpointed alongside its table, so the next run processes exactly the new input,
even after a crash.
"""

import re
from collections.abc import Sequence
from contextlib import ExitStack
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, regexp_extract, spark_partition_id
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from wagescope.operators.duplicates import keep_first
from wagescope.runtime.storage import checkpoint, find_files, path_exists, replace_file
from wagescope.sources.results import ResultFolder

# State grows with the stream, so store it in RocksDB with changelog checkpointing unless the session overrides this.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class StreamTable:
    """Base class for sinks that write a stream to a named table."""

    stream: DataFrame
    folder: ResultFolder
    name: str

    def start(self) -> StreamingQuery:
        """Start a streaming query that processes all available input."""
        checkpoint_path = self.folder.path(f"progress/{self.name}")
        return (
            self._writer()
            .option("checkpointLocation", checkpoint_path)
            .trigger(availableNow=True)
            .start()
        )

    def read(self) -> DataFrame:
        """Read the table, or return an empty DataFrame if no batch has been written yet."""
        spark = self.folder.spark
        path = self.folder.path(self.name)
        if not path_exists(spark, path):
            return spark.createDataFrame([], self.stream.schema)
        return spark.read.schema(self.stream.schema).parquet(path)

    def _writer(self) -> DataStreamWriter:
        raise NotImplementedError


class AppendTable(StreamTable):
    """Append-only Parquet sink with exactly-once semantics."""

    def _writer(self) -> DataStreamWriter:
        return self.stream.writeStream.format("parquet").option(
            "path", self.folder.path(self.name)
        )


@dataclass(frozen=True)
class UpsertTable(StreamTable):
    """Sink that upserts a streaming aggregate into a plain Parquet table by ``keys``, at any key cardinality.

    The table has one file per state partition, and a key always maps to the same partition. Each micro-batch stages new
    versions of all affected files before moving them over the originals. Readers therefore always see one row per key,
    and replaying a batch after a crash is idempotent and completes any partial write.
    """

    keys: Sequence[str]

    def _writer(self) -> DataStreamWriter:
        return self.stream.writeStream.outputMode("update").foreachBatch(self._upsert)

    def _upsert(self, batch_df: DataFrame, _: int) -> None:
        spark = batch_df.sparkSession
        path = self.folder.path(self.name)
        bucketed_df = batch_df.withColumn("_bucket", spark_partition_id())
        if files_by_bucket := {
            _parse_bucket_id(file): file
            for file in find_files(spark, f"{path}/bucket-*.parquet")
        }:
            bucketed_df = checkpoint(bucketed_df)
            affected_files = [
                files_by_bucket[bucket]
                for (bucket,) in bucketed_df.select("_bucket").distinct().collect()
                if bucket in files_by_bucket
            ]
            bucket = (
                regexp_extract("_metadata.file_name", "[0-9]+", 0)
                .cast("int")
                .alias("_bucket")
            )
            existing_df = (
                spark.read.schema(batch_df.schema)
                .parquet(*affected_files)
                .select("*", bucket, lit(1).alias("_age"))
            )
            merged_df = keep_first(
                existing_df.union(bucketed_df.withColumn("_age", lit(0))),
                self.keys,
                "_age",
            )
            bucketed_df = merged_df.drop("_age").repartition("_bucket")
        writer = bucketed_df.write.options(
            partitionOverwriteMode="static", maxRecordsPerFile=0
        ).partitionBy("_bucket")
        writer.mode("overwrite").parquet(f"{path}/_staged")
        for file in find_files(spark, f"{path}/_staged/_bucket=*/*.parquet"):
            replace_file(spark, file, f"{path}/bucket-{_parse_bucket_id(file)}.parquet")


def process_available_input(
    primary_table: StreamTable, *other_tables: StreamTable
) -> DataFrame:
    """Process all available input into the tables concurrently and return the contents of ``primary_table``."""
    conf = primary_table.folder.spark.conf
    with ExitStack() as cleanup:
        for key, value in STATE_SETTINGS.items():
            if conf.get(key, None) is None:
                conf.set(key, value)
                cleanup.callback(conf.unset, key)
        queries = []
        for table in (primary_table, *other_tables):
            queries.append(table.start())
            cleanup.callback(queries[-1].stop)
        for query in queries:
            query.awaitTermination()
    return primary_table.read()


def _parse_bucket_id(file_path: str) -> int:
    return int(re.findall("bucket[-=]([0-9]+)", file_path)[-1])
