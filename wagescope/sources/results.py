"""Read and write results in a job's output directory."""

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from wagescope.runtime.bounded import create_local_df, pin
from wagescope.runtime.concurrency import run_concurrently
from wagescope.runtime.storage import new_run_path, path_exists
from wagescope.sources.csv_files import write_csv


@dataclass(frozen=True)
class ResultFolder:
    """Named results under a root path. Writing to an existing name overwrites only that result."""

    spark: SparkSession
    root: str

    @classmethod
    def open(
        cls, spark: SparkSession, output_dir: str | None, job_name: str
    ) -> "ResultFolder":
        """Open ``output_dir``, defaulting to a new run directory for the job in the cluster's shared storage."""
        return cls(spark, output_dir or new_run_path(spark, job_name))

    def path(self, name: str) -> str:
        """Return the path of the named result."""
        return f"{self.root.rstrip('/')}/{name}"

    def subfolder(self, name: str) -> "ResultFolder":
        """Return a ``ResultFolder`` for the named subdirectory."""
        return ResultFolder(self.spark, self.path(name))

    def is_complete(self, name: str) -> bool:
        """Return whether the named result has a ``_SUCCESS`` marker."""
        return path_exists(self.spark, self.path(f"{name}/_SUCCESS"))

    def write_table(self, name: str, df: DataFrame, **options: str | int) -> DataFrame:
        """Write a result of any size as Parquet and return a DataFrame backed by the written files."""
        df.write.mode("overwrite").options(**options).parquet(self.path(name))
        return self.spark.read.schema(df.schema).parquet(self.path(name))

    def read_table(self, name: str) -> DataFrame:
        """Read a Parquet table written by ``write_table``."""
        return self.spark.read.parquet(self.path(name))

    def write_csv(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> None:
        """Write a result of any size as CSV files."""
        write_csv(df, self.path(name), partition_by)

    def write_report(self, name: str, df: DataFrame) -> DataFrame:
        """Write a report as CSV, coalesced to one file if it is small, and return it with its lineage truncated."""
        report_df = pin(df)
        self.write_csv(
            name, report_df.coalesce(1) if report_df.isLocal() else report_df
        )
        return report_df

    def write_reports(self, reports: Mapping[str, DataFrame]) -> None:
        """Write multiple reports concurrently."""
        run_concurrently(
            self.spark,
            *(partial(self.write_report, name, df) for name, df in reports.items()),
        )

    def write_json(self, name: str, document: Any) -> None:
        """Write a document as a single line of JSON."""
        json_df = create_local_df(self.spark, [(json.dumps(document),)], "value string")
        json_df.write.mode("overwrite").text(self.path(name))

    def read_json(self, name: str) -> Any:
        """Read a document written by ``write_json``."""
        return json.loads(self.spark.read.text(self.path(name)).first().value)
