"""CSV ingestion and export jobs for postings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, explode, expr, lit, zeroifnull

from wagescope.operators.columns import count_nulls_per_row, sort_columns, union_by_name
from wagescope.operators.joins import join_lookup, left_join
from wagescope.operators.summaries import group_stats
from wagescope.plans.cleaning import (
    ABSENT,
    CLEANED_COLUMNS,
    MERGED_CSV,
    clean_sources,
    write_cleaned_sources,
)
from wagescope.runtime.bounded import create_local_df, pin
from wagescope.runtime.concurrency import run_concurrently
from wagescope.runtime.storage import Store, store, temporary_tables
from wagescope.schema import JOB_ID, POSTING_COLUMNS, ROW_ORDER, SALARY, SOURCE
from wagescope.sources.csv_files import read_exported_csv
from wagescope.sources.csv_lines import CsvLines
from wagescope.sources.results import ResultFolder
from wagescope.sources.tables import read_file_lines, read_postings

_SCOPE_COLUMNS = ["scope", "file_name"]


def ingest_files(files: CsvLines, folder: ResultFolder) -> DataFrame:
    """Write valid records to ``accepted`` and malformed lines to ``quarantine``. Return the accepted table."""
    records = files.records(POSTING_COLUMNS).withColumnRenamed("file_name", SOURCE)
    accepted, _ = run_concurrently(
        folder.spark,
        lambda: folder.write_table(
            "accepted", records.select(ROW_ORDER, SOURCE, *POSTING_COLUMNS)
        ),
        lambda: folder.write_table("quarantine", files.rejects()),
    )
    return accepted


def clean_files(
    files: CsvLines, folder: ResultFolder, materialize: Store = store
) -> DataFrame:
    """Ingest the files, clean them using per-file statistics and write each as CSV. Return the cleaned rows."""
    missing_columns = files.absent_columns(POSTING_COLUMNS, ABSENT).withColumnRenamed(
        "file_name", SOURCE
    )
    cleaned = clean_sources(
        join_lookup(ingest_files(files, folder), missing_columns, [SOURCE]), materialize
    ).rows.select(*CLEANED_COLUMNS)
    write_cleaned_sources(cleaned, folder)
    return cleaned


def ingest_posting_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Read CSV files with differing headers into one table of raw postings and quarantine malformed lines."""
    files = CsvLines(read_file_lines(spark, data_dir))
    return ingest_files(
        files, ResultFolder.open(spark, output_dir, "ingest_posting_files")
    )


def clean_posting_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Clean each raw CSV file and write it to a separate CSV output, regardless of its schema."""
    files = CsvLines(read_file_lines(spark, data_dir))
    return clean_files(
        files, ResultFolder.open(spark, output_dir, "clean_posting_files")
    )


def publish_merged_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Clean and merge raw CSV files into one CSV table, and reconcile line counts per file and overall.

    Metrics for the merged rows are computed by reading the published CSV back. The report is also written as JSON.
    """
    files = CsvLines(read_file_lines(spark, data_dir))
    folder = ResultFolder.open(spark, output_dir, "publish_merged_csv")
    with temporary_tables(spark) as materialize:
        merged = sort_columns(clean_files(files, folder, materialize).drop(ROW_ORDER))
        folder.write_csv(MERGED_CSV, merged)
        published = read_exported_csv(
            spark, folder.path(MERGED_CSV), merged.schema, verbatim=[SOURCE]
        )
        projected = published.select(
            col(SOURCE).alias("file_name"),
            JOB_ID,
            SALARY,
            count_nulls_per_row(published).alias("gaps"),
        )
        scoped = _with_file_and_merged_scopes(materialize(projected))
        metric_exprs = ("mean AS mean_salary", "median AS median_salary")
        salary_stats = group_stats(scoped, SALARY, _SCOPE_COLUMNS).selectExpr(
            *_SCOPE_COLUMNS, *metric_exprs
        )
        report = pin(
            left_join(
                _build_ingestion_report(files, scoped, folder),
                salary_stats,
                _SCOPE_COLUMNS,
            )
        )
    report.write.mode("overwrite").json(
        folder.path("quality_report"), ignoreNullFields=False
    )
    return report


def infer_file_schemas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each CSV file's schema from all its records to show how the files differ."""
    return CsvLines(read_file_lines(spark, data_dir)).schemas()


def export_postings_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the archive as CSV and return the rows read back from the exported files."""
    folder = ResultFolder.open(spark, output_dir, "export_postings_csv")
    postings = read_postings(spark, data_dir)
    folder.write_csv("postings", postings)
    return read_exported_csv(spark, folder.path("postings"), postings.schema)


def _with_file_and_merged_scopes(df: DataFrame) -> DataFrame:
    """Explode each row into ``file`` and ``merged`` scopes. The ``merged`` scope has an empty ``file_name``."""
    scoped = df.withColumn("scope", explode(lit(["file", "merged"])))
    return scoped.withColumn("file_name", expr("if(scope = 'file', file_name, '')"))


def _build_ingestion_report(
    files: CsvLines, published: DataFrame, folder: ResultFolder
) -> DataFrame:
    """Count input lines by ingestion status, plus nulls and duplicate job IDs in the published rows."""
    line_statuses = [
        files.skipped(),
        folder.read_table("quarantine").select(
            "file_name", lit("quarantined").alias("kind")
        ),
        folder.read_table("accepted").select(
            col(SOURCE).alias("file_name"), lit("accepted").alias("kind")
        ),
    ]
    counts_by_id = published.groupBy(*_SCOPE_COLUMNS, JOB_ID).agg(
        count("*").alias("rows"), F.sum("gaps").alias("gaps")
    )
    merged_placeholder = create_local_df(
        folder.spark, [("merged", "")], "scope string, file_name string"
    )
    merged_rows = zeroifnull(F.sum("rows"))
    return (
        union_by_name(
            [
                _with_file_and_merged_scopes(union_by_name(line_statuses)),
                counts_by_id,
                merged_placeholder,
            ]
        )
        .groupBy(*_SCOPE_COLUMNS)
        .agg(
            count("kind").alias("line_count"),
            *(
                count_if(col("kind") == kind).alias(f"{kind}_lines")
                for kind in ("blank", "header", "quarantined")
            ),
            (count_if(col("kind") == "accepted") - merged_rows).alias(
                "duplicate_lines"
            ),
            merged_rows.alias("merged_rows"),
            zeroifnull(F.sum("gaps")).alias("missing_cells"),
            (merged_rows - count("rows")).alias("duplicate_job_id"),
        )
    )
