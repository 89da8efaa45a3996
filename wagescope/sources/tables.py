"""Read input tables from a data directory. Each is a file or directory named ``<name>.parquet`` or ``<name>.csv``."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from wagescope.errors import InputError
from wagescope.functions.parsing import parse_number
from wagescope.operators.columns import map_columns, strip_column_names
from wagescope.runtime.storage import path_exists
from wagescope.schema import NUMERIC_COLUMNS, ROW_ORDER
from wagescope.sources.csv_files import read_raw_csv, with_inferred_types
from wagescope.sources.csv_lines import read_lines

POSTINGS = "postings"
ARRIVALS = "posting_arrivals"
SALARY_LOG = "salary_predictions"
HIGH_SALARY_LOG = "high_salary_scores"

# CSV files with different headers are provided either as a directory or as a table of their lines.
FILES = "posting_files"
FILE_LINES = "posting_file_lines"

# Raw table names, keyed by the source name that their rows are tagged with.
RAW_SOURCES = {"a": "raw_postings_a", "b": "raw_postings_b"}


def table_path(spark: SparkSession, data_dir: str, table_name: str) -> str:
    """Return the table's Parquet path, or its CSV path if only the CSV exists."""
    parquet_path, csv_path = (
        f"{data_dir.rstrip('/')}/{table_name}.{suffix}" for suffix in ("parquet", "csv")
    )
    return (
        csv_path
        if not path_exists(spark, parquet_path) and path_exists(spark, csv_path)
        else parquet_path
    )


def require_path(spark: SparkSession, path: str) -> str:
    """Return ``path``, or raise ``InputError`` if it does not exist."""
    if not path_exists(spark, path):
        raise InputError(f"The input {path} does not exist.")
    return path


def require_columns(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Return ``df``, or raise ``InputError`` listing the missing required columns."""
    missing_cols = [name for name in columns if name not in df.columns]
    if missing_cols:
        raise InputError(f"The input lacks these columns: {', '.join(missing_cols)}.")
    return df


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read the named table. For CSV input, column types are inferred from all values."""
    path = require_path(spark, table_path(spark, data_dir, table_name))
    return (
        spark.read.parquet(path)
        if _is_parquet(path)
        else with_inferred_types(read_raw_csv(spark, path))
    )


def read_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the archive of typed postings. For CSV input, numeric columns are parsed as doubles."""
    path = require_path(spark, table_path(spark, data_dir, POSTINGS))
    if _is_parquet(path):
        return spark.read.parquet(path)
    return map_columns(
        read_raw_csv(spark, path, ROW_ORDER), NUMERIC_COLUMNS, parse_number
    )


def read_raw_source(
    spark: SparkSession, path: str, quarantine_path: str | None = None
) -> DataFrame:
    """Read raw postings from a ``.parquet`` table, which must have the row order column, or via ``read_raw_csv``."""
    if _is_parquet(require_path(spark, path)):
        return require_columns(
            strip_column_names(spark.read.parquet(path)), [ROW_ORDER]
        )
    return read_raw_csv(spark, path, ROW_ORDER, quarantine=quarantine_path)


def raw_source_paths(spark: SparkSession, data_dir: str) -> dict[str, str]:
    """Return the raw table paths, keyed by source name."""
    return {
        source: table_path(spark, data_dir, table_name)
        for source, table_name in RAW_SOURCES.items()
    }


def read_raw_table(spark: SparkSession, data_dir: str, source: str) -> DataFrame:
    """Read the raw table for the given source."""
    return read_raw_source(spark, table_path(spark, data_dir, RAW_SOURCES[source]))


def read_raw_sources(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Read all raw tables, keyed by source name."""
    return {source: read_raw_table(spark, data_dir, source) for source in RAW_SOURCES}


def read_file_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the lines of the posting files from their directory if it exists, otherwise from the lines table."""
    files_dir = f"{data_dir.rstrip('/')}/{FILES}"
    return (
        read_lines(spark, files_dir)
        if path_exists(spark, files_dir)
        else read_table(spark, data_dir, FILE_LINES)
    )


def _is_parquet(path: str) -> bool:
    return path.rstrip("/").endswith(".parquet")
