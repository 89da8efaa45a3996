"""Read and write well-formed CSV files with headers (UTF-8, quotes escaped by doubling, multiline quoted fields)."""

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    count_if,
    lit,
    monotonically_increasing_id,
    regexp_count,
    regexp_replace,
    when,
    zeroifnull,
)
from pyspark.sql.types import StructType

from wagescope.errors import InputError
from wagescope.functions.parsing import is_integer, parse_number
from wagescope.functions.text import strip
from wagescope.operators.columns import (
    aggregate_columns,
    column,
    markers_to_null,
    non_finite_to_null,
    strip_column_names,
    text_columns,
)
from wagescope.operators.ranking import to_global_row_numbers
from wagescope.runtime.storage import store

# Set this to "false" if the session's CSV inputs have no multiline fields, so that Spark can split large files.
MULTI_LINE_SETTING = "spark.wagescope.csv.multiLine"

_CSV_OPTIONS = {"header": True, "escape": '"', "encoding": "UTF-8"}
_CORRUPT_RECORD_COLUMN = "_unfitting_record"
_QUOTED_FIELD_PATTERN = r'(?<![^,])"(?:[^"]++|"")*+"'

# Multiline CSV files are not splittable (one task reads each file), so keep them small.
ROWS_PER_FILE = 500_000


def write_csv(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Overwrite ``path`` with CSV files, preserving whitespace. Null and non-finite values become empty fields."""
    writer = non_finite_to_null(df).write.mode("overwrite").partitionBy(*partition_by)
    writer.options(
        maxRecordsPerFile=ROWS_PER_FILE, partitionOverwriteMode="static"
    ).csv(
        path,
        lineSep="\n",
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
        **_CSV_OPTIONS,
    )


def read_exported_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    verbatim: Sequence[str] = (),
) -> DataFrame:
    """Read files written by ``write_csv``, failing on malformed records.

    Missing-value markers become null, except in the ``verbatim`` columns, which also keep empty strings distinct from
    null.
    """
    # Spark only distinguishes quoted from unquoted empty fields when nullValue is a non-empty string.
    options = {
        "multiLine": True,
        "lineSep": "\n",
        "mode": "FAILFAST",
        "nullValue": uuid.uuid4().hex,
        **_CSV_OPTIONS,
    }
    return markers_to_null(spark.read.csv(path, schema, **options), keep=verbatim)


def read_raw_csv(
    spark: SparkSession,
    path: str,
    order_col: str | None = None,
    *,
    multi_line: bool | None = None,
    quarantine: str | None = None,
) -> DataFrame:
    """Read CSV files that share a header as string columns. Missing-value markers and absent fields become null.

    ``order_col`` names the row order column, which is generated from file order if the input lacks it. Records with
    more fields than the header are written to the ``quarantine`` path, or raise ``InputError`` if none is given. For
    input without multiline fields, ``multi_line=False`` lets Spark split large files across tasks; the default comes
    from ``MULTI_LINE_SETTING``.
    """
    multi_line = (
        spark.conf.get(MULTI_LINE_SETTING, "true") if multi_line is None else multi_line
    )
    reader = spark.read.options(
        multiLine=multi_line, enforceSchema=False, columnPruning=False, **_CSV_OPTIONS
    )
    header_df = reader.csv(path)
    schema = StructType([*header_df.schema]).add(_CORRUPT_RECORD_COLUMN, "string")
    scan_df = reader.csv(path, schema, columnNameOfCorruptRecord=_CORRUPT_RECORD_COLUMN)
    needs_row_numbers = (
        order_col is not None and order_col not in strip_column_names(header_df).columns
    )
    records_df = strip_column_names(
        with_file_order(scan_df, order_col) if needs_row_numbers else store(scan_df)
    )

    delimiter_count = regexp_count(
        regexp_replace(_CORRUPT_RECORD_COLUMN, _QUOTED_FIELD_PATTERN, ""), lit(",")
    )
    has_extra_fields = zeroifnull(delimiter_count) >= len(header_df.columns)
    rejected_df = records_df.where(has_extra_fields).select(
        *filter(None, [order_col]), F.col(_CORRUPT_RECORD_COLUMN).alias("record")
    )
    if quarantine is not None:
        rejected_df.withColumn("reason", lit("too many fields")).write.mode(
            "overwrite"
        ).parquet(quarantine)
    elif (example := rejected_df.first()) is not None:
        raise InputError(
            f"{path} has records with more fields than its header, such as: {example.record[:200]}"
        )
    valid_df = markers_to_null(
        records_df.where(~has_extra_fields).drop(_CORRUPT_RECORD_COLUMN)
    )
    return (
        valid_df.withColumn(order_col, F.col(order_col).cast("bigint"))
        if order_col
        else valid_df
    )


def with_file_order(scan_df: DataFrame, order_col: str) -> DataFrame:
    """Add 1-based row numbers to a file scan, ordered by file path and then position, without shuffling the rows."""
    split_cols = {
        "_path": F.col("_metadata.file_path"),
        "_start": F.col("_metadata.file_block_start"),
    }
    return to_global_row_numbers(
        scan_df.withColumns(split_cols | {order_col: monotonically_increasing_id()}),
        list(split_cols),
        order_col,
    )


def infer_column_type(col: Column, row_count: Column) -> Column:
    """Return an aggregate expression that infers a string column's type from all its values: bigint, double or string.

    Missing values must be null. Integer columns that contain nulls are inferred as double, like fractional columns.
    """
    return (
        when(row_count == 0, "string")
        .when(count_if(is_integer(col)) == row_count, "bigint")
        .when(count(parse_number(col)) == count(col), "double")
        .otherwise("string")
    )


def with_inferred_types(df: DataFrame) -> DataFrame:
    """Cast each string column whose non-null values are all numeric to its inferred type."""
    string_cols = text_columns(df)
    types_df = aggregate_columns(
        df,
        string_cols,
        lambda name: {"data_type": infer_column_type(column(name), count("*"))},
    )
    numeric_types = types_df.where("data_type != 'string'").take(len(string_cols))
    return df.withColumns(
        {name: strip(column(name)).cast(data_type) for name, data_type in numeric_types}
    )
