"""Strict parsing of CSV files with different headers, from a DataFrame of lines.

Spark's CSV reader applies one header to all files and silently repairs malformed quoting. This module parses each file
with its own header and tags invalid lines with a rejection reason so that they can be quarantined. Only the headers are
aggregated; the lines stay in their partitions regardless of file size.

The input DataFrame has the columns ``file_name``, ``row_ord`` (the order within a file) and ``line``.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_except,
    array_position,
    col,
    concat,
    count,
    count_if,
    explode,
    get,
    isnull,
    length,
    lit,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    replace,
    sequence,
    size,
    startswith,
    substring,
    transform,
    when,
)

from wagescope.functions.parsing import null_if_marker
from wagescope.functions.text import WHITE_SPACE, strip
from wagescope.operators.duplicates import keep_first
from wagescope.operators.joins import join_lookup
from wagescope.runtime.bounded import pin
from wagescope.sources.csv_files import infer_column_type, with_file_order

# A field is either quoted, with inner quotes doubled, or does not start with a quote. Possessive quantifiers keep
# matching linear and avoid stack overflows on long lines.
_FIELD_PATTERN = r'"(?:[^"]++|"")*+"|(?!")[^,]*+'
_VALID_LINE_PATTERN = rf"\A(?:{_FIELD_PATTERN})(?:,(?:{_FIELD_PATTERN}))*+\z"
_NEXT_FIELD_PATTERN = rf"\G({_FIELD_PATTERN}),"


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the text files at ``path`` into a DataFrame of lines. File names must be unique."""
    scan_df = spark.read.text(path).withColumn("file_name", col("_metadata.file_name"))
    return with_file_order(scan_df, "row_ord").select(
        "row_ord", "file_name", col("value").alias("line")
    )


class CsvLines:
    """Parser for CSV lines. Blank lines are skipped, and the first non-blank line of each file is its header."""

    def __init__(self, lines_df: DataFrame):
        has_content = col("line").rlike(f"[^{WHITE_SPACE}]")
        self._lines = lines_df.where(has_content)
        self._blank_lines = lines_df.where(~has_content)
        header = regexp_replace("line", r"\A\uFEFF", "")
        column_names = transform(
            _extract_raw_fields(header), lambda field: strip(_unquote(field))
        )
        self._headers = pin(
            keep_first(self._lines, ["file_name"], "row_ord").select(
                "file_name",
                col("row_ord").alias("header_row"),
                when(header.rlike(_VALID_LINE_PATTERN), column_names).alias("header"),
            )
        )

    def records(self, columns: Sequence[str]) -> DataFrame:
        """Return the valid records with file_name, row_ord and the requested columns as strings.

        If a header has duplicate names, the first is used. Missing-value markers, columns absent from a file and
        missing trailing fields become null.
        """
        positions = transform(
            lit(list(columns)),
            lambda name: array_position("header", name).cast("int") - 1,
        )
        valid_df = self._checked(
            self._headers.withColumn("positions", positions)
        ).where("reason IS NULL")
        fields = [
            get("fields", get("positions", index)).alias(name)
            for index, name in enumerate(columns)
        ]
        projected_df = valid_df.select("file_name", "row_ord", *fields)
        return projected_df.withColumns(
            {name: null_if_marker(_unquote(projected_df[name])) for name in columns}
        )

    def rejects(self) -> DataFrame:
        """Return the invalid lines with file_name, row_ord, the rejection ``reason`` and the raw ``line``."""
        return (
            self._checked(self._headers)
            .where("reason IS NOT NULL")
            .select("file_name", "row_ord", "reason", "line")
        )

    def skipped(self) -> DataFrame:
        """Return file_name and ``kind`` (blank or header) for each line that is neither a record nor a reject."""
        headers_df = self._headers.where("header IS NOT NULL").select(
            "file_name", lit("header").alias("kind")
        )
        return headers_df.union(self._blank_lines.select("file_name", lit("blank")))

    def absent_columns(self, columns: Sequence[str], output_col: str) -> DataFrame:
        """Return, for each file_name, an array of the requested columns that are missing from its header."""
        return self._headers.select(
            "file_name", array_except(lit(list(columns)), "header").alias(output_col)
        )

    def schemas(self) -> DataFrame:
        """Return column_no, column_name, data_type, record_count and missing_count for each column of each file."""
        column_keys = ["file_name", "position"]
        cells_df = (
            self._checked(self._headers)
            .where("reason IS NULL")
            .withColumn("position", explode(sequence(lit(0), size("header") - 1)))
            .select(
                *column_keys,
                null_if_marker(_unquote(get("fields", "position"))).alias("cell"),
            )
        )
        stats_df = cells_df.groupBy(*column_keys).agg(
            infer_column_type(col("cell"), count("*")).alias("data_type"),
            count("*").alias("record_count"),
            count_if(isnull("cell")).alias("missing_count"),
        )
        column_names_df = self._headers.select(
            "file_name", posexplode("header").alias("position", "column_name")
        )
        return (
            column_names_df.join(stats_df, column_keys, "left")
            .fillna({"data_type": "string", "record_count": 0, "missing_count": 0})
            .withColumn("position", col("position") + 1)
            .withColumnRenamed("position", "column_no")
        )

    def _checked(self, headers_df: DataFrame) -> DataFrame:
        """Return non-blank lines except valid headers, with raw ``fields`` and a ``reason`` (null if valid)."""
        body_df = join_lookup(self._lines, headers_df, ["file_name"]).where(
            "row_ord > header_row OR header IS NULL"
        )
        # Use explode so that the fields are parsed once instead of in every filter that references them.
        parsed_df = body_df.withColumn(
            "fields", explode(array(_extract_raw_fields(col("line"))))
        )
        reason = (
            when(isnull("header"), "broken header")
            .when(~col("line").rlike(_VALID_LINE_PATTERN), "bad quoting")
            .when(size("fields") > size("header"), "too many fields")
        )
        return parsed_df.withColumn("reason", reason)


def _extract_raw_fields(line: Column) -> Column:
    return regexp_extract_all(concat(line, lit(",")), lit(_NEXT_FIELD_PATTERN), 1)


def _unquote(field: Column) -> Column:
    inner = substring(field, 2, length(field) - 2)
    return when(
        startswith(field, lit('"')), replace(inner, lit('""'), lit('"'))
    ).otherwise(field)
