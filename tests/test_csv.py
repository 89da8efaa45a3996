"""Tests for reading and writing CSV. The malformed lines and edge-case strings are synthetic test data."""

import csv
import math
from pathlib import Path

import pytest

from tests.comparing import assert_same_rows, collect_sorted_rows
from tests.odd_tables import EDGE_CASE_FILES
from wagescope.errors import InputError
from wagescope.plans.ingestion import ingest_posting_files
from wagescope.sources.csv_files import (
    MULTI_LINE_SETTING,
    read_raw_csv,
    read_exported_csv,
    write_csv,
)
from wagescope.sources.csv_lines import CsvLines
from wagescope.sources.tables import read_postings, read_table

EDGE_CASE_STRINGS = [
    *(" padded ", " ", ",", '"', '""', 'a"b', "\\", '\\"'),
    *("\n", "\r", "a\r\nb", "\n\n", "#x", "\0", "\ufeffé😀"),
]


def test_round_trip_preserves_data(spark, tmp_path):
    texts = [*EDGE_CASE_STRINGS, 'long, "quoted"\n' * 8_000, None]
    rows = [
        (text, number, math.pi * 10.0 ** (30 * number - 250))
        for number, text in enumerate(texts)
    ]
    df = spark.createDataFrame(rows, "text string, number bigint, real double")
    write_csv(spark.range(3), str(tmp_path))
    write_csv(df, str(tmp_path))
    assert_same_rows(read_exported_csv(spark, str(tmp_path), df.schema), df)

    stdlib_texts = {}
    for path in tmp_path.glob("*.csv"):
        with path.open(newline="", encoding="utf-8") as file:
            stdlib_texts |= {
                int(row["number"]): row["text"] for row in csv.DictReader(file)
            }
    assert stdlib_texts == {number: text or "" for number, text in enumerate(texts)}


def test_row_numbers_follow_file_order_across_splits(spark, tmp_path, settings):
    settings(
        {
            "spark.sql.files.maxPartitionBytes": "700",
            "spark.sql.files.openCostInBytes": "10",
        }
    )
    for name, numbers in {"1.csv": range(1, 40), "2.csv": range(40, 900)}.items():
        (tmp_path / name).write_text(
            " n \n" + "".join(f"{number}\n" for number in numbers)
        )
    df = read_raw_csv(spark, str(tmp_path), "position", multi_line=False)
    assert collect_sorted_rows(df.select("position", "n")) == [
        (number, str(number)) for number in range(1, 900)
    ]


def test_schema_is_inferred_from_all_rows(spark, tmp_path):
    content = '\ufeffwhole,gaps,real,text\r\n1,NA,1e3,1\r\n +2 ,3,2,"a,\r\n""b"""\r\n'
    (tmp_path / "any.csv").write_bytes(content.encode())
    df = read_table(spark, str(tmp_path), "any")
    assert df.dtypes == [
        ("whole", "bigint"),
        ("gaps", "double"),
        ("real", "double"),
        ("text", "string"),
    ]
    assert collect_sorted_rows(df) == [(1, None, 1000, "1"), (2, 3, 2, 'a,\n"b"')]


def test_read_postings_supports_csv(spark, tmp_path):
    (tmp_path / "postings.csv").write_text("job_id,salary_usd\n007,12.5\n008,unknown\n")
    assert collect_sorted_rows(read_postings(spark, str(tmp_path))) == [
        ("007", 12.5, 1),
        ("008", None, 2),
    ]


def test_exported_postings_preserve_row_ord(spark, tmp_path):
    rows = [(70, "a", 1.5), (3, "b", None)]
    postings_df = spark.createDataFrame(
        rows, "row_ord bigint, job_id string, salary_usd double"
    )
    write_csv(postings_df, str(tmp_path / "postings.csv"))
    assert_same_rows(read_postings(spark, str(tmp_path)), postings_df)


def test_disabling_multi_line_splits_large_files(spark, tmp_path, settings):
    settings({"spark.sql.files.maxPartitionBytes": "700"})
    (tmp_path / "any.csv").write_text("n\n" + "1234\n" * 900)
    assert len(read_table(spark, str(tmp_path), "any").inputFiles()) == 1
    spark.conf.set(MULTI_LINE_SETTING, "false")
    try:
        assert len(read_table(spark, str(tmp_path), "any").inputFiles()) > 5
    finally:
        spark.conf.unset(MULTI_LINE_SETTING)


@pytest.mark.parametrize("multi_line", [False, True])
def test_records_with_extra_fields_are_quarantined_or_raise(
    spark, tmp_path, multi_line
):
    path = tmp_path / "raw.csv"
    quarantine_path = str(tmp_path / "quarantine")
    path.write_text('job_id,salary_usd\n1,"1,000"\n2,1,000\n"3,a,b"\n4,5,,x\n')
    df = read_raw_csv(
        spark, str(path), "row_ord", multi_line=multi_line, quarantine=quarantine_path
    )
    assert collect_sorted_rows(df) == [("1", "1,000", 1), ("3,a,b", None, 3)]
    assert collect_sorted_rows(spark.read.parquet(quarantine_path).drop("reason")) == [
        (2, "2,1,000"),
        (4, "4,5,,x"),
    ]
    with pytest.raises(InputError, match="more fields than its header"):
        read_raw_csv(spark, str(path), multi_line=multi_line)


def test_ingestion_uses_per_file_headers_and_quarantines_malformed_lines(
    spark, tmp_path, folder
):
    (tmp_path / "posting_files").mkdir()
    for name, lines in EDGE_CASE_FILES.items():
        (tmp_path / "posting_files" / name).write_text(
            "\n".join(lines), encoding="utf-8"
        )
    for _ in range(2):
        valid_df = ingest_posting_files(spark, str(tmp_path), folder.root)

    result_df = valid_df.orderBy("row_ord").select(
        "job_id", "job_title", "salary_usd", "industry"
    )
    assert [tuple(row) for row in result_df.collect()] == [
        (None, None, "10", "a"),
        (None, None, "10", "a"),
        (None, None, None, None),
        (None, None, " 7 ", None),
        ("1", 'say "hi", then go', None, None),
        ("2", '5" disk', None, None),
        (None, None, None, None),
    ]
    assert collect_sorted_rows(folder.read_table("quarantine").drop("row_ord")) == [
        ("broken_header.csv", "broken header", '"job_id,job_title'),
        ("broken_header.csv", "broken header", "1,Engineer"),
        ("no_ids.csv", "too many fields", "1,2,3,4,5"),
        ("quoted.csv", "bad quoting", '"3"x,y'),
        ("quoted.csv", "bad quoting", '4,"open'),
    ]


def test_long_line_is_not_truncated(spark):
    long_text = 'word, "quote" ' * 50_000
    escaped = long_text.replace('"', '""')
    lines_df = spark.createDataFrame(
        [(1, "f", "a,b"), (2, "f", f'"{escaped}",end')],
        ["row_ord", "file_name", "line"],
    )
    assert collect_sorted_rows(CsvLines(lines_df).records(["a", "b"])) == [
        ("f", 2, long_text, "end")
    ]
