"""Tests that archives are valid WARC files and that index lookups read exactly the selected records."""

import gzip
import hashlib
import os
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.errors import PythonException

from tests.comparing import assert_same_rows, run_sql
from wagescope.llm.queries import archived_pages
from wagescope.llm.queries_sql import ARCHIVED_PAGES
from wagescope.llm.warc import coalesce_ranges, read_warc, resolve_responses, write_warc
from wagescope.runtime.bounded import create_local_df

LARGE, SMALL = "é" * 500, "x" * 999
# Each entry is (page, expected record type, expected refers_to page ID).
PAGES = [
    ((1, "http://example.com/1", LARGE), "revisit", 9),
    ((1, "http://example.com/1", LARGE), "revisit", 9),
    ((9, "http://example.com/9", LARGE), "response", None),
    ((None, "http://example.com/none", LARGE), "response", None),
    ((2, "http://example.com/a b\r\nWARC-Type: revisit", SMALL), "response", None),
    ((3, None, SMALL), "response", None),
    ((4, "", None), "response", None),
    ((5, "http://example.com/é", ""), "response", None),
    (
        (6, "http://example.com/6", "\r\n\r\nWARC/1.1\r\n\r\n" * 100_000),
        "response",
        None,
    ),
]


def pages(spark, rows):
    schema = "page_id int, url string, html string, file string, payload string"
    return create_local_df(spark, [(*row, "x", "y") for row in rows], schema)


@pytest.fixture
def index(spark, tmp_path):
    return write_warc(
        pages(spark, [page for page, _, _ in PAGES]).coalesce(2),
        tmp_path.as_uri(),
        archive_bytes=1200,
    )


def test_round_trip(index, tmp_path):
    expected = Counter()
    for (page_id, _, html), record_type, refers_to in PAGES:
        payload = (html or "").encode()
        stored_payload = payload if record_type == "response" else None
        expected[
            page_id,
            record_type,
            refers_to,
            hashlib.sha1(payload).hexdigest(),
            len(payload),
            stored_payload,
        ] += 1
    records_df = read_warc(index, str(tmp_path))
    assert Counter(records_df.drop("url").collect()) == expected
    urls = dict(records_df.select("page_id", "url").collect())
    assert (urls[2], urls[3]) == (
        "http://example.com/a%20b%0D%0AWARC-Type:%20revisit",
        "about:blank",
    )


def test_archives_can_be_read_without_the_index(index, tmp_path):
    headers = []
    for path in tmp_path.glob("*.warc.gz"):
        with gzip.open(path) as archive:
            while version := archive.readline():
                assert version == b"WARC/1.1\r\n"
                headers.append(
                    dict(
                        line.decode().rstrip().split(": ", 1)
                        for line in iter(archive.readline, b"\r\n")
                    )
                )
                assert archive.read(int(headers[-1]["Content-Length"]) + 4).endswith(
                    b"\r\n\r\n"
                )
    num_archives = index.select("file").distinct().count()
    assert num_archives > 2
    assert Counter(header["WARC-Type"] for header in headers) == {
        "warcinfo": num_archives,
        "response": 7,
        "revisit": 2,
    }
    page_ids = {header["WARC-Record-ID"]: header.get("Page-ID") for header in headers}
    assert [
        page_ids[header["WARC-Refers-To"]]
        for header in headers
        if "WARC-Refers-To" in header
    ] == ["9", "9"]


def test_reads_only_selected_records(index, tmp_path):
    selected_df = resolve_responses(index.where("page_id = 1"), index)
    (entry,) = selected_df.collect()
    # Deliberately corrupt everything except the selected record.
    for path in tmp_path.glob("*.warc.gz"):
        record_bytes = (
            path.read_bytes()[entry.offset : entry.offset + entry.length]
            if path.name == entry.file
            else b""
        )
        path.write_bytes(
            (bytes(entry.offset) + record_bytes).ljust(path.stat().st_size, b"\0")
        )
    assert [
        (row.page_id, row.payload)
        for row in read_warc(selected_df, str(tmp_path)).collect()
    ] == [(9, LARGE.encode())]
    with pytest.raises(PythonException, match=re.escape("record is damaged")):
        read_warc(index, str(tmp_path)).collect()


def test_coalesces_nearby_ranges_up_to_max_read_size():
    offsets = np.array([0, 10, 25, 100, 110, 500])
    lengths = np.array([10, 10, 10, 10, 200, 5])
    runs = coalesce_ranges(offsets, lengths, max_gap=5, max_read=50)
    assert [(run.start, run.stop) for run in runs] == [(0, 3), (3, 4), (4, 5), (5, 6)]


def test_deduplicates_heavily_repeated_payloads(spark, tmp_path, nothing_is_small):
    index = write_warc(
        pages(spark, [(n, "u", LARGE + str(n % 5)) for n in range(100)]), str(tmp_path)
    )
    references = dict(
        read_warc(index, str(tmp_path)).select("page_id", "refers_to").collect()
    )
    assert references == {n: 95 + n % 5 if n < 95 else None for n in range(100)}


def test_relative_path_writes_archives_and_index_to_same_directory(spark, tmp_path):
    output_dir = os.path.relpath(tmp_path / "día 1")
    (record,) = read_warc(
        write_warc(pages(spark, [(1, "u", SMALL)]), output_dir), output_dir
    ).collect()
    assert record.payload == SMALL.encode()
    assert sorted(path.name[:5] for path in (tmp_path / "día 1").iterdir()) == [
        "index",
        "pages",
    ]


def test_empty_input_produces_no_records(spark, tmp_path):
    assert (
        read_warc(write_warc(pages(spark, []), str(tmp_path)), str(tmp_path)).collect()
        == []
    )


def test_archived_pages_match_sql_reference_with_duplicates(
    spark, medium_data, tmp_path
):
    original_df = spark.read.parquet(f"{medium_data}/pages.parquet")
    duplicates_df = original_df.where("page_id % 3 = 0").selectExpr(
        "page_id + 1000", "url", "html"
    )
    original_df.union(duplicates_df).write.parquet(str(tmp_path / "pages.parquet"))
    assert_same_rows(
        archived_pages(spark, str(tmp_path)), run_sql(ARCHIVED_PAGES, str(tmp_path))
    )
