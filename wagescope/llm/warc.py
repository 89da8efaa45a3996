"""Indexed WARC archives: filter the index, then fetch only the matching records.

The index is a Parquet table with the ``file``, ``offset``, ``length``, ``url`` and ``payload_digest`` of every record.
Each task attempt writes uniquely named archives, and Spark commits the index rows of only one attempt, so orphaned
archives from a lost executor are never read.
"""

import hashlib
import uuid
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from itertools import batched, chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, equal_null, lit, sha1, when
from pyspark.sql.pandas.types import from_arrow_schema

from wagescope.llm.tasks import create_file, open_file
from wagescope.llm.warc_format import (
    RESPONSE,
    REVISIT,
    build_warcinfo_record,
    build_page_record,
    parse_page,
    encode_target_uri,
)
from wagescope.operators.joins import join_lookup
from wagescope.runtime.arrays import iter_sorted_groups
from wagescope.runtime.storage import (
    Store,
    qualify_path,
    materialize_parquet,
    temporary_tables,
)

MIN_REVISIT_BYTES = 1000
ARCHIVE_BYTES = 2**30

# Coalesce nearby records into one range read, since reading through a small gap is cheaper than another request.
MAX_GAP_BYTES = 2**16
MAX_READ_BYTES = 4 * 2**20
# Archives are split into sections of this size, each read by a single task.
SECTION_BYTES = 16 * 2**20

_PAGE_FIELDS = {
    "page_id": pa.int64(),
    "url": pa.string(),
    "record_type": pa.string(),
    "refers_to": pa.int64(),
    "payload_digest": pa.string(),
    "payload_bytes": pa.int64(),
}
INDEX_SCHEMA = pa.schema(
    _PAGE_FIELDS | {"file": pa.string(), "offset": pa.int64(), "length": pa.int64()}
)
RECORD_SCHEMA = pa.schema(_PAGE_FIELDS | {"payload": pa.binary()})

_ROWS_PER_BATCH = 500


def write_warc(
    pages: DataFrame,
    directory: str,
    *,
    captured: datetime | None = None,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    archive_bytes: int = ARCHIVE_BYTES,
) -> DataFrame:
    """Write one record per (``page_id``, ``url``, ``html``) row to a new ``directory`` and return the index.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest id gets a response record,
    and the others get revisit records that refer to it. Null html becomes an empty payload, and a null or empty URL
    becomes ``about:blank``. A page with a null id is always a response. Duplicate rows produce identical records, extra
    columns are ignored, and empty input produces an empty index. Records are dated ``captured`` (default: now).
    """
    date = (
        (captured or datetime.now(UTC)).astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    uri = qualify_path(pages.sparkSession, directory)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = chain.from_iterable(batch.to_pylist() for batch in batches)
        for first in rows:
            yield from _to_record_batches(
                _write_archive(chain([first], rows), uri, date, archive_bytes),
                INDEX_SCHEMA,
            )

    with temporary_tables(pages.sparkSession) as store:
        records = _with_record_types(pages, min_revisit_bytes, store)
        return materialize_parquet(
            records.mapInArrow(write_partition, from_arrow_schema(INDEX_SCHEMA)),
            f"{directory}/index",
        )


def read_warc(selection: DataFrame, directory: str) -> DataFrame:
    """Read the records for the selected index rows as ``RECORD_SCHEMA``. Revisit records have a null payload.

    The job fails if a record is corrupt or its payload digest does not match the index.
    """
    uri = qualify_path(selection.sparkSession, directory)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for section in iter_sorted_groups(batches, ["file", "section"]):
            yield from _to_record_batches(_read_section(section, uri), RECORD_SCHEMA)

    section_expr = f"offset DIV {SECTION_BYTES} AS section"
    ranges_df = selection.selectExpr(
        "file", section_expr, "offset", "length", "payload_digest"
    )
    sorted_df = ranges_df.repartition("file", "section").sortWithinPartitions(
        "file", "offset"
    )
    return sorted_df.mapInArrow(read_partition, from_arrow_schema(RECORD_SCHEMA))


def resolve_responses(selection: DataFrame, index: DataFrame) -> DataFrame:
    """Resolve the selected responses and revisits to the index rows of the responses that store their payloads."""
    keys_df = selection.select(
        coalesce("refers_to", "page_id").alias("holder"),
        col("payload_digest").alias("held"),
    )
    join_condition = equal_null("page_id", "holder") & (
        col("payload_digest") == col("held")
    )
    return index.where(col("record_type") == RESPONSE).join(
        keys_df.distinct(), join_condition, "semi"
    )


def coalesce_ranges(
    offsets: np.ndarray,
    lengths: np.ndarray,
    max_gap: int = MAX_GAP_BYTES,
    max_read: int = MAX_READ_BYTES,
) -> Iterator[slice]:
    """Group offset-sorted records into one slice per range read. Only a single-record read may exceed ``max_read``."""
    starts = offsets.tolist()
    ends = (offsets + lengths).tolist()
    first = 0
    for i in range(1, len(starts)):
        if starts[i] - ends[i - 1] > max_gap or ends[i] - starts[first] > max_read:
            yield slice(first, i)
            first = i
    if starts:
        yield slice(first, len(starts))


def _with_record_types(
    pages: DataFrame, min_revisit_bytes: int, store: Store
) -> DataFrame:
    payload = coalesce("html", lit("")).cast("binary")
    hashed_df = pages.select(
        col("page_id").cast("bigint"), "url", payload.alias("payload")
    ).withColumns(
        {
            "payload_digest": sha1("payload"),
            "payload_bytes": F.length("payload").cast("bigint"),
        }
    )
    large_df = hashed_df.where(col("payload_bytes") >= min_revisit_bytes)
    counts = large_df.groupBy("payload_digest").agg(
        F.max("page_id").alias("refers_to"), count("*").alias("copies")
    )
    joined_df = join_lookup(
        hashed_df, store(counts.where("copies > 1").drop("copies")), ["payload_digest"]
    )
    is_revisit = col("refers_to") > col("page_id")
    records = joined_df.withColumn(
        "record_type", when(is_revisit, REVISIT).otherwise(RESPONSE)
    )
    return records.withColumn("refers_to", when(is_revisit, col("refers_to")))


def _write_archive(
    pages: Iterable[dict], directory: str, date: str, archive_bytes: int
) -> Iterator[dict]:
    """Write pages to a new archive until it reaches ``archive_bytes``, yielding their index rows."""
    name = f"pages-{uuid.uuid4().hex}.warc.gz"
    with create_file(f"{directory}/{name}") as archive:
        offset = archive.write(build_warcinfo_record(name, date))
        for page in pages:
            length = archive.write(build_page_record(page, date))
            entry = {field: page[field] for field in _PAGE_FIELDS}
            yield entry | {
                "url": encode_target_uri(page["url"]),
                "file": name,
                "offset": offset,
                "length": length,
            }
            offset += length
            if offset >= archive_bytes:
                return


def _read_section(section: pa.RecordBatch, directory: str) -> Iterator[dict]:
    name = section["file"][0].as_py()
    digests = section["payload_digest"].to_pylist()
    offsets = section["offset"].to_numpy()
    lengths = section["length"].to_numpy()
    with open_file(f"{directory}/{name}") as archive:
        for group in coalesce_ranges(offsets, lengths):
            starts = offsets[group] - offsets[group.start]
            ends = starts + lengths[group]
            buffer = memoryview(archive.read_at(ends[-1], offsets[group.start]))
            for start, end, expected_digest in zip(
                starts.tolist(), ends.tolist(), digests[group]
            ):
                page = parse_page(buffer[start:end])
                if page["payload"] is not None:
                    page["payload_digest"] = hashlib.sha1(page["payload"]).hexdigest()
                if page["payload_digest"] != expected_digest:
                    raise ValueError(
                        f"The record at {offsets[group.start] + start} of {name} has another digest."
                    )
                yield page


def _to_record_batches(
    rows: Iterable[dict], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    return (
        pa.RecordBatch.from_pylist(batch, schema)
        for batch in batched(rows, _ROWS_PER_BATCH)
    )
