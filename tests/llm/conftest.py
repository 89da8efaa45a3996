"""Shared fixtures for tokenizers, sample documents and edge-case documents."""

import os
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from hypothesis import settings
from tokenizers import Tokenizer

from wagescope.llm.bpe import Codec
from wagescope.llm.queries import TRAINING_TOKENIZER
from wagescope.runtime.bounded import create_local_df

# These names deliberately collide with columns that the operators create.
CLASHING_COLUMNS = "ids string, score string, spans string, row string, id string"
DOCUMENT_SCHEMA = f"doc_id bigint, text string, source string, {CLASHING_COLUMNS}"

settings.register_profile("unhurried", deadline=None)
settings.load_profile("unhurried")


@pytest.fixture(scope="session")
def codec():
    return Codec.load(TRAINING_TOKENIZER)


@pytest.fixture(scope="session")
def expected_ids():
    """Return a function that encodes text with the `tokenizers` library and appends the EOS token (ID 1)."""
    tokenizer = Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], TRAINING_TOKENIZER))
    )
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]


@pytest.fixture
def documents(spark):
    """Return a factory that builds a DataFrame from (doc_id, text[, source]) rows and adds `CLASHING_COLUMNS`."""

    def create_documents_df(rows, partitions=3):
        padded_rows = [
            (*row, *["web"] * (3 - len(row)), *["extra"] * 5) for row in rows
        ]
        return create_local_df(spark, padded_rows, DOCUMENT_SCHEMA).repartition(
            partitions
        )

    return create_documents_df


@pytest.fixture(scope="session")
def sample_documents(data_root):
    table = pq.read_table(
        data_root / "sf0.001" / "documents.parquet",
        columns=["doc_id", "text", "source"],
    )
    return [tuple(row.values()) for row in table.to_pylist()]


@pytest.fixture(scope="session")
def odd_documents(sample_documents):
    return [
        *sample_documents,
        (1001, None, "web"),
        (1002, "", None),
        (1003, " \t\n", None),
        (1004, " ".join(f"word{i}" for i in range(30_000)), "books"),
        (1005, "twice the same row 😀 <|endoftext|>", "web"),
        (1005, "twice the same row 😀 <|endoftext|>", "web"),
        (None, "a text without an id", "web"),
    ]
