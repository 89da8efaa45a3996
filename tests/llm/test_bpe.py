"""Tests that BPE encoding and decoding match the `tokenizers` library exactly."""

import hashlib
import json
import os
import random
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from wagescope.llm import bpe
from wagescope.llm.bpe import Codec, MergeTable, decode_ids, encode_texts
from wagescope.llm.queries import TRAINING_TOKENIZER, WORD_TOKENIZER, token_round_trips
from wagescope.runtime.bounded import create_local_df

EDGE_CASE_FRAGMENTS = [
    *" \n\t\r.,!?'aeA7é́ßΣİ😀中  \u0085\x1c\x00|<",
    "'s",
    "'ll",
    "the",
    "<|endoftext|>",
    "aaa",
]


def tokenizer_file(name):
    return Path(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module", params=[TRAINING_TOKENIZER, WORD_TOKENIZER])
def pair(request):
    return Codec.load(request.param), Tokenizer.from_file(
        str(tokenizer_file(request.param))
    )


def assert_matches_reference_tokenizer(pair, texts):
    codec, reference = pair
    ids = codec.encode(pa.array(texts, pa.string()))
    expected = [
        encoding.ids
        for encoding in reference.encode_batch(texts, add_special_tokens=False)
    ]
    assert ids.to_pylist() == expected
    assert codec.decode(ids).to_pylist() == reference.decode_batch(
        expected, skip_special_tokens=False
    )


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.text()
        | st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=30).map("".join),
        max_size=8,
    )
)
def test_matches_reference_on_arbitrary_text(pair, texts):
    assert_matches_reference_tokenizer(pair, texts)


def test_matches_reference_on_long_words_and_repeated_characters(pair):
    letters = "".join(random.Random(0).choices("abcdefghijklmnopqrstuvwxyz", k=5_000))
    assert_matches_reference_tokenizer(
        pair, ["a" * 100_001, " " * 5_000 + "x", letters, "!" * 777]
    )


def test_matches_reference_when_cache_is_full(pair, sample_documents, monkeypatch):
    monkeypatch.setattr(bpe, "CACHED_CHUNKS", 50)
    for start in (0, 20, 10):
        assert_matches_reference_tokenizer(
            pair, [text for _, text, _ in sample_documents[start : start + 20]]
        )


@settings(deadline=None)
@given(st.lists(st.integers(0, 400) | st.integers(0, 51_000)))
def test_decode_matches_reference_on_arbitrary_ids(pair, ids):
    codec, reference = pair
    decoded = codec.decode(pa.array([ids, None], pa.list_(pa.int32())))
    assert decoded.to_pylist() == [reference.decode(ids, skip_special_tokens=False), ""]


def test_merges_apply_in_rank_order_within_word_boundaries():
    merges = MergeTable(
        left=np.array([1, 0, 0]),
        right=np.array([2, 1, 0]),
        merged=np.array([10, 11, 12]),
    )
    tokens, lengths = merges.apply(
        np.array([0, 1, 2, 0, 0, 0, 1, 2]), np.array([3, 3, 1, 1])
    )
    assert (tokens.tolist(), lengths.tolist()) == ([0, 10, 12, 0, 1, 2], [2, 2, 1, 1])


def test_rejects_unsupported_tokenizer_config():
    config = json.loads(tokenizer_file(TRAINING_TOKENIZER).read_text())
    config["pre_tokenizer"]["add_prefix_space"] = True
    with pytest.raises(ValueError, match="plain bytes"):
        Codec(config)


def test_round_trip_preserves_edge_case_rows(
    documents, odd_documents, codec, expected_ids
):
    rows = decode_ids(encode_texts(documents(odd_documents), codec), codec).collect()
    assert len(rows) == len(odd_documents)
    for row in rows:
        assert (row.ids, row.decoded, row.score) == (
            expected_ids(row.text)[:-1],
            row.text or "",
            "extra",
        )


def test_handles_empty_input(spark, codec):
    assert (
        decode_ids(
            encode_texts(create_local_df(spark, [], "text string"), codec), codec
        ).collect()
        == []
    )


def test_corpus_digests_match_reference(spark, data_root, sample_documents):
    reference = Tokenizer.from_file(str(tokenizer_file(WORD_TOKENIZER)))
    expected = set()
    for doc_id, text, _ in sample_documents:
        ids = reference.encode(text, add_special_tokens=False).ids
        payloads = (
            np.array(ids, "<u4").tobytes(),
            reference.decode(ids, skip_special_tokens=False).encode(),
        )
        expected.add(
            (
                doc_id,
                len(ids),
                *(hashlib.sha256(payload).hexdigest() for payload in payloads),
            )
        )
    assert (
        set(token_round_trips(spark, str(data_root / "sf0.001")).collect()) == expected
    )
