"""Tests that best-fit packing matches a brute-force search and that token shards round-trip every document."""

import os
from collections import Counter
from itertools import pairwise

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from wagescope.llm.best_fit import best_fit_decreasing
from wagescope.llm.queries import packed_token_sequences
from wagescope.llm.token_shards import read_token_shards, write_token_shards


def brute_force_bin_loads(sizes, capacity):
    loads = []
    for size in sorted(sizes, reverse=True):
        best_load = max(
            (load for load in loads if load + size <= capacity), default=None
        )
        if best_load is None:
            loads.append(size)
        else:
            loads[loads.index(best_load)] += size
    return sorted(loads)


@given(
    st.integers(1, 70).flatmap(
        lambda capacity: st.tuples(
            st.just(capacity), st.lists(st.integers(1, capacity))
        )
    )
)
def test_best_fit_decreasing_matches_brute_force(case):
    capacity, sizes = case[0], np.array(case[1], int)
    bins, offsets = best_fit_decreasing(sizes, capacity)
    assert sorted(np.bincount(bins, sizes)) == brute_force_bin_loads(sizes, capacity)
    slots = [
        (bin_id, offset + i)
        for bin_id, offset, size in zip(bins, offsets, sizes)
        for i in range(size)
    ]
    assert len(set(slots)) == len(slots) and all(
        position < capacity for _, position in slots
    )


def check_and_count_segments(sequences, length):
    """Validate each sequence's padding and position IDs, and count segments by (doc ID, start offset, token IDs)."""
    segments = Counter()
    for row in sequences:
        bounds, num_tokens = list(pairwise(row.cu_seqlens)), row.cu_seqlens[-1]
        assert (
            row.input_ids[num_tokens:]
            == row.position_ids[num_tokens:]
            == [0] * (length - num_tokens)
        )
        assert row.position_ids[:num_tokens] == [
            position for start, end in bounds for position in range(end - start)
        ]
        segment_tokens = (tuple(row.input_ids[start:end]) for start, end in bounds)
        segments.update(zip(row.doc_ids, row.doc_starts, segment_tokens, strict=True))
    return segments


def expected_segments(rows, expected_ids, length):
    encoded = ((doc_id, expected_ids(text)) for doc_id, text, _ in rows)
    splits = (
        (doc_id, ids, start)
        for doc_id, ids in encoded
        for start in range(0, len(ids), length)
    )
    return Counter(
        (doc_id, start, tuple(ids[start : start + length]))
        for doc_id, ids, start in splits
    )


def test_splits_only_documents_over_sequence_length(
    documents, odd_documents, codec, expected_ids, tmp_path
):
    options = {"end_id": 1, "pad_id": 0, "sequence_length": 256, "shard_tokens": 30_000}
    manifest = write_token_shards(
        documents(odd_documents), codec, tmp_path.as_uri(), **options
    )
    sequences = read_token_shards(manifest, str(tmp_path)).collect()
    assert check_and_count_segments(sequences, 256) == expected_segments(
        odd_documents, expected_ids, 256
    )

    shards = manifest.collect()
    assert len(shards) > 3
    assert sum(shard.tokens for shard in shards) > 0.98 * 256 * len(sequences)
    for shard in shards:
        matrix = np.load(tmp_path / f"{shard.shard}.ids.npy", mmap_mode="r")
        assert (matrix.shape, matrix.dtype) == ((shard.sequences, 256), np.uint16)


def test_relative_path_writes_shards_and_manifest_to_same_directory(
    documents, codec, tmp_path
):
    output_dir = os.path.relpath(tmp_path / "día 1")
    manifest = write_token_shards(
        documents([(7, "text")], 1), codec, output_dir, end_id=1, pad_id=0
    )
    assert read_token_shards(manifest, output_dir).first().doc_ids == [7]
    assert sorted(path.suffix for path in (tmp_path / "día 1").iterdir()) == [
        "",
        ".npy",
        ".npz",
    ]


def test_empty_input_produces_no_sequences(documents, codec, tmp_path):
    manifest = write_token_shards(
        documents([]), codec, str(tmp_path), end_id=1, pad_id=0
    )
    assert read_token_shards(manifest, str(tmp_path)).collect() == []


def test_packed_sequences_round_trip_sample_corpus(
    spark, data_root, sample_documents, expected_ids
):
    sequences = packed_token_sequences(spark, str(data_root / "sf0.001")).collect()
    assert check_and_count_segments(sequences, 2048) == expected_segments(
        sample_documents, expected_ids, 2048
    )
