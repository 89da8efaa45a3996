"""Tests that sketches estimate Jaccard similarity accurately and that clusters match an all-pairs reference."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.comparing import assert_same_rows, run_sql
from tests.llm.brute_force import shingles, text_duplicate_clusters
from wagescope.llm import near_duplicates
from wagescope.llm.near_duplicates import drop_near_duplicates, near_duplicate_classes
from wagescope.llm.queries import text_duplicate_classes
from wagescope.llm.queries_sql import TEXT_DUPLICATE_CLASSES
from wagescope.llm.sketching import (
    SKETCH_SIZE,
    band_width,
    fast_sketches,
    min_matching_coordinates,
    shingle_sets,
)
from wagescope.llm.tiles import assign_cross_component_tiles
from wagescope.operators import joins
from wagescope.runtime.bounded import create_local_df
from wagescope.runtime.storage import store


@given(st.lists(st.text("aAbÉé \t\n\x0b\x0c\r\x1c ", max_size=40), max_size=6))
def test_shingle_hashing_preserves_set_sizes_and_overlaps(texts):
    offsets, hashes = shingle_sets(pa.array(texts, pa.string()), 5)
    actual = [set(part) for part in np.split(hashes, offsets[1:])[:-1]]
    expected = list(map(shingles, texts))
    assert np.diff(offsets).tolist() == list(map(len, expected))
    assert [len(a & b) for a, b in combinations(actual, 2)] == [
        len(a & b) for a, b in combinations(expected, 2)
    ]


def test_single_element_fills_every_sketch_coordinate():
    sketches = fast_sketches(np.array([0, 1, 1, 2]), np.array([7, 8], np.uint64))
    assert (sketches[[0, 2]] != sketches[1]).all() and (
        sketches[0] != sketches[2]
    ).all()


@pytest.mark.parametrize("union", [10, 200, 5_000])
def test_jaccard_estimate_is_unbiased_with_variance_comparable_to_minhash(union):
    elements = np.random.default_rng(0).integers(0, 2**64, (200, union), np.uint64)
    subsets = elements[:, : union * 9 // 10], elements[:, union // 10 :]
    left, right = (
        fast_sketches(np.arange(201) * subset.shape[1], subset.ravel())
        for subset in subsets
    )
    match_counts = (left == right).sum(axis=1)
    assert match_counts.mean() / SKETCH_SIZE == pytest.approx(0.8, abs=0.006)
    assert match_counts.var() < 1.2 * SKETCH_SIZE * 0.8 * 0.2
    assert match_counts.min() >= min_matching_coordinates(0.8)


def test_lsh_band_width_increases_with_threshold():
    assert [band_width(threshold) for threshold in (0.5, 0.8, 0.85, 1)] == [
        2,
        6,
        7,
        SKETCH_SIZE,
    ]


def make_near_duplicates(rng, prefix, num_words, num_copies, max_edits):
    """Yield copies of a generated text, each with up to `max_edits` words replaced at random."""
    for _ in range(num_copies):
        words = [f"{prefix}{i}" for i in range(num_words)]
        for position in rng.sample(range(num_words), rng.randint(0, max_edits)):
            words[position] = f"x{rng.randrange(3)}"
        yield " ".join(words)


def test_clusters_match_brute_force_with_skew_chains_and_edge_cases(
    documents, odd_documents, monkeypatch
):
    monkeypatch.setattr(near_duplicates, "BLOCK_SKETCHES", 16)
    monkeypatch.setattr(near_duplicates, "BLOCK_SHINGLES", 2_000)
    monkeypatch.setattr(joins, "HOT_KEY_ROWS", 40)
    rng = random.Random(1)
    texts = [
        *["One text, copied again and again"] * 150,
        *make_near_duplicates(rng, "hot", 120, 200, 4),
        *(
            text
            for group in range(40)
            for text in make_near_duplicates(rng, f"g{group}_", 70, 5, 2)
        ),
        *(
            " ".join(f"chain{n}" for n in range(start, start + 100))
            for start in range(0, 200, 7)
        ),
    ]
    rng.shuffle(texts)
    rows = [*odd_documents, *enumerate(texts, 2000), (1001, texts[0]), (None, texts[0])]
    assert Counter(near_duplicate_classes(documents(rows), 0.85).collect()) == Counter(
        text_duplicate_clusters(rows, 85)
    )


def test_applies_exact_threshold_and_keeps_one_document_per_cluster(documents):
    def make_text(prefix, shingle_count):
        return " ".join(f"{prefix}{i}" for i in range(shingle_count + 4))

    at_threshold = [(1, make_text("a", 100)), (2, make_text("A", 80))]
    below_threshold = [(3, make_text("b", 100)), (4, make_text("b", 79))]
    rows = [
        *at_threshold,
        *below_threshold,
        (5, None),
        (6, ""),
        (7, "twice"),
        (7, "twice"),
        (None, "no id"),
        (None, "no id"),
    ]
    docs = documents(rows)
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert Counter(
        (row.doc_id, row.row) for row in deduplicated_df.collect()
    ) == Counter((doc_id, "extra") for doc_id in (1, 3, 4, 5, 6, 7, None, None))


def test_tiles_are_bounded_and_avoid_self_join_of_skewed_component(spark):
    members = [(0, member_id, min(member_id, 20), 1) for member_id in range(1000)]
    members_df = create_local_df(
        spark, members, "group bigint, id bigint, side bigint, weight int"
    )
    rows = assign_cross_component_tiles(members_df, 50, store).collect()
    assert max(Counter((row.low_block, row.high_block) for row in rows).values()) < 100
    assert len(rows) < 1500


def test_handles_empty_input(documents):
    assert drop_near_duplicates(documents([])).collect() == []


def test_corpus_clusters_match_duckdb(spark, medium_data):
    assert_same_rows(
        text_duplicate_classes(spark, medium_data),
        run_sql(TEXT_DUPLICATE_CLASSES, medium_data),
    )
