"""Tests that mixture packing matches sequential deficit round-robin scheduling and preserves every token."""

import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from wagescope.llm import mixture
from wagescope.llm.mixture import DeficitRoundRobin, assemble_windows, pack_mixture
from wagescope.llm.queries import mixture_pieces


def simulate_deficit_round_robin(totals, quanta):
    """Return (queue, token index) pairs in scheduling order, tracking one deficit counter per queue."""
    deficits = [0.0] * len(totals)
    served = [0] * len(totals)
    stream = []
    while served != list(totals):
        for queue, quantum in enumerate(quanta):
            deficits[queue] += quantum
            while deficits[queue] >= 1 and served[queue] < totals[queue]:
                stream.append((queue, served[queue]))
                deficits[queue] -= 1
                served[queue] += 1
    return stream


@settings(deadline=None)
@given(
    st.lists(
        st.tuples(st.integers(1, 60), st.integers(1, 160).map(lambda n: n / 16)),
        min_size=1,
        max_size=5,
    )
)
def test_positions_match_sequential_simulation(queues):
    totals, quanta = map(np.array, zip(*queues))
    queue, token = np.array(simulate_deficit_round_robin(totals, quanta)).T
    assert DeficitRoundRobin(totals, quanta).position(queue, token).tolist() == list(
        range(totals.sum())
    )


def assert_contiguous(pieces, window_size):
    position = 0
    for piece in sorted(pieces, key=lambda piece: (piece.sequence_id, piece.offset)):
        assert (piece.sequence_id, piece.offset) == divmod(position, window_size)
        assert 0 < piece.length <= window_size - piece.offset
        position += piece.length


def assert_complete(pieces, rows, expected_ids):
    actual = Counter(
        (p.doc_id, p.doc_tokens, *entry)
        for p in pieces
        for entry in enumerate(p.ids, p.start)
    )
    encoded = ((doc_id, expected_ids(text)) for doc_id, text, _ in rows)
    assert actual == Counter(
        (doc_id, len(ids), *entry)
        for doc_id, ids in encoded
        for entry in enumerate(ids)
    )


def tokens_by_window(pieces):
    windows = defaultdict(Counter)
    for piece in pieces:
        windows[piece.sequence_id][piece.source] += piece.length
    return [windows[sequence_id] for sequence_id in range(len(windows))]


def test_windows_match_source_proportions_regardless_of_partitioning(
    documents, odd_documents, codec, expected_ids, monkeypatch
):
    monkeypatch.setattr(mixture, "STRETCH_TOKENS", 2_000)
    pieces, repartitioned = (
        pack_mixture(documents(odd_documents, n), codec, end_id=1, window=512).collect()
        for n in (1, 5)
    )
    assert sorted(map(str, pieces)) == sorted(map(str, repartitioned))
    assert_contiguous(pieces, 512)
    assert_complete(pieces, odd_documents, expected_ids)

    windows = tokens_by_window(pieces)
    tokens_by_source = sum(windows, Counter())
    targets = {
        source: 512 * count / tokens_by_source.total()
        for source, count in tokens_by_source.items()
    }
    errors = np.array(
        [
            [window[source] - target for source, target in targets.items()]
            for window in windows[:-1]
        ]
    )
    assert np.abs(errors).mean() < 1
    assert np.abs(errors.cumsum(axis=0)).max() < len(tokens_by_source)


def test_respects_weights_until_source_is_exhausted(documents, codec, expected_ids):
    rows = [
        (doc_id, "some words " * 20, "code" if doc_id % 2 else "web")
        for doc_id in range(60)
    ]
    pieces_df = pack_mixture(
        documents(rows), codec, end_id=1, window=100, weights={"code": 0.75}
    )
    windows = tokens_by_window(pieces_df.collect())
    assert windows[:16] == [{"code": 75, "web": 25}] * 16
    assert windows[17:-1] == [{"web": 100}] * 8
    assert_complete(pieces_df.collect(), rows, expected_ids)

    sequences = (
        assemble_windows(pieces_df, pad_id=0, window=100)
        .orderBy("sequence_id")
        .collect()
    )
    assert [len(row.input_ids) for row in sequences] == [100] * 26
    assert [row.input_ids.count(0) for row in sequences] == [0] * 25 + [80]


def test_small_sources_share_a_queue(documents, codec, expected_ids, monkeypatch):
    monkeypatch.setattr(mixture, "SOURCE_QUEUES", 4)
    rows = [
        (0, "long text " * 900, "hot"),
        *((doc_id, "short one", f"site{doc_id}") for doc_id in range(1, 40)),
    ]
    pieces = pack_mixture(documents(rows), codec, end_id=1, window=32).collect()
    assert_contiguous(pieces, 32)
    assert_complete(pieces, rows, expected_ids)


@pytest.mark.parametrize("weights", [{"web": 0}, {"web": 0.8, "code": 0.3}, {"web": 1}])
def test_rejects_invalid_weights(documents, codec, weights):
    with pytest.raises(ValueError, match="[Ww]eights"):
        pack_mixture(
            documents([(1, "a", "web"), (2, "b", "code")], 1),
            codec,
            end_id=1,
            weights=weights,
        )


def test_handles_empty_input(documents, codec):
    assert pack_mixture(documents([]), codec, end_id=1).collect() == []


def test_corpus_checksums_match_reference(
    spark, data_root, sample_documents, expected_ids
):
    ids_by_doc = {
        doc_id: np.array(expected_ids(text), "<u4")
        for doc_id, text, _ in sample_documents
    }
    pieces = mixture_pieces(spark, str(data_root / "sf0.001")).collect()
    assert_contiguous(pieces, 2048)
    assert sum(piece.length for piece in pieces) == sum(map(len, ids_by_doc.values()))
    assert all(
        p.ids_crc32 == zlib.crc32(ids_by_doc[p.doc_id][p.start : p.start + p.length])
        for p in pieces
    )


def test_token_ids_are_not_shuffled_and_cross_python_boundary_once(
    spark, data_root, capsys
):
    mixture_pieces(spark, str(data_root / "sf0.001")).explain()
    downstream_plan, _, upstream_plan = capsys.readouterr().out.partition("MapInArrow")
    assert "Python" not in downstream_plan
    assert (
        "Exchange" in upstream_plan and "ids#" not in upstream_plan.partition("\n")[2]
    )


def test_binary_ids_match_array_ids_regardless_of_section_size(
    documents, odd_documents, codec, monkeypatch
):
    array_pieces = pack_mixture(documents(odd_documents), codec, end_id=1).collect()
    monkeypatch.setattr(mixture, "_SECTION_TOKENS", 300)
    binary_pieces = pack_mixture(
        documents(odd_documents), codec, end_id=1, ids_as_bytes=True
    ).collect()
    expected = Counter(
        (*piece[:-1], np.array(piece.ids, "<u4").tobytes()) for piece in array_pieces
    )
    assert (
        Counter((*piece[:-1], bytes(piece.ids)) for piece in binary_pieces) == expected
    )
