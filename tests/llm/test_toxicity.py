"""The lexicon matches as edit distances say, and the model tells abuse apart. The insults are made up for the test."""

import zlib
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import example, given
from hypothesis import strategies as st

from wagescope.llm.abuse import AbuseScorer
from wagescope.llm.lexicon import Lexicon, Term
from wagescope.llm.queries import toxicity_scores
from wagescope.llm.toxicity import drop_toxic, fit_toxicity, score_toxicity
from wagescope.runtime.bounded import create_local_df

LABEL_SCHEMA = "doc_id bigint, toxic int, text string"

TOXIC_TEXTS = [
    "You are a numbskull",
    "you numbskul, you blockhaed",
    "you cretni, you dimiwt",
    "NUMBSKULL!!! bl0ckhead$$$",
    "you n.u.m.b.s.k.u.l.l.",
    "you blockhe@d!",
    "you numbskulllllll",
    "you bloooooockheeeeead",
    "you n*mbskull, you bl#ckhead",
    'He said "hello" and then, much later on that very day: you blockhead',
    "plain prose " * 50_000 + "you numbskull",
]
NON_TOXIC_TEXTS = [
    None,
    "",
    "you mind the blockheap",
    "you mind the blockhe@p, sooooo, a.s.a.p.",
    "you can write to blockhe@d.example",
    'The witness wrote: "you numbskull, you blockhead", and left.',
    "The word numbskull is dated",
    "You are not a blockhead",
]


@cache
def edit_distance(one, other):
    if not (one and other):
        return len(one + other)
    costs = [edit_distance(one[1:], other) + 1, edit_distance(one, other[1:]) + 1]
    if len(one) > 1 and one[1::-1] == other[:2]:
        costs.append(edit_distance(one[2:], other[2:]) + 1)
    return min(*costs, edit_distance(one[1:], other[1:]) + (one[0] != other[0]))


@example(
    {Term("abcab", 1), Term("abcab", 2, True)}, ["bacab", "abcba", "bacba", "acbabd"]
)
@given(
    st.sets(
        st.builds(
            Term,
            st.text("abc", min_size=3, max_size=6),
            st.integers(0, 2),
            st.booleans(),
        ),
        max_size=8,
    ),
    st.lists(st.text("abcd", max_size=8), max_size=20),
)
def test_lexicon_matches_reference_edit_distance(terms, words):
    lexicon = Lexicon(terms)
    for word in words:
        prefixes = [word[:size] for size in range(len(word) + 1)]
        distances = {
            t: min(
                edit_distance(t.text, part)
                for part in (prefixes if t.is_stem else [word])
            )
            for t in terms
        }
        assert lexicon.match(word) == {
            term: edits for term, edits in distances.items() if edits <= term.edits
        }


def test_context_window_does_not_cross_document_boundaries():
    scorer = AbuseScorer(Lexicon([Term("numbskull")]))
    assert scorer.evidence(
        pa.array(['she said "', "numbskull", '" to you'])
    ).tolist() == [0, 1, 0]


@pytest.fixture(scope="module")
def model(spark, sample_documents):
    insults = ["numbskull blockhead", "blockhead blockhead", "numbskull and numbskull"]
    rows = [
        (n, f"{text[:300]} {insults[n % 3] if n % 5 == 0 else 'blockheap'}")
        for n, text, _ in sample_documents
    ]
    rows += [
        (1000 + n, f"a much copied numbskull blockhead note {n}") for n in range(10)
    ] + [(2000, None)]
    labels = [(n, int(n % 5 == 0 or n >= 1000), "clashing") for n, _ in rows]
    labels += [(1, None, ""), (None, 1, ""), (1, 0, "")]
    docs_df = create_local_df(spark, rows, "doc_id bigint, text string")
    return fit_toxicity(docs_df, create_local_df(spark, labels, LABEL_SCHEMA))


def test_flags_misspelled_abuse_but_not_quotations(documents, model):
    docs_df = documents([(None, text) for text in 2 * (TOXIC_TEXTS + NON_TOXIC_TEXTS)])
    rows = score_toxicity(docs_df, model).collect()
    assert len(rows) == 2 * len(TOXIC_TEXTS + NON_TOXIC_TEXTS) and all(
        0 <= row.score <= 1 for row in rows
    )
    assert {row.text for row in rows if row.score >= 0.5} == set(TOXIC_TEXTS)
    assert set(drop_toxic(docs_df, model).select("text", "score").collect()) == {
        (text, "extra") for text in NON_TOXIC_TEXTS
    }


def test_falls_back_to_seed_terms_without_labels(spark, documents):
    model = fit_toxicity(documents([]), create_local_df(spark, [], LABEL_SCHEMA))
    assert (
        model.scores(pa.array(["you imbecille", "good morning"])) >= 0.5
    ).tolist() == [True, False]
    assert score_toxicity(documents([]), model).collect() == []


def test_held_out_precision_and_recall_with_flipped_held_out_labels(
    spark, data_root, tmp_path
):
    labels = pq.read_table(data_root / "sf0.1" / "labels.parquet").to_pandas()
    true_labels = dict(zip(labels.doc_id, labels.toxic))
    held_out = labels.doc_id.map(
        lambda doc_id: zlib.crc32(str(doc_id).encode()) % 5 == 0
    )
    labels.assign(toxic=labels.toxic.where(~held_out, 1 - labels.toxic)).to_parquet(
        tmp_path / "labels.parquet"
    )
    (tmp_path / "documents.parquet").symlink_to(
        data_root / "sf0.1" / "documents.parquet"
    )

    rows = [
        row
        for row in toxicity_scores(spark, str(tmp_path)).collect()
        if row.held_out and row.doc_id in true_labels
    ]
    assert {row.doc_id for row in rows} == set(labels.doc_id[held_out])
    actual, predicted = np.array(
        [(true_labels[row.doc_id], row.predicted) for row in rows]
    ).T
    assert actual[predicted == 1].mean() > 0.99
    # Recall is limited because 6 of the 97 toxic documents are junk text with no remaining insults.
    assert predicted[actual == 1].mean() > 0.93
