"""Tests for PII detection and redaction. All addresses, numbers, keys and names are synthetic."""

import hashlib
import random
import re

import numpy as np
import pytest
from pyspark.sql.functions import col

from tests.llm.brute_force import checked_spans
from wagescope.llm.pii import find_pii, fit_pii_model, redact_pii
from wagescope.llm.pii_candidates import VALIDATED_KINDS
from wagescope.llm.pii_examples import example_sentences
from wagescope.llm.queries import personal_data_spans
from wagescope.llm.span_trees import fit_trees, margin
from wagescope.runtime.bounded import create_local_df

EDGE_CASE_FRAGMENTS = [
    *"..--  @+()_%a09é😀\n",
    "255",
    "256",
    "007",
    "1.2.3",
    "a@b.c",
    "4111111111111111",
    "+49 30 1234567",
]

REDACTIONS = {
    "😀 mail ann@example.com now": "😀 mail [EMAIL] now",
    "﻿rené.9@example.org﻿ or 10.0.0.1": "﻿[MAILBOX]﻿ or [IP]",
    "write to ann [at] example [dot] com": "write to [MAILBOX]",
    "+1 (555) 010-4477 and (555) 010-9988": "[PHONE] and [LOCAL_PHONE]",
    "call me on 0301234567.": "call me on [LOCAL_PHONE].",
    "4111 1111 1111 1111": "[CARD]",
    "7 77 777 4111111111111111": "7 77 777 [CARD_NUMBER]",
    "card number 4111111111111112": "card number [CARD_NUMBER]",
    "SSN 078-05-1120, born on 1980-04-12": "SSN [NATIONAL_ID], born on [BIRTH_DATE]",
    "pay to DE89 3704 0044 0532 0130 00": "pay to [BANK_ACCOUNT]",
    'token = "0f1e2d3c4b5a69788796a5b4c3d2e1f00f1e2d3c"': 'token = "[SECRET]"',
    "Dr. Ann Example lives at 12 Sample Street": "Dr. [PERSON] lives at [STREET_ADDRESS]",
}
NON_PII_TEXTS = [
    None,
    "",
    "Licensed under the Apache License, Version 2.0.",
    "order 4111111111111112 came on 2021-04-12 at 10:45:00",
    "just 9807915762804490 and 300.1.2.3 in a text",
    "commit 0f1e2d3c4b5a69788796a5b4c3d2e1f00f1e2d3c",
    "some 1234567890 bytes",
]


@pytest.fixture(scope="module")
def model(spark):
    return fit_pii_model(example_sentences(spark))


def validated_spans(spans):
    return [
        (span.kind, span.start, span.end)
        for span in spans
        if span.kind in VALIDATED_KINDS
    ]


def test_validated_spans_match_regex_reference(documents, odd_documents, model):
    rng = random.Random(0)
    texts = [
        "".join(rng.choices(EDGE_CASE_FRAGMENTS, k=rng.randint(1, 25)))
        for _ in range(3000)
    ]
    rows = find_pii(
        documents([*odd_documents, (0, "a@b.c_d@e.f"), *enumerate(texts)]), model
    ).collect()
    assert len(rows) == len(odd_documents) + 3001
    assert [validated_spans(row.spans) for row in rows] == [
        checked_spans(row.text) for row in rows
    ]


def test_redacts_pii_and_preserves_other_text(documents, model):
    expected = REDACTIONS | {text: text for text in NON_PII_TEXTS}
    rows = sorted(redact_pii(documents(list(enumerate(expected))), model).collect())
    assert [(row.text, row.spans) for row in rows] == [
        (text, "extra") for text in expected.values()
    ]


def test_recall_and_false_positive_rate_on_held_out_sentences(spark, model):
    rows = find_pii(
        example_sentences(spark, 1500, seed=99), model, output="found"
    ).collect()
    positives = [row for row in rows if row.spans]
    negatives = [row for row in rows if not row.spans]
    covered = [
        any(
            s.start <= row.spans[0].start and s.end >= row.spans[0].end
            for s in row.found
        )
        for row in positives
    ]
    assert np.mean(covered) > 0.97
    assert (
        np.mean([len(row.found) > len(validated_spans(row.found)) for row in negatives])
        < 0.03
    )


def test_handles_very_long_texts(documents, model):
    texts = [
        "a" * 500_000,
        "1" * 300_000,
        "1 " * 100_000,
        "a." * 100_000,
        "é ann@example.com " * 10_000,
    ]
    rows = sorted(redact_pii(documents(list(enumerate(texts))), model).collect())
    assert [row.text for row in rows] == [*texts[:-1], "é [EMAIL] " * 10_000]


def test_native_margin_expression_matches_tree_predictions(spark):
    features = np.random.default_rng(0).integers(0, 6, (400, 3)).astype(float)
    labels = (features[:, 0] > 2) ^ (features[:, 1] > 3)
    trees = fit_trees(features, labels)
    df = create_local_df(
        spark, list(enumerate(features.tolist())), "number int, features array<double>"
    )
    margins = [
        value
        for _, value in sorted(
            df.select("number", margin(trees, col("features"))).collect()
        )
    ]
    assert margins == pytest.approx(sum(tree.predict(features) for tree in trees))
    assert (np.array(margins) > 0).tolist() == labels.tolist()


def test_empty_input_is_accepted_for_redaction_but_rejected_for_training(
    spark, documents, model
):
    assert redact_pii(documents([]), model).collect() == []
    with pytest.raises(ValueError, match="too few"):
        fit_pii_model(example_sentences(spark, 0))


def test_corpus_spans_match_reference_without_udfs_or_shuffles(
    spark, data_root, sample_documents, capsys
):
    result_df = personal_data_spans(spark, str(data_root / "sf0.001"))
    result_df.explain()
    assert not re.search("Python|Arrow|Pandas|Exchange", capsys.readouterr().out)
    rows_by_id = {row.doc_id: row for row in result_df.collect()}
    for doc_id, text, _ in sample_documents:
        expected_spans = [":".join(map(str, span)) for span in checked_spans(text)]
        counts = [
            sum(span.startswith(kind) for span in expected_spans)
            for kind in VALIDATED_KINDS
        ]
        assert rows_by_id[doc_id][1:6] == (
            *counts,
            hashlib.sha256(",".join(expected_spans).encode()).hexdigest(),
        )
        assert set(expected_spans) <= set(rows_by_id[doc_id].spans.split(","))
