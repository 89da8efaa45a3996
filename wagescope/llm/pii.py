"""Finding and redacting personal data, with native expressions only and without a shuffle.

Generators propose overlapping spans. Boosted trees score each from its format and context, and a span is selected if
its calibrated probability reaches the threshold of its kind. Spans that pass a hard check are selected in any case.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    decode,
    element_at,
    encode,
    exists,
    exp,
    explode,
    get,
    greatest,
    least,
    length,
    lit,
    size,
    sort_array,
    struct,
    substring,
    transform,
    upper,
    when,
    xxhash64,
)

from wagescope.llm.array_expressions import let, prefix_scan
from wagescope.llm.calibration import Calibration
from wagescope.llm.pii_candidates import (
    VALIDATED_KINDS,
    KINDS,
    extract_candidates,
    features,
    passes_validation,
)
from wagescope.llm.span_trees import Tree, fit_trees, margin

# The model is fitted on at most this many candidates. Those of every fourth text serve to calibrate it.
TRAINING_CANDIDATES = 50_000
# A missed span weighs this many times as much as a needless redaction.
FALSE_NEGATIVE_COST = 4

# A candidate is right if it shares this much of their joint extent with a labelled span of its kind.
_MIN_OVERLAP = 0.8
_THRESHOLD_GRID = np.linspace(0.05, 0.95, 19)
# In UTF-32 a piece of text is found without counting through what precedes it. Its decoder drops one byte-order mark.
_WIDE_ENCODING = "UTF-32"
_WIDE_BYTES = 4
_WIDE_MARK = b"\x00\x00\xfe\xff"


@dataclass(frozen=True)
class PiiModel:
    """The trees, the calibration of their margin, and for each of ``KINDS`` the probability that selects a span."""

    trees: list[Tree]
    calibration: Calibration
    thresholds: list[float]


def fit_pii_model(
    examples: DataFrame, training_candidates: int = TRAINING_CANDIDATES
) -> PiiModel:
    """Learn from a table of ``text`` and its true ``spans``, an array of ``kind``, ``start`` and ``end``.

    Null stands for the empty text and for no spans. Examples that give no candidate to learn from raise ``ValueError``.
    """
    proposed = examples.select(
        "text",
        "spans",
        explode(extract_candidates(coalesce("text", lit("")))).alias("candidate"),
    )
    candidate = col("candidate")
    described = proposed.where(_is_model_scored(candidate)).select(
        xxhash64("text").alias("draw"),
        candidate["kind"].alias("kind"),
        coalesce(
            exists("spans", lambda span: _matches_span(candidate, span)), lit(False)
        ).alias("label"),
        features(candidate).alias("features"),
    )
    sample = described.orderBy(*described.columns).limit(training_candidates).collect()
    if not any(row.draw % 4 for row in sample):
        raise ValueError("The examples hold too few candidates to learn from.")
    draws, kinds, labels, rows = map(np.array, zip(*sample))
    held_out = draws % 4 == 0

    trees = fit_trees(rows[~held_out], labels[~held_out])
    margins, kinds, labels = (
        sum(tree.predict(rows[held_out]) for tree in trees),
        kinds[held_out],
        labels[held_out],
    )
    calibration = Calibration(intercept=0.0, slope=1.0).fitted(margins, labels)
    probabilities = calibration.probability(margins)
    by_kind = (kinds == kind for kind in range(len(KINDS)))
    thresholds = [
        _min_cost_threshold(probabilities[own], labels[own]) for own in by_kind
    ]
    return PiiModel(trees, calibration, thresholds)


def find_pii(
    docs: DataFrame, model: PiiModel, text: str = "text", output: str = "spans"
) -> DataFrame:
    """Add the spans of each whole text, replacing any column of that name. Null and empty texts have none.

    A span has a ``kind``, a ``start`` and an exclusive ``end`` in code points, and a ``probability``, which is 1 after
    a hard check. Spans come by start, then in the order of ``KINDS``. They may overlap, but a span that the model chose
    is left out if it lies within another. Each row is judged by its text alone.
    """
    return docs.withColumn(output, _detect_spans(coalesce(text, lit("")), model))


def redact_pii(docs: DataFrame, model: PiiModel, text: str = "text") -> DataFrame:
    """Replace each span by its kind, as in ``[EMAIL]``. Overlapping spans are replaced as one, named as the first.

    Texts without spans, null ones included, and all other columns stay as they are.
    """
    original = col(text)

    def redacted(spans: Column) -> Column:
        replaced = let(
            encode(original, _WIDE_ENCODING), lambda wide: _replace(wide, spans)
        )
        return when(size(spans) > 0, replaced).otherwise(original)

    return docs.withColumn(
        text, let(_detect_spans(coalesce(original, lit("")), model), redacted)
    )


def _detect_spans(text: Column, model: PiiModel) -> Column:
    def probability(candidate: Column) -> Column:
        raw = let(features(candidate), lambda values: margin(model.trees, values))
        judged = 1 / (
            1 + exp(-model.calibration.intercept - model.calibration.slope * raw)
        )
        return coalesce(passes_validation(candidate).cast("double"), judged)

    def scored(candidate: Column) -> Column:
        # The fields are in the order that puts a span after all that enclose it.
        return struct(
            candidate["start"].alias("start"),
            (-candidate["end"]).alias("minus_end"),
            _is_model_scored(candidate).alias("judged"),
            (1 - probability(candidate)).alias("doubt"),
            candidate["kind"].alias("kind"),
        )

    def without_enclosed(spans: Column) -> Column:
        def outermost(reach: Column) -> Column:
            return F.filter(
                spans,
                lambda span, n: ~span["judged"]
                | (-span["minus_end"] > _previous_total(reach, n)),
            )

        return let(
            prefix_scan(transform(spans, lambda span: -span["minus_end"]), greatest),
            outermost,
        )

    def by_start_and_kind(span: Column) -> Column:
        named = struct(
            lit(list(KINDS))[span["kind"]].alias("kind"),
            span["start"].alias("start"),
            (-span["minus_end"]).alias("end"),
            (1 - span["doubt"]).alias("probability"),
        )
        return struct(
            span["start"].alias("start"),
            span["kind"].alias("kind"),
            named.alias("span"),
        )

    proposed = transform(extract_candidates(text), scored)
    selected = F.filter(
        proposed, lambda span: 1 - span["doubt"] >= lit(model.thresholds)[span["kind"]]
    )
    return sort_array(
        transform(let(sort_array(selected), without_enclosed), by_start_and_kind)
    )["span"]


def _replace(wide: Column, spans: Column) -> Column:
    def between(start: Column, end: Column) -> Column:
        piece = substring(wide, start * _WIDE_BYTES + 1, (end - start) * _WIDE_BYTES)
        return decode(concat(lit(_WIDE_MARK), piece), _WIDE_ENCODING)

    def assemble(reach: Column) -> Column:
        def up_to_end(span: Column, number: Column) -> Column:
            kept = between(_previous_total(reach, number), span["start"])
            placeholder = concat(lit("["), upper(span["kind"]), lit("]"))
            return when(
                span["start"] >= _previous_total(reach, number),
                concat(kept, placeholder),
            )

        rest = between(element_at(reach, -1), (length(wide) / _WIDE_BYTES).cast("int"))
        return concat(array_join(transform(spans, up_to_end), ""), rest)

    return let(prefix_scan(spans["end"], greatest), assemble)


def _is_model_scored(candidate: Column) -> Column:
    return candidate["kind"] >= len(VALIDATED_KINDS)


def _previous_total(totals: Column, number: Column) -> Column:
    return coalesce(get(totals, number - 1), lit(0))


def _matches_span(candidate: Column, span: Column) -> Column:
    starts = (candidate["start"], span["start"])
    ends = (candidate["end"], span["end"])
    shared = least(*ends) - greatest(*starts)
    joint = greatest(*ends) - least(*starts)
    return (lit(list(KINDS))[candidate["kind"]] == span["kind"]) & (
        shared >= _MIN_OVERLAP * joint
    )


def _min_cost_threshold(probabilities: np.ndarray, labels: np.ndarray) -> float:
    """The middle one of the thresholds at which the errors on held-out candidates cost least."""
    selected = probabilities >= _THRESHOLD_GRID[:, None]
    costs = (selected & ~labels).sum(axis=1) + FALSE_NEGATIVE_COST * (
        ~selected & labels
    ).sum(axis=1)
    cheapest = _THRESHOLD_GRID[costs == costs.min()]
    return float(cheapest[len(cheapest) // 2])
