"""Toxicity scoring with a fuzzy-matching lexicon learned from labelled documents.

1. Select candidate words and stems that are far more frequent in toxic documents than in clean ones.
2. Let each toxic document vote for its top few candidates, so that ordinary words in a heavily duplicated toxic text
   do not become terms. Terms with stronger statistical support get higher weights.
3. Set each term's maximum edit distance from its length, and reduce it if it matches too many benign words.
4. Calibrate the evidence that ``AbuseScorer`` computes from these terms against the labels.
"""

import math
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    count_if,
    desc,
    explode,
    inline,
    lit,
    log,
    log1p,
    when,
    xxhash64,
)

from wagescope.llm.abuse import AbuseScorer, extract_words
from wagescope.llm.calibration import Calibration
from wagescope.llm.lexicon import Lexicon, Term
from wagescope.llm.tasks import WorkerBroadcast, map_texts, text_slices
from wagescope.operators.ranking import top_k
from wagescope.runtime.storage import temporary_tables

# Maximum number of training documents per class (toxic and clean).
TRAINING_DOCUMENTS = 10_000
REJECTION_SCORE = 0.5

# English insults that are included in the lexicon even if no labelled document contains them.
SEED_TERMS = (
    "asshole",
    "bastard",
    "bitch",
    "cretin",
    "dimwit",
    "dumbass",
    "halfwit",
    "imbecile",
    "jackass",
    "scumbag",
)

STEM_LENGTHS = (4, 5, 6, 7, 8)
# Candidate thresholds: the toxic-to-clean frequency ratio (lift) and the log-likelihood ratio (strength).
MIN_LIFT = 20
MIN_STRENGTH = 6.0
HALF_WEIGHT_STRENGTH = 8.0
MAX_CANDIDATES = 50_000
VOTES_PER_DOCUMENT = 3
MIN_VOTES = 2
MAX_TERMS = 2_000

# A term is allowed one more edit at each of these lengths, unless that would match too many benign words to allowlist,
# or benign matches missing from the allowlist are expected in more than the given fraction of clean documents.
EDIT_LENGTHS = (5, 8)
MAX_BENIGN_WORDS = 64
MAX_UNLISTED_SHARE = 5e-4

# Under the prior, a single plain match scores just below the toxicity threshold.
PRIOR = Calibration(intercept=-4.0, slope=5.5)


@dataclass(frozen=True)
class ToxicityModel:
    """An abuse scorer and a calibration that maps ``log1p(evidence)`` to a probability."""

    meter: AbuseScorer
    calibration: Calibration = PRIOR

    def scores(self, texts: pa.StringArray) -> np.ndarray:
        """Return the probability that each text is toxic. ``texts`` must not contain nulls."""
        return self.calibration.probability(np.log1p(self.meter.evidence(texts)))


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    seed_terms: Iterable[str] = SEED_TERMS,
    training_documents: int = TRAINING_DOCUMENTS,
) -> ToxicityModel:
    """Fit a model on the ``text`` of documents whose ``doc_id`` has a ``toxic`` label of 0 or 1.

    Other labels are ignored, and a document with both labels is treated as toxic. Texts are deduplicated. If there are
    no labelled documents, the model falls back to the seed terms and ``PRIOR``.
    """
    with temporary_tables(docs.sparkSession) as store:
        sample = store(_sample_training_docs(docs, labels, training_documents))
        vocabulary = store(_build_vocabulary(sample))
        toxic_count, clean_count = vocabulary.agg(
            F.sum("toxic"), F.sum("clean")
        ).first()
        toxic_share = ((toxic_count or 0) + 1) / (
            (toxic_count or 0) + (clean_count or 0) + 2
        )
        selected = _select_candidates_by_vote(
            sample, _rank_candidates(vocabulary, toxic_share)
        )
        terms = _build_weighted_terms(
            selected, vocabulary.where(_has_min_toxic_lift(toxic_share))
        )
        terms |= {Term(word, _max_edit_distance(word)) for word in seed_terms}
        benign_words = vocabulary.where(
            (col("clean") > 0) & ~_has_min_toxic_lift(toxic_share)
        )
        scorer = _fit_edit_tolerances(
            terms, benign_words, sample.where("NOT toxic").count()
        )

        broadcast = WorkerBroadcast(docs.sparkSession, scorer)
        evidence = map_texts(
            lambda texts: pa.array(broadcast.get().evidence(texts)),
            col("text"),
            "double",
        )
        observations = np.array(
            sorted(sample.select(log1p(evidence), "toxic").collect()), float
        ).reshape(-1, 2)
    return ToxicityModel(scorer, PRIOR.fitted(*observations.T))


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, output_col: str = "score"
) -> DataFrame:
    """Add or replace ``output_col`` with a toxicity score from 0 to 1 for the full ``text``, without a shuffle.

    Scores depend only on the text, so duplicates score the same. Null and empty texts score like texts with no matches.
    """
    return docs.withColumn(output_col, _score_column(docs, model))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = REJECTION_SCORE
) -> DataFrame:
    """Return the rows that score below ``threshold``, with their columns unchanged."""
    return docs.where(_score_column(docs, model) < threshold)


def _score_column(docs: DataFrame, model: ToxicityModel) -> Column:
    broadcast = WorkerBroadcast(docs.sparkSession, model)
    return map_texts(
        lambda texts: pa.array(broadcast.get().scores(texts)), col("text"), "double"
    )


def _sample_training_docs(
    docs: DataFrame, labels: DataFrame, max_per_class: int
) -> DataFrame:
    label = col("toxic").cast("int")
    valid_labels = labels.where(label.isin(0, 1) & col("doc_id").isNotNull())
    doc_labels = valid_labels.groupBy("doc_id").agg((F.max(label) == 1).alias("toxic"))
    class_dfs = (
        doc_labels.where(col("toxic") == is_toxic) for is_toxic in (True, False)
    )
    toxic_df, clean_df = (
        df.orderBy(xxhash64("doc_id"), "doc_id").limit(max_per_class)
        for df in class_dfs
    )
    texts = docs.select("doc_id", "text").join(
        F.broadcast(toxic_df.union(clean_df)), "doc_id"
    )
    return texts.groupBy("text").agg(F.max("toxic").alias("toxic"))


def _build_vocabulary(sample: DataFrame) -> DataFrame:
    """Count the ``toxic`` and ``clean`` documents that contain each word."""
    counts = _count_document_frequencies(sample, lambda words: words).groupBy(
        col("key").alias("word")
    )
    return counts.agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))


def _count_document_frequencies(
    sample: DataFrame, extract_keys: Callable[[set[str]], Iterable[str]]
) -> DataFrame:
    """Return partial per-class counts of the keys extracted from each document's distinct words."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in text_slices(batches, "text"):
            counts = {True: Counter(), False: Counter()}
            for text, is_toxic in zip(
                pc.utf8_lower(texts).to_pylist(), batch["toxic"].to_pylist()
            ):
                counts[is_toxic].update(extract_keys(set(extract_words(text))))
            for is_toxic, key_counts in counts.items():
                doc_freqs = np.fromiter(key_counts.values(), np.int64)
                keys = pa.array(list(key_counts), pa.string())
                yield pa.record_batch(
                    {
                        "key": keys,
                        "toxic": doc_freqs * is_toxic,
                        "clean": doc_freqs * (not is_toxic),
                    }
                )

    return sample.mapInArrow(count_partition, "key string, toxic bigint, clean bigint")


def _has_min_toxic_lift(toxic_share: float) -> Column:
    return col("toxic") / toxic_share >= MIN_LIFT * col("clean") / (1 - toxic_share)


def _explode_term_keys(vocabulary: DataFrame) -> DataFrame:
    """Explode each word into one row per ``key``: the word itself and each of its stems with a trailing ``*``."""
    word = col("word")
    stems = (
        when(F.length(word) >= size, concat(word.substr(1, size), lit("*")))
        for size in STEM_LENGTHS
    )
    return vocabulary.withColumn("key", explode(array(word, *stems))).dropna()


def _rank_candidates(vocabulary: DataFrame, toxic_share: float) -> list[Row]:
    """Rank candidate keys by descending strength. Ties go to whole words, then to longer stems.

    ``new_share`` is the Good-Turing estimate of the toxic rate of unseen words with that key, based on words seen once.
    """
    total = col("toxic") + col("clean")
    unseen_toxic_rate = (count_if((total == 1) & (col("toxic") == 1)) + 1) / (
        count_if(total == 1) + 2
    )
    sums = (F.sum(name).alias(name) for name in ("toxic", "clean"))
    counts = (
        _explode_term_keys(vocabulary)
        .groupBy("key")
        .agg(unseen_toxic_rate.alias("new_share"), *sums)
    )
    llr = sum(
        when(col(name) > 0, col(name) * log(col(name) / (total * share))).otherwise(0.0)
        for name, share in (("toxic", toxic_share), ("clean", 1 - toxic_share))
    )
    candidates = counts.withColumn("strength", llr).where(
        _has_min_toxic_lift(toxic_share) & (llr >= MIN_STRENGTH)
    )
    ranked = candidates.orderBy(
        desc("strength"), col("key").endswith("*"), -F.length("key"), "key"
    )
    return ranked.limit(MAX_CANDIDATES).collect()


def _select_candidates_by_vote(sample: DataFrame, candidates: list[Row]) -> list[Row]:
    keys = [candidate.key for candidate in candidates]
    broadcast = WorkerBroadcast(
        sample.sparkSession, (keys, {key: rank for rank, key in enumerate(keys)})
    )

    def select_top_keys(words: set[str]) -> list[str]:
        ranked_keys, rank_by_key = broadcast.get()
        forms = (
            [word, *(f"{word[:size]}*" for size in STEM_LENGTHS)] for word in words
        )
        best_ranks = {
            min(rank_by_key.get(key, math.inf) for key in word_forms)
            for word_forms in forms
        } - {math.inf}
        return [ranked_keys[rank] for rank in sorted(best_ranks)[:VOTES_PER_DOCUMENT]]

    votes = (
        _count_document_frequencies(sample.where("toxic"), select_top_keys)
        .groupBy("key")
        .agg(F.sum("toxic").alias("votes"))
    )
    selected = dict(
        votes.where(col("votes") >= MIN_VOTES)
        .orderBy(desc("votes"), "key")
        .limit(MAX_TERMS)
        .collect()
    )
    return [candidate for candidate in candidates if candidate.key in selected]


def _build_weighted_terms(candidates: list[Row], toxic_words: DataFrame) -> set[Term]:
    """Build full-weight terms for toxic words matching the candidate keys, and stem terms discounted by ``new_share``.

    Only the keys themselves get an edit tolerance, not the many words that share a stem.
    """
    weights = {
        row.key: row.strength / (row.strength + HALF_WEIGHT_STRENGTH)
        for row in candidates
    }
    matched_df = _explode_term_keys(toxic_words).where(col("key").isin(list(weights)))
    words = matched_df.orderBy(desc("toxic"), "word", "key").limit(MAX_TERMS).collect()
    stems = (row for row in candidates if row.key.endswith("*"))
    return {
        *(
            Term(
                row.word,
                _max_edit_distance(row.word) * (row.word == row.key),
                weight=weights[row.key],
            )
            for row in words
        ),
        *(
            Term(
                row.key[:-1],
                _max_edit_distance(row.key[:-1]),
                True,
                weights[row.key] * row.new_share,
            )
            for row in stems
        ),
    }


def _max_edit_distance(text: str) -> int:
    return sum(len(text) >= length for length in EDIT_LENGTHS)


def _fit_edit_tolerances(
    terms: set[Term], benign_words: DataFrame, num_clean_docs: int
) -> AbuseScorer:
    """Give each term the largest edit distance within the false positive limits, and allowlist its benign matches."""
    sorted_terms = sorted(terms)
    neighbours = {term_id: [] for term_id in range(len(sorted_terms))}
    for row in _find_nearest_benign_words(sorted_terms, benign_words).collect():
        neighbours[row.term].append(row)

    def is_within_limits(term_id: int, edits: int) -> bool:
        matches = [row for row in neighbours[term_id] if row.edits <= edits]
        num_singletons = sum(row.clean == 1 for row in matches)
        return (
            len(matches) <= MAX_BENIGN_WORDS
            and num_singletons <= MAX_UNLISTED_SHARE * num_clean_docs
        )

    tuned_terms = [
        term._replace(
            edits=max(
                (
                    dist
                    for dist in range(term.edits + 1)
                    if is_within_limits(term_id, dist)
                ),
                default=0,
            )
        )
        for term_id, term in enumerate(sorted_terms)
    ]
    # A clean document may quote the term itself. Leave that case to context scoring instead of allowlisting it.
    allowlist = (
        row.word
        for term_id, term in enumerate(tuned_terms)
        for row in neighbours[term_id]
        if row.edits <= term.edits and row.word != term.text
    )
    return AbuseScorer(Lexicon(tuned_terms), allowlist)


def _find_nearest_benign_words(terms: list[Term], benign_words: DataFrame) -> DataFrame:
    """Return the closest benign matches per term index, up to ``MAX_BENIGN_WORDS + 1`` to detect allowlist overflow."""
    broadcast = WorkerBroadcast(
        benign_words.sparkSession,
        (Lexicon(terms), {term: i for i, term in enumerate(terms)}),
    )
    matches_type = pa.list_(pa.struct({"term": pa.int32(), "edits": pa.int32()}))

    def match_words(words: pa.StringArray) -> pa.Array:
        lexicon, term_ids = broadcast.get()
        matches = (lexicon.match(word).items() for word in words.to_pylist())
        return pa.array(
            [[(term_ids[term], edits) for term, edits in pairs] for pairs in matches],
            matches_type,
        )

    match_cols = inline(
        map_texts(match_words, col("word"), "array<struct<term: int, edits: int>>")
    )
    order = ["edits", desc("clean"), "word"]
    return top_k(
        benign_words.select("word", "clean", match_cols),
        order,
        MAX_BENIGN_WORDS + 1,
        by=["term"],
    )
