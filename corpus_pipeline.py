"""Corpus preprocessing pipeline: toxicity filtering, near-duplicate removal, PII redaction and sequence packing."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from wagescope.llm.bpe import Codec
from wagescope.llm.mixture import pack_mixture
from wagescope.llm.near_duplicates import drop_near_duplicates
from wagescope.llm.pii import fit_pii_model, redact_pii
from wagescope.llm.pii_examples import example_sentences
from wagescope.llm.queries import END_ID, TRAINING_TOKENIZER, read_corpus_table
from wagescope.llm.toxicity import drop_toxic, fit_toxicity
from wagescope.runtime.storage import store, temporary_tables


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a toxicity classifier on the labelled documents in `sf_dir` and drop the documents it flags."""
    model = fit_toxicity(
        read_corpus_table(spark, sf_dir, "documents"),
        read_corpus_table(spark, sf_dir, "labels"),
    )
    return drop_toxic(docs, model)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document per cluster (Jaccard similarity >= 0.8 on five-word shingles) and all empty texts."""
    return drop_near_duplicates(docs)


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholders and recompute `n_chars`. No rows are dropped, and nulls are preserved."""
    redacted_df = redact_pii(docs, fit_pii_model(example_sentences(spark)))
    return redacted_df.withColumn("n_chars", length("text").cast("bigint"))


def pack_windows(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack tokenized document pieces into windows that mix sources evenly. Empty texts yield only the EOS token."""
    return pack_mixture(docs, Codec.load(TRAINING_TOKENIZER), end_id=END_ID)


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("personal_data", redact_personal_data),
    ("packing", pack_windows),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `sf_dir`, materializing each output to shared storage and retaining only the last."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    *cleaning_stages, (_, last_stage) = STAGES
    with temporary_tables(spark) as materialize:
        for _, stage in cleaning_stages:
            docs = materialize(stage(spark, docs, sf_dir))
        return store(last_stage(spark, docs, sf_dir))
