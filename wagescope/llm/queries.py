"""Queries that run each operator on a full table in a data directory, using production settings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    length,
    sha2,
    size,
    transform,
)

from wagescope.llm.bpe import Codec, decode_ids, encode_texts, ids_to_bytes
from wagescope.llm.embedding_duplicates import embedding_duplicate_classes
from wagescope.llm.main_text import extract_main_text, fit_token_weights
from wagescope.llm.mixture import pack_mixture
from wagescope.llm.near_duplicates import near_duplicate_classes
from wagescope.llm.neighbour_search import build_index, nearest_neighbours
from wagescope.llm.page_examples import example_pages
from wagescope.llm.pii import find_pii, fit_pii_model
from wagescope.llm.pii_candidates import VALIDATED_KINDS
from wagescope.llm.pii_examples import example_sentences
from wagescope.llm.tasks import use_small_batches
from wagescope.llm.token_shards import read_token_shards, write_token_shards
from wagescope.llm.toxicity import REJECTION_SCORE, fit_toxicity, score_toxicity
from wagescope.llm.warc import read_warc, write_warc
from wagescope.runtime.storage import new_run_path
from wagescope.sources.tables import read_table

TRAINING_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"
PAD_ID, END_ID = 0, 1

NEAR_DUPLICATE_THRESHOLD = 0.85
NEIGHBOURS = 20
QUERY_ID_STRIDE = 20
FOLDS = 5


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with large rows and configure the session to use small Arrow batches."""
    use_small_batches(spark)
    return read_table(spark, data_dir, name)


def packed_token_sequences(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all documents to binary shards using best-fit packing, then read the sequences back."""
    shard_dir = output_dir or new_run_path(spark, "token-shards")
    docs = read_corpus_table(spark, data_dir, "documents")
    manifest = write_token_shards(
        docs, Codec.load(TRAINING_TOKENIZER), shard_dir, end_id=END_ID, pad_id=PAD_ID
    )
    return read_token_shards(manifest, shard_dir)


def text_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate cluster and flag the one to keep per cluster."""
    return near_duplicate_classes(
        read_corpus_table(spark, data_dir, "documents"), NEAR_DUPLICATE_THRESHOLD
    )


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all embeddings for the top 20 by inner product, querying with each one whose id is a multiple of 20."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    queries = embeddings.where(col("vec_id") % QUERY_ID_STRIDE == 0)
    return nearest_neighbours(build_index(embeddings), queries, NEIGHBOURS)


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest of those that passed rule-based validation."""
    docs = find_pii(
        read_corpus_table(spark, data_dir, "documents"),
        fit_pii_model(example_sentences(spark)),
    )
    return docs.select(
        "doc_id",
        *(
            size(_filter_spans_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in VALIDATED_KINDS
        ),
        sha2(_format_spans(_filter_spans_by_kind(*VALIDATED_KINDS)), 256).alias(
            "base_sha256"
        ),
        _format_spans(col("spans")).alias("spans"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity, using a model trained with one fifth of the labels held out."""
    docs, labels = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    held_out = crc32(col("doc_id").cast("string")) % FOLDS == 0
    scored = score_toxicity(
        docs.select("doc_id", "text"), fit_toxicity(docs, labels.where(~held_out))
    )
    predicted = (col("score") >= REJECTION_SCORE).cast("int")
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def archived_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all pages to WARC files, read them back through the index, and return each record's metadata."""
    warc_dir = output_dir or new_run_path(spark, "warc")
    records = read_warc(
        write_warc(read_corpus_table(spark, data_dir, "pages"), warc_dir), warc_dir
    )
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def mixture_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into context windows that mix the sources evenly, and return each segment's position."""
    docs = read_corpus_table(spark, data_dir, "documents")
    segments = pack_mixture(
        docs, Codec.load(TRAINING_TOKENIZER), end_id=END_ID, ids_as_bytes=True
    )
    checksum = crc32("ids").alias("ids_crc32")
    return segments.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "source",
    )


def token_round_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every document, and return digests of its token ids and decoded text."""
    codec = Codec.load(WORD_TOKENIZER)
    docs = decode_ids(
        encode_texts(read_corpus_table(spark, data_dir, "documents"), codec), codec
    )
    return docs.select(
        "doc_id",
        size("ids").cast("bigint").alias("n_tokens"),
        sha2(ids_to_bytes("ids"), 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every page."""
    pages = extract_main_text(
        read_corpus_table(spark, data_dir, "pages"),
        fit_token_weights(example_pages(spark)),
    )
    return pages.select(
        "page_id", "url", "text", length("text").cast("bigint").alias("n_chars")
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's near-duplicate cluster within its label, and its degree in the similarity graph."""
    return embedding_duplicate_classes(read_corpus_table(spark, data_dir, "embeddings"))


def _filter_spans_by_kind(*kinds: str) -> Column:
    return F.filter("spans", lambda span: span["kind"].isin(*kinds))


def _format_spans(spans: Column) -> Column:
    entries = transform(
        spans, lambda span: concat_ws(":", span["kind"], span["start"], span["end"])
    )
    return array_join(entries, ",")
