"""Each stage of the pipeline acts on what the one before it kept. The planted documents are made up for the test."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.llm.brute_force import checked_spans

BASE_TEXT = " ".join(f"river{i}" for i in range(200))
INJECTED_DOCS = {
    5000: BASE_TEXT,
    5001: BASE_TEXT.replace("river100 ", "brook "),
    5002: "you imbecile, you utter cretin",
    5003: "write to ann@example.com today",
    5004: None,
    5005: "",
}


@pytest.fixture
def data_folder(data_root, tmp_path):
    """Return a factory that builds a data directory with the sample labels and a transformed documents table."""

    def create_data_dir(transform):
        docs = pq.read_table(data_root / "sf0.01" / "documents.parquet")
        pq.write_table(transform(docs), tmp_path / "documents.parquet")
        (tmp_path / "labels.parquet").symlink_to(
            data_root / "sf0.01" / "labels.parquet"
        )
        return str(tmp_path)

    return create_data_dir


def with_planted(docs):
    rows = [
        {"doc_id": doc_id, "text": text}
        for doc_id, text in [*INJECTED_DOCS.items(), (5000, BASE_TEXT), (None, "no id")]
    ]
    docs = pa.concat_tables([docs, pa.Table.from_pylist(rows, docs.schema)])
    return docs.append_column("score", docs["lang"]).append_column("kept", docs["lang"])


def test_pipeline_removes_toxic_documents_duplicates_and_pii(
    spark, data_root, data_folder, codec
):
    ids_by_doc = {}
    for piece in (
        corpus_pipeline.run(spark, data_folder(with_planted)).orderBy("start").collect()
    ):
        ids_by_doc.setdefault(piece.doc_id, []).extend(piece.ids)
    texts = dict(
        zip(
            ids_by_doc,
            codec.decode(
                pa.array([ids[:-1] for ids in ids_by_doc.values()])
            ).to_pylist(),
        )
    )

    expected = [BASE_TEXT, None, None, "write to [EMAIL] today", "", "", "no id"]
    assert [texts.get(doc_id) for doc_id in [*INJECTED_DOCS, None]] == expected
    assert not any(map(checked_spans, texts.values()))
    labels = pq.read_table(data_root / "sf0.01" / "labels.parquet").to_pandas()
    retained_by_label = labels.doc_id.isin(texts).groupby(labels.toxic)
    # Allow four false negatives: 4 of the 51 toxic documents are junk text with no insults remaining.
    assert retained_by_label.sum()[1] <= 4 and retained_by_label.mean()[0] > 0.8


def test_every_stage_handles_empty_input(spark, data_folder):
    data_dir = data_folder(lambda docs: docs.slice(0, 0))
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    results = [stage(spark, docs, data_dir) for _, stage in corpus_pipeline.STAGES]
    assert [result.dtypes for result in results[:-1]] == [docs.dtypes] * 3
    assert all(result.isEmpty() for result in results)
