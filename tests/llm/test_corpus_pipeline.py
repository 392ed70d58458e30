"""The document pipeline end to end: what goes, what stays, and columns between stages."""

from __future__ import annotations

import pytest

import corpus_pipeline


def test_stages_on_small_rows(spark):
    """Invented texts: a clean one, copies of it, a repetitive one and one with a phone number."""
    clean = " ".join(f"word{i}" for i in range(300))
    near = clean.replace("word150", "other")
    docs = spark.createDataFrame(
        [(1, clean, None), (2, clean.replace(" ", "  "), "x"), (3, near, "x"), (4, "again and " * 200, "x"), (5, None, "x"),
         (6, " ".join(f"term{i}" for i in range(100)) + " +1 (212) 555-0187", "x")],
        "doc_id long, text string, kept string")
    left = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, "")
        assert docs.columns == ["doc_id", "text", "kept"]
        left.append(sorted(r.doc_id for r in docs.collect()))
    assert left == [[1, 2, 3, 6], [2, 3, 6], [2, 6], [2, 6]]
    assert "555-0187" not in docs.where("doc_id = 6").first().text
    assert sorted(r.doc_id for r in corpus_pipeline.pack_sequences(spark, docs, "").collect()) == [2, 6]


@pytest.mark.parametrize("ids", [[], [None, None]])
def test_empty_and_null_tables(spark, ids):
    docs = spark.createDataFrame([(i, None) for i in ids], "doc_id long, text string")
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, "")
        assert docs.count() == 0


def test_corpus_keeps_clean_documents(spark, sf_dir):
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    kept = corpus_pipeline.quality_rules(spark, docs, sf_dir).join(labels, "doc_id")
    good = docs.join(labels, "doc_id").where("quality = 1 and size(split(trim(text), '[ \n]+')) >= 50").count()
    assert kept.where("quality = 1").count() >= 0.97 * good
    assert corpus_pipeline.run(spark, sf_dir).count() > 0
