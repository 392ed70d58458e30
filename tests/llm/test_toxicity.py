"""Toxicity scores: held-out quality, calibration range and single features on invented texts."""

from __future__ import annotations

import numpy as np

from marketlens.llm import queries, toxicity


def area_under_curve(scores, labels):
    scores, labels = np.array(scores), np.array(labels)
    above = (scores[labels == 1][:, None] > scores[labels == 0]).mean()
    return above + 0.5 * (scores[labels == 1][:, None] == scores[labels == 0]).mean()


def test_held_out_quality(spark, large_dir):
    labels = spark.read.parquet(f"{large_dir}/labels.parquet")
    found = queries.toxicity_scores(spark, large_dir)
    assert found.count() == spark.read.parquet(f"{large_dir}/documents.parquet").count()
    rows = found.join(labels, "doc_id").where("held_out and toxic is not null").collect()
    assert area_under_curve([r.score for r in rows], [r.toxic for r in rows]) >= 0.95
    caught = [r.predicted for r in rows if r.toxic]
    wrong = [r.predicted for r in rows if not r.toxic]
    assert np.mean(caught) >= 0.9 and np.mean(wrong) <= 0.03
    assert all(0 <= r.score <= 1 for r in rows)


def test_features(spark):
    texts = ["You are an idiot", "1d10t! and i.d.i.o.t and idiooooot", "a fine day", None, "", "HELLO there!!", "idiot " * 20_000]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, features string")
    rows = [dict(zip(toxicity.FEATURES, r.features, strict=True)) for r in
            toxicity.with_features(docs, frozenset({"idiot"})).orderBy("doc_id").collect()]
    assert rows[0]["plain"] == rows[0]["addressed"] == 0.25
    assert (rows[1]["plain"], rows[1]["disguised"]) == (0, 0.6)
    assert rows[2]["hits"] == rows[3]["hits"] == rows[4]["words"] == 0
    assert rows[5]["capitals"] == 0.5 and rows[5]["punctuation"] > 0
    assert rows[6]["plain"] == 1


def test_words_common_to_both_labels_stay_out(spark):
    rows = [("bad word here", 1), ("good word here", 0)] * 20
    sample = spark.createDataFrame(rows, "text string, label int")
    assert toxicity.learn_lexicon(sample) == {"bad"}
    assert toxicity.learn_lexicon(sample.limit(0)) == frozenset()


def test_one_label_or_none_scores_zero(spark):
    sample = spark.createDataFrame([(i, "some text", 0) for i in range(40)], "doc_id long, text string, label int")
    for rows in (sample, sample.limit(0)):
        scores = toxicity.score_texts(sample, toxicity.fit(rows)).select("score").distinct().collect()
        assert [r.score for r in scores] == [0.0]
    assert toxicity.score_texts(sample.limit(0), toxicity.fit(sample)).count() == 0
