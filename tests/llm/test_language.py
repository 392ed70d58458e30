"""Language labels: held-out accuracy, mixed texts, and the Viterbi search against brute force."""

from __future__ import annotations

from itertools import product

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from marketlens.llm import language, queries
from marketlens.llm.sampling import labelled_sample


@settings(max_examples=60, deadline=None)
@given(st.lists(st.integers(0, 5), min_size=1, max_size=4), st.integers(0, 2**32 - 1))
def test_best_labels(lengths, seed):
    scores = np.random.default_rng(seed).integers(-5, 5, (sum(lengths), 3)).astype(np.float32)
    counts = np.array(lengths)
    got = np.split(language.best_labels(scores, counts, 2.5), np.cumsum(counts)[:-1])

    def value(own, labels):
        return sum(own[i, k] for i, k in enumerate(labels)) - 2.5 * sum(a != b for a, b in zip(labels, labels[1:], strict=False))

    for own, labels in zip(np.split(scores, np.cumsum(counts)[:-1]), got, strict=True):
        assert np.isclose(value(own, labels.tolist()), max(value(own, x) for x in product(range(3), repeat=len(own))))


def test_held_out_accuracy(spark, sf_dir):
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    rows = queries.languages(spark, sf_dir).join(docs, "doc_id").where("held_out and lang is not null and text rlike '[a-z]'").collect()
    assert len(rows) > 100
    assert np.mean([r.lang == r.lang_pred for r in rows]) >= 0.97
    assert all(0 <= r.score <= 1 for r in rows)


def test_mixed_and_odd_texts(spark):
    """Short invented training texts in three languages and two scripts."""
    english = "the cat and the dog went out with their friends to the house on the hill " * 4
    german = "der hund und die katze gingen mit ihren freunden durch das haus auf dem berg " * 4
    russian = "кошка и собака пошли с друзьями к дому на горе " * 4
    sample = spark.createDataFrame([(english, "en"), (german, "de"), (russian, "ru")], "text string, label string")
    model = language.fit(sample)
    texts = [english + german[:150], "дом", None, "", "12 34 !!", "the Haus", russian + "x" * 100_000]
    docs = spark.createDataFrame([(i, t, 0.5) for i, t in enumerate(texts)], "doc_id long, text string, score double")
    rows = language.label_languages(docs, model).orderBy("doc_id").collect()
    assert [s.language for s in rows[0].spans] == ["en", "de"]
    assert rows[0].spans[1].first_word == len(english.split())
    assert [r.language for r in rows[1:5]] == ["ru", "und", "und", "und"]
    assert [r.score for r in rows[2:5]] == [0, 0, 0]
    nothing = language.fit(sample.limit(0))
    assert {r.language for r in language.label_languages(docs, nothing).collect()} == {"und"}
    assert language.label_languages(docs.limit(0), model).count() == 0


def test_passage_inside_a_long_word(spark):
    """Invented texts without spaces: every part of them is scored."""
    chinese, thai = "我们今天在学校里学习新的课文和老师一起读书", "วนนเราไปโรงเรยนและอานหนงสอกบคร"
    english, german = "thecatandthedogwentouttothehouseonthehill", "derhundunddiekatzegingendurchdashausaufdemberg"
    sample = spark.createDataFrame(
        [(t * 8, label) for t, label in ((chinese, "zh"), (thai, "th"), (english, "en"), (german, "de"))], "text string, label string")
    texts = [chinese * 3 + thai * 6 + chinese * 3, "a " + english * 5 + german * 14 + english * 5 + " the"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = language.label_languages(docs, language.fit(sample)).orderBy("doc_id").collect()
    assert [r.language for r in rows] == ["th", "de"]
    assert [tuple(s) for s in rows[0].spans] == [(0, 1, "zh"), (0, 1, "th"), (0, 1, "zh")]
    assert [tuple(s) for s in rows[1].spans] == [(0, 2, "en"), (1, 1, "de"), (1, 2, "en")]


def test_rare_and_many_languages(spark):
    docs = spark.range(3_000).selectExpr("id doc_id", "'x' text", "if(id % 1000 = 7, 'rare', 'common') label")
    counts = {r.label: r["count"] for r in labelled_sample(docs, docs, 20, each=5).groupBy("label").count().collect()}
    assert counts["rare"] == 3 and 17 <= counts["common"] <= 20
    scores = np.zeros((3, 200), np.float32)
    scores[:, 190] = 5
    assert language.best_labels(scores, np.array([3]), 1.0).tolist() == [190] * 3
