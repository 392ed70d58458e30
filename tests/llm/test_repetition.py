"""Repeated passages against a brute-force search, and the rules on small texts."""

from __future__ import annotations

from collections import Counter

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from marketlens.llm import queries, repetition


def brute_force(words):
    def common(i, j):
        n = 0
        while max(i, j) + n < len(words) and words[i + n] == words[j + n]:
            n += 1
        return n

    return [max((common(i, j) for j in range(len(words)) if j != i), default=0) for i in range(len(words))]


@settings(max_examples=200, deadline=None)
@given(st.lists(st.lists(st.integers(0, 3), max_size=40), min_size=1, max_size=5))
def test_longest_repeats(texts):
    counts = np.array([len(t) for t in texts])
    flat = np.array([w for t in texts for w in t], np.int64)
    got = repetition.longest_repeats(flat, np.repeat(np.cumsum(counts), counts))
    assert got.tolist() == [n for t in texts for n in brute_force(t)]


def test_counts_of_corpus(spark, sf_dir):
    got = {r.doc_id: r for r in queries.repetition_rules(spark, sf_dir).collect()}
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").collect()
    assert len(got) == len(docs)
    for doc in docs:
        words = repetition.WORD.findall(doc.text or "")
        windows = Counter(zip(words, words[1:], words[2:], strict=False))
        inside = {j for i in range(len(words) - 2) if windows[tuple(words[i : i + 3])] > 1 for j in range(i, i + 3)}
        lines = [x for x in (doc.text or "").split("\n") if repetition.WORD.search(x)]
        row = got[doc.doc_id]
        assert (row.n_words, row.word_chars, row.n_repeat_words) == (len(words), len("".join(words)), len(inside))
        assert row.n_dup_lines == len(lines) - len(set(lines))
        assert row.n_symbols == sum(c in "#*$%&|<>" for c in doc.text or "")
        assert row.base_failed == (len(words) < 50 or 100 * len(inside) > 50 * len(words))


def test_verdicts(spark):
    fresh = " ".join(f"w{i}" for i in range(200))
    passage = " ".join(f"p{i}" for i in range(45))
    texts = [fresh, f"{fresh} {passage} {passage}", f"{passage} {passage} {' '.join(f'w{i}' for i in range(60))}", None, "", "one " * 30_000]
    docs = spark.createDataFrame([(i, t, "own") for i, t in enumerate(texts)], "doc_id long, text string, n_words string")
    rows = {r.doc_id: r for r in repetition.with_repetition(docs).collect()}
    assert [rows[i].repetition.kept for i in range(6)] == [True, False, False, False, False, False]
    assert rows[1].repetition.covered_words == 90 and rows[1].repetition.longest_repeat == 45
    assert rows[0].n_words == "own"
    assert repetition.with_repetition(docs.limit(0)).count() == 0
