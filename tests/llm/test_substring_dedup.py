"""Repeated passages against a dictionary of all windows; the FM-index against direct search."""

from __future__ import annotations

import hashlib
import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from marketlens.llm import queries, substring_dedup
from marketlens.llm.fm_index import FMIndex


def expected(docs, n=13):
    words = {i: re.findall(r"[^\x20\x09-\x0D]+", t or "") for i, t in docs.items()}
    first = {}
    for i in sorted(words):
        for k in range(len(words[i]) - n + 1):
            first.setdefault(tuple(words[i][k : k + n]), i)
    out = {}
    for i, own in words.items():
        gone = {j for k in range(len(own) - n + 1) if first[tuple(own[k : k + n])] < i for j in range(k, k + n)}
        out[i] = (len(own), len(gone), " ".join(w for k, w in enumerate(own) if k not in gone))
    return out


@settings(max_examples=100, deadline=None)
@given(st.lists(st.integers(1, 5), min_size=3, max_size=200))
def test_backward_search(text):
    index = FMIndex(np.array(text))
    patterns = np.array([text[i : i + 3] for i in range(len(text) - 2)] + [[5, 5, 1], [1, 2, 3]])
    patterns = patterns[(patterns <= max(text)).all(axis=1)]
    low, high = index.search(patterns)
    for pattern, a, b in zip(patterns.tolist(), low, high, strict=True):
        places = [i for i in range(len(text) - 2) if text[i : i + 3] == pattern]
        assert sorted(index.suffixes[a:b].tolist()) == places


def test_corpus(spark, sf_dir):
    docs = {r.doc_id: r.text for r in spark.read.parquet(f"{sf_dir}/documents.parquet").collect()}
    got = {r[0]: (r[1], r[2], r[3]) for r in queries.repeated_passages_removed(spark, sf_dir).collect()}
    want = {i: (n, m, hashlib.sha256(t.encode()).hexdigest()) for i, (n, m, t) in expected(docs).items()}
    assert got == want
    assert sum(m for _, m, _ in want.values()) > 0


def test_small_rows(spark):
    random = np.random.default_rng(2)
    pool = [" ".join(f"w{x}" for x in random.integers(0, 40, 20)) for _ in range(6)]
    docs = {i: " ".join(pool[k] for k in random.integers(0, 6, random.integers(0, 6))) for i in range(60)}
    docs |= {100: None, 101: "", 102: "one " * 3_000, 103: "one " * 3_000, 104: "éx y " * 14, 105: "éx y " * 14}
    rows = spark.createDataFrame([(*r, "x") for r in docs.items()] + [(None, pool[0], "x")], "doc_id long, text string, windows string")
    got = {r.doc_id: (r.n_words, r.n_removed, r.kept_text) for r in substring_dedup.remove_repeats(rows).collect()}
    assert got.pop(None) == (20, 0, pool[0])
    assert got == expected(docs)
    assert substring_dedup.remove_repeats(rows.limit(0)).count() == 0


def test_common_anchor_spreads(spark, monkeypatch):
    """One line in every text, with other words around it each time, does not end up in one shard."""
    monkeypatch.setattr(substring_dedup, "COMMON_WINDOWS", 20)
    line = " ".join(f"licence{i}" for i in range(14))
    docs = {i: " ".join([*(f"a{i}x{k}" for k in range(15)), line, *(f"b{i}x{k}" for k in range(15))]) for i in range(120)}
    docs |= {200: "one " * 300, 201: "two one " + "one " * 300}
    rows = spark.createDataFrame(list(docs.items()), "doc_id long, text string")
    shards = []
    search = substring_dedup._search

    def watched(distinct, window):
        shards.extend(r["count"] for r in distinct.groupBy("anchor").count().collect())
        return search(distinct, window)

    monkeypatch.setattr(substring_dedup, "_search", watched)
    got = {r.doc_id: (r.n_words, r.n_removed, r.kept_text) for r in substring_dedup.remove_repeats(rows).collect()}
    assert got == expected(docs)
    assert max(shards) <= 20


def test_texts_under_one_id(spark):
    """Each text loses its own repeats only, whatever else has its id; repeated rows come out alike."""
    passage, own = (" ".join(f"{w}{i}" for i in range(20)) for w in ("p", "q"))
    docs = [(1, passage), (2, f"{own} {passage}"), (2, "short text"), (2, f"{passage} {own}"), (3, passage), (3, passage)]
    rows = spark.createDataFrame(docs, "doc_id long, text string")
    got = sorted((r.doc_id, r.n_words, r.n_removed, r.kept_text) for r in substring_dedup.remove_repeats(rows).collect())
    assert got == [(1, 20, 0, passage), (2, 2, 0, "short text"), (2, 40, 20, own), (2, 40, 20, own), (3, 20, 20, ""), (3, 20, 20, "")]


def test_each_distinct_word_is_hashed_once(monkeypatch):
    asked = []

    class Lengths(dict):
        def __getitem__(self, word):
            asked.append(word)
            return len(word)

    monkeypatch.setattr(substring_dedup, "_hashes", Lengths())
    texts = pa.array([" a bb\n\na ", None, "", " \t", "bb\x0bccc\u3000 a"])
    hashes, counts = substring_dedup.hashed_words(texts)
    assert hashes.tolist() == [1, 2, 1, 2, 6, 1]
    assert counts.tolist() == [3, 0, 0, 0, 3]
    assert sorted(asked) == [b"a", b"bb", "ccc\u3000".encode()]
