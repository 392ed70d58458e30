"""SimHash fingerprints, the trie self-join and components against brute force."""

from __future__ import annotations

import re

import numpy as np
import pytest
import xxhash
from hypothesis import given, settings
from hypothesis import strategies as st

from marketlens.llm import components, queries, simhash


def fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def component_ids(prints):
    """prints: doc_id to fingerprint"""
    values = np.array(list(prints.values()), np.uint64)
    ids, label = np.array(list(prints)), np.array(list(prints))
    while True:
        new = label.copy()
        for i in range(len(ids)):
            near = np.bitwise_count(values ^ values[i]) <= 3
            new[near] = np.minimum(new[near], new[near].min())
        if (new == label).all():
            return dict(zip(ids.tolist(), label.tolist(), strict=True))
        label = new


@settings(max_examples=60, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 2), st.integers(0, 2**12 - 1)), min_size=1, max_size=60, unique=True), st.integers(0, 3))
def test_trie_links(rows, distance):
    values = np.array([v for _, v in rows], np.uint64)
    groups = np.array([g for g, _ in rows])
    a, b = simhash.trie_links(values, groups, distance)
    links = simhash._Links(len(rows))
    links.add(a, b)
    direct = simhash._Links(len(rows))
    i, j = np.triu_indices(len(rows), 1)
    near = (groups[i] == groups[j]) & (np.bitwise_count(values[i] ^ values[j]) <= distance)
    direct.add(i[near], j[near])
    same = lambda root: (root[:, None] == root[None, :])
    assert (same(links.root) == same(direct.root)).all()
    assert len(a) < len(rows)  # one link for each member at most


def test_corpus(spark, sf_dir):
    docs = {r.doc_id: r.text for r in spark.read.parquet(f"{sf_dir}/documents.parquet").collect()}
    prints = {i: fingerprint(t) for i, t in docs.items()}
    expected = component_ids(prints)
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in queries.near_duplicate_groups(spark, sf_dir).collect()}
    assert got == {i: (f"{prints[i]:016x}", expected[i]) for i in docs}


@pytest.mark.parametrize("size", [10, 50_000])
def test_chains_and_large_buckets(spark, monkeypatch, size):
    monkeypatch.setattr(simhash, "BUCKET_SLICE", size)
    random = np.random.default_rng(5)
    base = random.integers(0, 2**63, 20, dtype=np.uint64)
    values = np.repeat(base, 20)
    for _ in range(4):  # members drift away from their base bit by bit
        values ^= np.uint64(1) << random.integers(0, 64, len(values), dtype=np.uint64)
    prints = dict(enumerate(int(v) for v in values))
    distinct = spark.createDataFrame([(int(np.uint64(v).astype(np.int64)),) for v in set(prints.values())], "fingerprint long")
    roots = {r.node: r.root for r in components.connected(simhash.near_links(distinct, 3)).collect()}
    signed = {i: int(np.uint64(v).astype(np.int64)) for i, v in prints.items()}
    expected = component_ids(prints)
    for i in prints:
        for j in prints:
            same = roots.get(signed[i], signed[i]) == roots.get(signed[j], signed[j])
            assert same == (expected[i] == expected[j])


def test_odd_rows(spark):
    docs = spark.createDataFrame([(3, None, 1), (2, "", 1), (None, " \n", 1), (5, "One two", 1), (6, "one TWO ", 1)],
                                 "doc_id long, text string, component_id int")
    got = sorted((r.doc_id or 0, r.component_id) for r in simhash.near_duplicates(docs).collect())
    assert got == [(0, 2), (2, 2), (3, 2), (5, 5), (6, 5)]
    assert simhash.near_duplicates(docs.limit(0)).count() == 0
