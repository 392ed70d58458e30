"""Exact deduplication against a direct grouping, with frequent and rare texts."""

from __future__ import annotations

import hashlib
import re
from collections import defaultdict

import pytest

from marketlens.llm import exact_dedup, queries


def expected(docs):
    groups = defaultdict(list)
    for doc_id, text in docs:
        groups[re.sub(r"[\x20\x09-\x0D]", "", text or "")].append((-len(text or ""), doc_id))
    return {
        doc_id: (min(group)[1], len(group), doc_id == min(group)[1], hashlib.sha256(text.encode()).hexdigest())
        for text, group in groups.items() for _, doc_id in group
    }


@pytest.mark.parametrize("frequent", [0.001, 0.2])
def test_small_rows(spark, frequent):
    rows = [(i, "same  text" if i % 3 == 0 else "same text") for i in range(40)]
    rows += [(50, None), (51, ""), (52, " \n"), (53, "é x"), (54, "éx"), (55, "x" * 90_000), (56, "\x1cx"), (57, "x")]
    docs = spark.createDataFrame([(*r, 0) for r in rows], "doc_id long, text string, keep_id int")
    got = {r[0]: tuple(r[1:]) for r in exact_dedup.duplicate_groups(docs, frequent=frequent).collect()}
    assert got == expected(rows)


def test_corpus(spark, sf_dir):
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text").collect()
    got = {r[0]: tuple(r[1:]) for r in queries.exact_duplicates(spark, sf_dir).collect()}
    assert got == expected([tuple(r) for r in docs])


def test_null_and_repeated_ids(spark):
    docs = spark.createDataFrame([(None, "a"), (1, "a"), (1, "a"), (None, "b")], "doc_id long, text string")
    got = sorted(tuple(r[:4]) for r in exact_dedup.duplicate_groups(docs).collect() if r.doc_id)
    assert got == [(1, 1, 3, True)] * 2
    assert exact_dedup.duplicate_groups(docs.limit(0)).count() == 0
