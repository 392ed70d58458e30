"""Training samples: the rows with the lowest hashes, however rare their label is."""

from __future__ import annotations

from collections import Counter

from xxhash import xxh64_intdigest

from marketlens.llm.sampling import labelled_sample


def place(doc_id: int) -> int:
    digest = xxh64_intdigest(str(doc_id), seed=42)
    return digest - (1 << 64) if digest >> 63 else digest


def test_lowest_hashes_are_chosen(spark):
    rows = [(i, "rare" if i % 1000 == 7 else "common" if i % 3 else None) for i in range(20_000)]
    docs = spark.createDataFrame([(i, f"text {i}", "x") for i, _ in rows], "doc_id long, text string, label string").drop("label")
    labels = spark.createDataFrame([*rows, (None, "common")], "doc_id long, label string")
    known = sorted((place(i), i, label) for i, label in rows if label)
    got = labelled_sample(docs, labels, 300).collect()
    assert {(r.doc_id, r.label, r.text) for r in got} == {(i, label, f"text {i}") for _, i, label in known[:300]}
    got = labelled_sample(docs, labels, 300, each=50).collect()
    want = {i for _, i, _ in known[:300]} | {i for label in ("rare", "common") for _, i, _ in [k for k in known if k[2] == label][:50]}
    assert {r.doc_id for r in got} == want and len(got) == len(want)
    assert Counter(r.label for r in got)["rare"] == 20
    assert labelled_sample(docs, labels.limit(0), 300, each=50).count() == 0
