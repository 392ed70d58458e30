"""Importance resampling against a direct computation from word lists."""

from __future__ import annotations

import math
import re
import string
import zlib
from collections import Counter
from hashlib import sha256

from hypothesis import given, settings
from hypothesis import strategies as st

from marketlens.llm import queries, resampling

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def word_runs(text: str | None, most: int) -> tuple[int, list[str]]:
    words = WORD.findall((text or "").translate(LOWER))
    return len(words), [" ".join(words[i : i + n]) for n in range(1, most + 1) for i in range(len(words) - n + 1)]


@settings(max_examples=300, deadline=None)
@given(st.text(st.sampled_from("aB 0é漢-_\n\x80\x7f'ZÉ"), max_size=40), st.integers(1, 3))
def test_ngrams(text, most):
    n, found = resampling.ngrams(text, [resampling.ngram_pattern(k) for k in range(1, most + 1)])
    assert (n, [f.decode() for f in found]) == word_runs(text, most)


def expected(docs, target):
    """Rows of the query, from dictionaries over all texts."""
    def buckets(text):
        return [zlib.crc32(f.encode()) % 10_000 for f in word_runs(text, 1)[1]]

    source, wanted = (Counter(b for t in texts for b in buckets(t)) for texts in ([t for _, t in docs], target))
    total_s, total_t = source.total(), wanted.total()
    gain = {b: math.floor(1000 * math.log((wanted[b] + 1) * (total_s + 10_000) / ((source[b] + 1) * (total_t + 10_000)))) for b in source}
    rows = []
    for i, text in docs:
        own = buckets(text)
        h = int(sha256(f"2024:{i}".encode()).hexdigest()[:8], 16)
        weight = sum(gain[b] for b in own)
        rows.append((i, len(own), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))))
    able = sorted((r for r in rows if r[1] >= 20), key=lambda r: (-r[3], r[0]))
    rank = {r[0]: k for k, r in enumerate(able[: 10 * len(able) // 100], 1)}
    return sorted((*r, rank.get(r[0])) for r in rows)


def test_query_equals_direct_computation(spark, tmp_path):
    common = "the quick brown fox jumps over the lazy dog and runs away from all of the other animals in this big forest"
    docs = [(i, f"{common} {'Question answer' if i % 3 else 'spam'} {i % 7} É漢") for i in range(200)]
    docs += [(200, None), (201, ""), (202, "too short"), (203, "--- \n\t"), (204, "word " * 30_000)]
    target = ["Which question has this answer?", None, "", "question, ANSWER; question"]
    spark.createDataFrame([(i, t, "x") for i, t in docs], "doc_id long, text string, weight string").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, t) for i, t in enumerate(target)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    got = sorted(map(tuple, queries.documents_like_benchmark(spark, str(tmp_path)).collect()))
    assert got == expected(docs, target)
    assert sum(r[4] is not None for r in got) == 20


def test_repeated_rows_and_ties(spark):
    rows = spark.createDataFrame([(1, 30, 30, 5)] * 50 + [(None, 30, 30, 5)] * 50, "doc_id long, n_words long, n_features long, weight long")
    drawn = [r for r in resampling.draw(rows, 20, 20, seed=1).collect() if r.rank is not None]
    assert sorted(r.rank for r in drawn) == list(range(1, 21))
    assert len({r.doc_id for r in drawn}) == 1


def test_empty_tables(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    assert queries.documents_like_benchmark(spark, str(tmp_path)).count() == 0
