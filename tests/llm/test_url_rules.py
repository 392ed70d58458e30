"""URL verdicts: host rules by hand, and the pattern index against trying every pattern."""

from __future__ import annotations

import re
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from marketlens.llm import queries, url_rules

# made-up addresses
CASES = {
    "https://example.com/en/1": ("example.com", "/en/1", "example.com/en/", "block"),
    "https://WWW.Example.COM/en/1?q=/fr/": ("www.example.com", "/en/1", "www.example.com/en/", "allow"),
    "http://a.www.example.com/en/": ("a.www.example.com", "/en/", "www.example.com/en/", "allow"),
    "http://example.com/EN/1": ("example.com", "/EN/1", "com/", "allow"),
    "http://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
    "http://example.com": ("example.com", "", None, "allow"),
    "http://shop.net/es/1#top": ("shop.net", "/es/1", "net/es/", "block"),
    "http://shop.net/de/casino/": ("shop.net", "/de/casino/", None, "block"),
    "http://shop.org/a?next=http://x.com/b": ("shop.org", "/a", None, "allow"),
    "http://my.ads.shop.org/": ("my.ads.shop.org", "/", None, "block"),
    "http://downloads.shop.org/loads/casinos": ("downloads.shop.org", "/loads/casinos", None, "allow"),
    "http://shop.org/glossary/poker": ("shop.org", "/glossary/poker", None, "allow"),
    "com/casino/": ("", "", None, "allow"),
    "": ("", "", None, "allow"),
    None: ("", "", None, "allow"),
    "x\ny://a.net/fr/\n": ("a.net", "/fr/\n", "net/fr/", "block"),
    "http://b.org/" + "a/" * 50_000 + "casino": ("b.org", "/" + "a/" * 50_000 + "casino", None, "block"),
}


def test_verdicts(spark, tmp_path):
    rows = [(i, url, "x") for i, url in enumerate([*CASES, *CASES])]
    spark.createDataFrame(rows, "page_id long, url string, rule string").write.parquet(f"{tmp_path}/pages.parquet")
    got = {r.page_id: tuple(r)[1:] for r in queries.judged_urls(spark, str(tmp_path)).collect()}
    assert [got[i] for i in range(len(rows))] == [*CASES.values(), *CASES.values()]


def test_other_columns_stay(spark):
    pages = spark.createDataFrame([("http://a.net/", 1, "x")], "url string, n int, verdict string")
    assert url_rules.judge_urls(pages, ()).collect()[0].asDict() == {
        "url": "http://a.net/", "n": 1, "host": "a.net", "path": "/", "rule": None, "verdict": "allow"}
    assert url_rules.judge_urls(pages.limit(0), ()).count() == 0


@pytest.mark.parametrize(("pattern", "hits", "misses"), [
    ("||ads.", ["http://ads.x.org", "https://a.ads.net/"], ["http://loads.net", "http://x.org/ads."]),
    ("|http://x.org/a|", ["http://x.org/a"], ["http://x.org/ab", "https://x.org/?http://x.org/a"]),
    ("^bet^", ["http://bet.org", "http://x.org/bet", "http://x.org/a-bet?"], ["http://better.org", "http://x.org/alphabet", "http://x.org/%bet"]),
    ("a*b/c", ["http://x.org/a1b/c", "http://x.org/ab/cd"], ["http://x.org/b/a/c"]),
])
def test_patterns(pattern, hits, misses):
    index = url_rules.PatternIndex([url_rules.parse_pattern(pattern)], {})
    assert [u for u in [*hits, *misses] if index.blocks(u)] == hits


ADDRESS = st.lists(st.sampled_from(["ads", "bet", "x", "é", "%", ".", "/", "-", "?", "_", "a1"]), max_size=12).map(lambda p: "http://" + "".join(p))
PATTERN = st.builds("".join, st.tuples(
    st.sampled_from(["", "@@"]), st.sampled_from(["", "|", "||"]),
    st.lists(st.sampled_from(["ads", "bet", "x", "*", "^", ".", "/", "-", "a1"]), min_size=1, max_size=5).map("".join), st.sampled_from(["", "|"])))


@settings(max_examples=500, deadline=None)
@given(st.lists(PATTERN, max_size=6), ADDRESS)
def test_index_misses_no_pattern(patterns, url):
    parsed = [url_rules.parse_pattern(p) for p in patterns]
    hits = [p for p in parsed if re.search(p.expression, url, re.DOTALL)]
    index = url_rules.PatternIndex(parsed, Counter())
    assert {p.text for p in hits} <= {p.text for p in index.candidates(url)}
    assert index.blocks(url) == (any(not p.exception for p in hits) and not any(p.exception for p in hits))


def test_rarest_word_is_the_key(spark):
    patterns = [url_rules.parse_pattern(p) for p in ("/en/casino/", "/en/poker/")]
    pages = spark.createDataFrame([("http://a.org/en/",)] * 5 + [("http://a.org/EN/casino/en",), (None,)], "url string")
    frequencies = url_rules.word_frequencies(pages, patterns)
    assert frequencies == {"en": 6, "casino": 1}
    index = url_rules.PatternIndex(patterns, frequencies)
    assert index.candidates("http://a.org/en/") == []
    assert index.candidates("http://a.org/casino/") == patterns[:1]
