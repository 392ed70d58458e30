"""Judge URLs by host rules and by patterns that are looked up through their rarest word.

A list of patterns may be long, and trying them all on every URL is slow. Each
pattern is therefore filed under one word that every matching URL must hold: the
one that the fewest URLs have. A URL's own words fetch the few patterns filed
under them, and only those run as regular expressions.

Patterns are written as in common block lists: ``*`` stands for anything, ``^``
for a separator or the end, ``|`` at either end for that end of the URL, ``||``
for the start of a host name or of one of its parent domains, and ``@@`` in
front makes an exception. Case does not matter.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Addresses that seldom lead to prose worth learning from: advertising, tracking, gambling, pills, adult sites, pirated files.
PATTERNS = (
    "||ads.", "||ad.", "||adserver^", "^ads^", "^advert^", "^banners^", "^popup^", "||ads-", "-ads.", "||tracking.", "-track.",
    "-tracker.", "^pixel.gif^", "^casino^", "^poker^", "^slots^", "^bets^", "^betting^", "^jackpot^", "^pills^", "^pharmacy^",
    "^viagra^", "^porn^", "^xxx^", "^escorts^", "^torrent^", "^warez^", "^keygen^", "^payday^loans^",
    "@@||w3.org^", "@@^glossary^", "@@^dictionary^",
)

_WORD = re.compile(r"[a-z0-9]+")
_SEPARATOR = r"(?:[^a-z0-9%]|$)"
_HOST = r"(?s)^.*?://([^/?#]*)"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


@dataclass(frozen=True)
class HostRule:
    """A verdict for a host, its subdomains and all paths that start with ``path``."""

    host: str
    path: str
    verdict: str

    def __str__(self) -> str:
        return self.host + self.path


@dataclass(frozen=True)
class UrlPattern:
    text: str
    exception: bool
    expression: str
    #: Words that every match holds, parted from others
    words: tuple[str, ...]


def parse_pattern(text: str) -> UrlPattern:
    """The regular expression of a pattern, and the words by which it can be found."""
    exception = text.startswith("@@")
    body = text.lower().removeprefix("@@")
    start = next(s for s in ("||", "|", "") if body.startswith(s))
    body = body.removeprefix(start)
    end = "|" if body.endswith("|") else ""
    body = body.removesuffix("|")
    expression = {"||": r"^[^:/?#]*://(?:[^/?#]*\.)?", "|": "^", "": ""}[start]
    expression += "".join({"*": ".*", "^": _SEPARATOR}.get(c, re.escape(c)) for c in body) + ("$" if end else "")
    if body.startswith("^"):  # a separator may be the last one matched before, so don't take it
        expression = rf"(?<![a-z0-9%])" + expression.removeprefix(_SEPARATOR)
    words = []
    for found in _WORD.finditer(body):
        # next to "*" or to an open end, a URL's word may go on
        before = body[found.start() - 1] if found.start() else start or "*"
        after = body[found.end()] if found.end() < len(body) else end or "*"
        if "*" not in (before, after):
            words.append(found[0])
    return UrlPattern(text, exception, expression, tuple(words))


def url_words(url: Column) -> Column:
    """The distinct words of a URL: runs of letters and digits, in lower case."""
    return F.array_distinct(F.regexp_extract_all(F.lower(url), F.lit("[a-z0-9]+"), F.lit(0)))


def word_frequencies(urls: DataFrame, patterns: Sequence[UrlPattern], url_col: str = "url") -> dict[str, int]:
    """In how many rows each word of the patterns is found."""
    known = sorted({word for pattern in patterns for word in pattern.words})
    if not known:
        return {}
    words = urls.select(F.explode(F.array_intersect(url_words(F.col(url_col)), F.array(*map(F.lit, known)))).alias("word"))
    return {r.word: r.n for r in words.groupBy("word").agg(F.count("*").alias("n")).collect()}  # as many as the patterns have


class PatternIndex:
    """Patterns filed under the rarest of their words; those without any are tried on every URL."""

    def __init__(self, patterns: Sequence[UrlPattern], frequencies: Mapping[str, int]):
        load: Counter = Counter()
        self._filed: dict[str, list[UrlPattern]] = defaultdict(list)
        self._always: list[UrlPattern] = []
        for pattern in patterns:
            if pattern.words:
                word = min(pattern.words, key=lambda w: (frequencies.get(w, 0), load[w], w))
                load[word] += 1
                self._filed[word].append(pattern)
            else:
                self._always.append(pattern)
        self._compiled: dict[str, re.Pattern] = {}

    def candidates(self, url: str) -> list[UrlPattern]:
        """Patterns that may match a URL in lower case."""
        return [p for word in set(_WORD.findall(url)) for p in self._filed.get(word, ())] + self._always

    def _matches(self, pattern: UrlPattern, url: str) -> bool:
        found = self._compiled.get(pattern.expression)
        if found is None:
            found = self._compiled[pattern.expression] = re.compile(pattern.expression, re.DOTALL)
        return found.search(url) is not None

    def blocks(self, url: str) -> bool:
        """Whether a pattern matches and no exception does."""
        url = url.lower()
        found = self.candidates(url)
        return (any(not p.exception and self._matches(p, url) for p in found)
                and not any(p.exception and self._matches(p, url) for p in found))


def host_rule(rules: Mapping[str, Sequence[HostRule]], host: str, path: str) -> HostRule | None:
    """The longest rule for a host or one of its parent domains whose path starts this one."""
    best, rest = None, host
    while True:
        for rule in rules.get(rest, ()):
            if path.startswith(rule.path) and (best is None or len(str(rule)) > len(str(best))):
                best = rule
        _, dot, rest = rest.partition(".")
        if not dot:
            return best


def judge_urls(pages: DataFrame, rules: Sequence[HostRule], patterns: Sequence[str] = PATTERNS, url_col: str = "url") -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` (``allow`` or ``block``) to every row.

    The longest host rule that fits decides, otherwise the patterns. The host
    follows the first ``://`` in lower case, the path goes on to ``?`` or ``#``;
    both are empty, and the verdict is ``allow``, where a URL is NULL or holds
    no ``://``. Columns of the input named like the added ones are replaced.
    """
    parsed = [parse_pattern(p) for p in patterns]
    index = PatternIndex(parsed, word_frequencies(pages, parsed, url_col))
    by_host: dict[str, list[HostRule]] = defaultdict(list)
    for rule in rules:
        by_host[rule.host].append(rule)
    url = F.coalesce(F.col(url_col).cast("string"), F.lit(""))
    added = ("host", "path", "rule", "verdict")
    others = [c for c in pages.columns if c not in added]
    rows = pages.select(
        *others, url.alias("_url"), F.translate(F.regexp_extract(url, _HOST, 1), _UPPER, _LOWER).alias("host"),
        F.regexp_extract(url, _HOST + "([^?#]*)", 2).alias("path"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, verdicts = [], []
            for address, host, path in zip(*(batch.column(c).to_pylist() for c in ("_url", "host", "path")), strict=True):
                rule = host_rule(by_host, host, path) if host else None
                names.append(rule and str(rule))
                verdicts.append(rule.verdict if rule else "block" if host and index.blocks(address) else "allow")
            yield pa.RecordBatch.from_arrays(
                [*[batch.column(c) for c in (*others, "host", "path")], pa.array(names, pa.string()), pa.array(verdicts, pa.string())],
                [*others, *added])

    fields = "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in pages.select(*others).schema.fields)
    return rows.mapInArrow(run, f"{fields}host string, path string, rule string, verdict string")
