"""Quality rules on repeated passages, found with suffix arrays over words.

All suffixes of a text are sorted by prefix doubling; the common prefix of
neighbours in that order gives, for each position, the longest passage that
starts there and occurs again in the same text. The union of those passages
is the repeated part of a text. A text is rejected when too large a fraction of
it repeats or when its longest repeated passage is too long.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from marketlens.llm.suffixes import sort_suffixes
from marketlens.llm.wordwise import text_groups

WORD = re.compile(r"[^\x20\x09-\x0D]+")
_SYMBOLS = "#*$%&|<>"
_FIELDS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "covered_words", "longest_repeat")


@dataclass(frozen=True)
class Limits:
    """What a text may hold before it is rejected."""

    min_words: int = 50
    #: share of words in 3-word windows that occur twice or more
    max_repeat_words: float = 0.5
    #: repeated passages count from this many words on
    passage_words: int = 8
    #: share of words inside repeated passages
    max_covered: float = 0.3
    #: longest repeated passage as a share of all words
    max_longest: float = 0.25


def longest_repeats(words: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Length in words of the longest passage starting at each position that its text holds twice.

    ``words``: word numbers of several texts, one after another; ``ends``: for
    each position, where its text ends.
    """
    n = len(words)
    if n == 0:
        return np.zeros(0, np.int64)
    rank, levels = sort_suffixes(words, ends)
    suffixes = np.empty(n, np.int64)
    suffixes[rank] = np.arange(n)
    a, b = suffixes[:-1].copy(), suffixes[1:].copy()
    last_a, last_b = ends[a], ends[b]
    common = np.zeros(n + 1, np.int64)
    for k in range(len(levels) - 1, -1, -1):
        equal = (a < last_a) & (b < last_b)
        equal &= levels[k][np.minimum(a, n - 1)] == levels[k][np.minimum(b, n - 1)]
        move = equal.astype(np.int64) << k
        a += move
        b += move
        common[1:n] += move
    return np.maximum(common[:-1], common[1:])[rank]


def _covered(starts: np.ndarray, lengths: np.ndarray, n: int) -> np.ndarray:
    """Whether each of n positions lies in one of the spans."""
    edges = np.bincount(starts, minlength=n + 1) - np.bincount(starts + lengths, minlength=n + 1)
    return np.cumsum(edges[:n]) > 0


def measure_texts(texts: list[str], passage_words: int) -> dict[str, np.ndarray]:
    words = [WORD.findall(t) for t in texts]
    counts = np.fromiter(map(len, words), np.int64, len(texts))
    flat = [w for own in words for w in own]
    numbers: dict[str, int] = {}
    for w in flat:
        numbers.setdefault(w, len(numbers))
    ids = np.fromiter(map(numbers.__getitem__, flat), np.int64, len(flat))
    upto = np.cumsum(counts)
    repeats = longest_repeats(ids, np.repeat(upto, counts))
    n = len(flat)
    windows, passages = np.flatnonzero(repeats >= 3), np.flatnonzero(repeats >= passage_words)
    in_window = _covered(windows, np.full(len(windows), 3), n)
    in_passage = _covered(passages, repeats[passages], n)

    def per_text(values: np.ndarray) -> np.ndarray:
        sums = np.concatenate([[0], np.cumsum(values)])
        return sums[upto] - sums[upto - counts]

    longest = np.zeros(len(texts), np.int64)
    full = counts > 0
    if n:
        longest[full] = np.maximum.reduceat(repeats, (upto - counts)[full])
    return {
        "n_words": counts,
        "word_chars": np.fromiter((sum(map(len, own)) for own in words), np.int64, len(texts)),
        "n_symbols": np.fromiter((sum(map(t.count, _SYMBOLS)) for t in texts), np.int64, len(texts)),
        "n_dup_lines": np.fromiter(map(_repeated_lines, texts), np.int64, len(texts)),
        "n_repeat_words": per_text(in_window),
        "covered_words": per_text(in_passage),
        "longest_repeat": longest,
    }


def _repeated_lines(text: str) -> int:
    lines = [line for line in text.split("\n") if WORD.search(line)]
    return len(lines) - len(set(lines))


def with_repetition(docs: DataFrame, limits: Limits | None = None, text_col: str = "text", out: str = "repetition") -> DataFrame:
    """Add a struct ``out`` with each text's counts and the verdicts ``base_failed`` and ``kept``.

    Whole texts are measured, NULL like an empty one; both fail for having too
    few words. Rows with equal texts get equal verdicts. An input column named
    ``out`` is replaced.
    """
    limits = limits or Limits()
    docs = docs.drop(out)
    struct = ", ".join(f"{f}: bigint" for f in _FIELDS) + ", base_failed: boolean, kept: boolean"
    schema = StructType.fromDDL(f"{out} struct<{struct}>")
    schema = StructType([*docs.schema.fields, *schema.fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, texts in text_groups(batch, text_col):
                found = measure_texts(texts, limits.passage_words)
                n = found["n_words"]
                failed = (n < limits.min_words) | (found["n_repeat_words"] > limits.max_repeat_words * n)
                repeated = (found["covered_words"] > limits.max_covered * n) | (
                    (found["longest_repeat"] >= limits.passage_words) & (found["longest_repeat"] > limits.max_longest * n))
                arrays = [pa.array(found[f]) for f in _FIELDS] + [pa.array(failed), pa.array(~failed & ~repeated)]
                verdicts = pa.StructArray.from_arrays(arrays, [*_FIELDS, "base_failed", "kept"])
                yield pa.RecordBatch.from_arrays([*part.columns, verdicts], names=schema.names)

    return docs.mapInArrow(run, schema)
