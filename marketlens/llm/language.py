"""Label the languages of a text, word by word.

A word's scripts (Latin, Greek, Han, ...) leave the languages that were learned
with them; character sequences score the word under each. A Viterbi search
finds the best labelling of all words when every change of language costs a
penalty, so single borrowed words don't break a span but a quoted passage does.
Scripts without spaces run on for whole paragraphs; such long words are cut
into pieces, which the search labels one by one.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import md5

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.llm.wordwise import WordTable, text_groups

UNDETERMINED = "und"
#: First code points of Unicode ranges and the script from there on.
SCRIPTS = (
    (0x0000, "Latin"), (0x0370, "Greek"), (0x0400, "Cyrillic"), (0x0530, "Armenian"), (0x0590, "Hebrew"),
    (0x0600, "Arabic"), (0x0900, "Devanagari"), (0x0980, "Bengali"), (0x0A00, "other Indic"), (0x0E00, "Thai"),
    (0x0E80, "other"), (0x10A0, "Georgian"), (0x1100, "Hangul"), (0x1200, "other"), (0x1E00, "Latin"),
    (0x1F00, "Greek"), (0x2000, "other"), (0x3040, "Kana"), (0x3100, "other"), (0x3400, "Han"), (0xA000, "other"),
    (0xAC00, "Hangul"), (0xD800, "other"), (0xF900, "Han"), (0xFB00, "other"), (0x20000, "Han"),
)
_STARTS = np.array([s for s, _ in SCRIPTS])
_NAMES = np.unique([name for _, name in SCRIPTS], return_inverse=True)[1]
_GRAM_CHARS = 3
_MAX_GRAMS = 30_000
_MAX_WORD = 40
_RULED_OUT = -1e4


@dataclass(frozen=True)
class LanguageModel:
    languages: tuple[str, ...]
    grams: dict[str, int]
    #: log probability of each gram under each language; row 0 is for unknown ones
    scores: np.ndarray
    #: script: whether each language is written in it
    scripts: dict[str, np.ndarray]
    switch_penalty: float
    key: str


def _pieces(word: str) -> list[str]:
    """A word in pieces of at most 40 letters of one script; a space leads all but the first."""
    letters = np.flatnonzero(np.fromiter(map(str.isalpha, word), bool, len(word)))
    if len(letters) <= _MAX_WORD:
        return [word]
    codes = np.frombuffer(word.encode("utf-32-le"), "<u4")[letters]
    script = _NAMES[np.searchsorted(_STARTS, codes, side="right") - 1]
    runs = np.flatnonzero(np.append(True, script[1:] != script[:-1]))
    place = np.arange(len(letters)) - np.repeat(runs, np.diff(np.append(runs, len(letters))))
    cuts = [*letters[place % _MAX_WORD == 0][1:].tolist(), len(word)]
    return [word[: cuts[0]], *(" " + word[a:b] for a, b in zip(cuts, cuts[1:], strict=False))]


def split_words(text: str) -> list[str]:
    """Words parted by white space, long ones in pieces."""
    words = text.split()
    if max(map(len, words), default=0) <= _MAX_WORD:
        return words
    return [piece for word in words for piece in (_pieces(word) if len(word) > _MAX_WORD else (word,))]


def _letters(word: str) -> str:
    return "".join(filter(str.isalpha, word.lower()))


def _grams(letters: str) -> Iterator[str]:
    text = f"^{letters}$"
    for n in range(1, _GRAM_CHARS + 1):
        for i in range(len(text) - n + 1):
            yield text[i : i + n]


def _script(letter: str) -> str:
    return SCRIPTS[int(np.searchsorted(_STARTS, ord(letter), side="right")) - 1][1]


def fit(sample: DataFrame, switch_penalty: float = 12.0) -> LanguageModel:
    """Learn from ``text`` and ``label`` of a bounded sample.

    Of each language the ``_MAX_GRAMS`` most frequent character sequences are
    learned. An empty sample gives a model that knows no language.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        grams: Counter = Counter()
        for batch in batches:
            for part, texts in text_groups(batch, "text"):
                words: Counter = Counter()
                for text, label in zip(texts, part.column("label").to_pylist(), strict=True):
                    words.update((label, w) for w in map(_letters, split_words(text)) if w)
                for (label, word), n in words.items():
                    for gram in _grams(word):
                        grams[label, gram] += n
        if grams:
            labels, texts = zip(*grams, strict=True)
            yield pa.RecordBatch.from_arrays(
                [pa.array(labels), pa.array(texts), pa.array(list(grams.values()), pa.int64())], ["label", "gram", "n"])

    rows = sample.select(F.col("label").cast("string").alias("label"), "text").mapInArrow(count, "label string, gram string, n long")
    place = F.row_number().over(Window.partitionBy("label").orderBy(F.desc("n"), "gram"))
    rows = rows.groupBy("label", "gram").agg(F.sum("n").alias("n")).where("n > 1").withColumn("place", place)
    rows = rows.where(F.col("place") <= _MAX_GRAMS).orderBy("label", "gram").collect()
    languages = tuple(sorted({r.label for r in rows}))
    grams = {g: i for i, g in enumerate(sorted({r.gram for r in rows}), 1)}
    counts = np.full((len(grams) + 1, len(languages)), 0.5)
    for r in rows:
        counts[grams[r.gram], languages.index(r.label)] += r.n
    # each length of gram has a distribution of its own
    lengths = np.array([0, *map(len, grams)])
    scores = np.zeros(counts.shape, np.float32)
    scripts: dict[str, np.ndarray] = {}
    for n in range(1, _GRAM_CHARS + 1):
        own = lengths == n
        scores[own] = np.log(counts[own] / counts[own].sum(axis=0))
    for gram, i in grams.items():
        if len(gram) == 1 and gram.isalpha():
            scripts.setdefault(_script(gram), np.zeros(len(languages)))
            scripts[_script(gram)] += counts[i] - 0.5
    letters = sum(scripts.values(), np.zeros(len(languages)))
    candidates = {s: n > 0.01 * letters for s, n in scripts.items()}
    key = md5(scores.tobytes() + repr((languages, switch_penalty)).encode()).hexdigest()
    return LanguageModel(languages, grams, scores, {s: c for s, c in candidates.items() if c.any()}, switch_penalty, key)


def _describe(model: LanguageModel, words: list[str]) -> np.ndarray:
    """For each word its score under each language, its number of letters, and whether it goes on with the word before."""
    out = np.zeros((len(words), len(model.languages) + 2), np.float32)
    out[:, -1] = [word[0] == " " for word in words]
    ids: list[int] = []
    starts, scored = [], []
    known = model.grams
    ruled_out = {s: np.where(own, 0, _RULED_OUT) for s, own in model.scripts.items() if not own.all()}
    for i, word in enumerate(words):
        letters = _letters(word)
        if letters:
            out[i, -2] = len(letters)
            starts.append(len(ids))
            scored.append(i)
            ids += [known.get(g, 0) for g in _grams(letters)]
            for script in ("Latin",) if letters.isascii() else set(map(_script, letters)):
                if script in ruled_out:
                    out[i, :-2] += ruled_out[script]
    if scored and model.languages:
        out[scored, :-2] += np.add.reduceat(model.scores[ids], starts, axis=0)
    return out


def best_labels(scores: np.ndarray, counts: np.ndarray, penalty: float) -> np.ndarray:
    """The best language of every word; all texts advance together, the longest first."""
    order = np.argsort(-counts, kind="stable")
    starts, lengths = (np.cumsum(counts) - counts)[order], counts[order]
    steps = int(lengths[0]) if len(lengths) else 0
    active = np.searchsorted(-lengths, -np.arange(steps), side="left")  # texts longer than each step
    came_from = np.zeros(len(scores), np.int16)  # best language one word earlier
    stayed = np.zeros(scores.shape, bool)
    total = np.zeros((len(counts), scores.shape[1]), np.float64)
    for step in range(steps):
        n = active[step]
        at = starts[:n] + step
        now = total[:n]
        best = now.argmax(axis=1)
        change = now[np.arange(n), best][:, None] - penalty
        stayed[at] = now >= change
        came_from[at] = best
        total[:n] = np.maximum(now, change) + scores[at]
    labels = np.zeros(len(scores), np.int16)
    current = total.argmax(axis=1)
    for step in range(steps - 1, -1, -1):
        n = active[step]
        at = starts[:n] + step
        own = current[:n]
        labels[at] = own
        current[:n] = np.where(stayed[at, own], own, came_from[at])
    return labels


_tables: dict[str, WordTable] = {}


def label_languages(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its id, ``language``, ``score`` and ``spans``.

    ``language`` covers most letters and ``score`` is its share of them. Texts
    that are NULL or hold no letter get ``und`` and 0. A span has a first word,
    a number of words (parted by white space) and a language; a long word that
    changes its language belongs to several spans.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    names = np.array([*model.languages, UNDETERMINED], object)
    schema = pa.struct([("first_word", pa.int64()), ("n_words", pa.int64()), ("language", pa.string())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if model.key not in _tables:
            _tables.clear()
            _tables[model.key] = WordTable(lambda words: _describe(model, words), split_words)
        for batch in batches:
            for part, texts in text_groups(batch, "text"):
                found, counts = _tables[model.key].look_up(texts)
                scores, letters = found[:, :-2], found[:, -2].astype(np.float64)
                word = np.cumsum(found[:, -1] == 0)
                text = np.repeat(np.arange(len(texts)), counts)
                size = len(model.languages)
                labels = best_labels(scores, counts, model.switch_penalty) if size else np.zeros(len(text), np.int16)
                share = np.bincount(text * (size + 1) + labels, letters, len(texts) * (size + 1)).reshape(-1, size + 1)
                all_letters = share.sum(axis=1)
                best = np.where(all_letters > 0, share.argmax(axis=1), size)
                score = np.where(best < size, share.max(axis=1) / np.maximum(all_letters, 1), 0.0)
                new = np.flatnonzero(np.concatenate([[True], (labels[1:] != labels[:-1]) | (text[1:] != text[:-1])])[: len(text)])
                last = np.append(new[1:], len(text))[: len(new)] - 1
                spans = pa.StructArray.from_arrays(
                    [pa.array(word[new] - word[(np.cumsum(counts) - counts)[text[new]]]), pa.array(word[last] - word[new] + 1),
                     pa.array(names[labels[new]], pa.string())], fields=list(schema))
                offsets = np.searchsorted(text[new], np.arange(len(texts) + 1)).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [part.column("id"), pa.array(names[best], pa.string()), pa.array(score), pa.ListArray.from_arrays(pa.array(offsets), spans)],
                    ["id", "language", "score", "spans"])

    kind = rows.schema["id"].dataType.simpleString()
    out = rows.mapInArrow(run, f"id {kind}, language string, score double, spans array<struct<first_word: long, n_words: long, language: string>>")
    return out.withColumnRenamed("id", id_col)
