"""Remove passages that an earlier document already holds, wherever they start.

A window of ``window`` words is a repeat if its words also start somewhere in a
document with a smaller id. Comparing every document with every other would
grow with the square of the corpus, so windows meet by content: each is named
by the smallest hash among its short word groups (its anchor), which equal
windows share and neighbouring windows mostly share too.

1. Anchors that occur in one document only are set aside.
2. Runs of windows with a shared anchor are cut out as segments. Equal segments
   are combined, then dealt into shards by anchor. Windows of an anchor too
   common for one shard go by a hash of all their words instead: equal ones
   still meet, and the anchor spreads over many tasks.
3. Each shard builds a compressed FM-index of its segments; a backward search
   over every window finds its range of occurrences and the earliest document
   among them.
4. Every document learns which of its windows occur earlier and loses the words
   they cover.
"""

from __future__ import annotations

from collections.abc import Collection, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.llm.fm_index import FMIndex
from marketlens.llm.storage import discard, stored
from marketlens.llm.wordwise import GROUP_CHARS, WORDWISE_CHARS, text_groups

#: Words of the groups that anchors are chosen from.
GROUP_WORDS = 5
_SHARD_WORDS = 100_000
_MAX_WORDS = 600_000
#: An anchor with more windows than this is common; the segments of any other fit in one task.
COMMON_WINDOWS = 20_000
_MIX = np.uint64(0x9E3779B97F4A7C15)


class _WordHashes(dict):
    def __missing__(self, word: bytes) -> int:
        value = self[word] = xxhash.xxh64_intdigest(word)
        return value


_hashes = _WordHashes()


def _hash_words(words: Collection[bytes]) -> np.ndarray:
    if len(_hashes) > _MAX_WORDS:
        _hashes.clear()
    return np.fromiter(map(_hashes.__getitem__, words), np.uint64, len(words))


def hashed_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words, each distinct one hashed once, and the number of words of each text.

    Only ASCII white space parts words; NULL and empty texts have none.
    """
    texts = pc.ascii_trim_whitespace(texts)
    words = pc.ascii_split_whitespace(pc.if_else(pc.equal(texts, ""), None, texts))
    coded = words.flatten().dictionary_encode()
    distinct = coded.dictionary.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return _hash_words(distinct)[coded.indices.to_numpy()], words.value_lengths().fill_null(0).to_numpy().astype(np.int64)


def anchors(flat: np.ndarray, counts: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of neighbouring windows with one anchor: text, first window, windows and anchor.

    ``flat`` are the hashes of all words, ``counts`` the number of words of each text.
    """
    n = len(flat) - window + 1
    if n <= 0:
        return tuple(np.zeros(0, np.int64) for _ in range(4))
    groups = len(flat) - GROUP_WORDS + 1
    mixed = np.zeros(groups, np.uint64)
    for k in range(GROUP_WORDS):
        mixed = (mixed ^ flat[k : k + groups]) * _MIX
        mixed ^= mixed >> np.uint64(29)
    least = mixed[:n].copy()
    for k in range(1, window - GROUP_WORDS + 1):
        np.minimum(least, mixed[k : k + n], out=least)
    text = np.repeat(np.arange(len(counts)), counts)
    ends = np.repeat(np.cumsum(counts), counts)
    windows = np.flatnonzero(np.arange(n) + window <= ends[:n])
    least, text = least[windows], text[windows]
    new = np.flatnonzero(np.concatenate([[True], (least[1:] != least[:-1]) | (text[1:] != text[:-1])])[: len(windows)])
    starts = windows[new] - (np.cumsum(counts) - counts)[text[new]]
    return text[new], starts, np.diff(np.append(new, len(windows))), least[new].view(np.int64)


def _rows(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Ids and texts; ``text_id`` tells different texts under one id apart, whose words have places of their own."""
    text = F.col(text_col).cast("string")
    return docs.select(F.col(id_col).cast("long").alias("doc_id"), F.xxhash64(text).alias("text_id"), text.alias("text"))


def _packed(rows: DataFrame) -> DataFrame:
    """Texts compressed one by one, for the joins that must move them."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pack = zstandard.ZstdCompressor(level=3).compress
        for batch in batches:
            for part, texts in text_groups(batch, "text"):
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), part.column("text_id"), pa.array([pack(t.encode()) for t in texts], pa.binary())],
                    ["doc_id", "text_id", "packed"])

    return rows.mapInArrow(run, "doc_id long, text_id long, packed binary")


def _unpacked(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, list[list[bytes]]]]:
    """Slices of batches with the words of their texts."""
    unpack = zstandard.ZstdDecompressor().decompress
    for batch in batches:
        start, size, words = 0, 0, []
        for i, packed in enumerate(batch.column("packed")):
            text = unpack(packed.as_py())
            size += len(text)
            words.append(text.split())
            if size >= GROUP_CHARS or i + 1 == batch.num_rows:
                yield batch.slice(start, i + 1 - start), words
                start, size, words = i + 1, 0, []


def _scan(rows: DataFrame, window: int) -> DataFrame:
    """The anchors of every document, with the number of windows in each run."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, _ in text_groups(batch, "text", WORDWISE_CHARS):
                text, _, windows, anchor = anchors(*hashed_words(part.column("text")), window)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id").take(pa.array(text)), pa.array(anchor), pa.array(windows)], ["doc_id", "anchor", "windows"])

    return rows.mapInArrow(run, "doc_id long, anchor long, windows long")


def _single_windows(part: pa.RecordBatch, words: list[list[bytes]], text: np.ndarray, start: np.ndarray, windows: np.ndarray,
                    window: int) -> pa.RecordBatch:
    """Every window of some runs as a row of its own, named by 128 bits of hash."""
    text = np.repeat(text, windows)
    start = np.repeat(start - np.cumsum(windows) + windows, windows) + np.arange(len(text))
    digests = b"".join(xxhash.xxh3_128_digest(b" ".join(words[t][s : s + window])) for t, s in zip(text.tolist(), start.tolist(), strict=True))
    halves = np.frombuffer(digests, np.int64).reshape(-1, 2)
    return pa.RecordBatch.from_arrays(
        [part.column("doc_id").take(pa.array(text)), part.column("text_id").take(pa.array(text)), pa.array(start),
         pa.array(halves[:, 0].copy()), pa.array(halves[:, 1].copy()), pa.nulls(len(text), pa.binary())],
        ["doc_id", "text_id", "start", "anchor", "digest", "words"])


def _segments(rows: DataFrame, window: int) -> DataFrame:
    """Stretches of words whose windows have one of the document's ``shared`` anchors.

    Windows of its ``common`` anchors come one by one, without their words:
    ``anchor`` and ``digest`` are then the halves of a hash of all of them.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sent: set[tuple[int, int]] = set()  # segments whose words this task has sent before
        for part, words in _unpacked(batches):
            counts = np.fromiter(map(len, words), np.int64, len(words))
            text, start, windows, anchor = anchors(_hash_words(list(chain.from_iterable(words))), counts, window)
            shared = part.column("shared")
            owner = np.repeat(np.arange(len(words)), shared.value_lengths().to_numpy(zero_copy_only=False))
            # both sides name an anchor by its number among all of this batch
            numbers, own = np.unique(np.concatenate([shared.flatten().to_numpy(), anchor]), return_inverse=True)
            pairs = np.concatenate([owner, text]) * len(numbers) + own
            keep = np.flatnonzero(np.isin(pairs[len(owner) :], pairs[: len(owner)]))
            common = np.isin(anchor[keep], part.column("common").flatten().to_numpy())
            if common.any():
                yield _single_windows(part, words, *(x[keep[common]] for x in (text, start, windows)), window)
                keep = keep[~common]
            cut = [b" ".join(words[t][s : s + n + window - 1]) for t, s, n in
                   zip(text[keep].tolist(), start[keep].tolist(), windows[keep].tolist(), strict=True)]
            digests = [xxhash.xxh64_intdigest(c) - (1 << 63) for c in cut]
            for i, segment in enumerate(zip(anchor[keep].tolist(), digests, strict=True)):
                if segment in sent:
                    cut[i] = None
                elif len(sent) < _MAX_WORDS:
                    sent.add(segment)
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id").take(pa.array(text[keep])), part.column("text_id").take(pa.array(text[keep])), pa.array(start[keep]),
                 pa.array(anchor[keep]), pa.array(digests, pa.int64()), pa.array(cut, pa.binary())],
                ["doc_id", "text_id", "start", "anchor", "digest", "words"])

    return rows.mapInArrow(run, "doc_id long, text_id long, start long, anchor long, digest long, words binary")


def earliest_occurrences(segments: list[bytes], first_ids: np.ndarray, window: int) -> list[np.ndarray]:
    """For each window of each segment, the smallest first id among all segments that hold its words."""
    words = [s.split() for s in segments]
    counts = np.fromiter(map(len, words), np.int64, len(words))
    numbers = {w: i for i, w in enumerate(dict.fromkeys(w for own in words for w in own), 2)}
    bounded = counts + 1  # 1 closes each segment, so that no match runs on into the next
    text = np.ones(int(bounded.sum()), np.int64)
    owner = np.repeat(np.arange(len(words)), bounded)
    closing = np.cumsum(bounded) - 1
    inside = np.ones(len(text), bool)
    inside[closing] = False
    text[inside] = np.fromiter((numbers[w] for own in words for w in own), np.int64, int(counts.sum()))
    index = FMIndex(text)
    starts = np.flatnonzero(np.arange(len(text)) + window <= closing[owner])
    low, high = index.search(np.lib.stride_tricks.sliding_window_view(text, window)[starts], repeated_only=True)
    least = first_ids[owner[starts]]  # of windows found in one place only
    repeated = np.flatnonzero(high)
    if len(repeated):
        # ranges of windows are equal or apart
        ranges, which = np.unique(low[repeated], return_inverse=True)
        ends = np.zeros(len(ranges), np.int64)
        ends[which] = high[repeated]
        ids = np.append(first_ids[owner], [0, 0])[np.append(index.suffixes, -1)]
        least[repeated] = np.minimum.reduceat(ids, np.stack([ranges, ends], axis=1).reshape(-1))[::2][which]
    return np.split(least, np.cumsum(np.maximum(counts - window + 1, 0))[:-1])


def _search(distinct: DataFrame, window: int) -> DataFrame:
    """Add ``earliest`` to distinct segments, dealt by anchor."""
    def found(held: list[tuple[int, int, bytes, int]]) -> pa.RecordBatch:
        anchor, digest, words, first = zip(*held, strict=True)
        earliest = earliest_occurrences(list(words), np.array(first, np.int64), window)
        return pa.RecordBatch.from_arrays(
            [pa.array(anchor, pa.int64()), pa.array(digest, pa.int64()),
             pa.array(earliest, pa.list_(pa.int64()))], ["anchor", "digest", "earliest"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[int, int, bytes, int]] = []
        size = 0
        for batch in batches:
            # a window without words was compared by its hash
            alone = batch.filter(pc.is_null(batch.column("words")))
            if alone.num_rows:
                earliest = pa.ListArray.from_arrays(pa.array(np.arange(alone.num_rows + 1), pa.int32()), alone.column("first_id"))
                yield pa.RecordBatch.from_arrays([alone.column("anchor"), alone.column("digest"), earliest], ["anchor", "digest", "earliest"])
                batch = batch.filter(pc.is_valid(batch.column("words")))
            for row in zip(*(batch.column(c).to_pylist() for c in ("anchor", "digest", "words", "first_id")), strict=True):
                if size >= 6 * _SHARD_WORDS and row[0] != held[-1][0]:
                    yield found(held)
                    held, size = [], 0
                held.append(row)
                size += len(row[2])
        if held:
            yield found(held)

    return distinct.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(run, "anchor long, digest long, earliest array<long>")


def repeated_windows(docs: DataFrame, window: int = 13, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per text with repeats: ``doc_id``, ``text_id`` and ``windows``, the first words of windows that an earlier document holds."""
    rows = _rows(docs, id_col, text_col).where("doc_id is not null")
    found = stored(_scan(rows, window), "anchors")
    # an anchor that one document holds twice passes too and drops out in the search
    shared = found.groupBy("anchor").agg(F.count("*").alias("runs"), (F.sum("windows") > COMMON_WINDOWS).alias("common")).where("runs > 1")
    per_document = stored(
        found.select("doc_id", "anchor").join(shared.select("anchor", "common"), "anchor").groupBy("doc_id")
        .agg(F.collect_set("anchor").alias("shared"), F.collect_set(F.when(F.col("common"), F.col("anchor"))).alias("common")),
        "shared-anchors")
    discard(found)
    segments = stored(_segments(_packed(rows).join(per_document, "doc_id"), window), "segments")
    distinct = segments.groupBy("anchor", "digest").agg(F.max("words").alias("words"), F.min("doc_id").alias("first_id"))
    earliest = _search(distinct, window)
    repeats = F.filter(
        F.transform("earliest", lambda first, i: F.when(first < F.col("doc_id"), F.col("start") + i)), lambda at: at.isNotNull())
    windows = stored(
        segments.drop("words").join(earliest, ["anchor", "digest"]).select("doc_id", "text_id", repeats.alias("windows"))
        .where(F.size("windows") > 0).groupBy("doc_id", "text_id").agg(F.flatten(F.collect_list("windows")).alias("windows")),
        "repeated-windows")
    discard(per_document)
    discard(segments)
    return windows


def remove_repeats(docs: DataFrame, window: int = 13, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its id, ``n_words``, ``n_removed`` and ``kept_text`` (the words left, one space between).

    Windows are judged on the input, so a passage that repeats in a chain of
    documents stays in the first only. NULL and empty texts have no words.
    Documents without an id are not compared and lose nothing; rows that share
    an id count as one document among the others.
    """
    windows = repeated_windows(docs, window, id_col, text_col)
    rows = _rows(docs, id_col, text_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in _unpacked(batches):
            n_words, n_removed, kept = [], [], []
            for words, starts in zip(texts, part.column("windows"), strict=True):
                n_words.append(len(words))
                if starts.is_valid:
                    at = starts.values.to_numpy()
                    edges = np.bincount(at, minlength=len(words) + 1) - np.bincount(at + window, minlength=len(words) + 1)
                    words = [words[i] for i in np.flatnonzero(np.cumsum(edges[: len(words)]) == 0)]
                n_removed.append(n_words[-1] - len(words))
                kept.append(b" ".join(words).decode())
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64()), pa.array(kept, pa.string())],
                ["doc_id", "n_words", "n_removed", "kept_text"])

    out = _packed(rows).join(windows, ["doc_id", "text_id"], "left").mapInArrow(run, "doc_id long, n_words long, n_removed long, kept_text string")
    return out.withColumnRenamed("doc_id", id_col)
