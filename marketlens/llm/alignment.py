"""Align the tokens of two tokenizers over the same texts.

Both libraries report which part of a text each token covers. Those spans are
cuts between whole characters; tokens that hold a part of a character (pieces of
a byte-level vocabulary, byte fallbacks) are placed inside it by their decoded
bytes. Wherever tokens of both end at the same byte, the text falls into groups,
and the two tokens that end there are linked. How often a pair is linked in the
whole corpus tells which tokens of one vocabulary stand for which of the other.

Neither tokenizer merges across a word's leading space, so each distinct word is
aligned once per worker.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator, Sequence
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from marketlens.llm.bpe import byte_symbols
from marketlens.llm.storage import stored
from marketlens.llm.wordwise import Numbers, gather_runs, text_groups

_LONE_SPACE = re.compile(r"(?<=\S) (?=\S)")
_TWO_SPACES = re.compile(r"\s\s")
#: Words that go to the tokenizers in one text.
_TOGETHER = 500
#: Beyond either bound the cache keeps only words that came up again, which keeps a worker's memory flat.
_MAX_WORDS, _MAX_CHARS = 400_000, 20_000_000
#: Bytes of links that a task looks at together.
_LINK_BYTES = 8_000_000


def placed_ends(ends: np.ndarray, sizes: np.ndarray, partial: np.ndarray) -> np.ndarray:
    """Byte at which each token ends, from spans of whole characters and the tokens' own sizes.

    ``partial`` marks tokens that end inside a character; they lie directly
    before the next token that doesn't.
    """
    upto = np.cumsum(sizes)
    whole = np.flatnonzero(~partial)
    anchor = whole[np.searchsorted(whole, np.arange(len(ends)))]
    return ends[anchor] - (upto[anchor] - upto)


class TokenAligner:
    """Tokens of a byte-level ``tokenizers`` file (A) and a ``sentencepiece`` model (B) over single texts."""

    def __init__(self, byte_tokenizer: str, piece_model: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        self._a = Tokenizer.from_file(byte_tokenizer)
        self._a.encode_special_tokens = True  # their strings in a text are ordinary text
        self._a.no_truncation()
        self._a.no_padding()
        self._b = SentencePieceProcessor(model_file=piece_model)
        value = {symbol: byte for byte, symbol in enumerate(byte_symbols())}
        size = self._a.get_vocab_size(with_added_tokens=True)
        self._bytes_a = [bytes(value.get(c, 63) for c in self._a.id_to_token(i) or "") for i in range(size)]
        self._is_byte = np.array([self._b.is_byte(i) for i in range(len(self._b))])
        pieces = [self._b.id_to_piece(i) for i in range(len(self._b))]
        self._bytes_b = [bytes([int(p[3:5], 16)]) if byte else p.replace("▁", " ").encode()
                         for p, byte in zip(pieces, self._is_byte, strict=True)]
        self._sizes_a, self._sizes_b = (np.array([len(b) for b in table]) for table in (self._bytes_a, self._bytes_b))
        self.n_ids = max(len(self._bytes_a), len(self._bytes_b))

    def tokens(self, text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray] | None:
        """Ids and end bytes of A and of B over a space and ``text``; None if either doesn't keep those bytes."""
        spaced = " " + text
        data = spaced.encode()
        encoding = self._a.encode(spaced, add_special_tokens=False)
        pieces = self._b.encode(text, return_type="proto").pieces
        ids_a, ids_b = encoding.ids, [p.id for p in pieces]
        if b"".join(map(self._bytes_a.__getitem__, ids_a)) != data or b"".join(map(self._bytes_b.__getitem__, ids_b)) != data:
            return None
        a, b = np.array(ids_a), np.array(ids_b)
        spans = np.fromiter(chain.from_iterable(encoding.offsets), np.int64, 2 * len(a)).reshape(-1, 2)
        if len(data) > len(spaced):  # offsets count characters
            codes = np.frombuffer(spaced.encode("utf-32-le"), "<u4")
            widths = 1 + (codes > 0x7F) + (codes > 0x7FF) + (codes > 0xFFFF)
            spans = np.concatenate([[0], np.cumsum(widths)])[spans]
        starts, ends = spans[:, 0], spans[:, 1]
        ends_a = placed_ends(ends, self._sizes_a[a], np.append(starts[1:] < ends[:-1], False))
        # B's spans follow each other and count bytes after the added space; all but the last byte of a character span nothing
        ends = np.array([p.end for p in pieces]) + 1
        ends_b = placed_ends(ends, self._sizes_b[b], self._is_byte[b] & (np.diff(ends, prepend=1) == 0))
        return a, ends_a, b, ends_b


def _words(text: str) -> list[str]:
    """A text cut at its lone spaces, which the words after them take along."""
    if not text:
        return []
    wide = text[0].isspace() or text[-1].isspace() or _TWO_SPACES.search(text)
    return _LONE_SPACE.split(text) if wide else text.split(" ")


class WordAligner:
    """Alignments of whole texts, put together from those of their words."""

    def __init__(self, aligner: TokenAligner):
        self._aligner = aligner
        self._known = Numbers()
        self._chars = 0
        self._uses = np.zeros(0, np.int64)  # how often each word came up
        self._groups: list[str] = []
        self._sizes = array("q")  # tokens of A, tokens of B, whether the bytes were kept
        self._links = array("I")  # id of A, id of B
        self._ends = array("q", [0])
        # every id followed by a comma, by a bar and by a semicolon
        names = [f"{i}{mark}" for i in range(aligner.n_ids) for mark in ",|;"]
        self._names = np.frombuffer("".join(names).encode(), np.uint8)
        self._name_ends = np.cumsum([0, *map(len, names)])

    def _forget_rare(self) -> None:
        """Keep words that came up more than once, or none if they fill half the cache."""
        chars = np.fromiter(map(len, self._known), np.int64, len(self._known))
        kept = np.flatnonzero(self._uses > 1)
        if len(kept) > _MAX_WORDS // 2 or chars[kept].sum() > _MAX_CHARS // 2:
            kept = kept[:0]
        ends = np.frombuffer(self._ends, np.int64)
        sizes = ends[kept + 1] - ends[kept]
        self._links = array("I", gather_runs(np.frombuffer(self._links, np.uint32), ends[kept], sizes).tobytes())
        self._ends = array("q", np.concatenate([[0], np.cumsum(sizes)]).astype(np.int64).tobytes())
        self._sizes = array("q", np.frombuffer(self._sizes, np.int64).reshape(-1, 3)[kept].tobytes())
        self._groups = list(map(self._groups.__getitem__, kept.tolist()))
        self._known.keep(kept)
        self._chars = int(chars[kept].sum())
        self._uses = np.zeros(len(self._known), np.int64)

    def _learn(self, words: Sequence[str]) -> None:
        """Align words in one text and keep each one's part."""
        text = " ".join(words)
        found = self._aligner.tokens(text)
        if found is None:
            if len(words) > 1:
                for word in words:
                    self._learn([word])
                return
            self._groups.append("")
            self._sizes.extend((0, 0, 0))
            self._ends.append(len(self._links))
            return
        a, ends_a, b, ends_b = found
        common, last_a, last_b = np.intersect1d(ends_a, ends_b, assume_unique=True, return_indices=True)
        self._links.frombytes(np.stack([a[last_a], b[last_b]], axis=1).astype(np.uint32).tobytes())
        bounds = np.cumsum(pc.binary_length(pa.array(words, pa.string())).to_numpy() + 1, dtype=np.int64)
        upto = np.searchsorted(common, bounds, side="right")
        n_a, n_b = (np.diff(np.searchsorted(ends, bounds, side="right"), prepend=0) for ends in (ends_a, ends_b))
        self._sizes.frombytes(np.stack([n_a, n_b, np.ones_like(n_a)], axis=1).astype(np.int64).tobytes())
        self._ends.frombytes((self._ends[-1] + 2 * upto).astype(np.int64).tobytes())
        written, group_ends = self._written(a, np.searchsorted(common, ends_a), last_a, b, np.searchsorted(common, ends_b), last_b)
        ends = np.append(0, group_ends)[upto]
        starts = np.append(0, ends[:-1])
        self._groups += [written[i:j] for i, j in zip(starts.tolist(), np.maximum(starts, ends - 1).tolist(), strict=True)]

    def _written(self, a: np.ndarray, group_a: np.ndarray, last_a: np.ndarray,
                 b: np.ndarray, group_b: np.ndarray, last_b: np.ndarray) -> tuple[str, np.ndarray]:
        """All groups as text, a semicolon after each, and where each one ends."""
        codes = np.empty(len(a) + len(b), np.int64)
        kind = np.zeros(len(a), np.int64)
        kind[last_a] = 1
        codes[np.arange(len(a)) + np.append(0, last_b + 1)[group_a]] = 3 * a + kind
        kind = np.zeros(len(b), np.int64)
        kind[last_b] = 2
        codes[np.arange(len(b)) + last_a[group_b] + 1] = 3 * b + kind
        sizes = self._name_ends[codes + 1] - self._name_ends[codes]
        text = gather_runs(self._names, self._name_ends[codes], sizes).tobytes().decode()
        return text, np.cumsum(sizes)[last_a + last_b + 1]

    def align(self, texts: Sequence[str]) -> tuple[np.ndarray, list[str], list[np.ndarray]]:
        """For each text its numbers of tokens of A and B, its groups and its links (pairs of ids)."""
        if len(self._known) > _MAX_WORDS or self._chars > _MAX_CHARS:
            self._forget_rare()
        which = [np.array(list(map(self._known.__getitem__, _words(t))), np.int64) for t in texts]
        fresh, self._known.fresh = self._known.fresh, []
        self._chars += sum(map(len, fresh))
        together: list[str] = []
        for word in fresh:
            edged = word != word.strip()  # joining would widen the space
            if together and (edged or len(together) == _TOGETHER):
                self._learn(together)
                together = []
            if edged:
                self._learn([word])
            else:
                together.append(word)
        if together:
            self._learn(together)
        uses = np.bincount(np.concatenate([*which, self._uses[:0]]), minlength=len(self._known))
        uses[: len(self._uses)] += self._uses
        self._uses = uses
        sizes = np.frombuffer(self._sizes, np.int64).reshape(-1, 3)
        ends = np.frombuffer(self._ends, np.int64)
        links = np.frombuffer(self._links, np.uint32)
        counts, groups, found = np.zeros((len(texts), 2), np.int64), [], []
        for i, own in enumerate(which):
            if not len(own) or not sizes[own, 2].all():
                groups.append("")
                found.append(np.zeros(0, np.uint32))  # no view: the array behind it grows
                continue
            counts[i] = sizes[own, :2].sum(axis=0)
            groups.append(";".join(map(self._groups.__getitem__, own.tolist())))
            found.append(gather_runs(links, ends[own], ends[own + 1] - ends[own]))
        return counts, groups, found


_aligners: dict[tuple[str, str], WordAligner] = {}


def align_tokens(docs: DataFrame, byte_tokenizer: str, piece_model: str,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The id column, ``n_a``, ``n_b``, ``groups`` and ``links`` of every text, preceded by one space.

    ``byte_tokenizer`` is a byte-level ``tokenizers`` file (A), ``piece_model`` a
    ``sentencepiece`` model that adds the space itself (B); every executor can
    open both. ``groups`` lists the ids between common ends as
    ``a1,a2|b1;a3|b2,b3``; ``links`` packs the ids of A and B that end together
    as unsigned 32-bit pairs. Texts that are NULL or empty, or that a tokenizer
    doesn't give back byte by byte, have no tokens. Repeated rows stay; other
    columns are ignored.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key = byte_tokenizer, piece_model
        if key not in _aligners:
            _aligners[key] = WordAligner(TokenAligner(*key))
        for batch in batches:
            for part, texts in text_groups(batch, "text"):
                counts, groups, links = _aligners[key].align(texts)
                yield pa.RecordBatch.from_arrays(
                    [part.column("id"), pa.array(counts[:, 0]), pa.array(counts[:, 1]), pa.array(groups, pa.string()),
                     pa.array([own.tobytes() for own in links], pa.binary())], ["id", "n_a", "n_b", "groups", "links"])

    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(run, f"id {kind}, n_a long, n_b long, groups string, links binary").withColumnRenamed("id", id_col)


def link_counts(aligned: DataFrame) -> DataFrame:
    """How often each pair ``a``, ``b`` of ids is linked over all rows of ``align_tokens``.

    Of two tokens that end together, one ends with the other's bytes. There are
    therefore no more pairs than both vocabularies have bytes, at any corpus size.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, packed in text_groups(batch, "links", _LINK_BYTES):
                pairs, counts = np.unique(np.frombuffer(b"".join(p or b"" for p in packed), np.uint64), return_counts=True)
                ids = pairs.view(np.uint32).reshape(-1, 2).astype(np.int32)
                yield pa.RecordBatch.from_arrays([pa.array(ids[:, 0]), pa.array(ids[:, 1]), pa.array(counts)], ["a", "b", "n"])

    return aligned.select("links").mapInArrow(run, "a int, b int, n long").groupBy("a", "b").agg(F.sum("n").alias("n"))


def with_link_support(aligned: DataFrame) -> DataFrame:
    """Replace ``links`` by what the whole corpus says about them.

    ``n_links`` counts a row's links, ``n_best`` those whose pair is linked as
    often as any pair with the same id of B, and ``count_sum`` adds up how often
    their pairs are linked. Reads ``aligned`` twice, so store it first.
    """
    counts = stored(link_counts(aligned), "link-counts").toPandas()  # bounded by the vocabularies
    pairs = np.stack([counts.a, counts.b], axis=1).astype(np.uint32).reshape(-1).view(np.uint64)
    order = np.argsort(pairs)
    best = (counts.n == counts.groupby("b").n.transform("max")).to_numpy()
    table = aligned.sparkSession.sparkContext.broadcast((pairs[order], counts.n.to_numpy()[order], best[order]))
    kept = [f for f in aligned.schema.fields if f.name not in ("links", "n_links", "n_best", "count_sum")]
    names = [f.name for f in kept]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs, counts, best = table.value
        for batch in batches:
            for part, packed in text_groups(batch, "links", _LINK_BYTES):
                sizes = np.fromiter(map(len, packed), np.int64, len(packed)) // 8
                distinct, which = np.unique(np.frombuffer(b"".join(p or b"" for p in packed), np.uint64), return_inverse=True)
                at = np.searchsorted(pairs, distinct)[which]
                upto = np.cumsum(sizes)
                sums = [np.concatenate([[0], np.cumsum(v[at], dtype=np.int64)]) for v in (best, counts)]
                yield pa.RecordBatch.from_arrays(
                    [*[part.column(n) for n in names], pa.array(sizes), *[pa.array(s[upto] - s[upto - sizes]) for s in sums]],
                    [*names, "n_links", "n_best", "count_sum"])

    schema = StructType([*kept, *StructType.fromDDL("n_links long, n_best long, count_sum long").fields])
    return aligned.select(*names, "links").mapInArrow(run, schema)
