"""Byte-pair encoding by backtracking over longest matches, and decoding by an offset table.

Merging pairs step by step costs time in proportion to a word's length times
its merges. The same ids follow from a search over tokens: an Aho-Corasick
automaton finds the longest token at each position, and a token may follow
another only if merging would have kept that boundary. When no compatible
token continues a word, the search gives up that position for good and
shortens the token before it, so each position is tried at most once per token
length. Which pairs keep their boundary is remembered in a table.

Handles tokenizer files of the word-end kind: NFC, lower case, a split pattern
whose matches are the words, and ``</w>`` on a word's last symbol.
"""

from __future__ import annotations

import json
import unicodedata
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StringType, StructField, StructType

from marketlens.llm.wordwise import GROUP_CHARS, WordwiseEncoder, flat_ids, gather_runs, text_groups

END = "\ue000"  # stands for the word-end mark; never the image of a byte
_MAX_PAIRS = 300_000
_MAX_CACHED_WORDS = 350_000
_NEVER = 1 << 60


def byte_symbols() -> list[str]:
    """The printable character that byte-level vocabularies write for each byte."""
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return [chr(b) if b in plain else chr(next(others)) for b in range(256)]


class BacktrackingBPE:
    """Ids of single words under a merge list, without performing the merges."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        model = spec["model"]
        suffix = model["end_of_word_suffix"]

        def own(token: str) -> str:
            return token[: -len(suffix)] + END if token.endswith(suffix) and token != suffix else token

        self._id = {own(t): i for t, i in model["vocab"].items()}
        self._text = {i: t for t, i in self._id.items()}
        self._parts: dict[int, tuple[int, int]] = {}
        self._rank: dict[int, int] = {}
        self._merge: dict[tuple[int, int], int] = {}
        for rank, pair in enumerate(model["merges"]):
            left, right = pair if isinstance(pair, list) else pair.split(" ")
            a, b, whole = self._id[own(left)], self._id[own(right)], self._id[own(left + right)]
            self._merge[a, b] = rank
            self._parts[whole], self._rank[whole] = (a, b), rank
        self._tokens = ahocorasick.Automaton()
        for token, i in self._id.items():
            self._tokens.add_word(token, (len(token), i))
        self._tokens.make_automaton()
        self._shorter: dict[int, int | None] = {}
        self._fits: dict[int, bool] = {}
        self._special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self._special_pattern = regex.compile("(" + "|".join(map(regex.escape, self._special)) + ")")
        self._words = regex.compile(spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        self._symbols = str.maketrans({chr(b): s for b, s in enumerate(byte_symbols())})

    def _boundary_kept(self, left: int, right: int) -> bool:
        """Whether merging the joint text of two tokens leaves them as these two.

        Undoes both tokens' merges from the last to the first. The parts that
        then touch at the boundary existed side by side until the next merge of
        either; a merge of the two that ranks before it would have joined them.
        On equal ranks the merge further left comes first.
        """
        left_until = right_until = _NEVER
        while True:
            joint = self._merge.get((left, right), _NEVER)
            if joint < left_until and joint <= right_until and joint != _NEVER:
                return False
            made_left, made_right = self._rank.get(left, -1), self._rank.get(right, -1)
            if made_left < 0 and made_right < 0:
                return True
            if made_left > made_right:
                left, left_until = self._parts[left][1], made_left
            else:
                right, right_until = self._parts[right][0], made_right

    def _compatible(self, left: int, right: int) -> bool:
        pair = left << 32 | right
        known = self._fits.get(pair)
        if known is None:
            if len(self._fits) > _MAX_PAIRS:
                self._fits.clear()
            known = self._fits[pair] = self._boundary_kept(left, right)
        return known

    def _next_shorter(self, token: int) -> int | None:
        """The longest token that is a proper prefix of this one."""
        if token not in self._shorter:
            text = self._text[token]
            cuts = (self._id.get(text[:n]) for n in range(len(text) - 1, 0, -1))
            self._shorter[token] = next((i for i in cuts if i is not None), None)
        return self._shorter[token]

    def encode_word(self, word: str) -> list[int]:
        """Ids of one word, given as byte symbols and the word-end mark."""
        if word in self._id:
            return [self._id[word]]
        longest: list[int | None] = [None] * len(word)
        width = [0] * len(word)
        for end, (size, token) in self._tokens.iter(word):
            start = end + 1 - size
            if size > width[start]:
                width[start], longest[start] = size, token
        out: list[int] = []
        dead = bytearray(len(word) + 1)
        at, token = 0, longest[0]
        while at < len(word):
            while token is not None:
                end = at + len(self._text[token])
                if not dead[end] and (not out or self._compatible(out[-1], token)):
                    break
                token = self._next_shorter(token)
            if token is None:
                dead[at] = 1
                last = out.pop()
                at -= len(self._text[last])
                token = self._next_shorter(last)
            else:
                out.append(token)
                at = end
                token = longest[at] if at < len(word) else None
        return out

    def encode_piece(self, piece: str) -> list[int]:
        """Ids of a text without spaces, special tokens' own strings included."""
        out: list[int] = []
        parts = self._special_pattern.split(piece) if "<|" in piece else [piece]
        for part in parts:
            if part in self._special:
                out.append(self._special[part])
                continue
            if not part.isascii():
                # letter by letter: a word-final sigma is lowered like any other
                part = "".join(map(str.lower, unicodedata.normalize("NFC", part)))
            for word in self._words.findall(part.lower() if part.isascii() else part):
                symbols = word.encode().decode("latin-1").translate(self._symbols)
                out += self.encode_word(symbols + END)
        return out


class OffsetDecoder:
    """Texts of id sequences, gathered from one blob of all tokens' bytes.

    Follows tokenizer files that name no decoder: tokens as the vocabulary
    writes them, with a space between.
    """

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        tokens = dict(spec["model"]["vocab"]) | {t["content"]: t["id"] for t in spec["added_tokens"]}
        written = [b""] * (max(tokens.values()) + 1)
        for token, i in tokens.items():
            written[i] = token.encode() + b" "
        self._lengths = np.fromiter(map(len, written), dtype=np.int64)
        self._starts = np.cumsum(self._lengths) - self._lengths
        self._bytes = np.frombuffer(b"".join(written), dtype=np.uint8)

    def decode(self, ids: np.ndarray) -> bytes:
        return gather_runs(self._bytes, self._starts[ids], self._lengths[ids])[:-1].tobytes()


_coders: dict[tuple[str, str], object] = {}


def _encoder(path: str) -> WordwiseEncoder:
    if ("encode", path) not in _coders:
        bpe = BacktrackingBPE(path)
        _coders["encode", path] = WordwiseEncoder(lambda pieces: flat_ids(map(bpe.encode_piece, pieces)), False, _MAX_CACHED_WORDS)
    return _coders["encode", path]


def _decoder(path: str) -> OffsetDecoder:
    if ("decode", path) not in _coders:
        _coders["decode", path] = OffsetDecoder(path)
    return _coders["decode", path]


def encode_texts(docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The id column and ``ids``: the text's token ids as packed little-endian unsigned 32-bit integers.

    ``tokenizer`` is a path that every executor can open. NULL and empty texts
    have no ids. Repeated rows stay; other columns are ignored.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(tokenizer)
        for batch in batches:
            for part, texts in text_groups(batch, "text"):
                ids, counts = encoder.encode(texts)
                ends = np.cumsum(counts)
                packed = [ids[e - n : e].astype("<u4").tobytes() for e, n in zip(ends, counts, strict=True)]
                yield pa.RecordBatch.from_arrays([part.column("id"), pa.array(packed, pa.binary())], ["id", "ids"])

    schema = StructType([StructField("id", rows.schema["id"].dataType), StructField("ids", BinaryType())])
    return rows.mapInArrow(run, schema).withColumnRenamed("id", id_col)


def decode_ids(encoded: DataFrame, tokenizer: str, ids_col: str = "ids", text_col: str = "decoded") -> DataFrame:
    """Add the text of packed ids. NULL ids give an empty text."""
    schema = StructType([*encoded.schema.fields, StructField(text_col, StringType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decoder = _decoder(tokenizer)
        for batch in batches:
            start, size, texts = 0, 0, []
            for i, packed in enumerate(batch.column(ids_col).to_pylist()):
                texts.append(decoder.decode(np.frombuffer(packed or b"", dtype="<u4")).decode())
                size += len(texts[-1])
                if size >= 4 * GROUP_CHARS or i + 1 == batch.num_rows:
                    part = batch.slice(start, i + 1 - start)
                    yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.string())], names=schema.names)
                    start, size, texts = i + 1, 0, []

    return encoded.mapInArrow(run, schema)
