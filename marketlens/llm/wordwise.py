"""Encode texts word by word, so that each distinct word is tokenized once per worker.

Sub-word tokenizers never merge across a word's leading space. A text can
therefore be cut at single spaces, the pieces looked up in a cache, and only
unseen pieces handed to the tokenizer. The ids equal those of the whole text.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import chain, repeat
from typing import TYPE_CHECKING

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

if TYPE_CHECKING:
    from tokenizers import Tokenizer

# A task looks at about this many characters at a time, however long the batch is.
GROUP_CHARS = 1_500_000
# Word by word it is more, since texts looked at together share words.
WORDWISE_CHARS = 4_000_000
# Beyond either bound a cache forgets words, which keeps a worker's memory flat.
MAX_PIECES = 700_000
MAX_PIECE_CHARS = 20_000_000

# A space beside other white space, or white space at the end: such texts can't be cut at every space.
_ODD_SPACES = r" [{0}]|[{0}] |[{0}]$".format(r"\s\v\x1c-\x1f\x85\p{Z}")
_BEFORE_WORD = re.compile(r"(?<=\S)(?= \S)")


def text_groups(batch: pa.RecordBatch, text: str, chars: int = GROUP_CHARS) -> Iterator[tuple[pa.RecordBatch, list[str]]]:
    """Slices of a batch with their texts (NULL as empty), each of about ``chars`` characters."""
    sizes = pc.binary_length(batch.column(text)).fill_null(0).to_pylist()
    start, total = 0, 0
    for i, size in enumerate(sizes):
        total += size
        if total >= chars or i + 1 == len(sizes):
            part = batch.slice(start, i + 1 - start)
            yield part, [t or "" for t in part.column(text).to_pylist()]
            start, total = i + 1, 0


def gather_runs(flat: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``flat[starts[i] : starts[i] + lengths[i]]`` for all i."""
    ends = np.cumsum(lengths)
    total = int(ends[-1]) if len(ends) else 0
    return flat[np.repeat(starts - ends + lengths, lengths) + np.arange(total)]


class Numbers(dict):
    """Numbers keys in the order they are first looked up, and lists the new ones."""

    def __init__(self) -> None:
        super().__init__()
        self.fresh: list = []

    def __missing__(self, key) -> int:
        self.fresh.append(key)
        number = self[key] = len(self)
        return number

    def keep(self, numbers: np.ndarray) -> None:
        """Forget all keys but those with these ascending numbers, which are numbered anew."""
        keys = list(self)
        self.clear()
        self.update(zip(map(keys.__getitem__, numbers.tolist()), range(len(numbers)), strict=True))


def flat_ids(lists: Iterable[Sequence[int]]) -> tuple[np.ndarray, np.ndarray]:
    """All ids one after another (uint32), and the length of each list."""
    lists = list(lists)
    sizes = np.fromiter(map(len, lists), np.int64, len(lists))
    return np.fromiter(chain.from_iterable(lists), np.uint32, int(sizes.sum())), sizes


class WordwiseEncoder:
    """Ids of whole texts from an encoder of single pieces.

    ``encode_pieces`` maps a list of strings to all their ids and the number of
    ids of each, as ``flat_ids`` returns them. With ``keep_spaces`` a piece
    carries the space before it; without, the tokenizer is one that drops white
    space. ``encode_words`` may do the same for many words at once, or return
    None. With ``keep_spaces`` each of these words begins with its only space.
    """

    def __init__(self, encode_pieces: Callable[[list[str]], tuple[np.ndarray, np.ndarray]], keep_spaces: bool,
                 max_pieces: int = MAX_PIECES,
                 encode_words: Callable[[list[str]], tuple[np.ndarray, np.ndarray] | None] | None = None):
        self._encode_pieces = encode_pieces
        self._encode_words = encode_words
        self._keep_spaces = keep_spaces
        self._max_pieces = max_pieces
        self._known = Numbers()
        self._chars = 0
        self._uses = np.zeros(0, np.int64)  # how often each piece came up
        self._ids = array("I")
        self._ends = array("q", [0])

    def _forget_rare(self) -> None:
        """Keep pieces that came up more than once, or none if they fill half the cache."""
        chars = np.fromiter(map(len, self._known), np.int64, len(self._known))
        kept = np.flatnonzero(self._uses > 1)
        if len(kept) > self._max_pieces // 2 or chars[kept].sum() > MAX_PIECE_CHARS // 2:
            kept = kept[:0]
        ends = np.frombuffer(self._ends, np.int64)
        sizes = ends[kept + 1] - ends[kept]
        self._ids = array("I", gather_runs(np.frombuffer(self._ids, np.uint32), ends[kept], sizes).tobytes())
        self._ends = array("q", np.concatenate([[0], np.cumsum(sizes)]).astype(np.int64).tobytes())
        self._known.keep(kept)
        self._chars = int(chars[kept].sum())
        self._uses = np.zeros(len(kept), np.int64)

    def _numbers(self, pieces: list[str], words: bool = False) -> np.ndarray:
        """The number of each piece in the cache, which learns the ids of unseen ones."""
        known = self._known
        which = np.fromiter(map(known.get, pieces, repeat(-1)), np.int64, len(pieces))
        new = np.flatnonzero(which < 0)
        if len(new):
            unseen = [pieces[i] for i in new.tolist()]
            fresh = list(dict.fromkeys(unseen))
            ids, sizes = (self._encode_words(fresh) if words and self._encode_words else None) or self._encode_pieces(fresh)
            known.update(zip(fresh, range(len(known), len(known) + len(fresh)), strict=True))
            self._chars += sum(map(len, fresh))
            self._ends.frombytes((len(self._ids) + np.cumsum(sizes)).tobytes())
            self._ids.frombytes(ids.tobytes())
            which[new] = np.fromiter(map(known.__getitem__, unseen), np.int64, len(new))
        return which

    def _word_numbers(self, words: pa.Array) -> np.ndarray:
        """Numbers of words given without spaces; each distinct one is looked up once."""
        coded = words.dictionary_encode()
        distinct = pc.binary_join_element_wise(" ", coded.dictionary, "") if self._keep_spaces else coded.dictionary
        return self._numbers(distinct.to_numpy(zero_copy_only=False).tolist(), words=True)[coded.indices.to_numpy()]

    def _pieces(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The numbers of all pieces, and the number of pieces of each text."""
        if not self._keep_spaces:
            words = pc.ascii_split_whitespace(texts)
            return self._word_numbers(words.flatten()), words.value_lengths().to_numpy()
        odd = pc.match_substring_regex(texts, _ODD_SPACES)
        words = pc.split_pattern(pc.if_else(odd, "", texts), " ")
        counts = words.value_lengths().to_numpy().astype(np.int64)
        starts, words = np.cumsum(counts) - counts, words.flatten()
        later = np.ones(len(words), bool)
        later[starts] = False  # a text's first piece has no space before it
        which = np.empty(len(words), np.int64)
        which[starts] = self._numbers(words.take(pa.array(starts)).to_pylist())
        which[later] = self._word_numbers(words.filter(pa.array(later)))
        if at := np.flatnonzero(odd.to_numpy(zero_copy_only=False)).tolist():
            cut = [_BEFORE_WORD.split(t) for t in texts.filter(odd).to_pylist()]
            sizes = np.fromiter(map(len, cut), np.int64, len(cut))
            starts[at], counts[at] = len(which) + np.cumsum(sizes) - sizes, sizes
            which = gather_runs(np.concatenate([which, self._numbers(list(chain.from_iterable(cut)))]), starts, counts)
        return which, counts

    def encode(self, texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """All ids one after another (uint32), and the number of ids of each text."""
        if len(self._known) > self._max_pieces or self._chars > MAX_PIECE_CHARS:
            self._forget_rare()
        which, counts = self._pieces(pa.array(texts, pa.string()))
        uses = np.bincount(which, minlength=len(self._known))
        uses[: len(self._uses)] += self._uses
        self._uses = uses
        ends = np.frombuffer(self._ends, dtype=np.int64)
        starts = ends[which]
        lengths = ends[which + 1] - starts
        flat = np.frombuffer(self._ids, dtype=np.uint32) if len(self._ids) else np.zeros(0, np.uint32)
        ids = gather_runs(flat, starts, lengths)
        before = np.concatenate([[0], np.cumsum(lengths)])
        upto = np.cumsum(counts)
        return ids, before[upto] - before[upto - counts]


def _running_words(tokenizer: Tokenizer) -> Callable[[list[str]], tuple[np.ndarray, np.ndarray] | None]:
    """Encodes words that begin with a space as running text, for byte-level tokenizers.

    The bytes of the tokens tell where a word ends; None if one doesn't end with a token.
    """
    added = tokenizer.get_added_tokens_decoder()
    # a byte-level token has one character for each of its bytes
    token_bytes = np.array([len(added[i].content.encode()) if i in added else len(tokenizer.id_to_token(i) or "")
                            for i in range(max(tokenizer.get_vocab().values()) + 1)])

    def encode_words(words: list[str]) -> tuple[np.ndarray, np.ndarray] | None:
        texts = ["".join(words[at : at + 100]) for at in range(0, len(words), 100)]
        ids, _ = flat_ids(e.ids for e in tokenizer.encode_batch_fast(texts, add_special_tokens=False))
        upto = np.cumsum(token_bytes[ids])
        ends = np.cumsum(pc.binary_length(pa.array(words, pa.string())).to_numpy(), dtype=np.int64)
        last = np.searchsorted(upto, ends)
        if upto[-1] != ends[-1] or (upto[last] != ends).any():
            return None
        return ids, np.diff(last, prepend=-1)

    return encode_words


def _parted_words(tokenizer: Tokenizer) -> Callable[[list[str]], tuple[np.ndarray, np.ndarray] | None]:
    """Encodes pieces as running text with a control character after each, for tokenizers that drop white space.

    None if that character isn't one token, or if it is among the pieces' own.
    """
    part = " \x01 "
    alone = tokenizer.encode(part, add_special_tokens=False).ids

    def encode_pieces(pieces: list[str]) -> tuple[np.ndarray, np.ndarray] | None:
        if len(alone) != 1:
            return None
        texts = [part.join(pieces[at : at + 100]) + part for at in range(0, len(pieces), 100)]
        ids, _ = flat_ids(e.ids for e in tokenizer.encode_batch_fast(texts, add_special_tokens=False))
        ends = np.flatnonzero(ids == alone[0])
        return (np.delete(ids, ends), np.diff(ends, prepend=-1) - 1) if len(ends) == len(pieces) else None

    return encode_pieces


_encoders: dict[tuple, WordwiseEncoder] = {}


def library_encoder(path: str, keep_spaces: bool) -> WordwiseEncoder:
    """This worker's encoder for a ``tokenizers`` JSON file, kept between tasks."""
    key = (path, keep_spaces)
    if key not in _encoders:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_file(path)
        tokenizer.no_truncation()
        tokenizer.no_padding()

        # pieces go in by the hundred, parted by a special token, which costs far less than one by one
        special = next(i for i, t in tokenizer.get_added_tokens_decoder().items() if t.special and not t.lstrip and not t.rstrip)
        mark = tokenizer.id_to_token(special)

        def marked(pieces: list[str]) -> Iterator[list[int]]:
            for at in range(0, len(pieces), 100):
                some = pieces[at : at + 100]
                joined = mark.join(some)
                if joined.count(mark) == len(some) - 1 and "" not in some:
                    ids = tokenizer.encode_batch_fast([joined], add_special_tokens=False)[0].ids
                    start = 0
                    for _ in range(len(some) - 1):
                        end = ids.index(special, start)
                        yield ids[start:end]
                        start = end + 1
                    yield ids[start:]
                else:
                    for e in tokenizer.encode_batch_fast(some, add_special_tokens=False):
                        yield e.ids

        _encoders[key] = WordwiseEncoder(lambda pieces: flat_ids(marked(pieces)), keep_spaces,
                                         encode_words=(_running_words if keep_spaces else _parted_words)(tokenizer))
    return _encoders[key]


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file in ``folder``, which defaults to TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class WordTable:
    """Numbers that depend on a word alone, computed once for each distinct word of a worker.

    ``describe`` turns a list of words into an array with one row each;
    ``split`` cuts a text into its words.
    """

    def __init__(self, describe: Callable[[list[str]], np.ndarray], split: Callable[[str], list[str]] = str.split):
        self._describe = describe
        self._split = split
        self._clear()

    def _clear(self) -> None:
        self._known = Numbers()
        self._chars = 0
        self._rows: np.ndarray | None = None
        self._filled = 0

    def look_up(self, texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """The rows of all words, and the number of words of each text."""
        if len(self._known) > MAX_PIECES or self._chars > MAX_PIECE_CHARS:
            self._clear()
        words: list[str] = []
        counts = np.zeros(len(texts), dtype=np.int64)
        for i, text in enumerate(texts):
            own = self._split(text)
            counts[i] = len(own)
            words += own
        which = np.fromiter(map(self._known.__getitem__, words), dtype=np.int64, count=len(words))
        fresh, self._known.fresh = self._known.fresh, []
        if fresh or self._rows is None:
            self._chars += sum(map(len, fresh))
            new = self._describe(fresh)
            size = self._filled + len(new)
            if self._rows is None or size > len(self._rows):
                grown = np.zeros((2 * size, new.shape[1]), new.dtype)
                if self._rows is not None:
                    grown[: self._filled] = self._rows[: self._filled]
                self._rows = grown
            self._rows[self._filled : size] = new
            self._filled = size
        return self._rows[which], counts


def sums_by_text(values: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Sum rows of ``values`` over each text's words; zero for texts without any."""
    out = np.zeros((len(counts), *values.shape[1:]), np.float64)
    full = counts > 0
    if full.any():
        out[full] = np.add.reduceat(values, (np.cumsum(counts) - counts)[full], axis=0, dtype=np.float64)
    return out
