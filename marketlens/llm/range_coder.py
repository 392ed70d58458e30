"""Adaptive context-mixing range coder for blocks of token ids.

A block starts from an empty model. Three predictors guess the next id: the
one that last followed the two ids before it (order 2), the one that last
followed the id before it (order 1), and the frequencies of ids so far (order
0). How often each guess came true at each state of confidence gives the
weights by which the three share the coder's range, so the mix adapts to the
text as it goes.

A block is cut into equal lanes that advance together and learn one common
model, so that every step is a handful of array operations. Each lane has a
range coder of the asymmetric kind (rANS): the last symbol coded is the first
one read, so a block is predicted forwards and then coded backwards, and
reading it takes no division.
"""

from __future__ import annotations

import zlib

import numpy as np

LANES = 8192
# A lane's state lies between 2^20 and 2^52, where dividing it as a double is exact.
_LOW, _WORD = 20, 32
_KIND_BITS, _ID_BITS = 14, 20
MOST_IDS = 1 << _ID_BITS - 1
_SURE = 7  # highest confidence of a guess, kept in the low three bits beside it
_STATES = (_SURE + 1) ** 2 * 2
_HASH_BITS = 18


class CorruptBlock(ValueError):
    """A block's ids do not match its checksum."""


# Choices by lane are made with masks of all bits or none, since picking by truth values takes ten times as long.
def _below(values: np.ndarray, bound: int) -> np.ndarray:
    """-1 where a value from 0 on is below ``bound``, else 0."""
    return values - np.int32(bound) >> 31


def _same_id(guess: np.ndarray, other: np.ndarray) -> np.ndarray:
    """-1 where two guesses name one id, whatever their confidence, else 0."""
    return _below(guess ^ other, _SURE + 1)


def _pick(mask: np.ndarray, yes: np.ndarray, no: np.ndarray) -> np.ndarray:
    return no ^ ((yes ^ no) & mask)


class _Model:
    """Predictions shared by all lanes; coding and decoding update it alike."""

    def __init__(self, vocabulary: int):
        if vocabulary > MOST_IDS:
            raise ValueError(f"at most {MOST_IDS} different ids")
        self.after_one = np.zeros(vocabulary, np.int32)
        self.after_two = np.zeros(1 << _HASH_BITS, np.int32)
        self.outcomes = np.tile(np.array([1.0, 1.0, 6.0]), (_STATES, 1))
        self.seen = np.zeros(vocabulary, np.int64)
        self.new: list[np.ndarray] = []  # ids that only order 0 could code, not yet in `seen`
        self.waiting = self.counted = 0
        self._share_ids()

    def _share_ids(self) -> None:
        """Divide order 0's range among all ids by how often they were seen; none is ever without a share."""
        spare = (1 << _ID_BITS) - len(self.seen)
        widths = 1 + self.seen * spare // max(int(self.seen.sum()), 1)
        widths[widths.argmax()] += (1 << _ID_BITS) - widths.sum()
        self.id_width, self.id_start = widths, np.cumsum(widths) - widths
        self._id_at: np.ndarray | None = None

    def id_at(self, slots: np.ndarray) -> np.ndarray:
        if self._id_at is None:
            self._id_at = np.repeat(np.arange(len(self.seen), dtype=np.int32), self.id_width)
        return self._id_at[slots]

    def predict(self, last: np.ndarray, before: np.ndarray) -> None:
        """Guess by order 2 and 1; ``kind_start`` and ``kind_width`` then hold the shares at each lane's ``cell``."""
        self.last = last
        self.context = (before * 40_503 + last * 2_654_435_761 >> 7) & ((1 << _HASH_BITS) - 1)
        self.old2, self.old1 = self.after_two[self.context], self.after_one[last]
        self.cell = (((self.old2 & _SURE) << 4 | (self.old1 & _SURE) << 1) - _same_id(self.old2, self.old1)) * 3
        shares = self.outcomes * (((1 << _KIND_BITS) - 3) / self.outcomes.sum(axis=1, keepdims=True))
        widths = shares.astype(np.int64) + 1
        widths[:, 2] = (1 << _KIND_BITS) - widths[:, 0] - widths[:, 1]
        self.kind_width, self.kind_start = widths.ravel(), (np.cumsum(widths, axis=1) - widths).ravel()

    def learn(self, fresh: np.ndarray, cell: np.ndarray, unforeseen: np.ndarray) -> None:
        """``fresh`` are the ids as guesses without confidence, ``cell`` is now that of the guess that came true.

        ``unforeseen`` are the ids that neither named.
        """
        self.outcomes = self.outcomes * 0.98 + np.bincount(cell, minlength=_STATES * 3).reshape(_STATES, 3)
        for table, old, context in ((self.after_two, self.old2, self.context), (self.after_one, self.old1, self.last)):
            sure = old & _SURE
            missed = _pick(_below(sure, 2), fresh, old - (sure + 1 >> 1))
            table[context] = _pick(_same_id(old, fresh), old - _below(sure, _SURE), missed)
        self.new.append(unforeseen)
        self.waiting += len(unforeseen)
        if self.waiting * 3 >= self.counted:  # renew often while little is known, then less and less
            self.seen += np.bincount(np.concatenate(self.new), minlength=len(self.seen))
            self.counted += self.waiting
            self.new, self.waiting = [], 0
            self._share_ids()


def _lanes(n: int) -> tuple[int, int]:
    """Lanes and steps of a block of n ids; small blocks take fewer lanes to learn more per id."""
    lanes = min(LANES, max(1, n >> 8))
    return lanes, -(-n // lanes)


def _push(state: np.ndarray, start: np.ndarray, width: np.ndarray, bits: int, words: list[np.ndarray]) -> np.ndarray:
    """Code one symbol in every lane; ``words`` gets what no longer fits their states."""
    full = np.flatnonzero(state >= width << (_LOW + _WORD - bits))
    over = state[full]
    words.append(over.astype("<u4"))
    state[full] = over >> _WORD
    times = (state / width).astype(np.int64)
    return (times << bits) + (state - times * width) + start


def encode_block(ids: np.ndarray, vocabulary: int) -> bytes:
    """Code ids below ``vocabulary``. The result holds all that ``decode_block`` needs but the count."""
    n = len(ids)
    if n == 0:
        return b""
    lanes, steps = _lanes(n)
    grid = np.zeros(lanes * steps, np.int32)
    grid[:n] = ids
    grid = np.ascontiguousarray(grid.reshape(lanes, steps).T)
    model = _Model(vocabulary)
    last = before = np.zeros(lanes, np.int64)
    symbols = []
    for row in grid:
        now, fresh = row.astype(np.int64), row << 3
        model.predict(last, before)
        kind = (_same_id(model.old1, fresh) + 2) & ~_same_id(model.old2, fresh)
        cell = (model.cell + kind).astype(np.int64)
        rest = np.flatnonzero(kind == 2)
        unforeseen = now[rest]
        symbols.append([a.astype(np.int32) for a in (
            model.kind_start[cell], model.kind_width[cell], rest, model.id_start[unforeseen], model.id_width[unforeseen])])
        model.learn(fresh, cell, unforeseen)
        before, last = last, now
    state = np.full(lanes, 1 << _LOW, np.int64)
    words: list[np.ndarray] = []
    while symbols:
        start, width, rest, id_start, id_width = (a.astype(np.int64) for a in symbols.pop())
        state[rest] = _push(state[rest], id_start, id_width, _ID_BITS, words)
        state = _push(state, start, width, _KIND_BITS, words)
    return state.astype("<i8").tobytes() + np.concatenate(words[::-1]).tobytes()


def decode_block(data: bytes, n: int, vocabulary: int) -> np.ndarray:
    if n == 0:
        return np.zeros(0, np.uint32)
    lanes, steps = _lanes(n)
    if len(data) < 8 * lanes or len(data) % 4:
        raise CorruptBlock("cut short")
    state = np.frombuffer(data, "<i8", count=lanes).astype(np.int64)
    words = np.frombuffer(data, "<u4", offset=8 * lanes)
    at = 0

    def refill(state: np.ndarray) -> None:
        nonlocal at
        low = np.flatnonzero(state < 1 << _LOW)
        if at + len(low) > len(words):
            raise CorruptBlock("cut short")
        state[low] = state[low] << _WORD | words[at : at + len(low)]
        at += len(low)

    model = _Model(vocabulary)
    last = before = np.zeros(lanes, np.int64)
    grid = np.empty((steps, lanes), np.uint32)
    for step in range(steps):
        model.predict(last, before)
        slot = state & ((1 << _KIND_BITS) - 1)
        cell = model.cell.astype(np.int64)
        kind = (slot >= model.kind_start[cell + 1]).astype(np.int32) + (slot >= model.kind_start[cell + 2])
        cell += kind
        state = model.kind_width[cell] * (state >> _KIND_BITS) + slot - model.kind_start[cell]
        refill(state)
        now = (_pick(_below(kind, 1), model.old2, model.old1) >> 3).astype(np.int64)
        rest = np.flatnonzero(kind == 2)
        some = state[rest]
        slot = some & ((1 << _ID_BITS) - 1)
        unforeseen = model.id_at(slot)
        some = model.id_width[unforeseen] * (some >> _ID_BITS) + slot - model.id_start[unforeseen]
        refill(some)
        state[rest] = some
        now[rest] = unforeseen
        model.learn(now.astype(np.int32) << 3, cell, unforeseen)
        before, last = last, now
        grid[step] = now
    return np.ascontiguousarray(grid.T).reshape(-1)[:n]


def checksum(ids: np.ndarray) -> int:
    return zlib.crc32(ids.astype("<u4").tobytes())
