"""Sort all suffixes of word sequences by prefix doubling, a whole batch at a time."""

from __future__ import annotations

import numpy as np


def sort_suffixes(words: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """Rank of the suffix at each position, and the ranks by its first 1, 2, 4, ... words.

    ``words`` are numbers from 0 on; ``ends`` says for each position where its
    text ends. Texts sort by their end first, so only suffixes of one text are
    ever compared. Suffixes that agree on the words of a level share a rank there.
    """
    n = len(words)
    # a suffix's rank is the number of suffixes that sort before its group of equals
    key = ends * (int(words.max()) + 1) + words
    active, rank = np.arange(n), np.zeros(n, np.int64)
    levels: list[np.ndarray] = []
    while True:
        order = np.argsort(key, kind="stable")
        key, active = key[order], active[order]
        at = np.arange(len(key))
        new = np.concatenate([[True], key[1:] != key[:-1]])
        first = np.maximum.accumulate(np.where(new, at, 0))
        if levels:  # ranks refine inside the groups of the level before
            held = rank[active]
            group = np.maximum.accumulate(np.where(np.concatenate([[True], held[1:] != held[:-1]]), at, 0))
            rank = rank.copy()
            rank[active] = held + first - group
        else:
            rank[active] = first
        levels.append(rank)
        active = active[~(new & np.concatenate([new[1:], [True]]))]
        if not len(active):
            return rank, levels
        then = active + (1 << (len(levels) - 1))
        key = rank[active] * (n + 1) + np.where(then < ends[active], rank[np.minimum(then, n - 1)] + 1, 0)
