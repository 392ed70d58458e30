"""Packing: every piece placed once, without overlap or gaps, near the fewest sequences."""

from __future__ import annotations

import zlib
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from marketlens.llm import packing, queries
from marketlens.llm.wordwise import tokenizer_file


def assert_packed(rows, capacity):
    """rows: (sequence, offset, length)"""
    ends: dict[int, int] = {}
    for sequence, offset, length in sorted(rows):
        assert offset == ends.get(sequence, 0)
        ends[sequence] = offset + length
    assert all(end <= capacity for end in ends.values())
    return len(ends)


@settings(max_examples=100, deadline=None)
@given(st.dictionaries(st.integers(1, 64), st.integers(1, 200), max_size=64))
def test_places_hold_every_piece_once(counts):
    rows, ranks = [], {n: set() for n in counts}
    for length, rank, n, first, offset in packing.place_lengths(counts, 64):
        rows += [(first + i, offset, length) for i in range(n)]
        ranks[length] |= set(range(rank, rank + n))
    assert ranks == {length: set(range(n)) for length, n in counts.items()}
    used = assert_packed(rows, 64)
    # no sequence is opened while another has room, so at most one is half empty
    assert used <= 2 * sum(n * c for n, c in counts.items()) / 64 + 1


@settings(max_examples=200, deadline=None)
@given(st.lists(st.integers(1, 32), max_size=80))
def test_as_few_sequences_as_best_fit_one_by_one(lengths):
    gaps: list[int] = []
    for length in sorted(lengths, reverse=True):
        fitting = [g for g in gaps if g >= length]
        if fitting:
            gaps.remove(min(fitting))
        gaps.append((min(fitting) if fitting else 32) - length)
    runs = packing.place_lengths(Counter(lengths), 32)
    assert len({first + i for _, _, n, first, _ in runs for i in range(n)}) == len(gaps)


def test_corpus(spark, sf_dir):
    rows = queries.sequence_packing(spark, sf_dir).collect()
    used = assert_packed([(r.sequence_id, r.offset, r.length) for r in rows], 2048)
    assert used <= 1.01 * sum(r.length for r in rows) / 2048 + 1
    pieces = {(r.doc_id, r.piece): r for r in rows}
    assert len(pieces) == len(rows)
    library, expected = Tokenizer.from_file(tokenizer_file("word_bpe_49k.json")), 0
    for doc in spark.read.parquet(f"{sf_dir}/documents.parquet").collect():
        ids = np.array([*library.encode(doc.text or "", add_special_tokens=False).ids, 0], "<u4")
        for k, start in enumerate(range(0, len(ids), 2048)):
            row, cut = pieces[doc.doc_id, k], ids[start : start + 2048]
            assert (row.start, row.length, row.ids_crc32) == (start, len(cut), zlib.crc32(cut.tobytes()))
            expected += 1
    assert expected == len(rows)


def test_equal_rows_and_clashing_columns(spark):
    rows = spark.createDataFrame([(None, 5, "x")] * 7 + [(1, 3, "y"), (2, 10, None)], "doc_id long, length long, offset string")
    packed = packing.pack(rows, 10).collect()
    assert len(packed) == 9
    assert assert_packed([(r.sequence_id, r.offset, r.length) for r in packed], 10) == 5
    with pytest.raises(Exception, match="length outside 1 to 10: 11"):
        packing.pack(spark.createDataFrame([(11,)], "length long"), 10).collect()


def test_empty_table(spark):
    assert queries.packed_sequences(spark.createDataFrame([], "doc_id long, text string")).count() == 0
