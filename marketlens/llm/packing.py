"""Pack token pieces into as few fixed-size training sequences as best fit finds.

Bulk-synchronous best fit, longest pieces first. All pieces are range-sorted by
length and ranked within their length. Gaps, the free ends of opened
sequences, are kept in order of size as runs of neighbouring sequences. A sweep
gives pieces of one length the smallest gaps that hold them, one per gap and in
order of rank, then the gaps shrink and the sweep repeats until that length is
placed. Pieces of equal length are interchangeable, so a sweep moves whole runs
and its work depends on the sequence size, not on the number of documents; the
pieces themselves learn their place in one distributed join.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import defaultdict, deque
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.llm.storage import stored
from marketlens.llm.wordwise import WORDWISE_CHARS, library_encoder, text_groups

_PIECES = "doc_id long, piece int, start long, length long, ids binary"


def token_pieces(docs: DataFrame, tokenizer: str, end_id: int, capacity: int,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each document's ids and ``end_id``, cut into pieces of ``capacity`` only where it is longer.

    The tokenizer must be one that drops white space. NULL and empty texts
    become a piece of one id; rows with a repeated or NULL id are kept apart.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = library_encoder(tokenizer, keep_spaces=False)
        for batch in batches:
            for part, texts in text_groups(batch, "text", WORDWISE_CHARS):
                ids, counts = encoder.encode(texts)
                out: list[tuple] = []
                for doc_id, end, n in zip(part.column("doc_id").to_pylist(), np.cumsum(counts), counts, strict=True):
                    own = np.append(ids[end - n : end], end_id).astype("<u4")
                    for k, start in enumerate(range(0, len(own), capacity)):
                        cut = own[start : start + capacity]
                        out.append((doc_id, k, start, len(cut), cut.tobytes()))
                types = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary())
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*out, strict=True), types, strict=True)],
                    ["doc_id", "piece", "start", "length", "ids"])

    return rows.mapInArrow(run, _PIECES)


def place_lengths(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int]]:
    """Best-fit places for ``counts[length]`` pieces of each length.

    Returns runs (length, first rank, pieces, first sequence, offset): pieces
    of that length with consecutive ranks go to consecutive sequences.
    """
    runs: list[tuple[int, int, int, int, int]] = []
    gaps: dict[int, deque[tuple[int, int]]] = defaultdict(deque)  # gap: runs of (first sequence, sequences)
    sizes: list[int] = []
    opened = 0

    def free(gap: int, first: int, n: int) -> None:
        if gap:
            if not gaps[gap]:
                insort(sizes, gap)
            gaps[gap].append((first, n))

    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            at = bisect_left(sizes, length)
            if at == len(sizes):
                new = max(1, left // (capacity // length))  # as many as these pieces fill
                free(capacity, opened, new)
                opened += new
                continue
            gap = sizes[at]
            first, n = gaps[gap].popleft()
            if not gaps[gap]:
                del sizes[at]
            take = min(n, left)
            runs.append((length, rank, take, first, capacity - gap))
            if take < n:
                free(gap, first + take, n - take)
            free(gap - length, first, take)
            rank, left = rank + take, left - take
    return runs


def pack(pieces: DataFrame, capacity: int, length_col: str = "length") -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to every row; the rows of a sequence leave no gap before its end.

    Lengths must be from 1 to ``capacity``; others raise an error. Repeated rows are packed each on its own.
    Columns of the input named like the added ones are replaced.
    """
    spark = pieces.sparkSession
    pieces = pieces.drop("sequence_id", "offset")
    size = F.col(length_col).cast("long")
    fits = F.when(size.between(1, capacity), size).otherwise(
        F.raise_error(F.concat(F.lit(f"length outside 1 to {capacity}: "), F.coalesce(size.cast("string"), F.lit("NULL")))))
    # the other columns and a random number split a length that very many pieces share
    order = [F.col("_size"), F.col("_tie")]
    ranked = stored(
        pieces.withColumns({"_size": fits.cast("long"), "_tie": F.xxhash64(*pieces.columns)})
        .repartitionByRange(*order).sortWithinPartitions(*order)
        .withColumn("_at", F.monotonically_increasing_id()),
        "ranked-pieces",
    )
    part = F.shiftright("_at", 33)
    # a length spans neighbouring parts only, so this has about as many rows as lengths and parts
    spans = ranked.groupBy("_size", part.alias("_part")).agg(F.min("_at").alias("_first"), F.count("*").alias("_n"))
    earlier = Window.partitionBy("_size").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    spans = spans.withColumn("_before", F.coalesce(F.sum("_n").over(earlier), F.lit(0)))
    counts = {r[0]: r[1] for r in ranked.groupBy("_size").count().collect()}  # at most `capacity` rows
    places = spark.createDataFrame(
        place_lengths(counts, capacity), "_size long, _rank long, _run long, _sequence long, offset long")
    rank = F.col("_at") - F.col("_first") + F.col("_before")
    placed = (
        ranked.withColumn("_part", part).join(spans, ["_size", "_part"]).withColumn("_own", rank)
        # lengths times splits of runs: bounded by the sequence size
        .join(F.broadcast(places), "_size")
        .where((F.col("_own") >= F.col("_rank")) & (F.col("_own") < F.col("_rank") + F.col("_run")))
    )
    return placed.select(*pieces.columns, (F.col("_sequence") + F.col("_own") - F.col("_rank")).alias("sequence_id"), "offset")
