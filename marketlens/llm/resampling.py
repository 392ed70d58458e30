"""Draw documents that read like a target collection, by importance weights over hashed n-grams.

Every text becomes a bag of n-grams, hashed into a fixed number of buckets. How
much likelier a bucket is in the target than in the corpus is its gain; a
document's weight adds up the gains of its n-grams. Adding Gumbel noise to the
weights and taking the highest draws without replacement, in proportion to the
exponential of the weights.

A text is lower-cased and its separators become single spaces. One regular
expression with lookarounds at word boundaries and overlapping matches then
gives every n-gram as it is hashed, so texts are scanned once and never cut into
lists of words.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.llm.storage import stored

# ASCII letters in lower case; other ASCII characters but digits part words
_LETTERS = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c > 127 else 32 for c in range(256))


def ngram_pattern(n: int) -> regex.Pattern:
    """Matches ``n`` whole words parted by single spaces."""
    return regex.compile(rb"(?<![^ ])[^ ]++(?: [^ ]++){%d}" % (n - 1))


def ngrams(text: str, patterns: list[regex.Pattern]) -> tuple[int, Iterator[bytes]]:
    """The number of words of a text, and its n-grams as UTF-8."""
    words = b" ".join(text.encode().translate(_LETTERS).split())
    found = (m[0] for pattern in patterns for m in pattern.finditer(words, overlapped=True))
    return words.count(b" ") + 1 if words else 0, found


def hashed_ngrams(docs: DataFrame, buckets: int = 10_000, most_words: int = 1, text_col: str = "text") -> DataFrame:
    """Replace the text column by ``n_words`` and ``buckets``, one for each run of 1 to ``most_words`` words.

    Buckets are packed as unsigned 16-bit integers, so there are at most 65,536.
    NULL counts as an empty text, which has none; whole texts are read. Columns
    of the input named like the added ones are replaced.
    """
    if not 1 <= buckets <= 1 << 16:
        raise ValueError("buckets must be from 1 to 65,536")
    others = [c for c in docs.columns if c not in (text_col, "n_words", "buckets")]
    rows = docs.select(*others, F.col(text_col).cast("string").alias("_text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        patterns = [ngram_pattern(n) for n in range(1, most_words + 1)]
        for batch in batches:
            counts, packed = [], []
            for text in batch.column("_text"):
                n, found = ngrams(text.as_py() or "", patterns)
                counts.append(n)
                hashes = np.fromiter(map(crc32, found), np.uint32)
                packed.append((hashes % buckets).astype("<u2").tobytes())
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array(counts, pa.int64()), pa.array(packed, pa.binary())], [*others, "n_words", "buckets"])

    fields = "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in rows.schema.fields[:-1])
    return rows.mapInArrow(run, f"{fields}n_words long, buckets binary")


def bucket_totals(hashed: DataFrame, buckets: int) -> np.ndarray:
    """How many n-grams of all rows fall into each bucket."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for packed in batch.column("buckets"):
                total += np.bincount(np.frombuffer(packed.as_py() or b"", "<u2"), minlength=buckets)
        own = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(own), pa.array(total[own])], ["bucket", "n"])

    total = np.zeros(buckets, np.int64)
    for row in hashed.select("buckets").mapInArrow(run, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        total[row.bucket] = row.n
    return total


def bucket_gains(target: np.ndarray, source: np.ndarray) -> np.ndarray:
    """A thousand times the log of how much likelier each bucket is in the target; one is added to every count."""
    ratio = ((target + 1) * (source.sum() + len(source))).astype(float), ((source + 1) * (target.sum() + len(target))).astype(float)
    return np.array([math.floor(1000 * math.log(t / s)) for t, s in zip(*ratio, strict=True)], np.int64)


def with_weights(hashed: DataFrame, gains: np.ndarray) -> DataFrame:
    """Replace ``buckets`` by ``n_features``, their number, and ``weight``, the sum of their gains."""
    kept = [f for f in hashed.schema.fields if f.name not in ("buckets", "n_features", "weight")]
    names = [f.name for f in kept]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = [np.frombuffer(packed.as_py() or b"", "<u2") for packed in batch.column("buckets")]
            yield pa.RecordBatch.from_arrays(
                [*[batch.column(n) for n in names], pa.array(list(map(len, own)), pa.int64()),
                 pa.array([int(gains[b].sum()) for b in own], pa.int64())], [*names, "n_features", "weight"])

    fields = "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in kept)
    return hashed.select(*names, "buckets").mapInArrow(run, f"{fields}n_features long, weight long")


def gumbel_noise(seed: int, id_col: str) -> Column:
    """A thousand times a standard Gumbel number that depends on the seed and the id alone."""
    text = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_col).cast("string"), F.lit("")))
    number = F.conv(F.substring(F.sha2(text.cast("binary"), 256), 1, 8), 16, 10).cast("double")
    return F.floor(-1000 * F.log(-F.log((number + 0.5) / 4294967296.0)))


def draw(weighted: DataFrame, percent: int, least_words: int, seed: int, id_col: str = "doc_id") -> DataFrame:
    """Add ``score`` and, for the drawn rows, ``rank``.

    Of the rows with at least ``least_words`` words the highest ``percent`` of
    a hundred are drawn, rounded down; ties go to the smaller id. Repeated rows
    are drawn each on its own.
    """
    scored = weighted.drop("score", "rank").withColumn("score", F.col("weight") + gumbel_noise(seed, id_col))
    rest = [F.col(c) for c in ("n_words", "n_features")]
    order = [F.col("n_words") < least_words, F.col("score").desc(), F.col(id_col).asc_nulls_last(), *rest]
    # ranks follow from the place in a distributed sort and the sizes of the parts before it
    placed = stored(
        scored.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("_at", F.monotonically_increasing_id()), "scored")
    part = F.shiftright("_at", 33)
    parts = placed.groupBy(part.alias("_part")).agg(F.count("*").alias("_n"), F.count_if(F.col("n_words") >= least_words).alias("_able"))
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)  # one row per part
    parts = parts.withColumn("_before", F.coalesce(F.sum("_n").over(earlier), F.lit(0)))
    drawn = (parts.agg(F.sum("_able")).first()[0] or 0) * percent // 100
    rank = F.col("_before") + F.col("_at").bitwiseAND((1 << 33) - 1) + 1
    return (
        placed.withColumn("_part", part).join(parts.select("_part", "_before"), "_part")
        .select(*scored.columns, F.when(rank <= drawn, rank).alias("rank"))
    )
