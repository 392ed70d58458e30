"""Near duplicates by SimHash: fingerprints a few bits apart, joined as binary tries.

Equal fingerprints are one leaf. With at most d differing bits, two fingerprints
cut into d + 2 blocks agree on at least two blocks; every fingerprint therefore
goes to one bucket for each pair of blocks. Within a bucket the fingerprints
form a binary trie. Starting from the trie paired with itself, pairs of nodes
descend together, one bit at a time; a pair whose paths differ in more bits than
allowed is dropped with everything below it. Linked fingerprints are merged
where they are found, so a bucket reports at most one link for each member,
however many pairs it holds.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from marketlens.llm.components import connected
from marketlens.llm.storage import stored
from marketlens.llm.wordwise import text_groups

#: Members of a bucket that one task joins; larger buckets are joined slice by slice.
BUCKET_SLICE = 50_000
_BUFFER = 200_000
_PAIRS = 1_000_000
_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))


def fingerprints_of(texts: list[str], shingle: int, seed: int = 42) -> np.ndarray:
    """64-bit SimHash of each text's word shingles: a bit is set if it is in over half of their hashes."""
    digest = xxhash.xxh64_intdigest
    hashes: list[int] = []
    counts = np.zeros(len(texts), np.int64)
    for i, text in enumerate(texts):
        words = text.encode().translate(_LOWER).split()
        if not words:
            continue
        if len(words) <= shingle:
            shingles = [b" ".join(words)]
        else:
            shingles = list(map(b" ".join, zip(*(words[k:] for k in range(shingle)), strict=False)))
        counts[i] = len(shingles)
        hashes += [digest(s, seed) for s in shingles]
    out = np.zeros(len(texts), np.uint64)
    full = np.flatnonzero(counts)
    if len(full):
        bits = np.unpackbits(np.array(hashes, "<u8").view(np.uint8), bitorder="little").reshape(-1, 64)
        starts = (np.cumsum(counts) - counts)[full]
        ones = np.add.reduceat(bits, starts, axis=0, dtype=np.int32)
        majority = 2 * ones > counts[full, None]
        out[full] = np.packbits(majority, axis=1, bitorder="little").view("<u8")[:, 0]
    return out


def with_fingerprint(docs: DataFrame, shingle: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id`` and ``fingerprint`` (the 64 bits as a signed long); texts without words have fingerprint 0."""
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, texts in text_groups(batch, "text"):
                found = fingerprints_of(texts, shingle).view(np.int64)
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(found)], ["doc_id", "fingerprint"])

    return rows.mapInArrow(run, StructType([StructField("doc_id", LongType()), StructField("fingerprint", LongType())]))


class _Links:
    """Merges linked members; keeps one root for each."""

    def __init__(self, n: int):
        self.root = np.arange(n)

    def add(self, a: np.ndarray, b: np.ndarray) -> None:
        while True:
            ra, rb = self.root[a], self.root[b]
            apart = ra != rb
            if not apart.any():
                return
            a, b, ra, rb = a[apart], b[apart], ra[apart], rb[apart]
            np.minimum.at(self.root, np.maximum(ra, rb), np.minimum(ra, rb))
            while True:
                next_root = self.root[self.root]
                if (next_root == self.root).all():
                    break
                self.root = next_root


def trie_links(values: np.ndarray, groups: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions of members and of their roots, linking equal ``groups`` whose ``values`` differ in at most ``distance`` bits.

    A value occurs once in a group. Sorted values are a trie: a node is a range of positions with a common prefix.
    """
    order = np.lexsort((values, groups))
    values, groups = values[order], groups[order]
    n = len(values)
    edges = np.flatnonzero(np.concatenate([[True], groups[1:] != groups[:-1], [True]]))
    low, high = edges[:-1], edges[1:]
    wide = high - low > 1
    low, high = low[wide], high[wide]
    links = _Links(n)
    ones = {}

    def split(start: np.ndarray, end: np.ndarray, bit: int) -> np.ndarray:
        """Where a node's second child begins."""
        if bit not in ones:
            ones[bit] = np.concatenate([[0], np.cumsum((values >> np.uint64(bit)) & np.uint64(1), dtype=np.int64)])
        return end - (ones[bit][end] - ones[bit][start])

    # pairs of nodes: ranges a and b, bits that differ on the way, next bit; a == b is a node paired with itself
    todo = [(np.stack([low, high, low, high, np.zeros_like(low)]), 63)]
    while todo:
        pairs, bit = todo.pop()
        if pairs.shape[1] > _PAIRS:
            half = pairs.shape[1] // 2
            todo += [(pairs[:, :half], bit), (pairs[:, half:], bit)]
            continue
        a0, a2, b0, b2, apart = pairs
        single = (a2 - a0 == 1) & (b2 - b0 == 1)
        if single.any():
            a, b = a0[single], b0[single]
            near = np.bitwise_count(values[a] ^ values[b]) <= distance
            links.add(a[near], b[near])
            a0, a2, b0, b2, apart = pairs[:, ~single]
        if not len(a0):
            continue
        a1, b1 = split(a0, a2, bit), split(b0, b2, bit)
        itself = a0 == b0
        children = np.concatenate([
            np.stack([a0, a1, b0, b1, apart]),
            np.stack([a1, a2, b1, b2, apart]),
            np.stack([a0, a1, b1, b2, apart + 1]),
            np.stack([a1, a2, b0, b1, apart + 1])[:, ~itself],
        ], axis=1)
        keep = (children[0] < children[1]) & (children[2] < children[3]) & (children[4] <= distance)
        keep &= (children[0] != children[2]) | (children[1] - children[0] > 1)
        todo.append((children[:, keep], bit - 1))
    members = np.flatnonzero(links.root != np.arange(n))
    return order[members], order[links.root[members]]


def near_links(prints: DataFrame, distance: int) -> DataFrame:
    """Links ``a``, ``b`` that connect all distinct ``fingerprint`` values up to ``distance`` bits apart."""
    blocks = distance + 2
    bounds = [64 * k // blocks for k in range(blocks + 1)]
    masks = [((1 << bounds[k + 1]) - (1 << bounds[k])) for k in range(blocks)]
    signed = [int(np.uint64(masks[i] | masks[j]).astype(np.int64)) for i, j in combinations(range(blocks), 2)]
    buckets = F.explode(F.array(*[
        F.struct(F.lit(k).alias("blocks"), F.col("fingerprint").bitwiseAND(F.lit(m)).alias("bits")) for k, m in enumerate(signed)]))
    keyed = prints.select("fingerprint", buckets.alias("_")).select("fingerprint", "_.*")
    large = (
        keyed.groupBy("blocks", "bits").count().where(F.col("count") > BUCKET_SLICE)
        .select("blocks", "bits", F.ceil(F.col("count") / BUCKET_SLICE).cast("int").alias("slices"))
    )
    # each two slices of a large bucket meet in one task
    own = F.pmod(F.xxhash64("fingerprint"), F.col("slices")).cast("int")
    meets = F.explode(F.when(F.col("slices").isNull(), F.array(F.struct(F.lit(0).alias("i"), F.lit(0).alias("j")))).otherwise(
        F.transform(F.sequence(F.lit(0), F.col("slices") - 1), lambda s: F.struct(F.least(s, own).alias("i"), F.greatest(s, own).alias("j")))))
    dealt = keyed.join(large, ["blocks", "bits"], "left").select("fingerprint", "blocks", "bits", meets.alias("_"))
    key = ["blocks", "bits", "i", "j"]
    dealt = dealt.select("fingerprint", "blocks", "bits", "_.*").repartition(*key).sortWithinPartitions(*key)

    def join(held: list[np.ndarray], groups: list[np.ndarray]) -> pa.RecordBatch:
        values = np.concatenate(held)
        a, b = trie_links(values.view(np.uint64), np.concatenate(groups), distance)
        return pa.RecordBatch.from_arrays([pa.array(values[a]), pa.array(values[b])], ["a", "b"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, groups, size, last, number = [], [], 0, None, 0
        for batch in batches:
            values, *keys = (np.asarray(batch.column(c)) for c in ("fingerprint", *key))
            if not len(values):
                continue
            keys = np.stack([k.astype(np.int64) for k in keys])
            new = np.concatenate([[last is None or (keys[:, 0] != last).any()], (keys[:, 1:] != keys[:, :-1]).any(axis=0)])
            group = number + np.cumsum(new)
            last, number = keys[:, -1], int(group[-1])
            starts = np.flatnonzero(new)
            if size + len(values) > _BUFFER and len(starts):  # all but the last bucket are complete
                cut = starts[-1]
                yield join([*held, values[:cut]], [*groups, group[:cut]])
                held, groups, size = [], [], 0
                values, group = values[cut:], group[cut:]
            held.append(values)
            groups.append(group)
            size += len(values)
        if held:
            yield join(held, groups)

    return dealt.mapInArrow(run, StructType([StructField("a", LongType()), StructField("b", LongType())]))


def near_duplicates(docs: DataFrame, shingle: int = 3, distance: int = 3, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its id, ``fingerprint`` and ``component_id``.

    Documents whose fingerprints differ in at most ``distance`` bits are linked;
    ``component_id`` is the smallest id reachable over links. NULL, empty and
    blank texts share fingerprint 0. NULL ids never name a component.
    """
    prints = stored(with_fingerprint(docs, shingle, id_col, text_col), "fingerprints")
    distinct = stored(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "distinct-fingerprints")
    roots = connected(near_links(distinct.select("fingerprint"), distance))
    rooted = distinct.join(roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").withColumn(
        "root", F.coalesce("root", "fingerprint"))
    named = rooted.join(rooted.groupBy("root").agg(F.min("first_id").alias("component_id")), "root").select("fingerprint", "component_id")
    return prints.join(named, "fingerprint").select(F.col("doc_id").alias(id_col), "fingerprint", "component_id")
