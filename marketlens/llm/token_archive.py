"""Token archives: a corpus as compressed ids in document order.

An archive is a Parquet dataset with one row per block. A block holds whole
documents, about ``BLOCK_IDS`` ids of them, coded by ``range_coder`` from an
empty model, with a checksum over the ids. Blocks can be read in any order and
on any machine; a damaged one is noticed and affects no other. ``part`` and
``seq`` order the blocks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StructField, StructType

from marketlens.llm.range_coder import CorruptBlock, checksum, decode_block, encode_block
from marketlens.llm.wordwise import WORDWISE_CHARS, library_encoder, text_groups

BLOCK_IDS = 1 << 21
#: Stored with every archive; rises whenever blocks are coded in another way.
FORMAT = 2


def write_archive(docs: DataFrame, path: str, tokenizer: str, end_id: int, vocabulary: int,
                  id_col: str = "doc_id", text_col: str = "text") -> None:
    """Encode every text with a byte-level ``tokenizers`` file and store the ids by ascending document id.

    ``end_id`` follows each document; ``vocabulary`` is above every id. NULL
    and empty texts consist of the end id alone. Documents with equal ids stay
    separate and adjacent, NULL ids come first; other columns are ignored.
    """
    rows = (
        docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id")
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = library_encoder(tokenizer, keep_spaces=True)
        part, seq = TaskContext.get().partitionId(), 0
        doc_ids: list[int | None] = []
        lengths: list[int] = []
        held: list[np.ndarray] = []
        size = 0

        def block() -> pa.RecordBatch:
            ids = np.concatenate(held)
            values = [part, seq, len(ids), checksum(ids), doc_ids, lengths, encode_block(ids, vocabulary)]
            return pa.RecordBatch.from_arrays(
                [pa.array([v], f.type) for v, f in zip(values, _BLOCK, strict=True)], schema=_BLOCK)

        for batch in batches:
            for rows, texts in text_groups(batch, "text", WORDWISE_CHARS):
                ids, counts = encoder.encode(texts)
                ends = np.cumsum(counts)
                for doc_id, end, n in zip(rows.column("doc_id").to_pylist(), ends, counts, strict=True):
                    doc_ids.append(doc_id)
                    lengths.append(int(n) + 1)
                    held += (ids[end - n : end], np.array([end_id], np.uint32))
                    size += int(n) + 1
                    if size >= BLOCK_IDS:
                        yield block()
                        seq, size = seq + 1, 0
                        doc_ids, lengths, held = [], [], []
        if doc_ids:
            yield block()

    rows.mapInArrow(run, _BLOCK_DDL).write.parquet(path)
    (docs.sparkSession.createDataFrame([(vocabulary, FORMAT)], "vocabulary long, format int")
     .coalesce(1).write.parquet(f"{path.rstrip('/')}_format"))


_BLOCK_DDL = ("part int, seq int, n_ids long, crc32 long, doc_ids array<long>, lengths array<long>, data binary")
_BLOCK = pa.schema([("part", pa.int32()), ("seq", pa.int32()), ("n_ids", pa.int64()), ("crc32", pa.int64()),
                    ("doc_ids", pa.list_(pa.int64())), ("lengths", pa.list_(pa.int64())), ("data", pa.binary())])


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id``, ``start`` (ids of all documents before it) and ``ids`` (packed unsigned 32-bit) per document.

    Raises when a block's ids don't match its checksum, and for archives of another format.
    """
    vocabulary, version = spark.read.schema("vocabulary long, format int").parquet(f"{path.rstrip('/')}_format").first()
    if version != FORMAT:
        raise ValueError(f"{path} has format {version or 1}, not {FORMAT}")
    blocks = spark.read.schema(_BLOCK_DDL).parquet(path)
    # one row per written part, then one per block inside its part: no task sees all blocks
    parts = blocks.groupBy("part").agg(F.sum("n_ids").alias("n")).select(
        "part", F.coalesce(F.sum("n").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)),
                           F.lit(0)).alias("part_start"))
    inside = Window.partitionBy("part").orderBy("seq").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        blocks.select("part", "seq", F.coalesce(F.sum("n_ids").over(inside), F.lit(0)).alias("block_start"))
        .join(parts, "part").select("part", "seq", (F.col("part_start") + F.col("block_start")).alias("start"))
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1).to_pylist()[0]
                ids = decode_block(row["data"], row["n_ids"], vocabulary)
                if checksum(ids) != row["crc32"]:
                    raise CorruptBlock(f"part {row['part']}, block {row['seq']}")
                ends = np.cumsum(row["lengths"])
                begins = ends - row["lengths"]
                for at in range(0, len(ends), 2_000):
                    some = slice(at, at + 2_000)
                    packed = [ids[a:b].astype("<u4").tobytes() for a, b in zip(begins[some], ends[some], strict=True)]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(row["doc_ids"][some], pa.int64()), pa.array(begins[some] + row["start"], pa.int64()),
                         pa.array(packed, pa.binary())], ["doc_id", "start", "ids"])

    schema = StructType([StructField("doc_id", LongType()), StructField("start", LongType()),
                         StructField("ids", BinaryType())])
    return blocks.join(starts, ["part", "seq"]).mapInArrow(run, schema)
