"""Range coder round trips and token archives against ids from the tokenizers library."""

from __future__ import annotations

import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from marketlens.llm import queries, token_archive
from marketlens.llm.range_coder import CorruptBlock, decode_block, encode_block
from marketlens.llm.storage import shared_path
from marketlens.llm.wordwise import tokenizer_file


@settings(max_examples=40, deadline=None)
@given(st.integers(0, 3000), st.sampled_from([1, 2, 40, 50_257]), st.integers(0, 2**32 - 1))
def test_block_round_trip(n, vocabulary, seed):
    random = np.random.default_rng(seed)
    ids = (random.integers(0, vocabulary, n) * random.integers(0, 2, n)).astype(np.uint32)
    assert (decode_block(encode_block(ids, vocabulary), n, vocabulary) == ids).all()


def test_repetition_compresses():
    random = np.random.default_rng(0)
    ids = np.tile(random.integers(0, 50_257, 200), 1_000).astype(np.uint32)
    data = encode_block(ids, 50_257)
    assert len(data) < 0.25 * len(ids)
    assert (decode_block(data, len(ids), 50_257) == ids).all()


def test_a_block_cut_short_is_told():
    ids = np.arange(5_000, dtype=np.uint32) % 700
    data = encode_block(ids, 700)
    with pytest.raises(CorruptBlock):
        decode_block(data[: len(data) // 2], len(ids), 700)


def test_query_equals_library(spark, sf_dir):
    library = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))
    start = 0
    got = {r.doc_id: r for r in queries.token_archive_round_trip(spark, sf_dir).collect()}
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").orderBy("doc_id").collect()
    assert len(got) == len(docs)
    for doc in docs:
        ids = [*library.encode(doc.text or "", add_special_tokens=False).ids, 2]
        row = got[doc.doc_id]
        assert (row.start, row.n_tokens) == (start, len(ids))
        assert row.ids_crc32 == zlib.crc32(np.array(ids, "<u4").tobytes())
        start += len(ids)


def test_odd_rows_and_damage(spark):
    # extra columns share names with the archive's own
    docs = spark.createDataFrame([(2, None, "x"), (1, "", "y"), (2, "again", None), (None, "no id", "z")],
                                 "doc_id long, text string, start string")
    path = shared_path(spark, "archive")
    token_archive.write_archive(docs, path, tokenizer_file("byte_bpe_50k.json"), 2, 50_257)
    rows = token_archive.read_archive(spark, path).orderBy("start").collect()
    assert [r.doc_id for r in rows] == [None, 1, 2, 2]
    damaged = f"{path}-damaged"
    spark.read.parquet(path).selectExpr("part", "seq", "n_ids", "crc32 + 1 as crc32", "doc_ids", "lengths", "data").write.parquet(damaged)
    spark.read.parquet(f"{path}_format").write.parquet(f"{damaged}_format")
    with pytest.raises(Exception, match=CorruptBlock.__name__):
        token_archive.read_archive(spark, damaged).collect()


def test_empty_table(spark):
    path = shared_path(spark, "archive")
    token_archive.write_archive(spark.createDataFrame([], "doc_id long, text string"), path,
                                tokenizer_file("byte_bpe_50k.json"), 2, 50_257)
    assert token_archive.read_archive(spark, path).count() == 0


def test_older_archives_are_refused(spark):
    path = shared_path(spark, "archive")
    token_archive.write_archive(spark.createDataFrame([(1, "a")], "doc_id long, text string"), path,
                                tokenizer_file("byte_bpe_50k.json"), 2, 50_257)
    older = f"{path}-older"
    spark.read.parquet(path).write.parquet(older)
    spark.read.parquet(f"{path}_format").drop("format").write.parquet(f"{older}_format")
    with pytest.raises(ValueError, match="format 1"):
        token_archive.read_archive(spark, older)
