"""Backtracking encoder and offset decoder against the tokenizers library."""

from __future__ import annotations

import hashlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from marketlens.llm import bpe, queries
from marketlens.llm.wordwise import WordwiseEncoder, flat_ids, library_encoder, tokenizer_file

# invented texts with odd spacing, scripts, marks and special tokens' strings
ODD = [None, "", " ", "a", "Hello, WORLD!", "it's  we'll\n\n done ", "ΟΔΟΣ Σ σ", "İstanbul Ǆ", "x" * 5000, "ab" * 700,
       "é café ́", "日本語のテキスト 12345", "🙂🙃 ok​", "<|endoftext|>a <|startoftext|>", "a\tb\x0bc\x1cd\x85e",
       "  two leading", "trailing  ", "a \nb", "aaaa aaaaa aaaaaaaaaaaaaaa", "l'été déjà-vu — naïve", "a b c　d", "\x00 nul"]


@pytest.fixture(scope="module")
def corpus(spark, sf_dir):
    texts = [r.text for r in spark.read.parquet(f"{sf_dir}/documents.parquet").select("text").collect()]
    return ODD + texts


@pytest.mark.parametrize("name, keep_spaces", [("byte_bpe_50k.json", True), ("word_bpe_49k.json", False)])
def test_wordwise_ids_equal_whole_text_ids(corpus, name, keep_spaces):
    texts = [t or "" for t in corpus]
    path = tokenizer_file(name)
    ids, counts = library_encoder(path, keep_spaces).encode(texts)
    expected = [e.ids for e in Tokenizer.from_file(path).encode_batch(texts, add_special_tokens=False)]
    cut = np.split(ids, np.cumsum(counts)[:-1])
    assert [t for t, a, b in zip(texts, cut, expected, strict=True) if a.tolist() != b] == []


def test_a_full_cache_keeps_words_that_came_up_again():
    asked = []

    def encode_pieces(pieces):
        asked.extend(pieces)
        return flat_ids([list(p.encode()) for p in pieces])

    encoder = WordwiseEncoder(encode_pieces, keep_spaces=True, max_pieces=6)
    for text in ("a the b the c the d the", "e the f the g the", "h the i the"):
        ids, counts = encoder.encode([text, "", text])
        assert bytes(ids.tolist()).decode() == text * 2
        assert counts.tolist() == [len(text), 0, len(text)]
    encoder = WordwiseEncoder(encode_pieces, keep_spaces=True, max_pieces=6)
    asked.clear()
    for text in ("a b the c the d e f", "g the h", "i the j"):
        encoder.encode([text])
    assert asked.count(" the") == 1


def test_words_between_any_white_space_are_looked_up_once():
    asked = []

    def encode_pieces(pieces):
        asked.extend(pieces)
        return flat_ids([list(p.encode()) for p in pieces])

    ids, counts = WordwiseEncoder(encode_pieces, keep_spaces=False).encode(["a\nb a\tb", "b\r\na"])
    assert bytes(ids.tolist()) == b"ababba"
    assert counts.tolist() == [4, 2]
    assert sorted(asked) == ["a", "b"]


def test_round_trip_equals_library(spark, corpus):
    path = tokenizer_file("word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    docs = spark.createDataFrame(list(enumerate(corpus)), "doc_id long, text string").repartition(4)
    encoded = bpe.decode_ids(bpe.encode_texts(docs, path), path)
    for row in encoded.collect():
        ids = library.encode(corpus[row.doc_id] or "", add_special_tokens=False).ids
        assert np.frombuffer(row.ids, "<u4").tolist() == ids, corpus[row.doc_id]
        assert row.decoded == library.decode(ids, skip_special_tokens=False)


def test_query_digests(spark, sf_dir):
    row = queries.bpe_round_trip(spark, sf_dir).orderBy("doc_id").first()
    library = Tokenizer.from_file(tokenizer_file("word_bpe_49k.json"))
    text = spark.read.parquet(f"{sf_dir}/documents.parquet").orderBy("doc_id").first().text
    ids = library.encode(text, add_special_tokens=False).ids
    assert row.n_tokens == len(ids)
    assert row.ids_sha256 == hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest()
    assert row.decoded_sha256 == hashlib.sha256(library.decode(ids, skip_special_tokens=False).encode()).hexdigest()


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, ids string")
    assert bpe.encode_texts(docs, tokenizer_file("word_bpe_49k.json")).count() == 0
