"""Token alignment against a plain count of bytes over whole texts."""

from __future__ import annotations

from collections import Counter
from hashlib import sha256

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from marketlens.llm import alignment, queries
from marketlens.llm.bpe import byte_symbols
from marketlens.llm.wordwise import tokenizer_file

BYTE, PIECE = "byte_bpe_50k.json", "piece_bpe_32k.model"
# made-up texts: characters that both tokenizers split, special tokens' strings, odd spaces, the piece model's own space sign
ODD = ["héllo wörld  x\n\n y 漢字 🎉 <s> <|endoftext|> a", "a ▁b", "  lead", "trail ", "tab\tx", "\xa0nb", "<0x41> <unk>", "a\x00b",
       "a\r\nb", "　x", "😀😀", "a  b ", " ", "\n", "x\x85 y", "don't 's 'll", "漢" * 3_000, "word " * 20_000]


class Plain:
    """Both vocabularies' tokens as bytes, taken from the libraries' ids of a whole text."""

    def __init__(self):
        self.a = Tokenizer.from_file(tokenizer_file(BYTE))
        self.a.encode_special_tokens = True
        self.b = SentencePieceProcessor(model_file=tokenizer_file(PIECE))
        self.symbols = {s: b for b, s in enumerate(byte_symbols())}

    def align(self, text: str | None) -> tuple[int, int, str, list[tuple[int, int]]]:
        if not text:
            return 0, 0, "", []
        a, b = self.a.encode(" " + text, add_special_tokens=False).ids, self.b.encode(text)
        own_a = [bytes(map(self.symbols.__getitem__, self.a.id_to_token(i))) for i in a]
        own_b = [bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode() for i, p in zip(b, map(self.b.id_to_piece, b))]
        if b"".join(own_a) != (" " + text).encode() or b"".join(own_b) != (" " + text).encode():
            return 0, 0, "", []
        ends_a, ends_b = (np.cumsum(list(map(len, own))).tolist() for own in (own_a, own_b))
        common = set(ends_a) & set(ends_b)
        cut = [[]], [[]]
        for ids, ends, groups in ((a, ends_a, cut[0]), (b, ends_b, cut[1])):
            for i, end in zip(ids, ends, strict=True):
                groups[-1].append(i)
                if end in common:
                    groups.append([])
        groups = list(zip(cut[0][:-1], cut[1][:-1], strict=True))
        written = ";".join("|".join(",".join(map(str, ids)) for ids in pair) for pair in groups)
        return len(a), len(b), written, [(x[-1], y[-1]) for x, y in groups]


@pytest.fixture(scope="module")
def plain():
    return Plain()


@pytest.fixture(scope="module")
def words():
    return alignment.WordAligner(alignment.TokenAligner(tokenizer_file(BYTE), tokenizer_file(PIECE)))


def assert_aligned(words, plain, texts):
    counts, groups, links = words.align(texts)
    for text, count, group, own in zip(texts, counts.tolist(), groups, links, strict=True):
        n_a, n_b, written, pairs = plain.align(text)
        assert (count, group) == ([n_a, n_b], written), text[:100]
        assert own.reshape(-1, 2).tolist() == [list(p) for p in pairs]


def test_odd_texts(words, plain):
    assert_aligned(words, plain, ODD)


@settings(max_examples=200, deadline=None)
@given(st.lists(st.text(st.sampled_from("ab 漢é🎉\n\t'1.-sſ\xa0　ğ́\x1f▁"), max_size=30), max_size=5))
def test_invented_texts(words, plain, texts):
    assert_aligned(words, plain, texts)


@pytest.mark.parametrize(("most", "kept"), [(2, 0), (5, 2)])
def test_words_learned_anew_give_the_same(words, plain, monkeypatch, most, kept):
    monkeypatch.setattr(alignment, "_MAX_WORDS", most)
    own = alignment.WordAligner(words._aligner)
    for i in range(4):
        assert_aligned(own, plain, ["one two three", "", "two four one", f"six{i} seven{i} eight{i}"])
    own._forget_rare()
    assert len(own._known) == kept


def test_corpus_counts(spark, plain, tmp_path):
    texts = [None, "", *ODD[:-1], "one text", "one text", "another text"]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, n_a string")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    got = {r.doc_id: r for r in queries.aligned_tokens(spark, str(tmp_path)).collect()}
    found = list(map(plain.align, texts))
    count = Counter(pair for row in found for pair in row[3])
    best = Counter()
    for (_, b), n in count.items():
        best[b] = max(best[b], n)
    for i, (n_a, n_b, written, pairs) in enumerate(found):
        assert tuple(got[i]) == (
            i, n_a, n_b, len(pairs), sha256(written.encode()).hexdigest() if written else "", len(pairs),
            sum(count[p] == best[p[1]] for p in pairs), sum(count[p] for p in pairs))


def test_empty_table(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    assert queries.aligned_tokens(spark, str(tmp_path)).count() == 0
