"""Score texts for toxicity with boosted trees over a few dense features.

Training texts yield a lexicon: words that toxic texts hold far more often than
others. Features are the density of such words, plain and disguised (``1d10t``),
how many stand near a second-person pronoun, and rates of capitals, punctuation
and disguised spellings. Isotonic regression on texts that the trees have not
seen turns their output into a probability.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.llm.storage import stored
from marketlens.llm.wordwise import WordTable, sums_by_text, text_groups

#: Words that address the reader, in English, German, French and Spanish.
SECOND_PERSON = frozenset(
    "you your yours yourself u ur du dich dir dein deine deinen deiner ihr euch euer "
    "tu toi te ton ta tes vous votre vos tú ti tus usted ustedes vosotros os".split())
#: Characters that stand in for letters in disguised words.
DISGUISES = str.maketrans("013457@$!|", "oieastasii")
FEATURES = ("plain", "disguised", "addressed", "capitals", "punctuation", "odd_spelling", "hits", "words")
_NEAR = 5
_EDGES = re.compile(r"^\W+|\W+$")
_REPEATS = re.compile(r"(.)\1{2,}")


@dataclass(frozen=True)
class ToxicityModel:
    lexicon: frozenset[str]
    #: None when the sample lacked one of the labels
    trees: GBTClassificationModel | None
    calibration: IsotonicRegressionModel | None


def _core(word: str) -> str:
    return _EDGES.sub("", word.lower())


def _undisguised(core: str) -> str:
    """The word behind digits and signs for letters, separators and drawn-out letters."""
    return _REPEATS.sub(r"\1", re.sub(r"[\W_]", "", core.translate(DISGUISES)))


def learn_lexicon(sample: DataFrame, size: int = 200, least_odds: float = 8.0) -> frozenset[str]:
    """Up to ``size`` words that mark toxic texts, from ``text`` and a 0/1 ``label``.

    A word must be found in at least 1 % of the toxic texts, and ``least_odds``
    times as often as in the others.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter = Counter()
        for batch in batches:
            for part, texts in text_groups(batch, "text"):
                for text, label in zip(texts, part.column("label").to_pylist(), strict=True):
                    found.update((label, w) for w in {_core(w) for w in text.split()} if len(w) > 1)
                    found[label, ""] += 1  # texts
        if found:
            labels, words = zip(*found, strict=True)
            yield pa.RecordBatch.from_arrays(
                [pa.array(labels, pa.int32()), pa.array(words), pa.array(list(found.values()), pa.int64())], ["label", "word", "n"])

    rows = sample.select(F.col("label").cast("int").alias("label"), "text").mapInArrow(count, "label int, word string, n long")
    texts = F.sum(F.when(F.col("label") == 1, F.col("n")).otherwise(0)), F.sum(F.when(F.col("label") == 0, F.col("n")).otherwise(0))
    words = stored(rows.groupBy("word").agg(texts[0].alias("toxic"), texts[1].alias("other")), "word-counts")
    total = words.where("word = ''").first()
    if total is None or not total.toxic or not total.other:
        return frozenset()
    odds = ((F.col("toxic") + 0.5) / total.toxic) / ((F.col("other") + 0.5) / total.other)
    chosen = words.where("word <> ''").where((F.col("toxic") >= max(3, 0.01 * total.toxic)) & (odds >= least_odds))
    return frozenset(r.word for r in chosen.orderBy(F.desc("toxic"), "word").limit(size).collect())


_tables: dict[frozenset, WordTable] = {}


def _describe(lexicon: frozenset[str], words: list[str]) -> np.ndarray:
    """plain hit, disguised hit, second person, capitals, letters, punctuation, odd spelling, characters"""
    out = np.zeros((len(words), 8), np.float32)
    for i, word in enumerate(words):
        core = _core(word)
        letters = sum(map(str.isalpha, word))
        plain = core in lexicon
        odd = not core.isalpha() and letters > 0 and core.translate(DISGUISES) != core
        out[i] = (plain, not plain and (odd or len(core) > 3) and _undisguised(core) in lexicon, core in SECOND_PERSON,
                  0 if word.islower() else sum(map(str.isupper, word)), letters,
                  0 if letters == len(word) else len(word) - sum(map(str.isalnum, word)), odd, len(word))
    return out


def with_features(docs: DataFrame, lexicon: frozenset[str], text_col: str = "text") -> DataFrame:
    """Replace the text column by ``features``, an array in the order of ``FEATURES``; whole texts count."""
    others = [c for c in docs.columns if c not in (text_col, "features")]
    rows = docs.select(*others, F.col(text_col).cast("string").alias("_text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if lexicon not in _tables:
            _tables.clear()
            _tables[lexicon] = WordTable(lambda words: _describe(lexicon, words))
        for batch in batches:
            for part, texts in text_groups(batch, "_text"):
                words, counts = _tables[lexicon].look_up(texts)
                hit = (words[:, 0] + words[:, 1]) > 0
                text = np.repeat(np.arange(len(texts)), counts)
                at, you = np.flatnonzero(hit), np.flatnonzero(words[:, 2])
                # nearest pronouns on either side, in the same text
                place = np.searchsorted(you, at)
                edge = np.concatenate([[-_NEAR - 1], you, [len(text) + _NEAR]])
                owner = np.concatenate([[-1], text[you], [-1]])
                near = np.zeros(len(at), bool)
                for side in (place, place + 1):
                    near |= (np.abs(edge[side] - at) <= _NEAR) & (owner[side] == text[at])
                sums = sums_by_text(words, counts)
                n, chars = np.maximum(counts, 1), np.maximum(sums[:, 7], 1)
                addressed = np.bincount(text[at][near], minlength=len(texts))
                hits = sums[:, 0] + sums[:, 1]
                features = np.stack([sums[:, 0] / n, sums[:, 1] / n, addressed / n, sums[:, 3] / np.maximum(sums[:, 4], 1),
                                     sums[:, 5] / chars, sums[:, 6] / n, hits, np.log1p(counts)], axis=1)
                lists = pa.FixedSizeListArray.from_arrays(pa.array(features.reshape(-1)), len(FEATURES)).cast(pa.list_(pa.float64()))
                yield pa.RecordBatch.from_arrays([*part.columns[:-1], lists], names=[*others, "features"])

    fields = "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in rows.schema.fields[:-1])
    return rows.mapInArrow(run, f"{fields}features array<double>")


def fit(sample: DataFrame, trees: int = 20, depth: int = 3) -> ToxicityModel:
    """Learn from ``doc_id``, ``text`` and a 0/1 ``label`` of a bounded sample.

    Three quarters of the sample train the lexicon and the trees, the rest the
    calibration. Unless both parts hold both labels there is nothing to learn,
    and every text will score 0.
    """
    own = F.pmod(F.xxhash64(F.col("doc_id"), F.lit("calibration")), F.lit(4)) != 0
    lexicon = learn_lexicon(sample.where(own))
    rows = with_features(sample.withColumn("own", own), lexicon)
    rows = stored(rows.select("own", F.col("label").cast("double").alias("label"), "features").repartition(4), "toxicity-features")
    if rows.select("own", "label").distinct().count() < 4:
        return ToxicityModel(lexicon, None, None)
    rows = rows.withColumn("features", array_to_vector("features"))
    model = GBTClassifier(maxIter=trees, maxDepth=depth, seed=1, minInstancesPerNode=5).fit(rows.where("own"))
    raw = _tree_score(model, rows.where("not own"))
    calibration = IsotonicRegression(featuresCol="tree_score", labelCol="label", predictionCol="calibrated").fit(raw)
    return ToxicityModel(lexicon, model, calibration)


def _tree_score(model: GBTClassificationModel, rows: DataFrame) -> DataFrame:
    return model.transform(rows).withColumn("tree_score", vector_to_array("probability")[1])


def score_texts(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The id column, the ``features`` behind the verdict and ``score``, the probability that a text is toxic.

    NULL counts as an empty text; equal texts get equal scores.
    """
    rows = with_features(docs.select(id_col, text_col), model.lexicon, text_col)
    if model.trees is None:
        return rows.select(id_col, "features", F.lit(0.0).alias("score"))
    scored = _tree_score(model.trees, rows.withColumns({"features": array_to_vector("features"), "_array": F.col("features")}))
    scored = model.calibration.transform(scored)
    return scored.select(id_col, F.col("_array").alias("features"),
                         F.greatest(F.lit(0.0), F.least(F.lit(1.0), F.col("calibrated"))).alias("score"))
