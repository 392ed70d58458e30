"""Corpus jobs over the ``documents`` table, each applying one operator to every row."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm import (
    alignment,
    bpe,
    exact_dedup,
    language,
    packing,
    pseudonyms,
    repetition,
    resampling,
    simhash,
    substring_dedup,
    token_archive,
    toxicity,
    url_rules,
)
from marketlens.llm.sampling import labelled_sample
from marketlens.llm.storage import shared_path, stored
from marketlens.llm.wordwise import tokenizer_file


#: Texts that the classifiers learn from, at most.
LANGUAGE_SAMPLE, TOXICITY_SAMPLE = 4_000, 20_000
#: Texts of each language that are learned from besides, so that rare ones are known too.
EACH_LANGUAGE = 1_000


def documents(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/documents.parquet")


def bpe_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Encode and decode every document; digests show whether two runs or tokenizers agree."""
    path = tokenizer_file("word_bpe_49k.json")
    decoded = bpe.decode_ids(bpe.encode_texts(documents(spark, root), path), path)
    return decoded.select(
        "doc_id",
        F.expr("cast(length(ids) / 4 as long)").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )


def token_archive_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Write the corpus as compressed ids in document order, read it back and describe each document's ids."""
    path = shared_path(spark, "token-archive")
    token_archive.write_archive(documents(spark, root), path, tokenizer_file("byte_bpe_50k.json"),
                                end_id=2, vocabulary=50_257)
    return token_archive.read_archive(spark, path).select(
        "doc_id", "start", F.expr("cast(length(ids) / 4 as long)").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def packed_sequences(docs: DataFrame, capacity: int = 2048) -> DataFrame:
    """Training sequences of at most ``capacity`` ids: where each document's pieces lie, with their checksums."""
    pieces = packing.token_pieces(docs, tokenizer_file("word_bpe_49k.json"), end_id=0, capacity=capacity)
    described = pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"))
    return packing.pack(stored(described, "token-pieces"), capacity)


def sequence_packing(spark: SparkSession, root: str) -> DataFrame:
    """Pack the whole corpus into training sequences."""
    return packed_sequences(documents(spark, root))


def exact_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Which documents repeat another's text apart from white space, and which of them stays."""
    return exact_dedup.duplicate_groups(documents(spark, root))


def repetition_rules(spark: SparkSession, root: str) -> DataFrame:
    """Counts behind the quality rules and the verdict for every document."""
    return repetition.with_repetition(documents(spark, root).select("doc_id", "text")).select("doc_id", "repetition.*")


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Group documents whose 3-word SimHash fingerprints are linked over steps of at most 3 bits."""
    found = simhash.near_duplicates(documents(spark, root), shingle=3, distance=3)
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def pseudonym_key(spark: SparkSession) -> str:
    """The key of the session setting ``marketlens.pseudonyms.key``; set one of your own for real data."""
    return spark.conf.get("marketlens.pseudonyms.key", "not a secret")


def pseudonymized_documents(spark: SparkSession, root: str) -> DataFrame:
    """The corpus with personal numbers, dates and addresses replaced."""
    return pseudonyms.pseudonymize(documents(spark, root), pseudonym_key(spark))


def repeated_passages_removed(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document without passages of 13 or more words that an earlier one holds."""
    left = substring_dedup.remove_repeats(documents(spark, root), window=13)
    return left.select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept_text").cast("binary"), 256).alias("kept_sha256"))


def _held_out(parts: int, part: int) -> Column:
    """Whether a document is kept from training, by a checksum of its id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts == part


def languages(spark: SparkSession, root: str) -> DataFrame:
    """The main language of every document, learned from the labels of three quarters of them."""
    docs = documents(spark, root)
    labels = docs.where(~_held_out(4, 2)).select("doc_id", F.col("lang").alias("label"))
    model = language.fit(labelled_sample(docs, labels, LANGUAGE_SAMPLE, EACH_LANGUAGE))
    return language.label_languages(docs, model).select(
        "doc_id", _held_out(4, 2).alias("held_out"), F.col("language").alias("lang_pred"), "score")


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """The probability that each document is toxic, learned from four fifths of the labels."""
    docs = documents(spark, root)
    labels = spark.read.parquet(f"{root.rstrip('/')}/labels.parquet").where(~_held_out(5, 0))
    model = toxicity.fit(labelled_sample(docs, labels.select("doc_id", F.col("toxic").alias("label")), TOXICITY_SAMPLE))
    return toxicity.score_texts(docs, model).select(
        "doc_id", _held_out(5, 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def aligned_tokens(spark: SparkSession, root: str) -> DataFrame:
    """How the tokens of two vocabularies correspond in every document, and how usual its links are in the corpus."""
    aligned = alignment.align_tokens(documents(spark, root), tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model"))
    n_groups = F.when(F.col("groups") == "", 0).otherwise(F.length("groups") - F.length(F.replace("groups", F.lit(";"))) + 1)
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2(F.col("groups").cast("binary"), 256))
    described = aligned.select("doc_id", "n_a", "n_b", n_groups.cast("long").alias("n_groups"), digest.alias("groups_sha256"), "links")
    return alignment.with_link_support(stored(described, "aligned-tokens"))


#: The share of documents to draw in percent, and the fewest words of a drawn one.
DRAWN_PERCENT, DRAWN_WORDS = 10, 20
FEATURE_BUCKETS = 10_000


def documents_like_benchmark(spark: SparkSession, root: str) -> DataFrame:
    """Weigh every document by how much it reads like the benchmark texts, and draw a tenth of them by weight."""
    source = stored(resampling.hashed_ngrams(documents(spark, root).select("doc_id", "text"), FEATURE_BUCKETS), "hashed-words")
    target = resampling.hashed_ngrams(spark.read.parquet(f"{root.rstrip('/')}/benchmark.parquet").select("text"), FEATURE_BUCKETS)
    gains = resampling.bucket_gains(*(resampling.bucket_totals(t, FEATURE_BUCKETS) for t in (target, source)))
    drawn = resampling.draw(resampling.with_weights(source, gains), DRAWN_PERCENT, DRAWN_WORDS, seed=2024)
    return drawn.select("doc_id", "n_features", "weight", "score", "rank")


#: Which top-level domains, sites and language sections of the crawl are wanted.
HOST_RULES = (
    url_rules.HostRule("com", "/", "allow"),
    url_rules.HostRule("example.com", "/en/", "block"),
    url_rules.HostRule("www.example.com", "/en/", "allow"),
    url_rules.HostRule("net", "/es/", "block"),
    url_rules.HostRule("net", "/fr/", "block"),
)


def judged_urls(spark: SparkSession, root: str) -> DataFrame:
    """Which pages to keep, going by their addresses alone."""
    pages = spark.read.parquet(f"{root.rstrip('/')}/pages.parquet").select("page_id", "url")
    return url_rules.judge_urls(pages, HOST_RULES).drop("url")
