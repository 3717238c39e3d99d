"""The operators applied to a folder of tables: ``documents``, ``pages``, ``benchmark`` and ``embeddings``.

Each function takes ``(spark, tables_dir)``, reads whole tables and returns one
row per document, page, neighbour, phrase or component.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from costline.llm import (decontamination, language_id, mixing, nearest_vectors, ngram_model, phrases,
                          quality_rules, simhash, token_counts, url_rules, whitening)
from costline.llm.bpe_codec import BpeCodec
from costline.sources.tables import read_table

URL_RULES = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("org", "/fr/", "allow")]


def _held_out(folds: int):
    """The fold of documents that models don't learn from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % folds == 2, F.lit(False))


def mix_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The training mixture: each document as often as its source's weight asks for."""
    mixed = mixing.mix(read_table(spark, tables_dir, "documents"))
    return mixed.select("row.doc_id", "row.source", "weight", "epoch", "place")


def count_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens of every document, and where to cut those over 1,024 tokens."""
    return token_counts.token_counts(read_table(spark, tables_dir, "documents"), budget=1_024)


def find_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SimHash fingerprint and component of every document."""
    return simhash.near_duplicates(read_table(spark, tables_dir, "documents"))


def judge_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which pages may be crawled, by rules on host and path."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, action string")
    return url_rules.judge_urls(read_table(spark, tables_dir, "pages"), rules)


def predict_language(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document, learnt from three quarters of the labelled ones."""
    docs = read_table(spark, tables_dir, "documents")
    dictionaries = language_id.learn_dictionaries(docs.where(~_held_out(4)))
    found = language_id.identify_language(docs, dictionaries)
    return found.select("doc_id", _held_out(4).alias("held_out"), "lang_pred", "score", "accepted")


def score_with_ngrams(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log probability of every document under a bigram model of six sevenths of them."""
    docs = read_table(spark, tables_dir, "documents").withColumn("train", ~_held_out(7))
    scored = ngram_model.score_texts(docs)
    return scored.select("doc_id", _held_out(7).alias("held_out"), *scored.columns[1:])


def find_nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest neighbours of every twentieth vector among all of them."""
    vectors = read_table(spark, tables_dir, "embeddings")
    return nearest_vectors.nearest(vectors, vectors.where("vec_id % 20 = 0"))


def judge_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text counts of every document and whether it is kept."""
    judged = quality_rules.quality_verdicts(read_table(spark, tables_dir, "documents"), carry=["doc_id"])
    return judged.select("row.doc_id", *quality_rules.COUNTS, "base_failed", "kept")


def encode_and_decode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number and digest of every document's tokens, and the digest of the text they decode to."""
    codec = BpeCodec(spark)
    docs = read_table(spark, tables_dir, "documents").select("doc_id", codec.round_trip("text").alias("coded"))
    return docs.select(
        "doc_id", F.size("coded.ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("coded.ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("coded.text", 256).alias("decoded_sha256"))


def find_phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2,000 strongest phrases of two to four words in each language."""
    return phrases.find_phrases(read_table(spark, tables_dir, "documents"))


def find_benchmark_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document stand in the benchmark too, and in which of its items."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    found = decontamination.find_contamination(docs, read_table(spark, tables_dir, "benchmark"))
    return found.select("row.doc_id", "n_words", decontamination.hit_words(F.col("spans")).alias("n_hit"),
                        F.size("items").cast("long").alias("n_items"), F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                        (F.size("spans") > 0).alias("contaminated"))


def whiten_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every embedding on the eight strongest whitened components."""
    return whitening.whiten(read_table(spark, tables_dir, "embeddings"))
