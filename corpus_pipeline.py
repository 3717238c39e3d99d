"""Preparing a text corpus for training: five stages, each written as Parquet and read again by the next.

    spark-submit corpus_pipeline.py TABLES_DIR

reads ``documents`` in TABLES_DIR and prints where the encoded corpus is.
"""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from costline.llm.bpe_codec import BpeCodec
from costline.llm.line_dedup import drop_repeated_lines
from costline.llm.mixing import mix
from costline.llm.quality_rules import quality_verdicts
from costline.llm.simhash import keep_first_of_near_duplicates
from costline.sources.snapshots import run_id, snapshot_path, write_snapshot
from costline.sources.tables import read_table


def keep_good(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that pass the fixed quality rules and are no outliers in their language and source."""
    return quality_verdicts(docs).where("kept").select("row.*")


def drop_shared_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Texts without the lines that earlier documents have; documents of which nothing is left go."""
    return drop_repeated_lines(docs).withColumn("n_chars", F.length("text").cast("long")).where("n_chars > 0")


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Of each group of near-duplicates the document with the smallest id; repeated and missing ids make no difference."""
    return keep_first_of_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents as often as their source's weight asks for."""
    return mix(docs).select("row.*")


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of every document, and whether they decode to its text."""
    codec = BpeCodec(spark)
    encoded = docs.select("doc_id", "source", "text", codec.round_trip("text").alias("coded"))
    return encoded.select("doc_id", "source", "coded.ids", F.size("coded.ids").alias("n_tokens"),
                          (F.col("coded.text") == F.coalesce("text", F.lit(""))).alias("exact"))


STAGES = [
    ("quality rules", keep_good),
    ("line dedup", drop_shared_lines),
    ("near-duplicates", keep_one_of_near_duplicates),
    ("source mixing", mix_sources),
    ("bpe encoding", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; every stage's result stays in the shared work folder."""
    docs, this_run = read_table(spark, tables_dir, "documents"), run_id()
    for name, stage in STAGES:
        docs = write_snapshot(stage(spark, docs, tables_dir), snapshot_path(spark, f"corpus/{this_run}", run=name.replace(" ", "-")))
    return docs


if __name__ == "__main__":
    session = SparkSession.builder.appName("corpus").getOrCreate()
    print(*run(session, sys.argv[1]).inputFiles(), sep="\n")
