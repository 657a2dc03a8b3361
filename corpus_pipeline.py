"""From raw documents to training shards, as a chain of stages.

Each stage is written to shared storage and read again by the next one, so a
lost executor never repeats more than the stage at hand. The first stage numbers
the rows it keeps. Later ones decide by that number, since a doc_id may be null
or repeated, and the last one drops it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens.llm import decontamination, language, mixing, sharding, simhash
from churnlens.llm.common import stored

#: The least probability of its language at which a text is kept.
LEAST_SCORE = 0.5

#: The column that holds each row's own number between the stages; no other column may have that name.
ROW = "corpus pipeline row"


def _by_row(docs: DataFrame) -> DataFrame:
    """Each row's text under its number, for operators that name documents by doc_id."""
    return docs.select(F.col(ROW).alias("doc_id"), "text")


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop texts without a letter and those that no language fits better than the others together.

    Where no label serves for learning, every text with a letter stays.
    """
    model = language.learn(docs.where(~language.held_out()), language.vocabulary())
    if model.languages:
        kept = language.certain(spark, model, LEAST_SCORE)("text")
    else:
        kept = F.col("text").rlike(r"\p{L}")
    return docs.where(kept).withColumn(ROW, F.monotonically_increasing_id())


def one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one row of every group of near duplicates, the first of those with the smallest doc_id."""
    found = simhash.near_duplicates(_by_row(docs)).select(F.col("doc_id").alias(ROW), "component_id")
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", ROW))
    kept = docs.select(ROW, "doc_id").join(found, ROW).groupBy("component_id").agg(first.alias("first"))
    return docs.join(kept.select(f"first.{ROW}"), ROW, "left_semi")


def without_benchmark(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that repeat a benchmark item; phrases of under five words are no evidence."""
    found = decontamination.leaks(_by_row(docs), spark.read.parquet(f"{folder}/benchmark.parquet"),
                                  decontamination.Search(least_words=5))
    return docs.join(found.select(F.col("doc_id").alias(ROW)).distinct(), ROW, "left_anti")


def mixed_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or drop documents until each source has its share of the words."""
    return mixing.mixed(docs, key=ROW)


def into_shards(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Give each document its shard and its place there; equal texts stay together."""
    return sharding.into_shards(docs.drop(ROW))


STAGES = [
    ("language ID", known_language),
    ("SimHash near-dedup", one_of_each),
    ("benchmark decontamination", without_benchmark),
    ("mixing sources to target weights", mixed_sources),
    ("sharding", into_shards),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of ``folder``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.lower().replace(" ", "-"))
    return docs
