"""From raw documents to sharded training data.

Each stage is a function of ``(spark, docs, location)``; its result is written as Parquet and read
again before the next stage, so a lost executor never repeats an earlier one.  All stages but the last
return the columns of ``documents``.  ``location`` also holds the tables ``labels`` and ``benchmark``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from coolcrew.llm import decontamination, mixing, sharding, similarity, toxicity
from coolcrew.session import new_output_path


def drop_toxic(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """Documents of severity grade 0."""
    return toxicity.drop_toxic(docs, spark.read.parquet(f"{location}/labels.parquet"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """One document of each group that shares four fifths of its five-word shingles."""
    return similarity.drop_similar(docs, n=5, percent=80)


def drop_contaminated(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """Documents of which less than a twentieth stands in benchmark passages."""
    return decontamination.drop_contaminated(docs, spark.read.parquet(f"{location}/benchmark.parquet"))


def mix_sources(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """Documents repeated or left out so that each source takes its share."""
    return mixing.mix_documents(docs)


def assign_shards(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """The mix with a shard number for each document, shards near equal in bytes, as many as their wanted size takes."""
    return sharding.assign_shards(docs, target_bytes=sharding.TARGET_BYTES)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("mixing", mix_sources),
    ("sharding", assign_shards),
]


def run(spark: SparkSession, location: str) -> DataFrame:
    """Apply all stages to the documents in ``location``."""
    folder = new_output_path(spark, "corpus_pipeline")
    docs = spark.read.parquet(f"{location}/documents.parquet")
    for name, stage in STAGES:
        stage(spark, docs, location).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
