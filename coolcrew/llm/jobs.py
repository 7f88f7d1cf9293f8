"""Runnable jobs of ``(spark, location)`` over whole tables, with production parameters.

``location`` is a folder with ``<table>.parquet`` for documents (doc_id, text, lang, source), labels
(doc_id, toxic), benchmark (item_id, text), embeddings (vec_id, embedding) and pages (page_id, url,
html).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from coolcrew.llm import (
    decontamination,
    language,
    licenses,
    mixing,
    neighbors,
    secrets,
    sharding,
    similarity,
    toxicity,
    warc,
)
from coolcrew.session import new_output_path


def _table(spark: SparkSession, location: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{location}/{name}.parquet")


def embedding_neighbors(spark: SparkSession, location: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one."""
    return neighbors.nearest_neighbors(_table(spark, location, "embeddings"), "vec_id % 20 = 0", k=20)


def document_shards(spark: SparkSession, location: str) -> DataFrame:
    return sharding.shard_documents(_table(spark, location, "documents"), shards=24)


def source_mix(spark: SparkSession, location: str) -> DataFrame:
    return mixing.mix_report(_table(spark, location, "documents"))


def document_licenses(spark: SparkSession, location: str) -> DataFrame:
    return licenses.license_report(_table(spark, location, "documents"))


def document_languages(spark: SparkSession, location: str) -> DataFrame:
    return language.language_report(_table(spark, location, "documents"))


def benchmark_contamination(spark: SparkSession, location: str) -> DataFrame:
    return decontamination.contamination_report(_table(spark, location, "documents"), _table(spark, location, "benchmark"))


def near_duplicates(spark: SparkSession, location: str) -> DataFrame:
    """Documents that share nine tenths of their three-word shingles, as classes."""
    return similarity.similar_documents(_table(spark, location, "documents"), n=3, percent=90)


def document_toxicity(spark: SparkSession, location: str) -> DataFrame:
    return toxicity.toxicity_report(_table(spark, location, "documents"), _table(spark, location, "labels"))


def page_archives(spark: SparkSession, location: str) -> DataFrame:
    """Write all pages to WARC archives in the shared folder and report the records read back."""
    return warc.archive_pages(_table(spark, location, "pages"), new_output_path(spark, "page_archives"))


def document_secrets(spark: SparkSession, location: str) -> DataFrame:
    return secrets.secret_report(_table(spark, location, "documents"))
