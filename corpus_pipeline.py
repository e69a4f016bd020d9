"""From raw documents to a training mix: five stages, each written as Parquet and read again by the next.

    run(spark, data_dir)

reads ``documents``, ``labels`` and ``benchmark`` from ``data_dir``.  Every stage but the last
returns the columns of ``documents``; the last adds the output shard and the place in it.
A document without a doc_id is never matched with another and stays.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from subledger.llm import decontaminate, exact_dedup, mixing, near_dedup, quality
from subledger.llm.common import read_table, staged


def _without(docs: DataFrame, ids: DataFrame) -> DataFrame:
    return docs.join(ids.select("doc_id").where("doc_id is not null").distinct(), "doc_id", "left_anti").select(*docs.columns)


def _rows_once(docs: DataFrame) -> DataFrame:
    """``docs`` with one row for each id and text.  Only rows whose id repeats are moved to be compared."""
    repeated = docs.where("doc_id is not null").groupBy("doc_id").count().where("count > 1").select("doc_id")
    once = docs.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"]).select(*docs.columns)
    return _without(docs, repeated).union(once)


def keep_good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Reject documents whose lines are mostly bad, as learned from the labelled documents."""
    field = quality.learn_quality(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))
    return docs.where(quality.quality_of(field)("text") >= quality.THRESHOLD)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of equal texts."""
    return _rows_once(_without(docs, exact_dedup.exact_duplicates(docs).where("not kept")))


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group that near-copies link, from a similarity of 0.8 on."""
    return _without(docs, near_dedup.near_duplicates(docs, percent=80).where("not kept"))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return _without(docs, decontaminate.leaked_passages(docs, read_table(spark, data_dir, "benchmark")))


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Deal the documents to shards so that the sources meet their weights."""
    return mixing.mixed_texts(docs)


STAGES = [
    ("quality", keep_good_quality),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("benchmark leaks", drop_benchmark_leaks),
    ("mix", mix_sources),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the stored documents and return the mix."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, data_dir), f"pipeline-{name.replace(' ', '-')}")
    return docs
