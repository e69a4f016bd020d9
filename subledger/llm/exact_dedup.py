"""Exact duplicates by whole content, combined in stages so that no group of copies meets in one task.

Copies are first merged inside each input partition, then by digest within salts
of partitions, then across salts.  Every stage groups by the content itself beside
its digest, so texts merge only when they are equal character by character.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from subledger.llm.common import WHITE, read_table, staged, whole_text

#: Larger than any distance between two 64-bit ids.
_ID_SPAN = "100000000000000000000"
_MAX_ID = "9223372036854775807"


def exact_duplicates(docs: DataFrame, salts: int = 64) -> DataFrame:
    """Say for every row of ``docs`` (doc_id, text) which row of its group of equal texts stays.

    Texts are equal when they agree after deleting white space; a null text counts
    as empty, and empty texts equal each other.  The row with the most code points
    stays, then the smallest doc_id.  Rows that repeat an id and its text share one
    verdict; a null doc_id ranks after all others and is returned with a null keep_id
    if it stays.  Other columns are ignored.

    Returns doc_id, keep_id, group_size, kept, text_sha256 (of the text without white space).
    """
    rows = docs.select(
        "doc_id", F.char_length(whole_text()).alias("length"),
        F.regexp_replace(whole_text(), f"[{WHITE}]+", "").alias("content"),
    ).withColumn("digest", F.unhex(F.sha2("content", 256)))
    # One number orders by length, then by smallest id, so that the hash aggregation can keep it in place.
    order = F.expr(f"cast(length as decimal(38,0)) * {_ID_SPAN} + "
                   f"coalesce(cast({_MAX_ID} as decimal(38,0)) - doc_id + 1, cast(0 as decimal(38,0)))")
    salted = (rows.withColumn("salt", F.spark_partition_id() % salts)
              .groupBy("digest", "content", "salt")
              .agg(F.count(F.lit(1)).alias("group_size"), F.max(order.cast("decimal(38,0)")).alias("best")))
    winners = staged(
        salted.groupBy("digest", "content")
        .agg(F.sum("group_size").alias("group_size"), F.max("best").alias("best"))
        .select("digest", "group_size", F.expr(f"best % {_ID_SPAN}").alias("rest"))
        .select("digest", "group_size",
                F.expr(f"if(rest = 0, null, cast({_MAX_ID} - rest + 1 as bigint))").alias("keep_id")),
        "exact-dedup")
    if not winners.groupBy("digest").count().where("count > 1").isEmpty():
        raise ValueError("two different texts share a SHA-256 digest")
    return rows.join(winners, "digest").select(
        "doc_id", "keep_id", "group_size", F.expr("doc_id <=> keep_id").alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"))


def find_exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per document: the copy of its text that stays, and whether it is that copy."""
    return exact_duplicates(read_table(spark, data_dir, "documents"))
