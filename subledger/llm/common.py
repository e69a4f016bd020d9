"""What the text operators share: table reading, staged tables and column expressions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from subledger.session import shared_dir

#: Characters that count as white space in texts: space, tab, line feed, vertical tab, form feed, carriage return.
WHITE = r"\x20\x09-\x0D"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def staged(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` once to the cluster's shared folder and read it back.

    Cuts the lineage: a lost executor costs a re-read, not a recomputation, and
    joins on the result are between plain scans, whose skewed partitions Spark can split.
    """
    path = shared_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def whole_text(text: str | Column = "text") -> Column:
    """The text, a null one counting as empty."""
    return F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))


def word_count(text: Column) -> Column:
    """Number of runs of characters other than white space."""
    return F.regexp_count(text, F.lit(f"[^{WHITE}]+")).cast("long")
