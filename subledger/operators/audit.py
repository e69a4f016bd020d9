"""Audits of the stored logs: re-sent copies of one business event, and late arrivals."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from subledger.functions import utc_midnight, utc_month


def rerun_duplicates(log_df: DataFrame, log: str) -> DataFrame:
    """Groups of rows equal in every column but event_id and ingested_ts (NULL equals NULL).

    The group keeps the copy with the least ingested_ts, ties by least
    event_id.  A hash of the content finds candidates first, so only rows with a
    possible copy are compared whole.
    """
    content = [c for c in log_df.columns if c not in ("event_id", "ingested_ts")]
    mark = F.xxhash64(*content)
    repeated = log_df.groupBy(mark.alias("mark")).agg(F.count(F.lit(1)).alias("rows")).where("rows > 1").select("mark")
    agg = log_df.withColumn("mark", mark).join(repeated, "mark", "left_semi").groupBy(*content).agg(
        F.count(F.lit(1)).alias("copies"),
        F.min(F.struct("ingested_ts", "event_id")).alias("first"),
        F.min("ingested_ts").alias("first_ingested_ts"),
        F.max("ingested_ts").alias("last_ingested_ts"))
    return agg.where(F.col("copies") >= 2).select(
        F.lit(log).alias("log"), F.col("first.event_id").alias("kept_event_id"), "copies",
        "first_ingested_ts", "last_ingested_ts")


def rerun_duplicate_events(logs: dict[str, DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), [rerun_duplicates(df, log) for log, df in logs.items()])


def late_arrivals(log_df: DataFrame, log: str) -> DataFrame:
    """Per event month: events, those ingested after the month closed, and the greatest delay in hours."""
    month = utc_month("event_ts")
    rows = log_df.select(month.alias("month"), "event_ts", "ingested_ts")
    closes = utc_midnight(F.add_months("month", 1))
    delay_h = (F.unix_micros("ingested_ts") - F.unix_micros("event_ts")).cast(T.DoubleType()) / F.lit(3.6e9)
    agg = rows.groupBy("month").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(F.col("ingested_ts") >= closes).alias("late_events"),
        F.max(delay_h).alias("max_delay_hours"))
    return agg.select(F.lit(log).alias("log"), "month", "events", "late_events",
                      (F.col("late_events") / F.col("events")).cast(T.DoubleType()).alias("late_share"),
                      "max_delay_hours")


def late_arriving_events(logs: dict[str, DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), [late_arrivals(df, log) for log, df in logs.items()])
