"""Profiles of the base tables: sizes, category mixes, failure rate, reasons and amounts.

Shares divide by a total taken over the per-value counts (one row per
distinct value), never over the table's rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from subledger.functions import div_or_null

BASE_TABLES = ("base_customers", "base_users", "base_subscriptions", "base_invoices_payments")


def profile_row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Row count of each base table, every row counted."""
    frames = [tables[n].agg(F.count(F.lit(1)).alias("row_count")).select(
        F.lit(n).alias("table_name"), "row_count") for n in BASE_TABLES if n in tables]
    return reduce(lambda a, b: a.unionByName(b), frames)


def profile_mix(df: DataFrame, column: str, scale: int | None = 3) -> DataFrame:
    """Share of each non-NULL value of ``column`` (compared exactly), rounded half to even when ``scale`` is set."""
    counts = df.where(F.col(column).isNotNull()).groupBy(column).count()
    total = F.sum("count").over(Window.partitionBy())
    share = div_or_null(F.col("count"), total)
    if scale is not None:
        share = F.bround(share, scale)
    return counts.select(column, share.alias("share"))


def profile_failure_rate(invoices: DataFrame) -> DataFrame:
    """Rows whose final_status is exactly 'failed', and their share to 3 places (half to even)."""
    agg = invoices.agg(F.count(F.lit(1)).alias("invoices"),
                       F.count_if(F.col("final_status") == "failed").alias("failed"))
    return agg.select("invoices", "failed",
                      F.bround(div_or_null("failed", "invoices"), 3).alias("failure_rate"))


def profile_top_failure_reasons(invoices: DataFrame, k: int = 10) -> DataFrame:
    """The k commonest non-NULL reasons among failed invoices; ties by reason."""
    counts = (invoices.where((F.col("final_status") == "failed") & F.col("failure_reason").isNotNull())
              .groupBy("failure_reason").agg(F.count(F.lit(1)).alias("invoices")))
    order = [F.col("invoices").desc(), F.col("failure_reason").asc()]
    top = counts.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast(T.IntegerType()).alias("rank"),
                      "failure_reason", "invoices")


def profile_avg_amount_by_plan(invoices: DataFrame) -> DataFrame:
    """Mean amount per non-NULL plan, to 2 places half to even."""
    agg = (invoices.where(F.col("plan_id").isNotNull()).groupBy("plan_id")
           .agg(F.sum("amount_usd").alias("s"), F.count("amount_usd").alias("n")))
    mean = F.when(F.col("n") > 0, F.bround(F.col("s").cast(T.DecimalType(30, 2)) / F.col("n").cast(T.DecimalType(20, 0)), 2))
    return agg.select("plan_id", mean.cast(T.DoubleType()).alias("avg_amount_usd"))


def validate_base_outputs(tables: dict[str, DataFrame]) -> DataFrame:
    """All base-table profiles in one long (section, item, value) table."""
    cust, inv = tables["base_customers"], tables["base_invoices_payments"]
    d = T.DoubleType()
    parts = [
        profile_row_counts(tables).select(F.lit("rows").alias("section"), F.col("table_name").alias("item"),
                                          F.col("row_count").cast(d).alias("value")),
        profile_mix(cust, "plan_id").select(F.lit("plan_mix").alias("section"), F.col("plan_id").alias("item"),
                                            F.col("share").cast(d).alias("value")),
        profile_mix(cust, "channel").select(F.lit("channel_mix").alias("section"), F.col("channel").alias("item"),
                                            F.col("share").cast(d).alias("value")),
        profile_failure_rate(inv).select(F.lit("failure_rate").alias("section"), F.lit("all").alias("item"),
                                         F.col("failure_rate").cast(d).alias("value")),
        profile_top_failure_reasons(inv).select(F.lit("top_failure_reasons").alias("section"),
                                                F.col("failure_reason").alias("item"),
                                                F.col("invoices").cast(d).alias("value")),
        profile_avg_amount_by_plan(inv).select(F.lit("avg_amount_by_plan").alias("section"),
                                               F.col("plan_id").alias("item"),
                                               F.col("avg_amount_usd").cast(d).alias("value")),
    ]
    return reduce(lambda a, b: a.unionByName(b), parts)
