"""Data-quality checks on silver views and gold marts.

Each check returns its offending rows (an empty result means it passes);
``quality_report`` runs all declared checks and brings back only one count
per check.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from subledger.functions import grain_key
from subledger.operators.marts import MART_GRAINS

SILVER_NOT_NULL = [
    ("stg_billing_events", "event_id"), ("stg_billing_events", "event_name"),
    ("stg_billing_events", "customer_id"),
    ("stg_payment_events", "event_id"), ("stg_payment_events", "invoice_id"),
    ("stg_payment_events", "attempt_number"),
    ("stg_product_events", "event_id"), ("stg_product_events", "user_id"),
]

GOLD_NOT_NULL = [
    ("mart_revenue_monthly", "month"), ("mart_revenue_monthly", "plan_id"),
    ("mart_payment_reliability", "month"),
    ("mart_payment_reliability_plan_monthly", "month"), ("mart_payment_reliability_plan_monthly", "plan_id"),
    ("mart_failure_reason_monthly", "month_start"), ("mart_failure_reason_monthly", "failure_reason"),
    ("mart_failure_reason_monthly", "failed_invoices"), ("mart_failure_reason_monthly", "total_invoices"),
    ("mart_failure_reason_monthly", "failure_rate_pct"),
    ("mart_engagement", "month"), ("mart_engagement", "customer_id"),
    ("mart_customer_360", "month"), ("mart_customer_360", "customer_id"),
    ("mart_failure_to_churn_signal", "month"), ("mart_failure_to_churn_signal", "customer_id"),
]

VALUE_BETWEEN = [
    ("mart_payment_reliability", "failure_rate_pct", 0.0, 0.2),
    ("mart_payment_reliability", "avg_attempts", 1.0, 5.0),
    ("mart_payment_reliability_plan_monthly", "failure_rate_pct", 0.0, 0.2),
    ("mart_payment_reliability_plan_monthly", "avg_attempts", 1.0, 5.0),
    ("mart_failure_reason_monthly", "failure_rate_pct", 0.0, 0.2),
]

SILVER_MODELS = ("stg_billing_events", "stg_payment_events", "stg_product_events")


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def _mart_key(mart: str) -> F.Column:
    return grain_key(*MART_GRAINS[mart])


def check_not_null(df: DataFrame, model: str, column: str, id_column: str = "event_id") -> DataFrame:
    """Rows where ``column`` is NULL, as (model, column_name, <id_column>)."""
    return df.where(F.col(column).isNull()).select(
        F.lit(model).alias("model"), F.lit(column).alias("column_name"),
        F.col(id_column).cast(T.StringType()).alias(id_column))


def check_not_null_silver(views: dict[str, DataFrame]) -> DataFrame:
    """One row per (silver row, declared not-null rule) that is broken."""
    return _union([check_not_null(views[m], m, c) for m, c in SILVER_NOT_NULL])


def check_not_null_gold(marts: dict[str, DataFrame]) -> DataFrame:
    """One row per (mart row, declared not-null rule) that is broken, with the row's grain key."""
    return _union([marts[m].where(F.col(c).isNull()).select(
        F.lit(m).alias("mart"), F.lit(c).alias("column_name"), _mart_key(m).alias("grain_key"))
        for m, c in GOLD_NOT_NULL])


def check_unique(df: DataFrame, model: str, column: str = "event_id") -> DataFrame:
    """Non-NULL values of ``column`` held by two or more rows, with their counts."""
    return (df.where(F.col(column).isNotNull()).groupBy(column).count()
            .where(F.col("count") > 1)
            .select(F.lit(model).alias("model"), F.col(column).alias(column),
                    F.col("count").alias("cnt")))


def check_unique_event_ids(views: dict[str, DataFrame]) -> DataFrame:
    return _union([check_unique(views[m], m) for m in SILVER_MODELS])


def check_grain_unique_one(df: DataFrame, mart: str, columns: list[str]) -> DataFrame:
    """Grain keys (columns joined with '|', NULL if any part is NULL) held by more than one row."""
    return (df.select(grain_key(*columns).alias("grain_key")).groupBy("grain_key").count()
            .where(F.col("count") > 1)
            .select(F.lit(mart).alias("mart"), "grain_key", F.col("count").alias("cnt")))


def check_grain_unique(marts: dict[str, DataFrame]) -> DataFrame:
    return _union([check_grain_unique_one(marts[m], m, g) for m, g in MART_GRAINS.items()])


def check_value_between_one(df: DataFrame, mart: str, column: str, lo: float, hi: float) -> DataFrame:
    """Rows whose value lies outside [lo, hi]; NULL passes."""
    v = F.col(column).cast(T.DoubleType())
    return df.where(v.isNotNull() & ~v.between(lo, hi)).select(
        F.lit(mart).alias("mart"), F.lit(column).alias("column_name"),
        _mart_key(mart).alias("grain_key"), v.alias("value"))


def check_value_between(marts: dict[str, DataFrame]) -> DataFrame:
    return _union([check_value_between_one(marts[m], m, c, lo, hi) for m, c, lo, hi in VALUE_BETWEEN])


def _not_flat(df: DataFrame, column: str, out: str) -> DataFrame:
    return (df.groupBy("plan_id").agg(F.count_distinct(column).alias(out))
            .where(F.col(out) <= 1))


def check_revenue_not_flat(revenue_monthly: DataFrame) -> DataFrame:
    """Plans (NULL plan as one group) with at most one distinct monthly revenue."""
    return _not_flat(revenue_monthly, "revenue_usd", "distinct_revenues")


def check_failure_rate_not_flat(plan_reliability: DataFrame) -> DataFrame:
    """Plans with at most one distinct monthly failure fraction."""
    return _not_flat(plan_reliability, "failure_rate_pct", "distinct_rates")


def _count_rows(df: DataFrame) -> F.Column:
    return df.select(F.count(F.lit(1))).scalar()


def quality_report(views: dict[str, DataFrame], marts: dict[str, DataFrame]) -> DataFrame:
    """All 41 declared checks with their violation counts.

    Not-null and value-range counts come from one ``count_if`` pass per
    model; the grouping checks are counted as scalar subqueries, so only 41
    numbers reach the driver.  Pass materialized views and marts: each is
    read by several checks.
    """
    parts: list[DataFrame] = []

    def not_null_counts(models: list[tuple[str, str]], frames: dict[str, DataFrame]) -> None:
        by_model: dict[str, list[str]] = {}
        for m, c in models:
            by_model.setdefault(m, []).append(c)
        for m, cols in by_model.items():
            counts = frames[m].agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
            parts.append(counts.select(F.explode(F.array(*[
                F.struct(F.lit(m).alias("model"), F.lit("not_null").alias("check_name"),
                         F.lit(c).alias("column_name"), F.col(c).cast(T.LongType()).alias("violations"))
                for c in cols])).alias("r")).select("r.*"))

    def gold_counts(frames: dict[str, DataFrame]) -> None:
        """Not-null and value-range counts of each mart in one pass over it."""
        rules: dict[str, list[tuple[str, str, F.Column]]] = {}
        for m, c in GOLD_NOT_NULL:
            rules.setdefault(m, []).append(("not_null", c, F.col(c).isNull()))
        for m, c, lo, hi in VALUE_BETWEEN:
            v = F.col(c).cast(T.DoubleType())
            rules.setdefault(m, []).append(("value_between", c, v.isNotNull() & ~v.between(lo, hi)))
        for m, rs in rules.items():
            counts = frames[m].agg(*[F.count_if(cond).alias(f"r{i}") for i, (_, _, cond) in enumerate(rs)])
            parts.append(counts.select(F.explode(F.array(*[
                F.struct(F.lit(m).alias("model"), F.lit(k).alias("check_name"), F.lit(c).alias("column_name"),
                         F.col(f"r{i}").cast(T.LongType()).alias("violations"))
                for i, (k, c, _) in enumerate(rs)])).alias("r")).select("r.*"))

    not_null_counts(SILVER_NOT_NULL, views)
    gold_counts(marts)

    scalars: list[tuple[str, str, str, F.Column]] = []
    for m in SILVER_MODELS:
        scalars.append((m, "unique", "event_id", _count_rows(check_unique(views[m], m))))
    for m, g in MART_GRAINS.items():
        scalars.append((m, "grain_unique", ",".join(g), _count_rows(check_grain_unique_one(marts[m], m, g))))
    scalars.append(("mart_revenue_monthly", "not_flat", "revenue_usd",
                    _count_rows(check_revenue_not_flat(marts["mart_revenue_monthly"]))))
    scalars.append(("mart_payment_reliability_plan_monthly", "not_flat", "failure_rate_pct",
                    _count_rows(check_failure_rate_not_flat(marts["mart_payment_reliability_plan_monthly"]))))
    anchor = marts["mart_payment_reliability"].agg(F.count(F.lit(1)).alias("_n"))
    parts.append(anchor.select(F.explode(F.array(*[
        F.struct(F.lit(m).alias("model"), F.lit(k).alias("check_name"), F.lit(c).alias("column_name"),
                 v.cast(T.LongType()).alias("violations")) for m, k, c, v in scalars])).alias("r")).select("r.*"))
    report = _union(parts)
    return report.withColumn("passed", F.col("violations") == 0)
