"""Jobs over the stored logs: silver views and the seven gold marts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from subledger.operators import marts, staging
from subledger.sources.tables import read_log


def silver_views(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The three silver views over the stored logs in ``data_dir``."""
    return (staging.stg_billing_events(read_log(spark, data_dir, "billing")),
            staging.stg_payment_events(read_log(spark, data_dir, "payment")),
            staging.stg_product_events(read_log(spark, data_dir, "product")))


def gold_marts(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return marts.build_marts(*silver_views(spark, data_dir))


def stg_billing_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return silver_views(spark, data_dir)[0]


def stg_payment_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return silver_views(spark, data_dir)[1]


def stg_product_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return silver_views(spark, data_dir)[2]


def mart_revenue_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    b, _, _ = silver_views(spark, data_dir)
    return marts.mart_revenue_monthly(b)


def mart_payment_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    _, p, _ = silver_views(spark, data_dir)
    return marts.mart_payment_reliability(p)


def mart_payment_reliability_plan_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    b, p, _ = silver_views(spark, data_dir)
    return marts.mart_payment_reliability_plan_monthly(b, p)


def mart_failure_reason_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    _, p, _ = silver_views(spark, data_dir)
    return marts.mart_failure_reason_monthly(p)


def mart_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    _, _, u = silver_views(spark, data_dir)
    return marts.mart_engagement(u)


def mart_customer_360(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.mart_customer_360(*silver_views(spark, data_dir))


def mart_failure_to_churn_signal(spark: SparkSession, data_dir: str) -> DataFrame:
    _, p, u = silver_views(spark, data_dir)
    return marts.mart_failure_to_churn_signal(p, u)
