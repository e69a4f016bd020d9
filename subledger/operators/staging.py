"""Silver views: row-wise cleanup of each bronze log.

Nothing is deduplicated, trimmed or filtered by environment or event name;
event names keep their case, so marts match names exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

MONEY = T.DecimalType(12, 2)


def stg_billing_events(billing: DataFrame) -> DataFrame:
    """Billing log with the plan upper-cased and the amount typed; rows without a customer dropped."""
    return (billing.where(F.col("customer_id").isNotNull())
            .select("event_id", "event_ts", "event_name", "event_version", "source_system",
                    "environment", "customer_id", "subscription_id", "invoice_id",
                    F.upper("plan_id").alias("plan_id"),
                    F.col("amount_usd").cast(MONEY).alias("amount_usd"),
                    "raw_payload"))


def stg_payment_events(payments: DataFrame) -> DataFrame:
    """Payment log with status lower-cased and empty reasons made NULL; rows without an invoice dropped."""
    return (payments.where(F.col("invoice_id").isNotNull())
            .select("event_id", "event_ts", "event_name", "event_version", "source_system",
                    "environment", "customer_id", "invoice_id", "payment_id",
                    F.col("attempt_number").cast(T.IntegerType()).alias("attempt_number"),
                    F.col("amount_usd").cast(MONEY).alias("amount_usd"),
                    F.lower("status").alias("status"),
                    F.nullif(F.col("failure_reason"), F.lit("")).alias("failure_reason"),
                    "raw_payload"))


def stg_product_events(product: DataFrame) -> DataFrame:
    """Product log with channel and device lower-cased and country upper-cased; rows without a customer dropped."""
    return (product.where(F.col("customer_id").isNotNull())
            .select("event_id", "event_ts", "event_name", "event_version", "source_system",
                    "environment", "customer_id", "user_id", "session_id", "feature_name",
                    "feature_action", F.lower("channel").alias("channel"),
                    F.lower("device").alias("device"), F.upper("country").alias("country"),
                    "raw_payload"))
