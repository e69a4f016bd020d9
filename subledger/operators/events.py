"""Deriving bronze events from the base tables.

Table-to-table transforms: subscriptions and invoices become billing
events, invoices with their outcome become payment attempts and a terminal
event.  Ids are md5 digests of each event's natural key, so a rerun or a
task retry derives the same ids and an idempotent append can skip them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from subledger.functions import stable_uuid, utc_midnight
from subledger.operators.prepare import conform_invoice_outcomes

BILLING_SOURCE, PAYMENT_SOURCE = "billing_system", "payment_gateway"

# Reasons given to earlier failed attempts of an invoice that was paid in the end.
RETRY_FALLBACK_REASONS = ["insufficient_funds", "card_declined", "network_error"]

_S = T.StringType()
_MONEY = T.DecimalType(12, 2)


def _json(*cols) -> F.Column:
    return F.to_json(F.struct(*cols), {"ignoreNullFields": "false"})


def _envelope(event_id, event_ts, name, source) -> list[F.Column]:
    return [event_id.alias("event_id"), event_ts.alias("event_ts"), F.lit(name).alias("event_name"),
            F.lit(1).cast(T.IntegerType()).alias("event_version"), F.lit(source).alias("source_system"),
            F.lit("prod").alias("environment"), F.col("customer_id"),
            F.lit(None).cast(_S).alias("user_id")]


def one_customer_row(customers: DataFrame, columns: list[str]) -> DataFrame:
    """One row per customer_id (the least by the given columns), so lookups never fan out."""
    return (customers.groupBy("customer_id")
            .agg(F.min(F.struct(*columns)).alias("c")).select("customer_id", "c.*"))


def subscription_created_events(subscriptions: DataFrame, customers: DataFrame) -> DataFrame:
    """One subscription_created event per subscription at 00:00 UTC of its start date."""
    cust = one_customer_row(customers, ["channel", "country"])
    s = subscriptions.join(cust, "customer_id", "left")
    payload = _json(F.col("subscription_id"), F.col("customer_id"), F.col("plan_id"),
                    F.date_format("start_date", "yyyy-MM-dd").alias("start_date"),
                    F.col("channel"), F.col("country"))
    eid = stable_uuid(F.lit("subscription_created"), F.col("subscription_id"), F.col("customer_id"),
                      F.col("start_date"))
    return s.select(*_envelope(eid, utc_midnight("start_date"), "subscription_created", BILLING_SOURCE),
                    "subscription_id", F.lit(None).cast(_S).alias("invoice_id"), "plan_id",
                    F.lit(None).cast(_S).alias("old_plan_id"), F.lit(None).cast(_S).alias("new_plan_id"),
                    F.lit(None).cast(_MONEY).alias("amount_usd"), payload.alias("raw_payload"))


def invoice_created_events(invoices: DataFrame, fill_reason: str = "unknown") -> DataFrame:
    """One invoice_created event per conformed invoice, with a 13-key payload of the invoice and its outcome."""
    inv = conform_invoice_outcomes(invoices, fill_reason)
    payload = _json(F.col("invoice_id"), F.col("subscription_id"), F.col("customer_id"),
                    F.date_format("invoice_date", "yyyy-MM-dd").alias("invoice_date"),
                    F.col("amount_usd"), F.col("plan_id"), F.col("channel"), F.col("country"),
                    F.col("attempts"), F.col("final_status"), F.col("failure_reason"),
                    F.col("refund_flag"), F.col("chargeback_flag"))
    eid = stable_uuid(F.lit("invoice_created"), F.col("invoice_id"))
    return inv.select(*_envelope(eid, utc_midnight("invoice_date"), "invoice_created", BILLING_SOURCE),
                      "subscription_id", "invoice_id", "plan_id",
                      F.lit(None).cast(_S).alias("old_plan_id"), F.lit(None).cast(_S).alias("new_plan_id"),
                      F.col("amount_usd").cast(_MONEY).alias("amount_usd"), payload.alias("raw_payload"))


def payment_id(invoice_id: F.Column) -> F.Column:
    """The invoice's payment id, shared by its attempt and terminal events."""
    return F.concat(F.lit("PAY-"), F.md5(F.concat(F.lit("payment:"), invoice_id)))


def payment_attempt_events(invoices: DataFrame, fill_reason: str = "unknown") -> DataFrame:
    """payment_attempted events a = 1..attempts at invoice midnight + 2a hours.

    A failed invoice fails every attempt with its reason.  Otherwise the last
    attempt succeeds and earlier ones fail with the invoice's reason, or a
    fallback picked by a hash of invoice and attempt.
    """
    inv = conform_invoice_outcomes(invoices, fill_reason)
    a = F.col("attempt_number")
    rows = inv.select("*", F.explode(F.sequence(F.lit(1), F.greatest(F.col("attempts"), F.lit(1))))
                      .alias("attempt_number"))
    fallback = F.element_at(F.array(*[F.lit(r) for r in RETRY_FALLBACK_REASONS]),
                            (F.pmod(F.xxhash64("invoice_id", a), F.lit(len(RETRY_FALLBACK_REASONS))) + 1)
                            .cast(T.IntegerType()))
    failed_inv = F.col("final_status") == "failed"
    last = a == F.col("attempts")
    status = F.when(failed_inv | ~last, F.lit("failed")).otherwise(F.lit("succeeded"))
    reason = (F.when(failed_inv, F.col("failure_reason"))
              .when(last, F.lit(None).cast(_S))
              .otherwise(F.coalesce(F.col("failure_reason"), fallback)))
    rows = rows.select("*", payment_id(F.col("invoice_id")).alias("payment_id"),
                       status.alias("status"), reason.alias("reason"))
    payload = _json(F.col("invoice_id"), F.col("payment_id"), F.col("attempt_number"), F.col("amount_usd"),
                    F.col("status").alias("attempt_status"), F.col("reason").alias("failure_reason"))
    eid = stable_uuid(F.lit("payment_attempted"), F.col("invoice_id"), a)
    return rows.select(*_envelope(eid, utc_midnight("invoice_date", 2 * a), "payment_attempted", PAYMENT_SOURCE),
                       "invoice_id", "payment_id", a.cast(T.IntegerType()).alias("attempt_number"),
                       F.col("amount_usd").cast(_MONEY).alias("amount_usd"), "status",
                       F.col("reason").alias("failure_reason"), payload.alias("raw_payload"))


def payment_terminal_events(invoices: DataFrame, fill_reason: str = "unknown") -> DataFrame:
    """One payment_succeeded or payment_failed event per invoice, at the time of its last attempt."""
    inv = conform_invoice_outcomes(invoices, fill_reason)
    failed = F.col("final_status") == "failed"
    name = F.when(failed, F.lit("payment_failed")).otherwise(F.lit("payment_succeeded"))
    reason = F.when(failed, F.col("failure_reason"))
    rows = inv.select("*", payment_id(F.col("invoice_id")).alias("payment_id"), reason.alias("reason"),
                      name.alias("name"))
    payload = _json(F.col("invoice_id"), F.col("payment_id"), F.col("attempts"), F.col("final_status"),
                    F.col("reason").alias("failure_reason"), F.col("amount_usd"))
    eid = stable_uuid(F.lit("payment_terminal"), F.col("invoice_id"))
    env = _envelope(eid, utc_midnight("invoice_date", 2 * F.col("attempts")), "", PAYMENT_SOURCE)
    env[2] = F.col("name").alias("event_name")
    return rows.select(*env, "invoice_id", "payment_id",
                       F.col("attempts").cast(T.IntegerType()).alias("attempt_number"),
                       F.col("amount_usd").cast(_MONEY).alias("amount_usd"),
                       F.col("final_status").alias("status"), F.col("reason").alias("failure_reason"),
                       payload.alias("raw_payload"))
