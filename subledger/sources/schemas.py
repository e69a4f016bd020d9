"""Declared schemas of the bronze logs, landing batches and base tables.

The bronze logs share a nine-column envelope, then each log's own columns,
then ``raw_payload`` (a JSON object as text).  ``REQUIRED`` lists the
columns a log must never hold NULL in; ``event_id`` is every log's key.
"""

from __future__ import annotations

from pyspark.sql import types as T

S, TS, I, L, D = T.StringType(), T.TimestampType(), T.IntegerType(), T.LongType(), T.DoubleType()
MONEY = T.DecimalType(12, 2)

LOGS = ("billing", "payment", "product")

ENVELOPE = [
    ("event_id", S), ("event_ts", TS), ("ingested_ts", TS), ("event_name", S),
    ("event_version", I), ("source_system", S), ("environment", S),
    ("customer_id", S), ("user_id", S),
]

OWN_COLUMNS = {
    "billing": [("subscription_id", S), ("invoice_id", S), ("plan_id", S),
                ("old_plan_id", S), ("new_plan_id", S), ("amount_usd", MONEY)],
    "payment": [("invoice_id", S), ("payment_id", S), ("attempt_number", I),
                ("amount_usd", MONEY), ("status", S), ("failure_reason", S)],
    "product": [("session_id", S), ("feature_name", S), ("feature_action", S),
                ("channel", S), ("device", S), ("country", S)],
}

_ENVELOPE_REQUIRED = ["event_id", "event_ts", "ingested_ts", "event_name", "event_version",
                      "source_system", "environment", "customer_id"]

REQUIRED = {
    "billing": _ENVELOPE_REQUIRED,
    "payment": _ENVELOPE_REQUIRED + ["invoice_id", "payment_id", "attempt_number", "amount_usd"],
    "product": _ENVELOPE_REQUIRED + ["user_id"],
}


def log_table_name(log: str) -> str:
    return f"{log}_events"


def log_fields(log: str) -> list[tuple[str, T.DataType]]:
    return ENVELOPE + OWN_COLUMNS[log] + [("raw_payload", S)]


def log_columns(log: str) -> list[str]:
    return [n for n, _ in log_fields(log)]


def log_schema(log: str) -> T.StructType:
    req = set(REQUIRED[log])
    return T.StructType([T.StructField(n, t, n not in req) for n, t in log_fields(log)])


def landing_schema(log: str) -> T.StructType:
    """Landing rows: arrival order and batch, then the log's columns with loose types."""
    loose = {"event_version": L, "attempt_number": L, "amount_usd": D}
    fields = [T.StructField("arrival_seq", L), T.StructField("load_batch", L)]
    fields += [T.StructField(n, loose.get(n, t)) for n, t in log_fields(log)]
    return T.StructType(fields)


BASE_SCHEMAS = {
    "base_customers": T.StructType([
        T.StructField("customer_id", S), T.StructField("country", S), T.StructField("channel", S),
        T.StructField("signup_date", S), T.StructField("plan_id", S), T.StructField("team_size", I),
        T.StructField("industry", S), T.StructField("device_preference", S),
        T.StructField("engagement_score", I), T.StructField("churn_propensity", D)]),
    "base_users": T.StructType([
        T.StructField("user_id", S), T.StructField("customer_id", S), T.StructField("user_role", S),
        T.StructField("created_date", T.DateType())]),
    "base_subscriptions": T.StructType([
        T.StructField("subscription_id", S), T.StructField("customer_id", S), T.StructField("plan_id", S),
        T.StructField("start_date", T.DateType()), T.StructField("status", S)]),
    "base_invoices_payments": T.StructType([
        T.StructField("invoice_id", S), T.StructField("subscription_id", S), T.StructField("customer_id", S),
        T.StructField("invoice_date", T.DateType()), T.StructField("plan_id", S), T.StructField("country", S),
        T.StructField("channel", S), T.StructField("amount_usd", MONEY), T.StructField("attempts", I),
        T.StructField("final_status", S), T.StructField("failure_reason", S),
        T.StructField("refund_flag", I), T.StructField("chargeback_flag", I)]),
}
