"""Small hand-built logs covering the marts' edge cases.

Ids are short made-up values; timestamps are UTC.  Columns not shown are
filled with a constant when the log requires them and NULL otherwise.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from subledger.sources.schemas import log_columns, log_schema


def ts(s: str) -> dt.datetime:
    return dt.datetime.strptime(s, "%Y-%m-%d %H:%M").replace(tzinfo=dt.timezone.utc)


def _rows(log: str, items: list[dict]) -> list[tuple]:
    defaults = {"ingested_ts": ts("2025-03-01 00:00"), "event_version": 1, "source_system": "test",
                "environment": "prod", "payment_id": "PAY-1", "amount_usd": Decimal("1.00"),
                "user_id": "U1" if log == "product" else None}
    out = []
    for it in items:
        row = {c: None for c in log_columns(log)}
        for k, v in defaults.items():
            if k in row:
                row[k] = v
        if log == "billing":
            row["amount_usd"] = None
        row.update(it)
        if isinstance(row.get("event_ts"), str):
            row["event_ts"] = ts(row["event_ts"])
        if isinstance(row.get("amount_usd"), str):
            row["amount_usd"] = Decimal(row["amount_usd"])
        out.append(tuple(row[c] for c in log_columns(log)))
    return out


def _b(eid, t, name, cust, inv, plan, amt):
    return dict(event_id=eid, event_ts=t, event_name=name, customer_id=cust, invoice_id=inv,
                plan_id=plan, amount_usd=amt)


BILLING = [
    _b("b0", "2024-12-30 00:00", "subscription_created", "C1", None, "basic", None),
    _b("b1", "2025-01-01 00:00", "invoice_created", "C1", "N1", "basic", "29.00"),
    _b("b2", "2025-01-31 00:00", "invoice_created", "C1", "N2", "BASIC", "29.01"),
    _b("b3", "2025-01-31 23:59", "invoice_created", "C2", "N3", "Pro", "99.00"),
    _b("b4", "2025-02-01 00:00", "invoice_created", "C2", "N4", "PRO", "99.00"),
    _b("b5", "2025-02-01 00:00", "invoice_created", "C3", "N5", None, "249.00"),
    _b("b6", "2025-02-01 00:00", "invoice_created", "C1", "N6", "BASIC", "29.00"),
]


def _p(eid, t, name, cust, inv, att, reason, payload):
    return dict(event_id=eid, event_ts=t, event_name=name, customer_id=cust, invoice_id=inv,
                attempt_number=att, failure_reason=reason, raw_payload=payload)


PAYMENT = [
    _p("p1", "2025-01-01 02:00", "payment_attempted", "C1", "N1", 1, None, None),
    _p("p2", "2025-01-01 02:00", "payment_succeeded", "C1", "N1", 1, None, None),
    _p("p3", "2025-01-31 02:00", "payment_attempted", "C1", "N2", 1, None, None),
    _p("p4", "2025-01-31 04:00", "payment_attempted", "C1", "N2", 2, None, None),
    _p("p5", "2025-01-31 04:00", "payment_failed", "C1", "N2", 2, "expired_card",
       '{"failure_reason":" Card_Declined "}'),
    _p("p6", "2025-02-02 02:00", "payment_attempted", "C1", "N2", 3, None, None),
    _p("p7", "2025-02-02 02:00", "payment_succeeded", "C1", "N2", 3, None, None),
    _p("p8", "2025-02-01 01:00", "payment_failed", "C2", "N3", 1, None, '{"failure_reason":""}'),
    _p("p9", "2025-02-01 02:00", "payment_attempted", "C2", "N4", 1, None, None),
    _p("p10", "2025-02-01 02:00", "payment_attempted", "C3", "N5", 1, None, None),
    _p("p11", "2025-02-01 02:00", "payment_succeeded", "C3", "N5", 1, None, None),
    _p("p12", "2025-02-01 02:00", "payment_attempted", "C1", "N6", 1, None, None),
    _p("p13", "2025-02-01 02:00", "payment_failed", "C1", "N6", 1, "network_error", None),
    _p("p14", "2025-02-01 03:00", "payment_failed", "C1", "N6", 1, "network_error",
       '{"failure_reason":"network_error"}'),
]


def _u(eid, t, name, cust):
    return dict(event_id=eid, event_ts=t, event_name=name, customer_id=cust)


PRODUCT = [
    _u("u1", "2025-01-05 00:00", "session_started", "C1"),
    _u("u2", "2025-01-05 00:10", "feature_used", "C1"),
    _u("u3", "2025-01-20 00:00", "cancel_intent", "C1"),
    _u("u4", "2025-01-21 00:00", "cancel_intent", "C1"),
    _u("u5", "2025-01-09 00:00", "feature_used", "C2"),
    _u("u6", "2025-02-10 00:00", "cancel_intent", "C2"),
    _u("u7", "2025-02-11 00:00", "user_signed_up", "C4"),
    _u("u8", "2025-02-12 00:00", "session_started", "C3"),
    _u("u9", "2025-02-13 00:00", "cancel_intent", "C5"),
]


def logs(spark):
    return (spark.createDataFrame(_rows("billing", BILLING), log_schema("billing")),
            spark.createDataFrame(_rows("payment", PAYMENT), log_schema("payment")),
            spark.createDataFrame(_rows("product", PRODUCT), log_schema("product")))
