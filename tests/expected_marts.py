"""Six marts worked out row by row in plain Python from the stored logs, to test the Spark ones against."""

from __future__ import annotations

import datetime as dt
import json
import os
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal

import pyarrow as pa
import pyarrow.parquet as pq

CENT = Decimal("0.01")
MONTH, RATE, COUNT, FLAG = pa.date32(), pa.decimal128(10, 2), pa.int64(), pa.int32()
OUTCOMES = [("invoices", COUNT), ("succeeded_invoices", COUNT), ("failed_invoices", COUNT),
            ("failure_rate_pct", pa.float64()), ("avg_attempts", RATE)]
SCHEMAS = {
    "mart_payment_reliability": [("month", MONTH), *OUTCOMES],
    "mart_payment_reliability_plan_monthly": [("month", MONTH), ("plan_id", pa.string()), *OUTCOMES],
    "mart_failure_reason_monthly": [("month_start", MONTH), ("failure_reason", pa.string()), ("failed_invoices", COUNT),
                                    ("total_invoices", COUNT), ("failure_rate_pct", pa.float64())],
    "mart_engagement": [("month", MONTH), ("customer_id", pa.string()), ("sessions", COUNT), ("feature_actions", COUNT),
                        ("has_cancel_intent", FLAG)],
    "mart_failure_to_churn_signal": [("month", MONTH), ("customer_id", pa.string()), ("failed_invoices", COUNT),
                                     ("cancel_intents", COUNT), ("failure_and_cancel_same_month", FLAG)],
    "mart_customer_360": [("month", MONTH), ("customer_id", pa.string()), ("revenue_usd", pa.decimal128(22, 2)),
                          ("succeeded_invoices", COUNT), ("failed_invoices", COUNT), ("payment_failure_rate_pct", RATE),
                          ("avg_attempt_number", RATE), ("sessions", COUNT), ("feature_actions", COUNT), ("has_cancel_intent", FLAG)],
}


def _mean(values: list) -> Decimal | None:
    return (Decimal(sum(values)) / len(values)).quantize(CENT, ROUND_HALF_UP) if values else None


def _rows(data_dir: str, log: str, columns: list[str]) -> list[dict]:
    rows = pq.read_table(os.path.join(data_dir, f"{log}_events.parquet"), columns=["event_ts", "event_name", *columns]).to_pylist()
    for r in rows:
        t = r.pop("event_ts")
        r["month"] = (t if t.tzinfo is None else t.astimezone(dt.timezone.utc)).date().replace(day=1)
    return rows


def _outcomes(lives: list[dict]) -> tuple:
    """Summary of invoices, each given by whether it succeeded and failed, and its highest attempt."""
    failed = sum(x["failed"] for x in lives)
    return (len(lives), sum(x["succeeded"] for x in lives), failed, failed / len(lives),
            _mean([x["highest"] for x in lives if x["highest"] is not None]))


def _reason(payload: str | None) -> str:
    """The payload's reason, lower-cased and without spaces around it; "unknown" if it has none or is no object."""
    try:
        fields = json.loads(payload or "")
    except ValueError:
        return "unknown"
    value = fields.get("failure_reason") if isinstance(fields, dict) else None
    return str(value or "").lower().strip(" ") or "unknown"


def _failure_reasons(payments: list[dict]) -> list[tuple]:
    """For every month, which invoices ended in it, and which of them failed for each reason."""
    months = defaultdict(lambda: defaultdict(set))
    for r in payments:
        if r["invoice_id"] is not None and r["event_name"] in ("payment_succeeded", "payment_failed"):
            months[r["month"]][None].add(r["invoice_id"])
            if r["event_name"] == "payment_failed":
                months[r["month"]][_reason(r["raw_payload"])].add(r["invoice_id"])
    return [(month, reason, len(some), len(sets[None]), len(some) / len(sets[None]))
            for month, sets in months.items() for reason, some in sets.items() if reason]


def expected_marts(data_dir: str) -> dict[str, pa.Table]:
    billing = _rows(data_dir, "billing", ["customer_id", "invoice_id", "plan_id", "amount_usd"])
    payments = _rows(data_dir, "payment", ["customer_id", "invoice_id", "attempt_number", "raw_payload"])
    usage = [r for r in _rows(data_dir, "product", ["customer_id"]) if r["customer_id"] is not None]
    attempts, ended = defaultdict(list), defaultdict(set)
    customers = defaultdict(lambda: defaultdict(list))
    for r in payments:
        name, who = r["event_name"], customers[r["month"], r["customer_id"]]
        if name == "payment_attempted":
            attempts[r["invoice_id"]].append(r["attempt_number"])
            who[name].append(r["attempt_number"])
        elif name in ("payment_succeeded", "payment_failed"):
            ended[r["invoice_id"]].add((r["month"], name))
            who[name].append(1)
    for r in usage:
        customers[r["month"], r["customer_id"]][r["event_name"]].append(1)
    for r in billing:
        if r["event_name"] == "invoice_created":
            customers[r["month"], r["customer_id"]]["invoice_created"].append(r["amount_usd"])

    def life(invoice: str, facts: set) -> dict:
        names = {name for _, name in facts}
        return {"succeeded": "payment_succeeded" in names, "failed": "payment_failed" in names,
                "highest": max(attempts[invoice], default=None) if invoice in attempts else None}

    by_month, by_plan = defaultdict(list), defaultdict(list)
    for invoice, facts in ended.items():
        for month in {m for m, _ in facts}:
            by_month[month].append(life(invoice, {f for f in facts if f[0] == month}))
    for r in billing:
        if r["event_name"] == "invoice_created" and None not in (r["customer_id"], r["plan_id"]) and r["invoice_id"] in ended:
            by_plan[r["month"], r["plan_id"].upper()].append(life(r["invoice_id"], ended[r["invoice_id"]]))
    out = {name: [] for name in SCHEMAS}
    out["mart_failure_reason_monthly"] = _failure_reasons(payments)
    out["mart_payment_reliability"] = [(m, *_outcomes(v)) for m, v in by_month.items()]
    out["mart_payment_reliability_plan_monthly"] = [(*k, *_outcomes(v)) for k, v in by_plan.items()]
    for (month, customer), seen in customers.items():
        if customer is None or not seen:
            continue
        n = {k: len(v) for k, v in seen.items()}
        good, bad, cancels = n.get("payment_succeeded", 0), n.get("payment_failed", 0), n.get("cancel_intent", 0)
        used = (n.get("session_started", 0), n.get("feature_used", 0))
        if sum(used):
            out["mart_engagement"].append((month, customer, *used, int(cancels > 0)))
        if bad or cancels:
            out["mart_failure_to_churn_signal"].append((month, customer, bad, cancels, int(bad > 0 < cancels)))
        out["mart_customer_360"].append((
            month, customer, sum((a for a in seen["invoice_created"] if a is not None), Decimal("0.00")), good, bad,
            _mean([100] * bad + [0] * good), _mean(seen["payment_attempted"]) or Decimal("1.00"), *used, int(cancels > 0)))
    return {name: pa.Table.from_pylist([dict(zip([c for c, _ in SCHEMAS[name]], r)) for r in rows], schema=pa.schema(SCHEMAS[name]))
            for name, rows in out.items()}
