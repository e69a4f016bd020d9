"""Property tests on generated logs: marts equal their reference SQL, agree with each other,
and do not depend on partitioning.  The generated ids, names and amounts are made up for the test.
"""

import datetime as dt
import os
import tempfile
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from subledger.operators import marts, staging
from subledger.sources.schemas import log_columns
from subledger.sources.tables import read_log
from tests.compare import assert_same, mart_sql, normalized

CUSTOMERS = ["C1", "C2", "c1", "C1 ", None]
INVOICES = ["N1", "N2", "N3", "N4", None]
PLANS = ["BASIC", "basic", "Pro", "TEAM ", None]
BILLING_NAMES = ["invoice_created", "subscription_created", "Invoice_Created"]
PAYMENT_NAMES = ["payment_attempted", "payment_succeeded", "payment_failed", "PAYMENT_FAILED"]
PRODUCT_NAMES = ["session_started", "feature_used", "cancel_intent", "user_signed_up"]
PAYLOADS = [None, '{"failure_reason": " Card_Declined "}', '{"failure_reason": ""}', '{"failure_reason": null}',
            '{"other": 1}', '{"failure_reason": "net\\twork"}', '{"failure_reason": "x"']

times = st.datetimes(min_value=dt.datetime(2024, 12, 30), max_value=dt.datetime(2025, 3, 2)).map(
    lambda t: t.replace(tzinfo=dt.timezone.utc))
amounts = st.one_of(st.none(), st.integers(0, 30000).map(lambda c: Decimal(c).scaleb(-2)))

billing_rows = st.lists(st.fixed_dictionaries({
    "event_ts": times, "event_name": st.sampled_from(BILLING_NAMES), "customer_id": st.sampled_from(CUSTOMERS),
    "invoice_id": st.sampled_from(INVOICES), "plan_id": st.sampled_from(PLANS), "amount_usd": amounts}),
    max_size=25)
payment_rows = st.lists(st.fixed_dictionaries({
    "event_ts": times, "event_name": st.sampled_from(PAYMENT_NAMES), "customer_id": st.sampled_from(CUSTOMERS[:4]),
    "invoice_id": st.sampled_from(INVOICES[:4]), "attempt_number": st.integers(1, 5),
    "raw_payload": st.sampled_from(PAYLOADS)}), max_size=30)
product_rows = st.lists(st.fixed_dictionaries({
    "event_ts": times, "event_name": st.sampled_from(PRODUCT_NAMES), "customer_id": st.sampled_from(CUSTOMERS)}),
    max_size=25)

def _schema(log):
    base = [("event_id", pa.string()), ("event_ts", pa.timestamp("us", tz="UTC")),
            ("ingested_ts", pa.timestamp("us", tz="UTC")), ("event_name", pa.string()), ("event_version", pa.int32()),
            ("source_system", pa.string()), ("environment", pa.string()), ("customer_id", pa.string()),
            ("user_id", pa.string())]
    own = {"billing": [("subscription_id", pa.string()), ("invoice_id", pa.string()), ("plan_id", pa.string()),
                       ("old_plan_id", pa.string()), ("new_plan_id", pa.string()), ("amount_usd", pa.decimal128(12, 2))],
           "payment": [("invoice_id", pa.string()), ("payment_id", pa.string()), ("attempt_number", pa.int32()),
                       ("amount_usd", pa.decimal128(12, 2)), ("status", pa.string()), ("failure_reason", pa.string())],
           "product": [("session_id", pa.string()), ("feature_name", pa.string()), ("feature_action", pa.string()),
                       ("channel", pa.string()), ("device", pa.string()), ("country", pa.string())]}[log]
    return pa.schema(base + own + [("raw_payload", pa.string())])


def _write(folder, log, rows):
    full = []
    for i, r in enumerate(rows):
        row = {c: None for c in log_columns(log)}
        row.update({"event_id": f"{log[0]}{i}", "ingested_ts": dt.datetime(2025, 4, 1, tzinfo=dt.timezone.utc),
                    "event_version": 1, "source_system": "gen", "environment": "prod"})
        if log == "payment":
            row.update({"payment_id": "P", "amount_usd": Decimal("1.00")})
        if log == "product":
            row["user_id"] = "U"
        row.update(r)
        full.append(row)
    table = pa.Table.from_pylist(full, schema=_schema(log))
    pq.write_table(table, os.path.join(folder, f"{log}_events.parquet"))


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(billing_rows, payment_rows, product_rows)
def test_generated_logs(spark, b, p, u):
    folder = tempfile.mkdtemp(prefix="subledger-prop-")
    _write(folder, "billing", b)
    _write(folder, "payment", p)
    _write(folder, "product", u)
    views = (staging.stg_billing_events(read_log(spark, folder, "billing")),
             staging.stg_payment_events(read_log(spark, folder, "payment")),
             staging.stg_product_events(read_log(spark, folder, "product")))
    built = marts.build_marts(*views)
    for name, df in built.items():
        assert_same(df, folder, mart_sql(name))
    revenue_monthly = built["mart_revenue_monthly"].groupBy().sum("revenue_usd").first()[0] or 0
    customer_360 = built["mart_customer_360"].groupBy().sum("revenue_usd").first()[0] or 0
    assert revenue_monthly == customer_360
    shuffled = marts.build_marts(*(v.repartition(3) for v in views))
    for name in ("mart_payment_reliability", "mart_customer_360"):
        assert normalized(shuffled[name].collect()) == normalized(built[name].collect())
