"""Plan shape: read-only queries run entirely in the JVM, and a hot customer changes no result."""

import datetime as dt
import os
import random
import tempfile
from decimal import Decimal

import pytest

from subledger.operators import marts, staging
from subledger.plans import jobs, silver_gold
from subledger.sources.tables import read_log
from tests.compare import assert_same, mart_sql
from tests.test_properties import _write

READ_ONLY = [
    "stg_billing_events", "mart_revenue_monthly", "mart_payment_reliability", "mart_payment_reliability_plan_monthly",
    "mart_failure_reason_monthly", "mart_engagement", "mart_customer_360", "mart_failure_to_churn_signal",
    "executive_kpis", "revenue_trend", "reliability_trend", "failure_rate_by_plan", "failure_reason_breakdown",
    "recoverable_revenue", "recoverable_revenue_by_reason", "invoice_payment_status", "retry_recovery_monthly",
    "payment_recovery_lag", "cohort_retention", "most_affected_plan_months", "failure_then_engagement_change",
    "failure_cancel_association", "top_risk_customers", "check_not_null_gold", "check_grain_unique",
    "check_value_between", "validate_landing_batches", "clean_landing_payloads", "rerun_duplicate_events",
    "late_arriving_events", "conform_customers", "clamp_signup_dates", "assign_customer_ids",
    "enrich_invoices", "score_customer_risk", "fit_copula", "fit_copula_marginals", "payment_attempt_events",
    "validate_base_outputs", "paying_customers_any_period", "figures_as_known", "failure_rate_by_plan_in_force",
    "cancel_after_failed_payment",
]
PYTHON_NODES = ("EvalPython", "FlatMapGroupsInPandas", "MapInPandas", "FlatMapCoGroupsInPandas", "PythonUDF")


@pytest.mark.parametrize("name", READ_ONLY)
def test_no_python_in_plan(spark, sf0001, name):
    fn = getattr(silver_gold, name, None) or getattr(jobs, name)
    plan = fn(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert not [n for n in PYTHON_NODES if n in plan]


def test_failure_reasons_take_one_scan(spark, sf0001):
    plan = silver_gold.mart_failure_reason_monthly(spark, sf0001)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Relation [") == 1


def test_hot_customer_changes_no_result(spark):
    # Made-up logs in which one customer holds a third of every log's rows.
    rnd = random.Random(5)
    t0 = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)

    def cust(i):
        return "HOT" if i % 3 == 0 else f"C{i % 40}"

    def ts(i):
        return t0 + dt.timedelta(hours=rnd.randrange(24 * 90))

    billing = [{"event_ts": ts(i), "event_name": "invoice_created", "customer_id": cust(i), "invoice_id": f"N{i}",
                "plan_id": rnd.choice(["BASIC", "PRO"]), "amount_usd": Decimal(rnd.randrange(100, 30000)).scaleb(-2)}
               for i in range(600)]
    payment = [{"event_ts": ts(i), "event_name": rnd.choice(["payment_attempted", "payment_failed", "payment_succeeded"]),
                "customer_id": cust(i), "invoice_id": f"N{i % 600}", "attempt_number": rnd.randrange(1, 5),
                "raw_payload": '{"failure_reason": "card_declined"}'} for i in range(1500)]
    product = [{"event_ts": ts(i), "event_name": rnd.choice(["session_started", "feature_used", "cancel_intent"]),
                "customer_id": cust(i)} for i in range(3000)]
    folder = tempfile.mkdtemp(prefix="subledger-hot-")
    _write(folder, "billing", billing)
    _write(folder, "payment", payment)
    _write(folder, "product", product)
    views = (staging.stg_billing_events(read_log(spark, folder, "billing").repartition(6)),
             staging.stg_payment_events(read_log(spark, folder, "payment").repartition(6)),
             staging.stg_product_events(read_log(spark, folder, "product").repartition(6)))
    for name, df in marts.build_marts(*views).items():
        assert_same(df, folder, mart_sql(name))
