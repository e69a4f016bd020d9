"""Marts on the hand-built edge-case logs against rows worked out by hand."""

import datetime as dt
from decimal import Decimal as D

import pytest

from subledger.operators import marts, quality, staging
from tests.fixtures import logs

J, F_ = dt.date(2025, 1, 1), dt.date(2025, 2, 1)


@pytest.fixture(scope="module")
def views(spark):
    b, p, u = logs(spark)
    return (staging.stg_billing_events(b), staging.stg_payment_events(p), staging.stg_product_events(u))


def rows(df):
    return sorted([tuple(r) for r in df.collect()], key=lambda t: tuple((x is None, str(x)) for x in t))


def test_revenue_monthly(views):
    got = rows(marts.mart_revenue_monthly(views[0]))
    assert got == rows_of([
        (J, "BASIC", 1, D("58.01"), D("29.01")), (J, "PRO", 1, D("99.00"), D("99.00")),
        (F_, "BASIC", 1, D("29.00"), D("29.00")), (F_, "PRO", 1, D("99.00"), D("99.00")),
        (F_, None, 1, D("249.00"), D("249.00"))])


def rows_of(items):
    return sorted(items, key=lambda t: tuple((x is None, str(x)) for x in t))


def test_payment_reliability(views):
    got = rows(marts.mart_payment_reliability(views[1]))
    assert got == rows_of([(J, 2, 1, 1, 0.5, D("2.00")), (F_, 4, 2, 2, 0.5, D("1.67"))])


def test_payment_reliability_plan_monthly(views):
    got = rows(marts.mart_payment_reliability_plan_monthly(views[0], views[1]))
    assert got == rows_of([(J, "BASIC", 2, 2, 1, 0.5, D("2.00")), (J, "PRO", 1, 0, 1, 1.0, None),
                           (F_, "BASIC", 1, 0, 1, 1.0, D("1.00"))])


def test_failure_reason_monthly(views):
    got = rows(marts.mart_failure_reason_monthly(views[1]))
    assert got == rows_of([(J, "card_declined", 1, 2, 0.5), (F_, "network_error", 1, 4, 0.25),
                           (F_, "unknown", 2, 4, 0.5)])


def test_engagement(views):
    got = rows(marts.mart_engagement(views[2]))
    assert got == rows_of([(J, "C1", 1, 1, 1), (J, "C2", 0, 1, 0), (F_, "C3", 1, 0, 0)])


def test_customer_360(views):
    got = rows(marts.mart_customer_360(*views))
    assert got == rows_of([
        (J, "C1", D("58.01"), 1, 1, D("50.00"), D("1.33"), 1, 1, 1),
        (J, "C2", D("99.00"), 0, 0, None, D("1.00"), 0, 1, 0),
        (F_, "C1", D("29.00"), 1, 2, D("66.67"), D("2.00"), 0, 0, 0),
        (F_, "C2", D("99.00"), 0, 1, D("100.00"), D("1.00"), 0, 0, 1),
        (F_, "C3", D("249.00"), 1, 0, D("0.00"), D("1.00"), 1, 0, 0),
        (F_, "C4", D("0.00"), 0, 0, None, D("1.00"), 0, 0, 0),
        (F_, "C5", D("0.00"), 0, 0, None, D("1.00"), 0, 0, 1)])


def test_failure_to_churn_signal(views):
    got = rows(marts.mart_failure_to_churn_signal(views[1], views[2]))
    assert got == rows_of([(J, "C1", 1, 2, 1), (F_, "C1", 2, 0, 0), (F_, "C2", 1, 1, 1), (F_, "C5", 0, 1, 0)])


def test_quality_report_fails_exactly_the_planted_checks(spark, views):
    vmap = dict(zip(quality.SILVER_MODELS, views))
    built = marts.build_marts(*views)
    report = {(r.model, r.check_name, r.column_name): r.violations
              for r in quality.quality_report(vmap, built).collect()}
    assert len(report) == 41
    failing = {k: v for k, v in report.items() if v}
    assert failing == {
        ("mart_revenue_monthly", "not_null", "plan_id"): 1,
        ("mart_revenue_monthly", "not_flat", "revenue_usd"): 2,
        ("mart_payment_reliability", "value_between", "failure_rate_pct"): 2,
        ("mart_payment_reliability_plan_monthly", "value_between", "failure_rate_pct"): 3,
        ("mart_payment_reliability_plan_monthly", "not_flat", "failure_rate_pct"): 1,
        ("mart_failure_reason_monthly", "value_between", "failure_rate_pct"): 3,
    }


def test_checks_return_offending_rows(views):
    built = marts.build_marts(*views)
    nn = quality.check_not_null_gold(built).collect()
    assert [(r.mart, r.column_name, r.grain_key) for r in nn] == [("mart_revenue_monthly", "plan_id", None)]
    flat = {r.plan_id: r.distinct_revenues for r in quality.check_revenue_not_flat(built["mart_revenue_monthly"]).collect()}
    assert flat == {"PRO": 1, None: 1}
    vb = quality.check_value_between(built).where("mart = 'mart_failure_reason_monthly'").collect()
    assert sorted(r.grain_key for r in vb) == ["2025-01-01|card_declined", "2025-02-01|network_error",
                                               "2025-02-01|unknown"]
