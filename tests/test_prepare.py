"""Base-table preparation: ids, sampling, signup clamping, schedule and risk scores against brute force."""

import datetime as dt
import os

import pandas as pd
import pytest

from subledger.operators import prepare
from subledger.sources.tables import read_base

AS_OF = dt.date(2025, 12, 31)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_assign_customer_ids_dense_in_code_point_order(spark, data_root, folder):
    cust = read_base(spark, os.path.join(data_root, folder), "base_customers").repartition(5)
    got = prepare.assign_customer_ids(cust).toPandas()
    old = sorted(cust.select("customer_id").toPandas()["customer_id"], key=lambda s: s.encode("utf-8"))
    want = [f"CUST-{i:06d}" for i in range(1, len(old) + 1)]
    got = got.sort_values("customer_id", key=lambda s: s.str.len() * 10 ** 9 + s.str[5:].astype(int))
    assert list(got["old_customer_id"]) == old
    assert list(got["customer_id"]) == want


def test_sample_exact_is_exact_repeatable_and_partition_free(spark, sf001):
    users = read_base(spark, sf001, "base_users")
    total = users.count()
    n = total // 3
    a = prepare.sample_users_exact(users, n, 7).toPandas()
    b = prepare.sample_users_exact(users.repartition(9), n, 7).toPandas()
    c = prepare.sample_users_exact(users, n, 8).toPandas()
    assert len(a) == n and a["user_id"].is_unique
    assert list(a["user_id"]) == list(b["user_id"])
    assert set(a["user_id"]) != set(c["user_id"])
    assert list(a.itertuples(index=False)) == sorted(a.itertuples(index=False), key=lambda r: (r[1], r[0]))
    assert prepare.sample_users_exact(users, total + 5).count() == total


def test_sample_exact_is_roughly_uniform(spark, sf001):
    users = read_base(spark, sf001, "base_users")
    ids = [r.user_id for r in users.select("user_id").collect()]
    hits = pd.Series(0, index=ids)
    for seed in range(30):
        for u in prepare.sample_users_exact(users, len(ids) // 2, seed).select("user_id").toPandas()["user_id"]:
            hits[u] += 1
    assert abs(hits.mean() - 15) < 0.5
    assert hits.max() < 30 and hits.min() > 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_clamp_signup_dates_law_and_kept_values(spark, data_root, folder):
    cust = read_base(spark, os.path.join(data_root, folder), "base_customers")
    got = prepare.clamp_signup_dates(cust, AS_OF).toPandas()
    start = prepare.history_start(AS_OF)
    assert start == dt.date(2025, 1, 1)
    assert got["signup_date"].between(start, AS_OF).all()
    raw = cust.toPandas().set_index("customer_id")["signup_date"]
    for r in got.itertuples():
        s = raw.loc[r.customer_id] if r.customer_id in raw.index else None
        s = s.iloc[0] if isinstance(s, pd.Series) else s
        if r.outcome == "kept":
            assert str(s)[:10] == r.signup_date.isoformat()
    again = prepare.clamp_signup_dates(cust.repartition(3), AS_OF).toPandas()
    assert sorted(map(tuple, got.values.tolist())) == sorted(map(tuple, again.values.tolist()))


def test_invoice_schedule_steps_and_prices(spark, sf001):
    subs = read_base(spark, sf001, "base_subscriptions")
    cust = read_base(spark, sf001, "base_customers")
    got = prepare.invoice_schedule(subs, cust, AS_OF).toPandas()
    conf = prepare.conform_customers(cust).toPandas().set_index("customer_id")
    price = {"BASIC": 29, "PRO": 99, "TEAM": 249}
    expected = 0
    for s in subs.toPandas().itertuples():
        first = s.start_date.replace(day=1)
        for m in range(12):
            d = (first + dt.timedelta(days=30 * m)).replace(day=1)
            if dt.date(2025, 1, 1) <= d <= AS_OF:
                expected += 1
    assert len(got) == expected and got["invoice_id"].is_unique
    for r in got.itertuples():
        assert float(r.amount_usd) == price[conf.loc[r.customer_id, "plan_id"]]
    cal = prepare.invoice_schedule(subs, cust, AS_OF, step="calendar").toPandas()
    assert not cal.duplicated(["subscription_id", "invoice_date"]).any()


def test_invoice_schedule_fails_on_a_subscription_without_customer(spark, sf001):
    subs = read_base(spark, sf001, "base_subscriptions")
    cust = read_base(spark, sf001, "base_customers").limit(1)
    with pytest.raises(ValueError):
        prepare.invoice_schedule(subs, cust, AS_OF)


def test_score_customer_risk_formula(spark, data_root):
    cust = read_base(spark, os.path.join(data_root, "odd"), "base_customers")
    conf = prepare.conform_customers(cust).toPandas()
    got = prepare.score_customer_risk(cust).toPandas()
    for (c, g) in zip(conf.itertuples(), got.itertuples()):
        churn = 0.45 - c.engagement_score / 200 + (0.06 if c.channel == "paid" else 0.0) + (
            0.05 if c.plan_id == "BASIC" else -0.03)
        churn = min(max(churn, 0.02), 0.65)
        fail = 0.35 * churn + (0.03 if c.country == "IN" else 0.0) - (0.01 if c.country in ("US", "CA") else 0.0)
        assert g.churn_propensity == pytest.approx(round(churn, 4), abs=1e-9)
        assert g.fail_prob == pytest.approx(min(max(fail, 0.02), 0.25), abs=1e-12)


def test_signup_dates_that_are_not_iso_are_unparsed(spark):
    day = AS_OF - dt.timedelta(days=20)
    iso, basic = day.isoformat(), day.strftime("%Y%m%d")
    good = [iso, basic, f"{iso}T10", f"{iso}T10:59", f"{iso} 23:00:59.5Z", f"{iso}T10:00+02:00"]
    bad = [f"{iso}T99:99", f"{iso}\n", f"{iso}T24:01", iso[:7], "2025-02-30", f"{iso} soon", "", None]
    rows = spark.createDataFrame([(str(i), s) for i, s in enumerate(good + bad)], "customer_id string, signup_date string")
    got = {int(r.customer_id): (r.outcome, r.signup_date) for r in prepare.clamp_signup_dates(rows, AS_OF).collect()}
    assert all(got[i] == ("kept", day) for i in range(len(good))), got
    assert all(got[i][0] == "unparsed" for i in range(len(good), len(good + bad))), got
