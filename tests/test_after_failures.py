"""Shifts in failure rate, recoveries and cancel intents after failed payments, against plain Python."""

import datetime as dt
import itertools
import math
import os
import random
from collections import defaultdict

import numpy as np
import pytest

from subledger.operators import recovery, shifts
from subledger.plans import jobs
from subledger.sources.schemas import log_schema
from subledger.sources.tables import read_base, read_log
from tests.expected_marts import _reason
from tests.fixtures import _rows

START = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)


def _log(spark, log, items):
    return spark.createDataFrame(_rows(log, items), log_schema(log))


def _cost(n, k, a, b):
    n, k = sum(n[a:b]), sum(k[a:b])
    part = lambda x: x * math.log(x / n) if x else 0.0
    return shifts.PERIOD_COST - 2 * (part(k) + part(n - k))


@pytest.mark.parametrize("seed", range(12))
def test_cut_is_the_cheapest_of_all(seed):
    rng = random.Random(seed)
    days = rng.randint(1, 9)
    n = [rng.choice([20, 40]) for _ in range(days)]
    k = [round(x * rng.choice([0, 0.05, 0.5, 1])) for x in n]
    cuts = [[0, *inner] for size in range(days) for inner in itertools.combinations(range(1, days), size)]
    costs = [sum(_cost(n, k, a, b) for a, b in zip(c, [*c[1:], days])) for c in cuts]
    # Combinations come by number of periods, then by earlier starts, so the first of equal costs holds.
    want = next(c for c, cost in zip(cuts, costs) if cost <= min(costs) + 1e-7)
    assert shifts.cheapest_cut(np.array(n), np.array(k)) == want


def test_a_planted_incident_is_dated_and_quiet_series_stay_whole(spark):
    # Made-up payments: 30 a day, of which one fails, but 15 on days 40 to 49.
    billing, payments = [], []
    for day, i in itertools.product(range(80), range(30)):
        at, failed = START + dt.timedelta(days=day, minutes=i), i < (15 if 40 <= day < 50 else 1)
        invoice = f"N{day}-{i}"
        billing.append(dict(event_id=f"b{invoice}", event_ts=START, event_name="invoice_created", customer_id="C", invoice_id=invoice, plan_id="pro"))
        payments.append(dict(event_id=f"p{invoice}", event_ts=at, event_name="payment_failed" if failed else "payment_succeeded", customer_id="C",
                             invoice_id=invoice, attempt_number=1, raw_payload='{"failure_reason": "%s"}' % ("network" if i else "card")))
        if i == 0:  # later outcomes of an invoice don't count
            payments.append(payments[-1] | dict(event_id=f"q{invoice}", event_ts=at + dt.timedelta(days=3), event_name="payment_succeeded"))
    got = shifts.failure_rate_shifts(_log(spark, "billing", billing), _log(spark, "payment", payments)).orderBy("failure_reason", "from_day").collect()
    day = lambda n: (START + dt.timedelta(days=n)).date()
    assert [tuple(r) for r in got] == [
        ("PRO", "card", day(0), day(79), 2400, 80, 80 / 2400), ("PRO", "network", day(0), day(39), 1200, 0, 0.0),
        ("PRO", "network", day(40), day(49), 300, 140, 140 / 300), ("PRO", "network", day(50), day(79), 900, 0, 0.0)]


def _cancel_shares(payments, product):
    """The curves, customer by customer."""
    starts, cancels = {}, defaultdict(list)
    for r in payments:
        if r["event_name"] == "payment_failed" and r["customer_id"] is not None:
            starts[r["customer_id"]] = min(starts.get(r["customer_id"], (r["event_ts"], r["event_id"], r["raw_payload"])),
                                           (r["event_ts"], r["event_id"], r["raw_payload"]), key=lambda x: x[:2])
    for r in product:
        if r["event_name"] == "cancel_intent":
            cancels[r["customer_id"]].append(r["event_ts"])
    until, lives = max(r["event_ts"] for r in product), defaultdict(list)
    for customer, (start, _, payload) in starts.items():
        if start <= until:
            later = [t for t in cancels[customer] if t > start]
            lives[_reason(payload)].append(((min(later, default=until) - start).days, bool(later)))
    rows = {}
    for reason, seen in lives.items():
        stay = 1.0
        for day in sorted({0, *(d for d, gone in seen if gone)}):
            at_risk, gone = sum(d >= day for d, _ in seen), sum(d == day and g for d, g in seen)
            stay *= 1 - gone / at_risk if at_risk else 1
            rows[reason, day] = (at_risk, gone, pytest.approx(1 - stay))
    return rows


@pytest.mark.parametrize("folder", ["sf0.1", "odd"])
def test_cancel_shares_equal_a_count_by_customer(spark, data_root, folder):
    folder = os.path.join(data_root, folder)
    rows = [[r.asDict() for r in read_log(spark, folder, log).select("event_id", "event_ts", "event_name", "customer_id", "raw_payload").collect()]
            for log in ("payment", "product")]
    got = {(r[0], r[1]): tuple(r[2:]) for r in jobs.cancel_after_failed_payment(spark, folder).collect()}
    assert got and got == _cancel_shares(*rows)


def test_every_customer_may_cancel(spark):
    pay = [dict(event_id=f"p{i}", event_ts=START, event_name="payment_failed", customer_id=f"C{i}", invoice_id="N", attempt_number=1) for i in range(3)]
    use = [dict(event_id=f"u{i}", event_ts=START + dt.timedelta(days=i // 2, hours=1), event_name="cancel_intent", customer_id=f"C{i}") for i in range(3)]
    got = recovery.cancel_after_failed_payment(_log(spark, "payment", pay), _log(spark, "product", use)).orderBy("day").collect()
    assert [tuple(r) for r in got] == [("unknown", 0, 3, 2, pytest.approx(2 / 3)), ("unknown", 1, 1, 1, 1.0)]
    assert recovery.cancel_after_failed_payment(_log(spark, "payment", pay), _log(spark, "product", [])).count() == 0


def _loss(p, y):
    return -np.mean(np.where(y == 1, np.log(p), np.log(1 - p)))


def test_recovery_forecast(spark, data_root, scratch):
    folder = os.path.join(data_root, "sf0.1")
    payments = read_log(spark, folder, "payment")
    recovery.recovery_examples(payments, read_base(spark, folder, "base_customers")).write.parquet(f"{scratch}/examples")
    examples = spark.read.parquet(f"{scratch}/examples")
    got = recovery.expected_recoveries(examples).toPandas()
    first, paid = {}, defaultdict(list)
    rows = payments.select("event_ts", "event_id", "event_name", "invoice_id").collect()
    for ts, event, name, invoice in rows:
        if name == "payment_failed":
            first[invoice] = min(first.get(invoice, (ts, event)), (ts, event))
        elif name == "payment_succeeded":
            paid[invoice].append(ts)
    last, days = max(r[0] for r in rows), lambda n: dt.timedelta(days=n)
    outcome = {i: int(any(ts < t <= ts + days(45) for t in paid[i])) for i, (ts, _) in first.items()}
    recent = {i for i, (ts, _) in first.items() if ts > last - days(135)}
    assert len(got) == len(recent) and set(got.invoice_id) == recent and got.recovery_probability.between(0, 1).all()
    for r in got.itertuples():
        assert (r.recovered != r.recovered) if first[r.invoice_id][0] > last - days(45) else r.recovered == outcome[r.invoice_id]
    earlier = np.array([outcome[i] for i, (ts, _) in first.items() if ts <= last - days(180)])
    tested = got.dropna(subset="recovered")
    y = tested.recovered.to_numpy()
    assert _loss(tested.recovery_probability.to_numpy(), y) <= 1.05 * _loss(np.full(len(y), earlier.mean()), y)


def test_recovery_forecast_learns_what_sets_invoices_apart(spark, scratch):
    # Made-up invoices: nearly all that failed for want of a connection are paid the next day, few of the others.
    rng, pay = random.Random(5), []
    for i in range(3000):
        at, network = START + dt.timedelta(hours=3 * i), i % 3 == 0
        row = dict(event_id=f"f{i}", event_ts=at, event_name="payment_failed", customer_id=f"C{i % 50}", invoice_id=f"N{i}", attempt_number=1,
                   raw_payload='{"failure_reason": "%s"}' % ("network" if network else "card"))
        pay.append(row)
        if rng.random() < (0.9 if network else 0.1):
            pay.append(row | dict(event_id=f"s{i}", event_ts=at + dt.timedelta(days=1), event_name="payment_succeeded"))
    customers = spark.createDataFrame([], "customer_id string, churn_propensity double, engagement_score int")
    recovery.recovery_examples(_log(spark, "payment", pay), customers).write.parquet(f"{scratch}/examples")
    got = recovery.expected_recoveries(spark.read.parquet(f"{scratch}/examples")).toPandas()
    network = got.invoice_id.str[1:].astype(int) % 3 == 0
    assert abs(got.recovery_probability[network].mean() - 0.9) < 0.1 and abs(got.recovery_probability[~network].mean() - 0.1) < 0.1
