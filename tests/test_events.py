"""Deriving events from base tables: counts, rules, payloads and stable ids."""

import datetime as dt
import json
import os

import pandas as pd

from subledger.operators import events, prepare
from subledger.sources.tables import read_base


def test_attempts_and_terminals_follow_the_invoice(spark, data_root):
    for folder in ("sf0.01", "odd"):
        d = os.path.join(data_root, folder)
        inv = read_base(spark, d, "base_invoices_payments")
        conf = prepare.conform_invoice_outcomes(inv).toPandas().set_index("invoice_id")
        att = events.payment_attempt_events(inv).toPandas()
        term = events.payment_terminal_events(inv).toPandas()
        assert len(att) + len(term) == int((conf["attempts"] + 1).sum())
        assert att["event_id"].is_unique and term["event_id"].is_unique
        assert not set(att["event_id"]) & set(term["event_id"])
        for r in att.itertuples():
            c = conf.loc[r.invoice_id]
            midnight = pd.Timestamp(c.invoice_date)
            assert r.event_ts == midnight + pd.Timedelta(hours=2 * r.attempt_number)
            if c.final_status == "failed":
                assert (r.status, r.failure_reason) == ("failed", c.failure_reason)
            elif r.attempt_number == c.attempts:
                assert r.status == "succeeded" and r.failure_reason is None
            else:
                assert r.status == "failed"
                assert r.failure_reason in ("insufficient_funds", "card_declined", "network_error")
            p = json.loads(r.raw_payload)
            assert set(p) == {"invoice_id", "payment_id", "attempt_number", "amount_usd", "attempt_status",
                              "failure_reason"}
            assert p["attempt_status"] == r.status and p["payment_id"] == r.payment_id
        pay_ids = att.groupby("invoice_id")["payment_id"].nunique()
        assert (pay_ids == 1).all()
        t = term.set_index("invoice_id")
        assert (t.loc[att["invoice_id"], "payment_id"].values == att["payment_id"].values).all()
        for r in term.itertuples():
            c = conf.loc[r.invoice_id]
            assert r.event_name == ("payment_failed" if c.final_status == "failed" else "payment_succeeded")
            assert r.attempt_number == c.attempts
            assert r.event_ts == pd.Timestamp(c.invoice_date) + pd.Timedelta(hours=2 * c.attempts)
            assert json.loads(r.raw_payload)["attempts"] == c.attempts


def test_ids_are_stable_across_runs_and_partitionings(spark, sf001):
    inv = read_base(spark, sf001, "base_invoices_payments")
    a = {r.event_id for r in events.payment_attempt_events(inv).collect()}
    b = {r.event_id for r in events.payment_attempt_events(inv.repartition(7)).collect()}
    assert a == b


def test_billing_events(spark, data_root):
    for folder in ("sf0.01", "odd"):
        d = os.path.join(data_root, folder)
        subs = read_base(spark, d, "base_subscriptions")
        cust = read_base(spark, d, "base_customers")
        ev = events.subscription_created_events(subs, cust).toPandas()
        assert len(ev) == subs.count() and ev["event_id"].is_unique
        cdf = cust.toPandas().drop_duplicates("customer_id").set_index("customer_id")
        for r in ev.itertuples():
            p = json.loads(r.raw_payload)
            assert set(p) == {"subscription_id", "customer_id", "plan_id", "start_date", "channel", "country"}
            if r.customer_id in cdf.index:
                assert p["country"] == (None if pd.isna(cdf.loc[r.customer_id, "country"])
                                        else cdf.loc[r.customer_id, "country"])
            else:
                assert p["country"] is None and p["channel"] is None
            assert r.event_ts == pd.Timestamp(dt.date.fromisoformat(p["start_date"]))
        inv = events.invoice_created_events(read_base(spark, d, "base_invoices_payments")).toPandas()
        assert inv["invoice_id"].is_unique
        keys = set(json.loads(inv["raw_payload"].iloc[0]))
        assert len(keys) == 13
