"""Loading landed batches: whole-batch rejection, first arrival wins, replays insert nothing.

Expected results are computed row by row in pandas from the rules and
compared with what the Spark jobs store.
"""

import json
import math
import os
from decimal import ROUND_HALF_UP, Decimal

import pandas as pd
import pytest

from subledger.plans import jobs, loading
from subledger.sources import bronze
from subledger.sources.schemas import LOGS, REQUIRED, log_columns, log_schema
from subledger.sources.tables import read_landing

INT_MIN, INT_MAX = -(2 ** 31), 2 ** 31 - 1


def _is_null(v):
    return v is None or (isinstance(v, float) and math.isnan(v)) or v is pd.NaT or (
        not isinstance(v, (str, bytes)) and pd.isna(v))


def _nan_constant(token):
    if token == "NaN":
        return None
    raise ValueError(token)


def payload_ok(text):
    if text is None:
        return True
    try:
        return isinstance(json.loads(text, parse_constant=_nan_constant), dict)
    except ValueError:
        return False


def row_bad(r, log):
    req = [c for c in REQUIRED[log] if c != "ingested_ts"]
    null = any(_is_null(r[c]) for c in req)
    rng = False
    for c in ("event_version", "attempt_number"):
        if c in r and not _is_null(r[c]) and not (INT_MIN <= int(r[c]) <= INT_MAX):
            rng = True
    if "amount_usd" in r and not _is_null(r["amount_usd"]):
        a = r["amount_usd"]
        if math.isinf(a) or abs(Decimal(repr(a)).quantize(Decimal("0.01"), ROUND_HALF_UP)) >= 10 ** 10:
            rng = True
    return null, rng, not payload_ok(r["raw_payload"])


def expected_new_ids(landing: pd.DataFrame, stored_ids: set, log: str) -> dict:
    flags = landing.apply(lambda r: any(row_bad(r, log)), axis=1)
    bad_batches = set(landing.loc[flags, "load_batch"])
    ok = landing[~landing["load_batch"].isin(bad_batches)].sort_values("arrival_seq")
    first = ok.drop_duplicates("event_id", keep="first")
    first = first[~first["event_id"].isin(stored_ids)]
    return {r.event_id: r for r in first.itertuples()}


@pytest.mark.parametrize("log", ["billing", "payment", "product"])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_load_matches_row_by_row_rules(spark, data_root, scratch, log, folder):
    d = os.path.join(data_root, folder)
    root = os.path.join(scratch, "bronze")
    bronze.seed_store(spark, d, root, (log,))
    stored = pd.read_parquet(os.path.join(d, f"{log}_events.parquet"))
    landing = pd.read_parquet(os.path.join(d, f"{log}_landing.parquet"))
    expected = expected_new_ids(landing, set(stored["event_id"]), log)

    report = loading.load_landing(spark, root, log, read_landing(spark, d, log), os.path.join(scratch, "r1"))
    after = bronze.read_store_log(spark, root, log).toPandas()
    assert list(after.columns) == log_columns(log)
    assert after["event_id"].is_unique
    new = after[~after["event_id"].isin(set(stored["event_id"]))]
    assert set(new["event_id"]) == set(expected)
    assert len(after) == len(stored) + len(expected)
    assert report.agg({"rows_inserted": "sum"}).first()[0] == len(expected)

    for r in new.itertuples():
        src = expected[r.event_id]
        if _is_null(src.ingested_ts):
            assert r.ingested_ts == pd.Timestamp(loading.DEFAULT_LOAD_TIME).tz_convert(None)
        if src.raw_payload is None:
            assert r.raw_payload is None
        else:
            assert json.loads(r.raw_payload) == json.loads(src.raw_payload, parse_constant=_nan_constant)
        if log != "product" and not _is_null(src.amount_usd):
            want = Decimal(repr(src.amount_usd)).quantize(Decimal("0.01"), ROUND_HALF_UP)
            assert r.amount_usd == want

    again = loading.load_landing(spark, root, log, read_landing(spark, d, log), os.path.join(scratch, "r2"))
    assert again.agg({"rows_inserted": "sum"}).first()[0] == 0
    assert bronze.read_store_log(spark, root, log).count() == len(after)


def test_bad_row_rejects_its_whole_batch_and_first_arrival_wins(spark, scratch):
    from subledger.sources.schemas import landing_schema
    import datetime as dt
    t = dt.datetime(2025, 5, 1, tzinfo=dt.timezone.utc)

    def row(seq, batch, eid, cust="C1", payload='{"engagement_score": NaN}', user="U1"):
        return (seq, batch, eid, t, None, "session_started", 1, "product_app", "prod", cust, user,
                None, None, None, None, None, None, payload)

    rows = [row(1, 10, "e1"), row(2, 10, "e2", payload='{"a": "NaN, kept as text"}'),
            row(3, 11, "e3"), row(4, 11, "e4", cust=None),          # batch 11 has a NULL customer
            row(5, 12, "e1", payload='{"other": 1}'),                # a later copy of e1
            row(6, 12, "e5", payload='{"truncated": '),              # batch 12: payload not an object
            row(7, 13, "e2", payload='{"later": true}'), row(8, 13, "e6", payload=None)]
    landing = spark.createDataFrame(rows, landing_schema("product"))
    root = os.path.join(scratch, "bronze")
    bronze.bootstrap_bronze(spark, root)
    report = {r.load_batch: (r.accepted, r.rows_inserted)
              for r in loading.load_landing(spark, root, "product", landing, os.path.join(scratch, "r")).collect()}
    assert report == {10: (True, 2), 11: (False, 0), 12: (False, 0), 13: (True, 1)}
    got = {r.event_id: r.raw_payload for r in bronze.read_store_log(spark, root, "product").collect()}
    assert set(got) == {"e1", "e2", "e6"}
    assert json.loads(got["e1"]) == {"engagement_score": None}
    assert json.loads(got["e2"]) == {"a": "NaN, kept as text"}
    assert got["e6"] is None


def test_bootstrap_is_repeatable_and_keeps_rows(spark, sf0001, scratch):
    root = os.path.join(scratch, "bronze")
    bronze.seed_store(spark, sf0001, root)
    before = {log: bronze.read_store_log(spark, root, log).count() for log in ("billing", "payment", "product")}
    first = bronze.bootstrap_bronze(spark, root).collect()
    second = bronze.bootstrap_bronze(spark, root).collect()
    assert first == second and len(first) == 48
    assert {log: bronze.read_store_log(spark, root, log).count() for log in before} == before
    keys = [(r.log, r.column_name) for r in first if r.is_key]
    assert keys == [("billing_events", "event_id"), ("payment_events", "event_id"), ("product_events", "event_id")]


def test_catalog_describes_the_given_logs(spark, sf0001, scratch):
    """A given log with a wrongly typed column and one column less shows both; sound logs have the declared schema."""
    sound = jobs.bootstrap_bronze_logs(spark, sf0001).collect()
    assert [(r.log, r.column_name, r.data_type) for r in sound] == [
        (f"{log}_events", f.name, f.dataType.simpleString()) for log in LOGS for f in log_schema(log).fields]
    for log in LOGS:
        rows = spark.read.parquet(f"{sf0001}/{log}_events.parquet").limit(5)
        rows = rows.drop("status").withColumn("attempt_number", rows.attempt_number.cast("double")) if log == "payment" else rows
        rows.write.parquet(f"{scratch}/{log}_events.parquet")
    found = {r.column_name: r.data_type for r in jobs.bootstrap_bronze_logs(spark, scratch).collect() if r.log == "payment_events"}
    assert "status" not in found and found["attempt_number"] == "double" and len(found) == 15
