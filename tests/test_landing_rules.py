"""Landing payload cleanup and batch decisions against a direct Python reading of the rules."""

import json
import os

import pandas as pd
import pytest

from pyspark.sql import functions as F

from subledger.functions import payload_reason
from subledger.operators import audit, ingest, marts
from subledger.sources.schemas import LOGS
from subledger.sources.tables import read_landing, read_log
from tests.test_loading import _nan_constant, payload_ok, row_bad

# Made-up payload texts for the test: NaN in values, inside strings, nested, and broken JSON.
PAYLOADS = [
    '{"a": NaN}', '{"a": "NaN"}', '{"a": "x, NaN, y", "b": NaN}', '{"a": [NaN, 1, NaN]}',
    '{"a": {"b": NaN}, "c": 1.50}', '{"a": 1', '[1, 2]', '"text"', '{"a": NaNa}', '{"a": 1} trailing',
    '  {"a": null}  ', '{"a": "quote \\" NaN"}', '{"k": -1e5, "NaN": NaN}', None, '', '{"a": 1, "a": NaN}',
    '{"a": 1}{"b": 2}', '{"a": 1} junk}', '{"a": 1}, {"b": 2}', '{"a": ' + " " * 70 + "NaN}", "{'a': 1}", '{"a": 1, "a": 2}', "{}",
]


def test_clean_payload_expressions(spark):
    df = spark.createDataFrame([(i, p) for i, p in enumerate(PAYLOADS)], "i int, p string")
    valid, cleaned = ingest.clean_payload(df["p"])
    rows = {r.i: r for r in df.select("i", valid.alias("v"), cleaned.alias("c")).collect()}
    for i, p in enumerate(PAYLOADS):
        ok = payload_ok(p)
        assert rows[i].v == ok, p
        if p is None or not ok:
            assert rows[i].c is None
        else:
            assert json.loads(rows[i].c) == json.loads(p, parse_constant=_nan_constant)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_batch_decisions_match_rules(spark, data_root, folder):
    d = os.path.join(data_root, folder)
    got = {(r.log, r.load_batch): r for r in ingest.validate_landing_batches(
        {log: read_landing(spark, d, log) for log in LOGS}).collect()}
    for log in LOGS:
        pdf = pd.read_parquet(os.path.join(d, f"{log}_landing.parquet"))
        flags = pd.DataFrame([row_bad(r, log) for _, r in pdf.iterrows()], columns=["n", "r", "p"])
        flags["load_batch"] = pdf["load_batch"].values
        for b, g in flags.groupby("load_batch"):
            r = got[(log, b)]
            assert (r.rows, r.null_rows, r.range_rows, r.payload_rows) == (len(g), g.n.sum(), g.r.sum(), g.p.sum())
            assert r.accepted == (not (g.n.any() or g.r.any() or g.p.any()))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_rerun_duplicates_match_grouping_in_pandas(spark, data_root, folder):
    d = os.path.join(data_root, folder)
    for log in LOGS:
        got = {r.kept_event_id: r for r in audit.rerun_duplicates(read_log(spark, d, log), log).collect()}
        pdf = pd.read_parquet(os.path.join(d, f"{log}_events.parquet"))
        content = [c for c in pdf.columns if c not in ("event_id", "ingested_ts")]
        keyed = pdf.assign(_k=pdf[content].astype(str).agg("\u0001".join, axis=1))
        expected = {}
        for _, g in keyed.groupby("_k"):
            if len(g) > 1:
                first = g.sort_values(["ingested_ts", "event_id"]).iloc[0]
                expected[first.event_id] = len(g)
        assert {k: r.copies for k, r in got.items()} == expected


def test_quarantine_holds_exactly_the_rejected_batches(spark, data_root):
    from subledger.plans import jobs
    d = os.path.join(data_root, "odd")
    got = jobs.landing_quarantine(spark, d).toPandas()
    decisions = ingest.validate_landing_batches({log: read_landing(spark, d, log) for log in LOGS}).toPandas()
    for log in LOGS:
        pdf = pd.read_parquet(os.path.join(d, f"{log}_landing.parquet"))
        rejected = set(decisions[(decisions.log == log) & ~decisions.accepted].load_batch)
        want = set(pdf[pdf.load_batch.isin(rejected)].arrival_seq)
        assert set(got[got.log == log].arrival_seq) == want


def test_payload_rules_do_not_depend_on_the_session(spark):
    plain = spark.newSession()
    plain.conf.set("spark.sql.variant.allowDuplicateKeys", "false")
    text = '{"failure_reason": "first", "failure_reason": " Last "}'
    df = plain.createDataFrame([(text,)], "raw_payload string")
    valid, _ = ingest.clean_payload(df["raw_payload"])
    assert tuple(df.select(valid, payload_reason("raw_payload")).first()) == (True, "last")


def test_amounts_and_means_round_once(spark):
    df = spark.createDataFrame([(1.0049996, "2025-01-01")], "amount_usd double, d string")
    cents = F.round(df["amount_usd"].cast("decimal(38,18)"), 2)
    assert str(df.select(cents).first()[0]) == "1.00"
    row = spark.sql("select cast(999999.99 as decimal(22,2)) total, 200000000L n, cast(-0.25 as decimal(22,2)) low, 10L m")
    mean = row.select(marts.mean2(F.col("total"), F.col("n"), 12), marts.mean2(F.col("low"), F.col("m"), 12)).first()
    assert [str(v) for v in mean] == ["0.00", "-0.03"]
