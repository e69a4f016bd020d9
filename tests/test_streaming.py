"""Streaming ingestion and streaming marts: several triggers, a stop and a restart give the batch result."""

import os

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from subledger.operators import marts, staging
from subledger.plans import loading
from subledger.sources import bronze
from subledger.sources.tables import read_landing, read_log
from subledger.streaming import ingest
from subledger.streaming.ingest import run_landing_stream
from subledger.streaming.marts import (
    read_churn_alerts, read_engagement, start_churn_alerts, start_engagement, start_payment_reliability)
from tests.compare import normalized


def _split_landing(src: str, dest: str, parts: int) -> list[str]:
    """Write the landing rows as several files that cut through load batches, the latest arrivals first."""
    t = pq.read_table(src)
    t = t.take(pc.sort_indices(t, [("arrival_seq", "descending")]))
    paths = []
    for i in range(parts):
        start, end = i * t.num_rows // parts, (i + 1) * t.num_rows // parts
        paths.append(os.path.join(dest, f"part-{i:03d}.parquet"))
        pq.write_table(t.slice(start, end - start), paths[-1])
    return paths


@pytest.mark.parametrize("log", ["billing", "payment", "product"])
def test_stream_of_split_batches_with_restart_equals_batch_load(spark, sf001, scratch, log):
    staging_dir = os.path.join(scratch, "all")
    os.makedirs(staging_dir)
    files = _split_landing(os.path.join(sf001, f"{log}_landing.parquet"), staging_dir, 4)
    landing_dir = os.path.join(scratch, "landing")
    os.makedirs(landing_dir)
    for p in files[:2]:
        os.link(p, os.path.join(landing_dir, os.path.basename(p)))

    root = os.path.join(scratch, "stream_store")
    bronze.seed_store(spark, sf001, root, (log,))
    stored = bronze.read_store_log(spark, root, log).count()
    ck, work = os.path.join(scratch, "ck"), os.path.join(scratch, "work")
    run_landing_stream(spark, landing_dir, root, log, ck, work, max_files_per_trigger=1, batches_complete=False)
    assert bronze.read_store_log(spark, root, log).count() == stored
    for p in files[2:]:
        os.link(p, os.path.join(landing_dir, os.path.basename(p)))
    run_landing_stream(spark, landing_dir, root, log, ck, work, max_files_per_trigger=1)
    run_landing_stream(spark, landing_dir, root, log, ck, work, max_files_per_trigger=1)

    batch_root = os.path.join(scratch, "batch_store")
    bronze.seed_store(spark, sf001, batch_root, (log,))
    loading.load_landing(spark, batch_root, log, read_landing(spark, sf001, log), os.path.join(scratch, "b"))

    streamed = bronze.read_store_log(spark, root, log).collect()
    assert normalized(streamed) == normalized(bronze.read_store_log(spark, batch_root, log).collect())
    reports = spark.read.parquet(os.path.join(work, f"trigger_reports_{log}")).toPandas()
    assert reports["trigger"].nunique() == len(files)
    assert reports["rows_inserted"].sum() == len(streamed) - stored > 0
    assert reports["rows_landed"].sum() == pq.read_metadata(os.path.join(sf001, f"{log}_landing.parquet")).num_rows


def test_running_stream_loads_each_batch_soon_after_its_last_row(spark, sf001, scratch):
    log, landing_dir = "product", os.path.join(scratch, "landing")
    table = pq.read_table(os.path.join(sf001, f"{log}_landing.parquet")).sort_by("arrival_seq")
    sizes = {b: table.filter(pc.equal(table["load_batch"], b)).num_rows for b in pc.unique(table["load_batch"]).to_pylist()}
    os.makedirs(landing_dir)
    root, ck, work = (os.path.join(scratch, n) for n in ("store", "ck", "work"))
    bronze.seed_store(spark, sf001, root, (log,))
    ends, total = {}, 0
    for b, n in sizes.items():
        total += n
        ends[b] = total
    # Rows land in pieces that cut through batches; the third piece comes before the second.
    step = table.num_rows // 6 + 1
    order, landed = [0, 2, 1, 3, 4, 5], set()
    for n in order:
        pq.write_table(table.slice(n * step, step), os.path.join(landing_dir, f"part-{n}.parquet"))
        landed.add(n)
        run_landing_stream(spark, landing_dir, root, log, ck, work, batches_complete=False)
        whole = next(i for i in range(7) if i not in landed) * step  # rows without a gap
        want = {b for b, end in ends.items() if end < whole and end < table.num_rows}
        reports = os.path.join(work, f"trigger_reports_{log}")
        got = {r[0] for r in spark.read.parquet(reports).select("load_batch").collect()} if os.path.exists(reports) else set()
        assert got == want, n
    ingest.release_landed(spark, root, log, work)
    batch_root = os.path.join(scratch, "batch_store")
    bronze.seed_store(spark, sf001, batch_root, (log,))
    loading.load_landing(spark, batch_root, log, read_landing(spark, sf001, log), os.path.join(scratch, "b"))
    assert normalized(bronze.read_store_log(spark, root, log).collect()) == normalized(bronze.read_store_log(spark, batch_root, log).collect())


@pytest.mark.parametrize("broken", ["before the append", "after the append"])
def test_a_release_that_broke_off_reports_what_it_inserted(spark, sf001, scratch, monkeypatch, broken):
    root, ck, work = (os.path.join(scratch, n) for n in ("store", "ck", "work"))
    bronze.seed_store(spark, sf001, root, ("billing",))
    stored = bronze.read_store_log(spark, root, "billing").count()
    append = bronze.append_staged

    def breaks(*args):
        if broken == "after the append":
            append(*args)
        raise RuntimeError("made up for the test")

    landing = os.path.join(sf001, "billing_landing*.parquet")
    for table in ("release_billing/0/chosen", "trigger_reports_billing"):  # what writes leave that broke off even earlier
        os.makedirs(os.path.join(work, table, "_temporary"))
    with monkeypatch.context() as m:
        m.setattr(bronze, "append_staged", breaks)
        with pytest.raises(RuntimeError):
            run_landing_stream(spark, landing, root, "billing", ck, work)
    run_landing_stream(spark, landing, root, "billing", ck, work)
    reports = spark.read.parquet(os.path.join(work, "trigger_reports_billing")).toPandas()
    log = bronze.read_store_log(spark, root, "billing")
    assert reports["rows_inserted"].sum() == log.count() - stored > 0 and log.count() == log.select("event_id").distinct().count()


def _split_log(src: str, dest: str, parts: int) -> list[str]:
    t = pq.read_table(src)
    t = t.take(pc.sort_indices(t, [("ingested_ts", "ascending"), ("event_id", "ascending")]))
    n = t.num_rows
    paths = []
    for i in range(parts):
        p = os.path.join(dest, f"part-{i:03d}.parquet")
        pq.write_table(t.slice(i * n // parts, (i + 1) * n // parts - i * n // parts), p)
        paths.append(p)
    return paths


@pytest.mark.parametrize("which", ["engagement", "payment_reliability"])
def test_streaming_mart_with_restart_equals_batch_mart(spark, sf001, scratch, which):
    log = "product" if which == "engagement" else "payment"
    staging_dir = os.path.join(scratch, "all")
    os.makedirs(staging_dir)
    files = _split_log(os.path.join(sf001, f"{log}_events.parquet"), staging_dir, 5)
    src = os.path.join(scratch, "src")
    os.makedirs(src)
    for p in files[:3]:
        os.link(p, os.path.join(src, os.path.basename(p)))
    out, ck = os.path.join(scratch, "out"), os.path.join(scratch, "ck")
    start = start_engagement if which == "engagement" else start_payment_reliability
    start(spark, src, out, ck, max_files_per_trigger=1).awaitTermination()
    for p in files[3:]:
        os.link(p, os.path.join(src, os.path.basename(p)))
    start(spark, src, out, ck, max_files_per_trigger=1).awaitTermination()

    logdf = read_log(spark, sf001, log)
    if which == "engagement":
        expected = marts.mart_engagement(staging.stg_product_events(logdf))
    else:
        expected = marts.mart_payment_reliability(staging.stg_payment_events(logdf))
    got = read_engagement(spark, out) if which == "engagement" else spark.read.parquet(out)
    assert got.columns == expected.columns
    assert normalized(got.collect()) == normalized(expected.collect())


def test_engagement_survives_a_trigger_that_broke_off_while_writing(spark, sf001, scratch):
    src, out, ck = (os.path.join(scratch, d) for d in ("src", "out", "ck"))
    os.makedirs(src)
    _split_log(os.path.join(sf001, "product_events.parquet"), src, 3)
    start_engagement(spark, src, out, ck, max_files_per_trigger=1).awaitTermination()
    # The last trigger's commit is taken back and its output made incomplete, as after a crash.
    last = max(int(n) for n in os.listdir(os.path.join(ck, "commits")) if n.isdigit())
    for name in (str(last), f".{last}.crc"):
        if os.path.exists(os.path.join(ck, "commits", name)):
            os.remove(os.path.join(ck, "commits", name))
    half = spark.read.parquet(os.path.join(out, f"trigger={last}")).limit(3).toPandas()
    spark.createDataFrame(half, "month date, customer_id string, sessions long, feature_actions long, has_cancel_intent int") \
        .write.mode("overwrite").parquet(os.path.join(out, f"trigger={last}"))
    start_engagement(spark, src, out, ck, max_files_per_trigger=1).awaitTermination()
    expected = marts.mart_engagement(staging.stg_product_events(read_log(spark, sf001, "product")))
    assert normalized(read_engagement(spark, out).collect()) == normalized(expected.collect())


def test_churn_alerts_are_written_once_whatever_the_triggers(spark, sf001, scratch):
    folders = {}
    for log in ("payment", "product"):
        folders[log] = os.path.join(scratch, log)
        os.makedirs(folders[log])
        _split_log(os.path.join(sf001, f"{log}_events.parquet"), folders[log], 3 if log == "payment" else 4)
    out, ck = os.path.join(scratch, "out"), os.path.join(scratch, "ck")
    for _ in range(2):
        start_churn_alerts(spark, folders["payment"], folders["product"], out, ck, max_files_per_trigger=1).awaitTermination()

    first = {}
    for log, name in (("payment", "payment_failed"), ("product", "cancel_intent")):
        for r in pq.read_table(os.path.join(sf001, f"{log}_events.parquet")).to_pylist():
            if r["event_name"] == name:
                key = (r["event_ts"].date().replace(day=1), r["customer_id"], name)
                first[key] = min(first.get(key, r["ingested_ts"]), r["ingested_ts"])
    expected = [(m, c, t, first[m, c, "cancel_intent"], max(t, first[m, c, "cancel_intent"]))
                for (m, c, name), t in first.items() if name == "payment_failed" and (m, c, "cancel_intent") in first]
    rows = read_churn_alerts(spark, out).selectExpr(
        "month", "customer_id", "unix_micros(failure_seen_ts)", "unix_micros(cancel_seen_ts)", "unix_micros(alert_ts)").collect()
    micros = lambda t: round(t.timestamp() * 1_000_000)
    assert expected and sorted(map(tuple, rows)) == sorted((m, c, micros(a), micros(b), micros(x)) for m, c, a, b, x in expected)
