"""The lasting event store and the marts kept by month: nothing loaded twice, untouched months left alone, equal to a full rebuild."""

import os
import re
from datetime import date

import pytest
from pyspark.sql import functions as F

from subledger.functions import utc_month
from subledger.operators import marts
from subledger.plans import gold, jobs, refresh, store
from subledger.sources.event_store import EventStore
from subledger.sources.schemas import LOGS, log_columns, log_schema


def _files(folder):
    return {os.path.join(d, f): os.stat(os.path.join(d, f)).st_mtime_ns for d, _, names in os.walk(folder) for f in names}


def _same(a, b):
    return a.exceptAll(b.select(a.columns)).isEmpty() and b.select(a.columns).exceptAll(a).isEmpty()


@pytest.fixture(scope="module")
def refreshed(spark, data_root, tmp_path_factory):
    data = os.path.join(data_root, "odd")
    root = str(tmp_path_factory.mktemp("store"))
    kept, monthly = store.open_store(spark, f"{root}/store", data), refresh.MonthlyMarts(spark, f"{root}/gold")
    refresh.build_all_months(kept, monthly)
    first = _files(root)
    report = refresh.refresh_after_load(kept, monthly, data, f"{root}/load-1").collect()
    return data, root, kept, monthly, first, report


def test_store_equals_the_three_loads(spark, refreshed):
    data, _, kept, *_ = refreshed
    for log in LOGS:
        assert _same(kept.read(log), getattr(jobs, f"ingest_{log}_batches")(spark, data))


def test_files_lie_in_the_month_of_their_events(spark, refreshed):
    _, root, kept, *_ = refreshed
    for log in LOGS:
        stored = spark.read.parquet(f"{root}/store/events/{log}")
        assert stored.where(F.col("month").cast("date") != utc_month("event_ts")).isEmpty()
        month = stored.select(F.min(F.col("month").cast("date"))).first()[0]
        plan = kept.read(log, [month])._jdf.queryExecution().executedPlan().toString()
        assert "PartitionFilters: [" in plan and "month" in plan.split("PartitionFilters: [")[1].split("]")[0]


def test_marts_equal_a_full_rebuild(refreshed):
    _, _, kept, monthly, *_ = refreshed
    views = gold.register_silver(*[kept.read(log) for log in LOGS])
    rebuilt = marts.build_marts(views["stg_billing_events"], views["stg_payment_events"], views["stg_product_events"])
    for mart, rows in rebuilt.items():
        assert _same(monthly.read(mart), rows), mart


def test_old_files_stay_and_the_report_is_right(spark, refreshed):
    data, root, kept, monthly, first, report = refreshed
    now = _files(root)
    assert all(now.get(path) == stamp for path, stamp in first.items())
    before = marts.build_marts(*[v for v in jobs._views(spark, data).values()])
    for mart, old in before.items():
        month = marts.MART_GRAINS[mart][0]
        new = monthly.read(mart)
        changed = {r[0] for r in old.exceptAll(new).union(new.exceptAll(old)).select(month).distinct().collect()}
        sizes = [dict(f.groupBy(month).count().collect()) for f in (old, new)]
        assert {(r.month, r.rows_before, r.rows_after, r.changed) for r in report if r.mart == mart} == {
            (m, sizes[0].get(m, 0), sizes[1].get(m, 0), m in changed) for m in sizes[0].keys() | sizes[1].keys()}, mart


def test_a_second_load_adds_and_writes_nothing(refreshed):
    data, root, kept, monthly, *_ = refreshed
    before = {k: v for k, v in _files(root).items()}
    report = refresh.refresh_after_load(kept, monthly, data, f"{root}/load-2")
    assert report.where("changed").isEmpty()
    after = {k: v for k, v in _files(root).items() if "/load-2/" not in k}
    assert after == before


def _events(spark, rows):
    """Made-up product events: (event_id, day in 2025, month)."""
    df = spark.createDataFrame([(i, f"2025-{m:02d}-{d:02d} 00:00:00") for i, d, m in rows], "event_id string, ts string")
    given = {"event_id": F.col("event_id"), "event_ts": F.to_timestamp("ts"), "event_name": F.lit("session_started")}
    types = {f.name: f.dataType for f in log_schema("product").fields}
    return df.select([given.get(c, F.lit(None)).cast(types[c]).alias(c) for c in log_columns("product")])


def test_index_finds_stored_ids_in_any_month_and_reads_few_buckets(spark, scratch):
    kept = EventStore.create(spark, scratch, expected_events=4000, ids_per_bucket=100)
    assert kept.known_ids("product", _events(spark, [("a", 1, 1)])).isEmpty()
    stored = [(f"id-{i}", 1 + i % 28, 1 + i % 12) for i in range(2000)]
    path = os.path.join(scratch, "rows")
    _events(spark, stored).write.parquet(path)
    kept.append("product", spark.read.parquet(path))
    asked = _events(spark, [("id-7", 3, 5), ("id-1999", 1, 1), ("new-1", 1, 1), ("new-2", 1, 1)])
    found = kept.known_ids("product", asked)
    assert sorted(r.event_id for r in found.collect()) == ["id-1999", "id-7"]
    read = re.search(r"PartitionFilters: \[[^\]]*bucket[^\]]*\]", found._jdf.queryExecution().executedPlan().toString())[0]
    assert 1 <= len(re.findall(r"\b\d+\b", re.sub(r"#\d+", "", read))) <= 4
    assert kept.read("product", [date(2025, 3, 1)]).count() == sum(m == 3 for _, _, m in stored)


def test_a_load_without_commit_record_is_not_seen(spark, scratch):
    kept = EventStore.create(spark, scratch, expected_events=100)
    path = os.path.join(scratch, "rows")
    _events(spark, [("a", 1, 1)]).write.parquet(path)
    kept.append("product", spark.read.parquet(path), "first")
    _events(spark, [("b", 1, 1)]).withColumn("month", F.lit("2025-01-01")).write.partitionBy("month") \
        .parquet(os.path.join(scratch, "events", "product", "load=broken"))
    assert [r.event_id for r in kept.read("product").collect()] == ["a"]
