"""End-to-end jobs: publishing derived events, materializing gold, refreshing after a load."""

import os
from decimal import ROUND_HALF_UP, Decimal

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from subledger.operators import marts, staging
from subledger.plans import gold, jobs
from subledger.sources.tables import read_base, read_log
from tests.compare import assert_same, mart_sql, normalized
from tests.test_loading import expected_new_ids


def test_publish_payment_events_is_idempotent(spark, sf001):
    out = jobs.publish_payment_events(spark, sf001)
    stored = read_log(spark, sf001, "payment").count()
    attempts = read_base(spark, sf001, "base_invoices_payments").selectExpr(
        "sum(least(greatest(coalesce(attempts, 1), 1), 4) + 1)").first()[0]
    assert out.count() == stored + attempts
    assert out.select("event_id").distinct().count() == out.count()


def test_publish_billing_events_is_idempotent(spark, sf001):
    out = jobs.publish_billing_events(spark, sf001)
    stored = read_log(spark, sf001, "billing").count()
    new = (read_base(spark, sf001, "base_subscriptions").count()
           + read_base(spark, sf001, "base_invoices_payments").count())
    assert out.count() == stored + new
    assert out.select("event_id").distinct().count() == out.count()


def test_materialize_writes_sorted_marts_and_commits(spark, sf001, scratch):
    logs = {log: read_log(spark, sf001, log) for log in ("billing", "payment", "product")}
    views = gold.register_silver(logs["billing"], logs["payment"], logs["product"])
    root = os.path.join(scratch, "gold")
    first = dict(gold.materialize_marts(spark, views, root).collect())
    second = dict(gold.materialize_marts(spark, views, root).collect())
    assert first == second and len(first) == 7
    built = marts.build_marts(*views.values())
    for name, df in built.items():
        stored = gold.read_mart(spark, root, name)
        assert stored.count() == first[name]
        assert normalized(stored.collect()) == normalized(df.collect())
        keys = [tuple((v is None, v) for v in r) for r in stored.select(*marts.MART_GRAINS[name]).collect()]
        assert keys == sorted(keys)
    assert dict(gold.latest_commits(spark, root).collect()) == first


def test_quality_run_fails_after_writing_the_report(spark, sf001, scratch):
    logs = {log: read_log(spark, sf001, log) for log in ("billing", "payment", "product")}
    views = gold.register_silver(logs["billing"], logs["payment"], logs["product"])
    root = os.path.join(scratch, "gold")
    gold.materialize_marts(spark, views, root)
    report_path = os.path.join(scratch, "report")
    report = gold.run_quality_checks(spark, views, root, report_path, fail_on_violation=False)
    assert report.count() == 41
    if report.where("not passed").count():
        with pytest.raises(gold.QualityCheckFailed):
            gold.run_quality_checks(spark, views, root, os.path.join(scratch, "report2"))
        assert spark.read.parquet(os.path.join(scratch, "report2")).count() == 41


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_customer_360_after_ingest_matches_sql_over_extended_logs(spark, data_root, scratch, folder):
    d = os.path.join(data_root, folder)
    ext = os.path.join(scratch, "extended")
    os.makedirs(ext)
    for log in ("billing", "payment", "product"):
        stored = pq.read_table(os.path.join(d, f"{log}_events.parquet"))
        landing = pd.read_parquet(os.path.join(d, f"{log}_landing.parquet"))
        new = expected_new_ids(landing, set(stored.column("event_id").to_pylist()), log)
        rows = pd.DataFrame([r._asdict() for r in new.values()])
        cols = stored.schema.names
        if len(rows):
            rows = rows[cols]
            for c in ("event_version", "attempt_number"):
                if c in rows:
                    rows[c] = rows[c].astype("int32")
            if "amount_usd" in rows:
                rows["amount_usd"] = rows["amount_usd"].map(
                    lambda v: None if pd.isna(v) else Decimal(repr(v)).quantize(Decimal("0.01"), ROUND_HALF_UP))
            rows["ingested_ts"] = rows["ingested_ts"].fillna(pd.Timestamp("2026-01-15", tz="UTC"))
            added = pa.Table.from_pandas(rows, schema=stored.schema, preserve_index=False)
            stored = pa.concat_tables([stored, added])
        pq.write_table(stored, os.path.join(ext, f"{log}_events.parquet"))
    got = jobs.customer_360_after_ingest(spark, d)
    assert_same(got, ext, mart_sql("mart_customer_360"))
