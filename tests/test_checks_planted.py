"""Checks are seen to fail: planted NULLs, repeated event ids and repeated grain keys are reported."""

from pyspark.sql import functions as F

from subledger.operators import marts, quality, staging
from tests.fixtures import logs


def test_planted_defects_are_reported(spark):
    b, p, u = logs(spark)
    # Plant defects: a payment row without an attempt number, a product row without a user,
    # and one billing event stored twice under the same id.
    p = p.withColumn("attempt_number", F.when(F.col("event_id") == "p3", None).otherwise(F.col("attempt_number")))
    u = u.withColumn("user_id", F.when(F.col("event_id") == "u2", None).otherwise(F.col("user_id")))
    b = b.unionByName(b.where(F.col("event_id") == "b1"))
    views = {"stg_billing_events": staging.stg_billing_events(b), "stg_payment_events": staging.stg_payment_events(p),
             "stg_product_events": staging.stg_product_events(u)}
    nn = {(r.model, r.column_name, r.event_id) for r in quality.check_not_null_silver(views).collect()}
    assert nn == {("stg_payment_events", "attempt_number", "p3"), ("stg_product_events", "user_id", "u2")}
    dup = [(r.model, r.event_id, r.cnt) for r in quality.check_unique_event_ids(views).collect()]
    assert dup == [("stg_billing_events", "b1", 2)]

    built = marts.build_marts(*views.values())
    built["mart_engagement"] = built["mart_engagement"].unionByName(built["mart_engagement"].limit(1))
    grains = [(r.mart, r.cnt) for r in quality.check_grain_unique(built).collect()]
    assert ("mart_engagement", 2) in grains
    report = {(r.model, r.check_name, r.column_name): r.violations
              for r in quality.quality_report(views, built).collect()}
    assert report[("stg_payment_events", "not_null", "attempt_number")] == 1
    assert report[("stg_product_events", "not_null", "user_id")] == 1
    assert report[("stg_billing_events", "unique", "event_id")] == 1
    assert report[("mart_engagement", "grain_unique", "month,customer_id")] == 1
