"""One job per query: ``job(spark, data_dir) -> DataFrame``.

Read-only jobs read the tables in ``data_dir`` and return a lazy DataFrame.
Jobs that load write their new rows to a fresh run folder under the shared
checkpoint folder and read them together with the stored logs, which stay
as they are.
"""

from __future__ import annotations

import datetime as dt
import os
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from subledger.operators import (analyses, audit, churn, copula, events, ingest, marts, measures, periods, prepare, profile, quality,
                                 recovery, shifts)
from subledger.plans import gold, loading
from subledger.plans.silver_gold import silver_views
from subledger.session import shared_dir
from subledger.sources import bronze
from subledger.sources.schemas import LOGS
from subledger.sources.tables import read_base, read_base_csv, read_landing, read_log, read_table, table_path, write_base_csv

AS_OF = dt.date(2025, 12, 31)
LOAD_TIME = loading.DEFAULT_LOAD_TIME


def _views(spark, data_dir) -> dict[str, DataFrame]:
    b, p, u = silver_views(spark, data_dir)
    return {"stg_billing_events": b, "stg_payment_events": p, "stg_product_events": u}


def _marts(spark, data_dir) -> dict[str, DataFrame]:
    return marts.build_marts(*silver_views(spark, data_dir))


def _base(spark, data_dir) -> dict[str, DataFrame]:
    return {n: read_base(spark, data_dir, n) for n in profile.BASE_TABLES}


def _landing(spark, data_dir) -> dict[str, DataFrame]:
    return {log: read_landing(spark, data_dir, log) for log in LOGS}


def _logs(spark, data_dir) -> dict[str, DataFrame]:
    return {log: read_log(spark, data_dir, log) for log in LOGS}


# --- checks -----------------------------------------------------------------

def check_not_null_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.check_not_null_silver(_views(spark, data_dir))


def check_not_null_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.check_not_null_gold(_marts(spark, data_dir))


def check_unique_event_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.check_unique_event_ids(_views(spark, data_dir))


def check_grain_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.check_grain_unique(_marts(spark, data_dir))


def check_value_between(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.check_value_between(_marts(spark, data_dir))


def check_revenue_not_flat(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.check_revenue_not_flat(_marts(spark, data_dir)["mart_revenue_monthly"])


def check_failure_rate_not_flat(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.check_failure_rate_not_flat(_marts(spark, data_dir)["mart_payment_reliability_plan_monthly"])


def run_quality_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize the marts, run the 41 checks, return the report (violations do not raise here)."""
    run = shared_dir(spark, "quality")
    views = _views(spark, data_dir)
    gold.materialize_marts(spark, views, os.path.join(run, "gold"))
    return gold.run_quality_checks(spark, views, os.path.join(run, "gold"), os.path.join(run, "report"),
                                   fail_on_violation=False)


# --- measures and analyses --------------------------------------------------

def executive_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    b, p, u = silver_views(spark, data_dir)
    return measures.executive_kpis(b, p, marts.mart_customer_360(b, p, u))


def revenue_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return measures.revenue_trend(_marts(spark, data_dir)["mart_revenue_monthly"])


def reliability_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return measures.reliability_trend(_marts(spark, data_dir)["mart_payment_reliability"])


def failure_rate_by_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    return measures.failure_rate_by_plan(_marts(spark, data_dir)["mart_payment_reliability_plan_monthly"])


def failure_reason_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    return measures.failure_reason_breakdown(_marts(spark, data_dir)["mart_failure_reason_monthly"])


def engagement_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return measures.engagement_trend(_marts(spark, data_dir)["mart_engagement"])


def customer_risk_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    return measures.customer_risk_segments(_marts(spark, data_dir)["mart_customer_360"])


def cancel_intent_rate_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    return measures.cancel_intent_rate_monthly(_marts(spark, data_dir)["mart_customer_360"])


def recoverable_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    b, p, _ = silver_views(spark, data_dir)
    return measures.recoverable_revenue(b, p, 1.0)


def recoverable_revenue_by_reason(spark: SparkSession, data_dir: str) -> DataFrame:
    b, p, _ = silver_views(spark, data_dir)
    return measures.recoverable_revenue_by_reason(b, p)


def invoice_payment_status(spark: SparkSession, data_dir: str) -> DataFrame:
    b, p, _ = silver_views(spark, data_dir)
    return analyses.invoice_payment_status(b, p)


def retry_recovery_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    return analyses.retry_recovery_monthly(silver_views(spark, data_dir)[1])


def most_affected_plan_months(spark: SparkSession, data_dir: str) -> DataFrame:
    return analyses.most_affected_plan_months(_marts(spark, data_dir)["mart_payment_reliability_plan_monthly"])


def failure_then_engagement_change(spark: SparkSession, data_dir: str) -> DataFrame:
    return analyses.failure_then_engagement_change(_marts(spark, data_dir)["mart_customer_360"])


def failure_cancel_association(spark: SparkSession, data_dir: str) -> DataFrame:
    return analyses.failure_cancel_association(_marts(spark, data_dir)["mart_customer_360"])


def top_risk_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    customer_360 = _marts(spark, data_dir)["mart_customer_360"]
    return analyses.top_risk_customers(measures.customer_risk_segments(customer_360))


def paying_customers_any_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct invoiced customers of every run of calendar months, per plan and in all."""
    return periods.paying_customers_any_period(periods.invoiced_gaps(read_log(spark, data_dir, "billing")))


def figures_as_known(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly revenue and payment reliability as they stood at each past month end."""
    return periods.figures_as_known(read_log(spark, data_dir, "billing"), read_log(spark, data_dir, "payment"))


def failure_rate_by_plan_in_force(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly payment failure rate by the plan that the customer was on when paying."""
    return periods.failure_rate_by_plan_in_force(read_log(spark, data_dir, "billing"), read_log(spark, data_dir, "payment"),
                                                 read_table(spark, data_dir, "plan_change_events"))


def failure_rate_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Periods of steady payment failure rate, per plan and failure reason."""
    return shifts.failure_rate_shifts(read_log(spark, data_dir, "billing"), read_log(spark, data_dir, "payment"))


def cancel_after_failed_payment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of customers with a cancel intent by each day after their first failed payment."""
    return recovery.cancel_after_failed_payment(read_log(spark, data_dir, "payment"), read_log(spark, data_dir, "product"))


def forecast_recovered_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chance that each recently failed invoice is still paid, and the revenue to expect from it."""
    path = os.path.join(shared_dir(spark, "recovery"), "examples")
    recovery.recovery_examples(read_log(spark, data_dir, "payment"), read_base(spark, data_dir, "base_customers")).write.parquet(path)
    return recovery.expected_recoveries(spark.read.parquet(path))


# --- profiles -----------------------------------------------------------------

def revenue_leakage_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    return analyses.revenue_leakage_monthly(read_log(spark, data_dir, "billing"), read_log(spark, data_dir, "payment"))


def revenue_change_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    return analyses.revenue_change_drivers(read_log(spark, data_dir, "billing"))


def reconcile_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    return analyses.reconcile_invoices(read_base(spark, data_dir, "base_invoices_payments"),
                                       read_log(spark, data_dir, "billing"), read_log(spark, data_dir, "payment"))


def plan_change_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return analyses.plan_change_revenue(read_table(spark, data_dir, "plan_change_events"))


def profile_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.profile_row_counts(_base(spark, data_dir))


def profile_plan_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.profile_mix(read_base(spark, data_dir, "base_customers"), "plan_id", 3)


def profile_channel_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.profile_mix(read_base(spark, data_dir, "base_customers"), "channel", 3)


def profile_role_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.profile_mix(read_base(spark, data_dir, "base_users"), "user_role", None)


def profile_failure_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.profile_failure_rate(read_base(spark, data_dir, "base_invoices_payments"))


def profile_top_failure_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.profile_top_failure_reasons(read_base(spark, data_dir, "base_invoices_payments"))


def profile_avg_amount_by_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.profile_avg_amount_by_plan(read_base(spark, data_dir, "base_invoices_payments"))


def validate_base_outputs(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.validate_base_outputs(_base(spark, data_dir))


# --- base-table preparation and synthesis -------------------------------------

def conform_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return prepare.conform_customers(read_base(spark, data_dir, "base_customers"))


def clamp_signup_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    return prepare.clamp_signup_dates(read_base(spark, data_dir, "base_customers"), AS_OF)


def assign_customer_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return prepare.assign_customer_ids(read_base(spark, data_dir, "base_customers"))


def invoice_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    return prepare.invoice_schedule(read_base(spark, data_dir, "base_subscriptions"),
                                    read_base(spark, data_dir, "base_customers"), AS_OF)


def conform_invoice_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    return prepare.conform_invoice_outcomes(read_base(spark, data_dir, "base_invoices_payments"))


def enrich_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    return prepare.enrich_invoices(read_base(spark, data_dir, "base_invoices_payments"),
                                   read_base(spark, data_dir, "base_customers"))


def sample_users_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    return prepare.sample_users_exact(read_base(spark, data_dir, "base_users"), 130_000, 42)


def score_customer_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    return prepare.score_customer_risk(read_base(spark, data_dir, "base_customers"))


def fit_copula_marginals(spark: SparkSession, data_dir: str) -> DataFrame:
    cust = prepare.conform_customers(read_base(spark, data_dir, "base_customers"))
    return copula.fit_marginals(cust)


def fit_copula(spark: SparkSession, data_dir: str) -> DataFrame:
    frame = copula.copula_frame(read_base(spark, data_dir, "base_customers"), AS_OF)
    return copula.fit_correlation(frame)


def _customer_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """The customers as the synthesizer learns from them, written once because every column is counted."""
    path = os.path.join(shared_dir(spark, "copula"), "frame")
    copula.copula_frame(read_base(spark, data_dir, "base_customers"), AS_OF).write.parquet(path)
    return spark.read.parquet(path)


def sample_copula(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn from the customers and draw as many whole look-alike ones."""
    frame = _customer_frame(spark, data_dir)
    return copula.sample_customers(spark, copula.fit_customers(frame), frame.count(), prepare.history_start(AS_OF))


def lookalike_billing_history(spark: SparkSession, data_dir: str, n: int = 25_000, as_of: dt.date = AS_OF, seed: int = 42) -> DataFrame:
    """Draw ``n`` look-alike customers with invoices and payment outcomes, to share in place of real ones."""
    customers = copula.sample_customers(spark, copula.fit_customers(_customer_frame(spark, data_dir)), n,
                                        prepare.history_start(as_of), seed, "CUST-")
    outcomes = prepare.conform_invoice_outcomes(read_base(spark, data_dir, "base_invoices_payments"))
    return copula.lookalike_billing(customers, outcomes, as_of, seed=seed)


def prepare_base_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the four base tables, write them as headed CSV, and return (table_name, row_count)."""
    run = shared_dir(spark, "base")
    cust = read_base(spark, data_dir, "base_customers")
    dates = prepare.clamp_signup_dates(cust, AS_OF).select(
        "customer_id", F.date_format("signup_date", "yyyy-MM-dd").alias("_d"))
    conformed = (prepare.conform_customers(cust).join(dates, "customer_id", "left")
                 .withColumn("signup_date", F.col("_d")).drop("_d"))
    inv = prepare.conform_invoice_outcomes(read_base(spark, data_dir, "base_invoices_payments"))
    # An invoice keeps the plan it was billed on; only where it was sold comes from the customer.
    enriched = inv.drop("country", "channel").join(conformed.select("customer_id", "country", "channel"), "customer_id", "left")
    out = {
        "base_customers": conformed,
        "base_users": read_base(spark, data_dir, "base_users"),
        "base_subscriptions": read_base(spark, data_dir, "base_subscriptions"),
        "base_invoices_payments": enriched.select(*inv.columns),
    }
    counts = []
    for name, df in out.items():
        path = os.path.join(run, f"{name}.csv")
        write_base_csv(df, path)
        counts.append(read_base_csv(spark, path, name).agg(F.count(F.lit(1)).alias("row_count"))
                      .select(F.lit(name).alias("table_name"), "row_count"))
    res = counts[0]
    for c in counts[1:]:
        res = res.unionByName(c)
    return res


# --- events from base tables ----------------------------------------------------

def subscription_created_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return events.subscription_created_events(read_base(spark, data_dir, "base_subscriptions"),
                                              read_base(spark, data_dir, "base_customers"))


def invoice_created_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return events.invoice_created_events(read_base(spark, data_dir, "base_invoices_payments"))


def payment_attempt_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return events.payment_attempt_events(read_base(spark, data_dir, "base_invoices_payments"))


def payment_terminal_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return events.payment_terminal_events(read_base(spark, data_dir, "base_invoices_payments"))


# --- landing, loading and audits ------------------------------------------------

def clean_landing_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.clean_landing_payloads(_landing(spark, data_dir))


def validate_landing_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.validate_landing_batches(_landing(spark, data_dir))


def rerun_duplicate_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit.rerun_duplicate_events(_logs(spark, data_dir))


def predict_cancel_intent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chance of a cancel intent next month for every active customer of the last months."""
    path = os.path.join(shared_dir(spark, "cancel-intent"), "examples")
    churn.cancel_examples(marts.mart_customer_360(*silver_views(spark, data_dir)),
                          read_base(spark, data_dir, "base_customers")).write.parquet(path)
    return churn.cancel_probabilities(spark.read.parquet(path))


def late_arriving_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit.late_arriving_events(_logs(spark, data_dir))


def _seeded_store(spark: SparkSession, data_dir: str, purpose: str,
                  logs: tuple[str, ...] = LOGS) -> tuple[str, str]:
    run = shared_dir(spark, purpose)
    root = os.path.join(run, "bronze")
    bronze.seed_store(spark, data_dir, root, logs)
    return run, root


def bootstrap_bronze_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bootstrap over a store seeded from the stored logs (twice: the second run changes nothing)."""
    _, root = _seeded_store(spark, data_dir, "bootstrap")
    bronze.bootstrap_bronze(spark, root)
    return bronze.bootstrap_bronze(spark, root).drop("is_key")


def _ingest_one(spark: SparkSession, data_dir: str, log: str) -> DataFrame:
    run, root = _seeded_store(spark, data_dir, f"ingest-{log}", (log,))
    loading.load_landing(spark, root, log, read_landing(spark, data_dir, log), os.path.join(run, "load"), LOAD_TIME)
    return bronze.read_store_log(spark, root, log)


def ingest_billing_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    return _ingest_one(spark, data_dir, "billing")


def ingest_payment_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    return _ingest_one(spark, data_dir, "payment")


def ingest_product_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    return _ingest_one(spark, data_dir, "product")


def _ingest_all(spark: SparkSession, data_dir: str, purpose: str) -> tuple[str, str]:
    """Seed a store and load all three landing tables; the logs are independent, so they load concurrently."""
    run = shared_dir(spark, purpose)
    root = os.path.join(run, "bronze")

    def one(log: str) -> None:
        bronze.seed_store(spark, data_dir, root, (log,))
        loading.load_landing(spark, root, log, read_landing(spark, data_dir, log),
                             os.path.join(run, f"load-{log}"), LOAD_TIME)

    with ThreadPoolExecutor(max_workers=len(LOGS)) as pool:
        for f in [pool.submit(one, log) for log in LOGS]:
            f.result()
    return run, root


def customer_360_after_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    _, root = _ingest_all(spark, data_dir, "c360")
    logs = {log: bronze.read_store_log(spark, root, log) for log in LOGS}
    views = gold.register_silver(logs["billing"], logs["payment"], logs["product"])
    return marts.mart_customer_360(views["stg_billing_events"], views["stg_payment_events"],
                                   views["stg_product_events"])


def refresh_marts_after_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load landed batches, rebuild silver and gold, run the checks; returns the check report."""
    run, root = _ingest_all(spark, data_dir, "refresh")
    logs = {log: bronze.read_store_log(spark, root, log) for log in LOGS}
    views = gold.register_silver(logs["billing"], logs["payment"], logs["product"])
    gold_root = os.path.join(run, "gold")
    gold.materialize_marts(spark, views, gold_root)
    return gold.run_quality_checks(spark, views, gold_root, os.path.join(run, "report"), fail_on_violation=False)


def materialize_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    run = shared_dir(spark, "materialize")
    logs = _logs(spark, data_dir)
    views = gold.register_silver(logs["billing"], logs["payment"], logs["product"])
    gold_root = os.path.join(run, "gold")
    gold.materialize_marts(spark, views, gold_root)
    return gold.latest_commits(spark, gold_root)


def publish_billing_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive billing events from the base tables and append them (twice: the rerun inserts nothing)."""
    run, root = _seeded_store(spark, data_dir, "publish-billing", ("billing",))
    derived = loading.billing_events_from_base(read_base(spark, data_dir, "base_subscriptions"),
                                               read_base(spark, data_dir, "base_customers"),
                                               read_base(spark, data_dir, "base_invoices_payments"))
    for i in range(2):
        loading.publish_events(spark, root, "billing", derived, os.path.join(run, f"publish-{i}"), LOAD_TIME)
    return bronze.read_store_log(spark, root, "billing")


def publish_payment_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive payment events from the base invoices and append them (twice: the rerun inserts nothing)."""
    run, root = _seeded_store(spark, data_dir, "publish-payment", ("payment",))
    derived = loading.payment_events_from_base(read_base(spark, data_dir, "base_invoices_payments"))
    for i in range(2):
        loading.publish_events(spark, root, "payment", derived, os.path.join(run, f"publish-{i}"), LOAD_TIME)
    return bronze.read_store_log(spark, root, "payment")


# --- streaming ----------------------------------------------------------------------

def _stream_one(spark: SparkSession, data_dir: str, log: str) -> DataFrame:
    from subledger.streaming.ingest import run_landing_stream
    from subledger.streaming.marts import glob_for
    run, root = _seeded_store(spark, data_dir, f"stream-{log}", (log,))
    run_landing_stream(spark, glob_for(table_path(data_dir, f"{log}_landing")), root, log,
                       os.path.join(run, "checkpoint"), os.path.join(run, "work"), LOAD_TIME)
    return bronze.read_store_log(spark, root, log)


def stream_billing_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return _stream_one(spark, data_dir, "billing")


def stream_payment_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return _stream_one(spark, data_dir, "payment")


def stream_product_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return _stream_one(spark, data_dir, "product")


def streaming_payment_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    from subledger.streaming.marts import glob_for, start_payment_reliability
    run = shared_dir(spark, "stream-reliability")
    out = os.path.join(run, "mart_payment_reliability")
    start_payment_reliability(spark, glob_for(table_path(data_dir, "payment_events")), out,
                              os.path.join(run, "checkpoint")).awaitTermination()
    return spark.read.parquet(out)


def streaming_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    from subledger.streaming.marts import glob_for, read_engagement, start_engagement
    run = shared_dir(spark, "stream-engagement")
    out = os.path.join(run, "mart_engagement")
    start_engagement(spark, glob_for(table_path(data_dir, "product_events")), out,
                     os.path.join(run, "checkpoint")).awaitTermination()
    return read_engagement(spark, out)


def stream_churn_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alerts for customers with a failed payment and a cancel intent in one month, from both logs read as streams."""
    from subledger.streaming.marts import glob_for, read_churn_alerts, start_churn_alerts
    run = shared_dir(spark, "stream-alerts")
    out = os.path.join(run, "alerts")
    start_churn_alerts(spark, glob_for(table_path(data_dir, "payment_events")), glob_for(table_path(data_dir, "product_events")),
                       out, os.path.join(run, "checkpoint")).awaitTermination()
    return read_churn_alerts(spark, out)


def invoice_schedule_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """The invoice schedule with calendar-month steps: one invoice per month, none skipped."""
    return prepare.invoice_schedule(read_base(spark, data_dir, "base_subscriptions"),
                                    read_base(spark, data_dir, "base_customers"), AS_OF, step="calendar")


def landing_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of rejected landed batches, per log, with the rules each row breaks."""
    frames = []
    for log in LOGS:
        q = ingest.quarantine(read_landing(spark, data_dir, log), log)
        frames.append(q.select(F.lit(log).alias("log"), "load_batch", "arrival_seq", "event_id",
                               "null_bad", "range_bad", "payload_bad", "raw_payload"))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def landing_load_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all landed batches into a copy of the logs and report, per batch, rows submitted and inserted."""
    run, _ = _ingest_all(spark, data_dir, "load-report")
    out = None
    for log in LOGS:
        r = spark.read.parquet(os.path.join(run, f"load-{log}", f"report_{log}"))
        out = r if out is None else out.unionByName(r)
    return out


def payment_recovery_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    b, p, _ = silver_views(spark, data_dir)
    return analyses.payment_recovery_lag(b, p)


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    return analyses.cohort_retention(silver_views(spark, data_dir)[0])
