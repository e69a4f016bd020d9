"""Loading jobs: landed batches and derived events into the bronze store."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from subledger.operators import events, ingest
from subledger.sources import bronze
from subledger.sources.schemas import log_columns

DEFAULT_LOAD_TIME = dt.datetime(2026, 1, 15, tzinfo=dt.timezone.utc)


def load_landing(spark: SparkSession, root: str, log: str, landing: DataFrame, run_dir: str,
                 load_time=DEFAULT_LOAD_TIME) -> DataFrame:
    """Validate landed batches, stage the new first-arriving rows, append them to the log.

    Each landing row is checked once (required columns, ranges, payload
    parse) and the flagged rows are written to the run folder; the batch
    decisions and the new rows are both read from there.  Returns one report
    row per load_batch: rows submitted, accepted, rows inserted.  Rerunning
    inserts nothing: every staged id is then already stored.
    """
    flagged_path = os.path.join(run_dir, f"flagged_{log}")
    ingest.row_flags(landing, log).write.mode("overwrite").parquet(flagged_path)
    flagged = spark.read.parquet(flagged_path)
    decisions = ingest.batch_decisions(flagged, log)
    staged_path = os.path.join(run_dir, f"staged_{log}")
    accepted = ingest.accepted_flagged_rows(flagged, decisions, log, load_time)
    new = ingest.new_from_accepted(accepted, bronze.stored_ids(spark, root, log), log)
    new.write.mode("overwrite").parquet(staged_path)
    bronze.append_staged(spark, root, log, staged_path)
    staged = spark.read.parquet(staged_path)
    inserted = staged.groupBy("load_batch").agg(F.count(F.lit(1)).alias("rows_inserted"))
    report = (decisions.join(inserted, "load_batch", "left")
              .select("log", "load_batch", F.col("rows").alias("rows_submitted"), "accepted",
                      F.coalesce("rows_inserted", F.lit(0)).alias("rows_inserted")))
    report_path = os.path.join(run_dir, f"report_{log}")
    report.write.mode("overwrite").parquet(report_path)
    return spark.read.parquet(report_path)


def publish_events(spark: SparkSession, root: str, log: str, derived: DataFrame, run_dir: str,
                   load_time=DEFAULT_LOAD_TIME) -> DataFrame:
    """Append derived events idempotently: cleaned payloads, required columns checked, stored ids skipped.

    Raises ValueError (writing nothing) when a required column is NULL.
    Returns one row: rows submitted and rows inserted.
    """
    rows = ingest.conform_events(derived, log, load_time)
    staged_path = os.path.join(run_dir, f"published_{log}")
    candidates_path = os.path.join(run_dir, f"candidates_{log}")
    rows.write.mode("overwrite").parquet(candidates_path)
    cand = spark.read.parquet(candidates_path)
    stats = cand.agg(F.count(F.lit(1)).alias("n"), ingest.required_violations(cand, log).alias("bad")).first()
    if stats["bad"]:
        raise ValueError(f"{stats['bad']} derived {log} events lack a required column; nothing written")
    first = cand.groupBy("event_id").agg(F.min(F.struct(*[c for c in log_columns(log) if c != "event_id"]))
                                         .alias("r")).select("event_id", "r.*")
    new = first.join(bronze.stored_ids(spark, root, log), "event_id", "left_anti").select(*log_columns(log))
    new.write.mode("overwrite").parquet(staged_path)
    bronze.append_staged(spark, root, log, staged_path)
    inserted = spark.read.parquet(staged_path).count()
    return spark.createDataFrame([(log, int(stats["n"]), int(inserted))],
                                 "log string, rows_submitted long, rows_inserted long")


def billing_events_from_base(subscriptions: DataFrame, customers: DataFrame, invoices: DataFrame) -> DataFrame:
    """subscription_created and invoice_created events for the base tables."""
    return (events.subscription_created_events(subscriptions, customers)
            .unionByName(events.invoice_created_events(invoices)))


def payment_events_from_base(invoices: DataFrame) -> DataFrame:
    """payment_attempted and terminal events for the base invoices."""
    return events.payment_attempt_events(invoices).unionByName(events.payment_terminal_events(invoices))
