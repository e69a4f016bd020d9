"""Marts kept current while stored events stream in.

No watermark is used: events may arrive months late and must still count in
their event month.  Each trigger touches only what changed:

* engagement: an update-mode aggregation per (month, customer) emits the
  customer-months whose counts changed; they are written under their trigger,
  and readers take each customer-month's latest row.
* churn alerts: the same kind of aggregation over both logs emits
  customer-months that show a failure and a cancel intent; those not written
  by an earlier trigger are new alerts.
* payment reliability: an invoice's outcome and highest attempt can change
  the figures of several months, so per-invoice state (months with terminal
  events, highest attempt) is kept in the state store and each update emits
  signed per-month deltas; they are added to a tiny monthly-sums table kept
  in versions by trigger, from which the mart is written.

All are safe to replay: a re-run trigger recomputes the same rows from what
earlier triggers wrote and overwrites its own output.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupStateTimeout

from subledger.functions import bool_flag, div_or_null, half_up, utc_month
from subledger.operators.marts import ATTEMPTED, CANCEL, FAILED, FEATURE, SESSION, SUCCEEDED
from subledger.sources.schemas import log_schema
from subledger.streaming.invoice_state import DELTA_SCHEMA, STATE_SCHEMA, invoice_deltas


def _stream(spark: SparkSession, path: str, log: str, max_files_per_trigger: int | None) -> DataFrame:
    r = spark.readStream.schema(log_schema(log))
    if max_files_per_trigger:
        r = r.option("maxFilesPerTrigger", max_files_per_trigger)
    return r.parquet(path)


def _trigger(writer, available_now: bool):
    return writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")


def _begin(spark: SparkSession, path: str, schema: str) -> None:
    """Create a table whose rows lie under the trigger that wrote them, if there is none yet."""
    spark.createDataFrame([], schema).write.mode("ignore").parquet(os.path.join(path, "trigger=-1"))


def _written(spark: SparkSession, path: str, schema: str) -> DataFrame:
    return spark.read.schema(f"{schema}, trigger long").parquet(path)


def _write(rows: DataFrame, path: str, trigger: int) -> None:
    rows.write.mode("overwrite").parquet(os.path.join(path, f"trigger={trigger}"))


ENGAGEMENT = "month date, customer_id string, sessions long, feature_actions long, has_cancel_intent int"
ALERTS = "month date, customer_id string, failure_seen_ts timestamp, cancel_seen_ts timestamp, alert_ts timestamp"
SUMS = "month date, invoices long, succeeded long, failed long, att_sum long, att_n long"


# --- engagement -----------------------------------------------------------------------

def engagement_state(product: DataFrame) -> DataFrame:
    name = F.col("event_name")
    return (product.where(F.col("customer_id").isNotNull())
            .groupBy(utc_month("event_ts").alias("month"), "customer_id")
            .agg(F.count_if(name == SESSION).alias("sessions"),
                 F.count_if(name == FEATURE).alias("feature_actions"),
                 F.max(bool_flag(name == CANCEL)).alias("has_cancel_intent")))


def _engagement_rows(df: DataFrame) -> DataFrame:
    return (df.where(F.col("sessions") + F.col("feature_actions") > 0)
            .select(F.col("month").cast(T.DateType()).alias("month"), "customer_id",
                    F.col("sessions").cast(T.LongType()).alias("sessions"),
                    F.col("feature_actions").cast(T.LongType()).alias("feature_actions"),
                    F.col("has_cancel_intent").cast(T.IntegerType()).alias("has_cancel_intent")))


def start_engagement(spark: SparkSession, product_path: str, out_path: str, checkpoint: str,
                     max_files_per_trigger: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Keep mart_engagement current at ``out_path``; ``read_engagement`` reads it."""
    _begin(spark, out_path, ENGAGEMENT)

    def per_trigger(changed: DataFrame, batch_id: int) -> None:
        _write(_engagement_rows(changed), out_path, batch_id)

    state = engagement_state(_stream(spark, product_path, "product", max_files_per_trigger))
    w = (state.writeStream.outputMode("update").foreachBatch(per_trigger)
         .option("checkpointLocation", checkpoint).queryName("engagement"))
    return _trigger(w, available_now).start()


def read_engagement(spark: SparkSession, out_path: str) -> DataFrame:
    """The streamed engagement mart: the latest row of each customer-month."""
    latest = F.max(F.struct("trigger", "sessions", "feature_actions", "has_cancel_intent")).alias("latest")
    return _written(spark, out_path, ENGAGEMENT).groupBy("month", "customer_id").agg(latest).select(
        "month", "customer_id", "latest.sessions", "latest.feature_actions", "latest.has_cancel_intent")


# --- churn alerts ---------------------------------------------------------------------

def churn_signals(payments: DataFrame, product: DataFrame) -> DataFrame:
    """When each customer-month's first payment failure and first cancel intent became known."""
    def seen(log: DataFrame, event_name: str, column: str) -> DataFrame:
        times = {c: F.col("ingested_ts") if c == column else F.lit(None).cast("timestamp")
                 for c in ("failure_seen_ts", "cancel_seen_ts")}
        return log.where((F.col("event_name") == event_name) & F.col("customer_id").isNotNull()).select(
            utc_month("event_ts").alias("month"), "customer_id", *[t.alias(c) for c, t in times.items()])

    return (seen(payments, FAILED, "failure_seen_ts").union(seen(product, CANCEL, "cancel_seen_ts"))
            .groupBy("month", "customer_id")
            .agg(F.min("failure_seen_ts").alias("failure_seen_ts"), F.min("cancel_seen_ts").alias("cancel_seen_ts")))


def start_churn_alerts(spark: SparkSession, payments_path: str, product_path: str, out_path: str, checkpoint: str,
                       max_files_per_trigger: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Write an alert to ``out_path`` in the trigger that completes it, and only then.

    Both logs are expected in the order in which their rows were ingested, so the times of an alert are final.
    """
    _begin(spark, out_path, ALERTS)

    def per_trigger(changed: DataFrame, batch_id: int) -> None:
        complete = changed.where("failure_seen_ts is not null and cancel_seen_ts is not null")
        earlier = _written(spark, out_path, ALERTS).where(F.col("trigger") < batch_id).select("month", "customer_id")
        new = complete.join(earlier, ["month", "customer_id"], "left_anti")
        _write(new.withColumn("alert_ts", F.greatest("failure_seen_ts", "cancel_seen_ts")), out_path, batch_id)

    signals = churn_signals(_stream(spark, payments_path, "payment", max_files_per_trigger),
                            _stream(spark, product_path, "product", max_files_per_trigger))
    w = (signals.writeStream.outputMode("update").foreachBatch(per_trigger)
         .option("checkpointLocation", checkpoint).queryName("churn_alerts"))
    return _trigger(w, available_now).start()


def read_churn_alerts(spark: SparkSession, out_path: str) -> DataFrame:
    """All alerts so far, one row per customer-month."""
    return _written(spark, out_path, ALERTS).drop("trigger")


# --- payment reliability ------------------------------------------------------------

def reliability_from_sums(sums: DataFrame) -> DataFrame:
    """mart_payment_reliability from per-month sums of invoice contributions."""
    mean = F.when(F.col("att_n") > 0, half_up(F.col("att_sum").cast(T.DecimalType(30, 2)) /
                                                F.col("att_n").cast(T.DecimalType(20, 0)), 2, 10))
    return sums.where(F.col("invoices") > 0).select(
        "month", F.col("invoices").cast(T.LongType()).alias("invoices"),
        F.col("succeeded").cast(T.LongType()).alias("succeeded_invoices"),
        F.col("failed").cast(T.LongType()).alias("failed_invoices"),
        div_or_null("failed", "invoices").alias("failure_rate_pct"), mean.alias("avg_attempts"))


def start_payment_reliability(spark: SparkSession, payments_path: str, out_path: str, checkpoint: str,
                              max_files_per_trigger: int | None = None,
                              available_now: bool = True) -> StreamingQuery:
    """Keep mart_payment_reliability current at ``out_path``."""
    sums_root = os.path.join(checkpoint, "_monthly_sums")
    _begin(spark, sums_root, SUMS)
    name = F.col("event_name")
    events = (_stream(spark, payments_path, "payment", max_files_per_trigger)
              .where(F.col("invoice_id").isNotNull() & name.isin(ATTEMPTED, SUCCEEDED, FAILED))
              .select("invoice_id", utc_month("event_ts").alias("month"),
                      F.when(name == SUCCEEDED, "s").when(name == FAILED, "f").otherwise("a").alias("kind"),
                      F.col("attempt_number").cast(T.LongType()).alias("attempt_number")))
    deltas = events.groupBy("invoice_id").applyInPandasWithState(
        invoice_deltas, DELTA_SCHEMA, STATE_SCHEMA, "append", GroupStateTimeout.NoTimeout)

    def per_trigger(batch: DataFrame, batch_id: int) -> None:
        d = batch.groupBy("month").agg(*[F.sum(c).alias(c[2:]) for c in
                                         ("d_invoices", "d_succeeded", "d_failed", "d_att_sum", "d_att_n")])
        earlier = _written(spark, sums_root, SUMS).where(F.col("trigger") < batch_id)
        last = earlier.agg(F.max("trigger")).first()[0]
        total = d if last is None else earlier.where(F.col("trigger") == last).drop("trigger").unionByName(d)
        sums = total.groupBy("month").agg(*[F.sum(c).alias(c) for c in
                                            ("invoices", "succeeded", "failed", "att_sum", "att_n")])
        _write(sums.coalesce(1), sums_root, batch_id)
        current = _written(spark, sums_root, SUMS).where(F.col("trigger") == batch_id)
        reliability_from_sums(current).write.mode("overwrite").parquet(out_path)

    w = (deltas.writeStream.outputMode("append").foreachBatch(per_trigger)
         .option("checkpointLocation", checkpoint).queryName("payment_reliability"))
    return _trigger(w, available_now).start()


def glob_for(path: str) -> str:
    """A glob matching exactly one Parquet file or folder, so a file stream can watch it."""
    return path[:-1] + "[" + path[-1] + "]" if not os.path.isdir(path) else path
