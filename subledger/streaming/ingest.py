"""Continuous ingestion of landed events into the bronze store.

The landing folder is read as a file stream.  Files may hold parts of load batches and
come in any order, so a trigger first sets its rows aside, with a short summary of each batch in it.  A batch is loaded as
soon as the summaries show that it and all batches before it are complete: rows are numbered in order of arrival, so
nothing is missing up to a batch's last row if there is no gap before it, and the batch is over once the next row belongs to another.
Batches are loaded by the rules of the batch loader (whole batches, in arrival order, first arrival wins, stored ids skipped).
The stored log is therefore the same for any trigger size and any number of restarts.  Whatever broke off is taken up again
where it stood: a trigger replaces its own rows, and a release keeps the rows it had chosen.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from subledger.operators.ingest import batch_decisions
from subledger.plans.loading import DEFAULT_LOAD_TIME, load_landing
from subledger.sources.bronze import append_missing, table_exists
from subledger.sources.schemas import landing_schema


def _written(spark: SparkSession, path: str) -> bool:
    """Whether a table was written; a write that broke off leaves a folder without data."""
    try:
        return table_exists(spark, path)
    except AnalysisException as e:
        if e.getCondition() != "UNABLE_TO_INFER_SCHEMA":
            raise
        return False


def start_landing_stream(spark: SparkSession, landing_path: str, root: str, log: str, checkpoint: str, work_dir: str,
                         load_time=DEFAULT_LOAD_TIME, max_files_per_trigger: int | None = None, available_now: bool = False,
                         load_each_trigger: bool = True, first_seq: int = 0) -> StreamingQuery:
    """Start loading what lands for one log, each batch soon after its last row; runs until stopped.

    ``landing_path`` is a folder or glob of Parquet files, ``first_seq`` the ``arrival_seq`` of the sender's very first row.  With
    ``available_now`` the stream ends with what has landed so far.  Without ``load_each_trigger`` rows are only set aside for ``release_landed``.
    """
    reader = spark.readStream.schema(landing_schema(log))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)

    def per_trigger(batch: DataFrame, batch_id: int) -> None:
        rows_path = os.path.join(work_dir, f"landed_{log}", f"trigger={batch_id}")
        batch.write.mode("overwrite").parquet(rows_path)
        summary = spark.read.schema(landing_schema(log)).parquet(rows_path).groupBy("load_batch").agg(
            F.min("arrival_seq").alias("first"), F.max("arrival_seq").alias("last"), F.count(F.lit(1)).alias("rows_landed"))
        summary.write.mode("overwrite").parquet(os.path.join(work_dir, f"batches_{log}", f"trigger={batch_id}"))
        if load_each_trigger:
            release_landed(spark, root, log, work_dir, load_time, batches_complete=False, first_seq=first_seq)

    writer = reader.parquet(landing_path).writeStream.foreachBatch(per_trigger).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.queryName(f"ingest_{log}").start()


def complete_batches(waiting: DataFrame, next_seq: int) -> DataFrame:
    """The batches of ``waiting`` (load_batch, first, last, rows_landed) that are surely complete.

    ``next_seq`` is the first ``arrival_seq`` not loaded yet.  There is one row per batch and trigger, so the windows are small.
    """
    batches = waiting.groupBy("load_batch").agg(F.min("first").alias("first"), F.max("last").alias("last"), F.sum("rows_landed").alias("n"))
    in_order = Window.orderBy("first")
    upto = batches.select("load_batch", "first", F.max("last").over(in_order).alias("upto"), F.sum("n").over(in_order).alias("landed"),
                          F.lead("first").over(in_order).alias("following"))
    no_gap = (F.col("landed") == F.col("upto") - next_seq + 1) & (F.col("following") == F.col("upto") + 1)
    return upto.withColumn("safe", F.max(F.when(no_gap, F.col("first"))).over(Window.partitionBy())).where("first <= safe").select("load_batch")


def release_landed(spark: SparkSession, root: str, log: str, work_dir: str, load_time=DEFAULT_LOAD_TIME,
                   batches_complete: bool = True, first_seq: int = 0) -> None:
    """Load rows set aside: all of them if the sender's batches are complete, else those of batches that surely are.

    Appends to ``trigger_reports_<log>`` one row per trigger and load batch: rows landed, whether the
    batch was accepted, and rows inserted.
    """
    summaries, reports = os.path.join(work_dir, f"batches_{log}"), os.path.join(work_dir, f"trigger_reports_{log}")
    if not _written(spark, summaries):
        return
    waiting, release, next_seq = spark.read.parquet(summaries), 0, first_seq
    if _written(spark, reports):
        done = spark.read.parquet(reports)
        release, next_seq = done.agg(F.max("release") + 1, F.max("last") + 1).first()
        waiting = waiting.join(done.select("trigger", "load_batch"), ["trigger", "load_batch"], "left_anti")
    run_dir = os.path.join(work_dir, f"release_{log}", str(release))
    chosen_path, staged_path = os.path.join(run_dir, "chosen"), os.path.join(run_dir, f"staged_{log}")
    if not _written(spark, chosen_path):
        chosen = waiting if batches_complete else waiting.join(complete_batches(waiting, next_seq), "load_batch")
        if chosen.isEmpty():
            return
        chosen.select("trigger", "load_batch", "last", "rows_landed").write.mode("overwrite").parquet(chosen_path)
    chosen = spark.read.parquet(chosen_path)
    if _written(spark, staged_path):  # an earlier try broke off after choosing the new rows
        append_missing(spark, root, log, staged_path)
    else:
        oldest, newest = chosen.agg(F.min("trigger"), F.max("trigger")).first()
        rows = spark.read.parquet(os.path.join(work_dir, f"landed_{log}")).where(F.col("trigger").between(oldest, newest)) \
            .join(chosen.select("trigger", "load_batch"), ["trigger", "load_batch"], "left_semi")
        load_landing(spark, root, log, rows.drop("trigger").select(*landing_schema(log).names), run_dir, load_time)
    decided = batch_decisions(spark.read.parquet(os.path.join(run_dir, f"flagged_{log}")), log).select("load_batch", "accepted")
    landed = spark.read.parquet(os.path.join(work_dir, f"landed_{log}")).select("trigger", "load_batch", "arrival_seq")
    inserted = spark.read.parquet(staged_path).select("arrival_seq").join(landed, "arrival_seq").groupBy("trigger", "load_batch").agg(
        F.count(F.lit(1)).alias("rows_inserted"))
    (chosen.join(inserted, ["trigger", "load_batch"], "left").join(decided, "load_batch")
     .select(F.lit(release).alias("release"), "trigger", "load_batch", "last", "rows_landed", "accepted",
             F.coalesce("rows_inserted", F.lit(0)).alias("rows_inserted"))
     .write.mode("append").parquet(reports))


def run_landing_stream(spark: SparkSession, landing_path: str, root: str, log: str, checkpoint: str,
                       work_dir: str, load_time=DEFAULT_LOAD_TIME, max_files_per_trigger: int | None = None,
                       batches_complete: bool = True) -> None:
    """Consume everything landed so far, then stop (restartable from the checkpoint).

    With ``batches_complete`` the sender has finished its batches, and all are loaded at the end; without, those that may
    lack rows wait for a later run.
    """
    start_landing_stream(spark, landing_path, root, log, checkpoint, work_dir, load_time, max_files_per_trigger,
                         available_now=True, load_each_trigger=not batches_complete).awaitTermination()
    if batches_complete:
        release_landed(spark, root, log, work_dir, load_time)
