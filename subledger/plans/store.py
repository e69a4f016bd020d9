"""Loading the lasting event store: stored logs once, then landed batches, load after load."""

from __future__ import annotations

import os
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from subledger.operators import ingest
from subledger.plans.loading import DEFAULT_LOAD_TIME
from subledger.session import shared_dir
from subledger.sources.event_store import EventStore, new_load_id
from subledger.sources.schemas import LOGS
from subledger.sources.tables import read_landing, read_log


def open_store(spark: SparkSession, root: str, data_dir: str, growth: int = 4) -> EventStore:
    """Open the store under ``root``; an empty one is first filled with the logs stored in ``data_dir``.

    The index is laid out for ``growth`` times the rows of the largest of these logs.
    """
    logs = {log: read_log(spark, data_dir, log) for log in LOGS}
    store = EventStore.create(spark, root, growth * max(df.count() for df in logs.values()))
    for log, rows in logs.items():
        if store.loads(log).isEmpty():
            store.append(log, rows)
    return store


def load_batches(store: EventStore, log: str, landing: DataFrame, run_dir: str, load_time=DEFAULT_LOAD_TIME) -> tuple[str | None, DataFrame]:
    """Load one log's landed batches by the rules of ``operators.ingest``.

    Returns the id of the load, None if nothing was new, and the decision on each batch: rows, rule-breaking rows by
    rule, accepted, rows_inserted.
    """
    spark = store.spark

    def written(df: DataFrame, name: str) -> DataFrame:
        path = os.path.join(run_dir, f"{name}_{log}")
        df.write.parquet(path)
        return spark.read.parquet(path)

    flagged = written(ingest.row_flags(landing, log), "flagged")
    decisions = ingest.batch_decisions(flagged, log)
    accepted = ingest.accepted_flagged_rows(flagged, decisions, log, load_time)
    new = written(ingest.new_from_accepted(accepted, store.known_ids(log, accepted), log), "new")
    load = None if new.isEmpty() else store.append(log, new, new_load_id())
    inserted = new.groupBy("load_batch").agg(F.count(F.lit(1)).alias("rows_inserted"))
    return load, written(decisions.join(inserted, "load_batch", "left").fillna(0, ["rows_inserted"]), "report")


def load_all(store: EventStore, data_dir: str, run_dir: str, load_time=DEFAULT_LOAD_TIME) -> dict[str, tuple[str | None, DataFrame]]:
    """Load the landed batches of all three logs, side by side; the result of ``load_batches`` for each."""
    with ThreadPoolExecutor(max_workers=len(LOGS)) as pool:
        running = {log: pool.submit(load_batches, store, log, read_landing(store.spark, data_dir, log), run_dir, load_time) for log in LOGS}
        return {log: job.result() for log, job in running.items()}


def months_of_store(store: EventStore, loads: dict[str, str | None]) -> DataFrame:
    """Per log and month: rows before the given loads, rows they added, and rows read back from the store."""
    frames = []
    for log, load in loads.items():
        kept = store.loads(log).groupBy("month").agg(
            F.sum(F.when(F.col("load") == (load or ""), 0).otherwise(F.col("rows"))).alias("rows_before"),
            F.sum(F.when(F.col("load") == (load or ""), F.col("rows")).otherwise(0)).alias("rows_added"))
        there = store.read_months(log).groupBy("month").agg(F.count(F.lit(1)).alias("rows_after"))
        frames.append(kept.join(there, "month", "full").select(
            F.lit(log).alias("log"), "month", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("rows_before", "rows_added", "rows_after")]))
    return frames[0].union(frames[1]).union(frames[2])


def load_event_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill a new store with the stored logs, load all landed batches, and count what each month holds.

    To extend a store with every delivery, call ``open_store`` and ``load_all`` with its own folder.
    """
    run = shared_dir(spark, "event-store")
    store = open_store(spark, os.path.join(run, "store"), data_dir)
    loaded = load_all(store, data_dir, os.path.join(run, "load"))
    return months_of_store(store, {log: load for log, (load, _) in loaded.items()})
