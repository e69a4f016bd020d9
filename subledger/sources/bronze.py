"""The bronze store: one Parquet folder per event log under a root folder.

A store may continue logs that lie elsewhere: those are read in place, and the store's own
folders hold only what was loaded since.

Logs are insert-only.  An append first stages the new rows in the run's own
folder, then copies them into the log; a crash between the two leaves the
log without them and a rerun (which skips ids already stored) completes the
load.  Parquet enforces no key, so the key and required columns are checked
by the writers (see ``operators.ingest``).
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from subledger.sources.schemas import LOGS, REQUIRED, log_columns, log_schema
from subledger.sources.tables import read_log, read_table


def log_path(root: str, log: str) -> str:
    return os.path.join(root, f"{log}_events")


def _origin_path(root: str, log: str) -> str:
    return os.path.join(root, "_origins", log)


def table_exists(spark: SparkSession, path: str) -> bool:
    try:
        spark.read.parquet(path)
        return True
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return False


def read_store_log(spark: SparkSession, root: str, log: str) -> DataFrame:
    """Scan one log of the store in its declared schema, with the log it continues, if any."""
    own = spark.read.schema(log_schema(log)).parquet(log_path(root, log))
    if not table_exists(spark, _origin_path(root, log)):
        return own
    return read_log(spark, spark.read.parquet(_origin_path(root, log)).first()["data_dir"], log).unionByName(own)


def bootstrap_bronze(spark: SparkSession, root: str) -> DataFrame:
    """Create each missing log with its fixed schema; existing logs and rows are left untouched.

    Also writes the store's catalog (one row per log column, with the key and
    required flags) and returns it.  Safe to repeat.
    """
    for log in LOGS:
        path = log_path(root, log)
        if not table_exists(spark, path):
            spark.createDataFrame([], log_schema(log)).write.mode("errorifexists").parquet(path)
    return store_catalog(spark, root)


def store_catalog(spark: SparkSession, root: str) -> DataFrame:
    """Schema of each stored log as its files have it: (log, position, column_name, data_type, required, is_key).

    Of a log that continues another, the other one is described.
    """
    rows = []
    for log in LOGS:
        stored = spark.read.parquet(log_path(root, log)).schema
        if table_exists(spark, _origin_path(root, log)):
            stored = read_table(spark, spark.read.parquet(_origin_path(root, log)).first()["data_dir"], f"{log}_events").schema
        req = set(REQUIRED[log])
        for i, f in enumerate(stored.fields, start=1):
            rows.append((f"{log}_events", i, f.name, f.dataType.simpleString(), f.name in req,
                         f.name == "event_id"))
    schema = "log string, position int, column_name string, data_type string, required boolean, is_key boolean"
    return spark.createDataFrame(rows, schema)


def seed_store(spark: SparkSession, data_dir: str, root: str, logs: tuple[str, ...] = LOGS) -> str:
    """Make a writable store at ``root`` that continues the given logs stored under ``data_dir``.

    Nothing is copied: the stored logs are read in place and never written.
    """
    for log in logs:
        spark.createDataFrame([], log_schema(log)).write.mode("errorifexists").parquet(log_path(root, log))
        spark.createDataFrame([(data_dir,)], "data_dir string").coalesce(1).write.parquet(_origin_path(root, log))
    return root


def append_staged(spark: SparkSession, root: str, log: str, staged_path: str) -> None:
    """Copy staged rows (the log's 16 columns) into the log."""
    rows = spark.read.parquet(staged_path).select(*log_columns(log))
    rows.write.mode("append").parquet(log_path(root, log))


def append_missing(spark: SparkSession, root: str, log: str, staged_path: str) -> None:
    """Finish an append that may have broken off: copy those staged rows whose ids the log lacks."""
    rows = spark.read.parquet(staged_path).select(*log_columns(log))
    rows.join(stored_ids(spark, root, log), "event_id", "left_anti").select(*log_columns(log)) \
        .write.mode("append").parquet(log_path(root, log))


def stored_ids(spark: SparkSession, root: str, log: str) -> DataFrame:
    """event_id column of a stored log (the scan reads only that column)."""
    return read_store_log(spark, root, log).select("event_id")
