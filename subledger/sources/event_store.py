"""A lasting store of the three event logs, laid out by event month, with an index of the ids it holds.

    <root>/_store                              number of buckets and filter words, fixed when the store is made
    <root>/events/<log>/load=<id>/month=<m>/   rows, one folder of months per load
    <root>/ids/<log>/load=<id>/bucket=<b>/     event ids by bucket
    <root>/filters/<log>/load=<id>/            a Bloom filter per bucket, as words of 64 bits
    <root>/_loads/<log>/load=<id>/             commit record, written last: rows per month

A load is visible once its commit record exists, so one that breaks off leaves the store as it was and can be repeated.
Stored rows are never written again.

A new load looks its ids up in the filters first.  Only ids that may be stored are compared with stored ones, and only
the buckets those fall into are read.  Ids beyond the expected number fill the filters up, which costs reading, not correctness.
"""

from __future__ import annotations

import datetime as dt
import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from subledger.functions import utc_month
from subledger.sources.bronze import table_exists
from subledger.sources.schemas import log_columns, log_schema

#: Filter bits per expected id; with four bits set for each, about one unknown id in fifty is looked up in vain.
_BITS_PER_ID = 16


def new_load_id() -> str:
    """Ids sort by time."""
    return dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f") + "-" + uuid.uuid4().hex[:8]


class EventStore:
    """The store under ``root``; make it with ``create`` before the first use."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root
        self.buckets, self.words = spark.read.parquet(os.path.join(root, "_store")).first()

    @classmethod
    def create(cls, spark: SparkSession, root: str, expected_events: int, ids_per_bucket: int = 1_000_000) -> EventStore:
        """Open the store under ``root``, made first if there is none, with an index for so many events a log."""
        path = os.path.join(root, "_store")
        if not table_exists(spark, path):
            buckets = 1 + expected_events // ids_per_bucket
            words = 1 + expected_events * _BITS_PER_ID // 64 // buckets
            spark.createDataFrame([(buckets, words)], "buckets long, words long").coalesce(1).write.parquet(path)
        return cls(spark, root)

    def _path(self, part: str, log: str, load: str | None = None) -> str:
        return os.path.join(self.root, part, log, *([f"load={load}"] if load else []))

    def _index(self, ids: DataFrame) -> DataFrame:
        """Event ids with their bucket, their word in its filter and the bits they set there."""
        h, g = F.xxhash64("event_id"), F.xxhash64("event_id", F.lit(1))
        bits: Column = F.lit(0).cast("long")
        for i in range(4):
            bits = bits.bitwiseOR(F.expr(f"shiftleft(1L, cast(shiftrightunsigned(xxhash64(event_id, 2), {6 * i}) & 63 as int))"))
        return ids.select("event_id", F.pmod(h, F.lit(self.buckets)).cast("int").alias("bucket"),
                          F.pmod(g, F.lit(self.words)).alias("word"), bits.alias("bits"))

    def loads(self, log: str) -> DataFrame:
        """Committed loads of a log: load, month, rows."""
        path = self._path("_loads", log)
        if not table_exists(self.spark, path):
            return self.spark.createDataFrame([], "load string, month date, rows long")
        return self.spark.read.parquet(path).select(F.col("load").cast("string").alias("load"), "month", "rows")

    def _committed(self, part: str, log: str) -> DataFrame | None:
        """What all committed loads hold of one part of the store, None before the first."""
        loads = [r.load for r in self.loads(log).select("load").distinct().collect()]
        if not loads:
            return None
        return self.spark.read.option("basePath", self._path(part, log)).parquet(*[self._path(part, log, load) for load in sorted(loads)])

    def read(self, log: str, months: list[dt.date] | None = None, load: str | None = None) -> DataFrame:
        """Rows of a log in its declared columns; with ``months`` or ``load``, only the folders of those are read."""
        rows = self._committed("events", log)
        if rows is None:
            return self.spark.createDataFrame([], log_schema(log))
        if months is not None:
            rows = rows.where(F.col("month").cast("date").isin(months) if months else F.lit(False))
        if load is not None:
            rows = rows.where(F.col("load").cast("string") == load)
        return rows.select(*log_columns(log))

    def read_months(self, log: str) -> DataFrame:
        """The month of every stored row, from the folders they lie in."""
        rows = self._committed("events", log)
        return self.spark.createDataFrame([], "month date") if rows is None else rows.select(F.col("month").cast("date").alias("month"))

    def known_ids(self, log: str, ids: DataFrame) -> DataFrame:
        """Those of the given event ids that the store holds already, whatever month they lie in."""
        filters = self._committed("filters", log)
        if filters is None:
            return ids.select("event_id").limit(0)
        maybe = (self._index(ids.select("event_id").distinct()).alias("i")
                 .join(filters.alias("f"), ["bucket", "word"]).where("f.bits & i.bits = i.bits").select("event_id", "bucket").distinct())
        buckets = [r.bucket for r in maybe.select("bucket").distinct().collect()]  # at most as many as the store has
        stored = self._committed("ids", log).where(F.col("bucket").isin(buckets) if buckets else F.lit(False))
        return stored.select("event_id").join(maybe.select("event_id"), "event_id", "left_semi")

    def append(self, log: str, rows: DataFrame, load: str | None = None) -> str:
        """Store rows whose ids are new and distinct, and return the id of the load.

        ``rows`` is read several times and must give the same rows each time, as a written table does.
        """
        load = load or new_load_id()
        monthly = rows.select(*log_columns(log), utc_month("event_ts").alias("month"))
        monthly.hint("rebalance", "month").write.partitionBy("month").parquet(self._path("events", log, load))
        index = self._index(rows)
        index.select("event_id", "bucket").hint("rebalance", "bucket").write.partitionBy("bucket").parquet(self._path("ids", log, load))
        index.groupBy("bucket", "word").agg(F.bit_or("bits").alias("bits")).write.parquet(self._path("filters", log, load))
        monthly.groupBy("month").agg(F.count(F.lit(1)).alias("rows")).coalesce(1).write.parquet(self._path("_loads", log, load))
        return load
