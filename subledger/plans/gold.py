"""Materializing silver views and gold tables, and running the declared checks.

Gold tables are versioned: each run writes ``<gold_root>/<mart>/run=<id>``
and, only after that write succeeds, adds the commit record
``<gold_root>/_commits/mart=<mart>/run=<id>`` holding its row count.  Readers
take the latest committed run, so a failed mart leaves the earlier version
readable.  The seven marts are independent, so they are written by
concurrent Spark jobs.
"""

from __future__ import annotations

import datetime as dt
import os
import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from subledger.operators import marts as M
from subledger.operators import quality, staging


class QualityCheckFailed(RuntimeError):
    """Raised after the report is written when any declared check has violations."""


def register_silver(billing: DataFrame, payments: DataFrame, product: DataFrame) -> dict[str, DataFrame]:
    """Expose the three silver views as temporary views and return them by name."""
    views = {
        "stg_billing_events": staging.stg_billing_events(billing),
        "stg_payment_events": staging.stg_payment_events(payments),
        "stg_product_events": staging.stg_product_events(product),
    }
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return views


def _write_mart(spark: SparkSession, gold_root: str, name: str, df: DataFrame, run: str) -> tuple[str, int]:
    path = os.path.join(gold_root, name, f"run={run}")
    order = [F.col(c).asc_nulls_last() for c in M.MART_GRAINS[name]]
    df.orderBy(*order).write.mode("errorifexists").parquet(path)
    n = spark.read.parquet(path).count()
    spark.createDataFrame([(n, dt.datetime.now(dt.timezone.utc))], "row_count long, committed_ts timestamp") \
        .coalesce(1).write.mode("errorifexists").parquet(os.path.join(gold_root, "_commits", f"mart={name}", f"run={run}"))
    return name, n


def materialize_marts(spark: SparkSession, views: dict[str, DataFrame], gold_root: str) -> DataFrame:
    """Replace the seven gold tables in full; returns (mart, row_count)."""
    run = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S") + "-" + uuid.uuid4().hex[:8]
    marts = M.build_marts(views["stg_billing_events"], views["stg_payment_events"], views["stg_product_events"])
    with ThreadPoolExecutor(max_workers=len(marts)) as pool:
        futures = [pool.submit(_write_mart, spark, gold_root, name, df, run) for name, df in marts.items()]
        commits = [f.result() for f in futures]
    return spark.createDataFrame(commits, "mart string, row_count long")


def read_mart(spark: SparkSession, gold_root: str, mart: str) -> DataFrame:
    """The latest committed version of a gold table."""
    commits = _commits(spark, gold_root).where(F.col("mart") == mart)
    latest = commits.select(F.max("run")).first()[0]
    if latest is None:
        raise FileNotFoundError(f"no committed version of {mart}")
    return spark.read.parquet(os.path.join(gold_root, mart, f"run={latest}"))


def read_marts(spark: SparkSession, gold_root: str) -> dict[str, DataFrame]:
    """The latest committed version of every gold table (one small job over the commit records)."""
    latest = dict(_commits(spark, gold_root).groupBy("mart").agg(F.max("run").alias("run")).collect())
    missing = set(M.MART_GRAINS) - set(latest)
    if missing:
        raise FileNotFoundError(f"no committed version of {sorted(missing)}")
    return {m: spark.read.parquet(os.path.join(gold_root, m, f"run={latest[m]}")) for m in M.MART_GRAINS}


def run_quality_checks(spark: SparkSession, views: dict[str, DataFrame], gold_root: str,
                       report_path: str, fail_on_violation: bool = True) -> DataFrame:
    """Run all 41 checks over the silver views and the committed gold tables and write the report.

    The report is written in full before the run fails, so every failing
    check is visible.
    """
    marts = read_marts(spark, gold_root)
    quality.quality_report(views, marts).write.mode("overwrite").parquet(report_path)
    report = spark.read.parquet(report_path)
    if fail_on_violation:
        failed = report.where(~F.col("passed")).count()
        if failed:
            raise QualityCheckFailed(f"{failed} of 41 checks failed; report at {report_path}")
    return report


def latest_commits(spark: SparkSession, gold_root: str) -> DataFrame:
    """Row counts of the latest committed version of every gold table."""
    c = _commits(spark, gold_root)
    w = Window.partitionBy("mart").orderBy(F.col("run").desc())
    return c.select("*", F.row_number().over(w).alias("_r")).where("_r = 1").select("mart", "row_count")


def _commits(spark: SparkSession, gold_root: str) -> DataFrame:
    return (spark.read.option("basePath", os.path.join(gold_root, "_commits"))
            .parquet(os.path.join(gold_root, "_commits"))
            .select(F.col("mart").cast("string").alias("mart"), F.col("run").cast("string").alias("run"),
                    "row_count", "committed_ts"))
