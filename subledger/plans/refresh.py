"""Gold marts kept by month: after a load, only the months that it affects are computed and written again.

    <root>/<mart>/run=<id>/part=<month>/   rows of one month as one run wrote them
    <root>/_months/<mart>/run=<id>/        months the run replaced, with row count and content digest; written last

A month is read from the latest run that replaced it, so a run that breaks off changes nothing, and the files of all
other months stay as they are.
"""

from __future__ import annotations

import datetime as dt
import os
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from subledger.functions import utc_month
from subledger.operators import marts, staging
from subledger.plans.store import load_all, open_store
from subledger.session import shared_dir
from subledger.sources.bronze import table_exists
from subledger.sources.event_store import EventStore, new_load_id

Months = list[dt.date]


class MonthlyMarts:
    """The seven marts under ``root``, each a set of months."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root

    def months(self, mart: str) -> DataFrame:
        """What each month of a mart holds now: month, run that wrote it, rows, digest."""
        path = os.path.join(self.root, "_months", mart)
        if not table_exists(self.spark, path):
            return self.spark.createDataFrame([], "month date, run string, rows long, digest string")
        latest = F.max(F.struct(F.col("run").cast("string").alias("run"), "rows", "digest")).alias("latest")
        return self.spark.read.parquet(path).groupBy("month").agg(latest).select("month", "latest.*")

    def replace(self, mart: str, rows: DataFrame, months: Months, run: str) -> None:
        """Write ``rows``, which lie in the given months, in place of what those months hold."""
        month = marts.MART_GRAINS[mart][0]
        path = os.path.join(self.root, mart, f"run={run}")
        rows.withColumn("part", F.col(month)).hint("rebalance", "part").write.partitionBy("part").parquet(path)
        written = self.spark.read.schema(rows.schema).parquet(path)
        # Nulls leave a hash as it is, so where they stand is hashed too.
        content = F.xxhash64(*rows.columns, *[F.col(c).isNull() for c in rows.columns]).cast("decimal(38,0)")
        held = written.groupBy(F.col(month).alias("month")).agg(F.count(F.lit(1)).alias("rows"), F.sum(content).cast("string").alias("digest"))
        (self.spark.createDataFrame([(m,) for m in months], "month date").join(held, "month", "left").fillna({"rows": 0, "digest": ""})
         .coalesce(1).write.parquet(os.path.join(self.root, "_months", mart, f"run={run}")))

    def read(self, mart: str) -> DataFrame:
        """A mart as it stands."""
        held = self.months(mart).where("rows > 0").collect()  # one row a month
        if not held:
            raise FileNotFoundError(f"{mart} has not been built")
        base = os.path.join(self.root, mart)
        return self.spark.read.option("basePath", base).parquet(
            *[os.path.join(base, f"run={r.run}", f"part={r.month}") for r in held]).drop("run", "part")


def affected_months(store: EventStore, loads: dict[str, str | None]) -> dict[str, Months]:
    """The months of each mart that rows of the given loads can change.

    Rows count in their own month.  A payment also changes the highest attempt and the outcome of its invoice, which count in every
    month in which the invoice was settled, and in the month in which it was created.
    """
    new = {log: store.read(log, load=load) if load else store.read(log).limit(0) for log, load in loads.items()}
    own = {log: rows.select(utc_month("event_ts").alias("month")) for log, rows in new.items()}
    touched = new["payment"].select("invoice_id").distinct()

    def of_touched(log: str, *names: str) -> DataFrame:
        rows = store.read(log).where(F.col("event_name").isin(*names))
        return rows.join(touched, "invoice_id", "left_semi").select(utc_month("event_ts").alias("month"))

    settled = of_touched("payment", marts.SUCCEEDED, marts.FAILED)
    created = of_touched("billing", marts.INVOICE_CREATED)
    by_mart = {
        "mart_revenue_monthly": own["billing"],
        "mart_payment_reliability": settled,
        "mart_payment_reliability_plan_monthly": own["billing"].union(created),
        "mart_failure_reason_monthly": own["payment"],
        "mart_engagement": own["product"],
        "mart_customer_360": own["billing"].union(own["payment"]).union(own["product"]),
        "mart_failure_to_churn_signal": own["payment"].union(own["product"]),
    }
    found = None
    for mart, months in by_mart.items():
        rows = months.distinct().select(F.lit(mart).alias("mart"), "month")
        found = rows if found is None else found.union(rows)
    out: dict[str, Months] = {mart: [] for mart in by_mart}
    for r in found.collect():  # marts times months
        out[r.mart].append(r.month)
    return {mart: sorted(months) for mart, months in out.items()}


def marts_of_months(store: EventStore, months: dict[str, Months]) -> dict[str, DataFrame]:
    """The rows that each mart has in the given months, read from the folders of those months.

    Only the two reliability marts look further: they need all payments of the invoices that count in those months.
    """
    clean = {"billing": staging.stg_billing_events, "payment": staging.stg_payment_events, "product": staging.stg_product_events}

    def of(mart: str, *logs: str) -> list[DataFrame]:
        return [clean[log](store.read(log, months[mart])) for log in logs]

    def whole_invoices(rows: DataFrame) -> DataFrame:
        return clean["payment"](store.read("payment")).join(rows.select("invoice_id").distinct(), "invoice_id", "left_semi")

    settled = of("mart_payment_reliability", "payment")[0].where(F.col("event_name").isin(marts.SUCCEEDED, marts.FAILED))
    created = of("mart_payment_reliability_plan_monthly", "billing")[0]
    return {
        "mart_revenue_monthly": marts.mart_revenue_monthly(*of("mart_revenue_monthly", "billing")),
        "mart_payment_reliability": marts.mart_payment_reliability(whole_invoices(settled))
        .where(F.col("month").isin(months["mart_payment_reliability"])),
        "mart_payment_reliability_plan_monthly": marts.mart_payment_reliability_plan_monthly(created, whole_invoices(created)),
        "mart_failure_reason_monthly": marts.mart_failure_reason_monthly(*of("mart_failure_reason_monthly", "payment")),
        "mart_engagement": marts.mart_engagement(*of("mart_engagement", "product")),
        "mart_customer_360": marts.mart_customer_360(*of("mart_customer_360", "billing", "payment", "product")),
        "mart_failure_to_churn_signal": marts.mart_failure_to_churn_signal(*of("mart_failure_to_churn_signal", "payment", "product")),
    }


def rewrite_months(store: EventStore, gold: MonthlyMarts, months: dict[str, Months]) -> str:
    """Compute the given months of each mart from the store and replace them; returns the id of the run.

    A mart without such months is left alone.  The marts are independent and are written side by side.
    """
    run = new_load_id()
    some = {mart: m for mart, m in months.items() if m}
    if some:
        frames = marts_of_months(store, months)
        with ThreadPoolExecutor(max_workers=len(some)) as pool:
            for job in [pool.submit(gold.replace, mart, frames[mart], m, run) for mart, m in some.items()]:
                job.result()
    return run


def build_all_months(store: EventStore, gold: MonthlyMarts) -> str:
    """Build every month of every mart."""
    stored = None
    for log in ("billing", "payment", "product"):
        loads = store.loads(log).select("month")
        stored = loads if stored is None else stored.union(loads)
    months = sorted(r.month for r in stored.distinct().collect())
    return rewrite_months(store, gold, {mart: months for mart in marts.MART_GRAINS})


def compare_months(before: dict[str, DataFrame], gold: MonthlyMarts) -> DataFrame:
    """Per mart and month, rows before and now, and whether any value differs."""
    out = None
    for mart, old in before.items():
        now = gold.months(mart).select("month", F.col("rows").alias("rows_after"), F.col("digest").alias("now"))
        rows = (old.select("month", F.col("rows").alias("rows_before"), F.col("digest").alias("old")).join(now, "month", "full")
                .fillna(0, ["rows_before", "rows_after"]).fillna("", ["old", "now"]).where("rows_before + rows_after > 0")
                .select(F.lit(mart).alias("mart"), "month", "rows_before", "rows_after",
                        F.expr("rows_before <> rows_after or old <> now").alias("changed")))
        out = rows if out is None else out.union(rows)
    return out


def refresh_after_load(store: EventStore, gold: MonthlyMarts, data_dir: str, run_dir: str) -> DataFrame:
    """Load all landed batches, then bring the marts up to date; returns what ``compare_months`` finds."""
    spark = store.spark
    before = {mart: spark.createDataFrame(gold.months(mart).collect(), "month date, run string, rows long, digest string")
              for mart in marts.MART_GRAINS}  # one row a month, kept because the months are about to change
    loaded = load_all(store, data_dir, run_dir)
    rewrite_months(store, gold, affected_months(store, {log: load for log, (load, _) in loaded.items()}))
    return compare_months(before, gold)


def refresh_changed_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the marts from the stored logs, load the landed batches and rewrite the months they affect."""
    run = shared_dir(spark, "monthly-marts")
    store, gold = open_store(spark, os.path.join(run, "store"), data_dir), MonthlyMarts(spark, os.path.join(run, "gold"))
    build_all_months(store, gold)
    return refresh_after_load(store, gold, data_dir, os.path.join(run, "load"))
