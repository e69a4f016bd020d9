"""Analyses of the invoice lifecycle, retries and churn signals."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from subledger.functions import div_or_null, payload_flag, utc_month
from subledger.operators.marts import ATTEMPTED, FAILED, INVOICE_CREATED, SUCCEEDED, invoice_payment_facts
from subledger.operators.measures import first_invoice_rows
from subledger.operators.prepare import PLAN_PRICE_USD


def invoice_payment_status(billing: DataFrame, payments: DataFrame) -> DataFrame:
    """One lifecycle row per invoice seen in billing or payments: open, paid, failed or recovered.

    Both sides are aggregated by invoice_id, so the full outer join lines up
    two frames already partitioned on the join key.
    """
    bill = first_invoice_rows(billing)
    pay = invoice_payment_facts(payments)
    j = bill.join(pay, "invoice_id", "full")
    s = F.coalesce(F.col("succeeded"), F.lit(0)).cast(T.IntegerType())
    f = F.coalesce(F.col("failed"), F.lit(0)).cast(T.IntegerType())
    status = (F.when((s == 1) & (f == 1), "recovered").when(s == 1, "paid")
              .when(f == 1, "failed").otherwise("open"))
    return j.select("invoice_id", "invoice_month", "plan_id", "amount_usd",
                    F.coalesce(F.col("invoice_created_rows"), F.lit(0)).cast(T.LongType()).alias("invoice_created_rows"),
                    s.alias("has_success"), f.alias("has_failure"),
                    F.col("max_attempt").cast(T.IntegerType()).alias("max_attempt"), status.alias("status"))


def retry_recovery_monthly(payments: DataFrame) -> DataFrame:
    """Per month of first attempt: invoices attempted, first attempts failed, and those a later retry rescued."""
    name = F.col("event_name")
    per_inv = payments.where(name.isin(ATTEMPTED, SUCCEEDED)).groupBy("invoice_id").agg(
        F.min(F.when(name == ATTEMPTED, F.struct("attempt_number", "event_ts", "event_id", "status"))).alias("first"),
        F.max(name == SUCCEEDED).alias("paid"))
    first_failed = F.lower(F.btrim(F.col("first.status"), F.lit(" "))) == "failed"
    rows = per_inv.where(F.col("first").isNotNull()).select(
        utc_month("first.event_ts").alias("month"), first_failed.alias("ff"), F.col("paid"))
    agg = rows.groupBy("month").agg(
        F.count(F.lit(1)).alias("invoices_attempted"),
        F.count_if(F.col("ff")).alias("first_attempt_failed"),
        F.count_if(F.col("ff") & F.col("paid")).alias("rescued_by_retry"))
    return agg.select("month", "invoices_attempted", "first_attempt_failed", "rescued_by_retry",
                      div_or_null("rescued_by_retry", "first_attempt_failed").alias("masked_share"))


def _ranked_top(df: DataFrame, order: list[F.Column], k: int, columns: list[str]) -> DataFrame:
    """The first k rows in a total order, numbered 1..k.

    ``orderBy().limit()`` runs as a distributed top-k (each task keeps k
    rows); numbering then touches at most k rows.
    """
    top = df.orderBy(*order).limit(k)
    w = Window.orderBy(*order)
    return top.select(F.row_number().over(w).cast(T.IntegerType()).alias("rank"), *columns)


def most_affected_plan_months(plan_reliability: DataFrame, k: int = 10) -> DataFrame:
    """The k plan-months with the highest payment failure fraction."""
    order = [F.col("failure_rate_pct").desc_nulls_last(), F.col("failed_invoices").desc_nulls_last(),
             F.col("month").asc_nulls_last(), F.col("plan_id").asc_nulls_last()]
    return _ranked_top(plan_reliability, order, k, ["month", "plan_id", "invoices", "failed_invoices", "failure_rate_pct"])


def failure_then_engagement_change(customer_360: DataFrame) -> DataFrame:
    """Sessions in each customer-month with a payment failure against sessions the next calendar month.

    The mart holds one row per customer and month, so the next month is the
    customer's next row, if that is the next calendar month.
    """
    w = Window.partitionBy("customer_id").orderBy("month")
    follows = F.lead("month").over(w) == F.add_months("month", 1)
    later = F.coalesce(F.when(follows, F.lead("sessions").over(w)), F.lit(0)).cast(T.LongType())
    return customer_360.select("month", "customer_id", "failed_invoices", "sessions", later.alias("sessions_next_month")) \
        .where("failed_invoices > 0").withColumn("session_change", F.col("sessions_next_month") - F.col("sessions"))


def failure_cancel_association(customer_360: DataFrame) -> DataFrame:
    """Customer-months by (had_failure, had_cancel) with the cancel rate within each failure group."""
    agg = customer_360.groupBy((F.col("failed_invoices") > 0).alias("had_failure"),
                     (F.col("has_cancel_intent") == 1).alias("had_cancel")).agg(
        F.count(F.lit(1)).alias("customer_months"))
    w = Window.partitionBy("had_failure")
    in_group = F.sum("customer_months").over(w)
    cancelled = F.sum(F.when(F.col("had_cancel"), F.col("customer_months")).otherwise(0)).over(w)
    return agg.select("had_failure", "had_cancel", "customer_months",
                      div_or_null(cancelled, in_group).alias("cancel_rate"))


def top_risk_customers(segments: DataFrame, k: int = 20) -> DataFrame:
    """The k customers with the most high-risk months, then failed events, then cancel months."""
    per = segments.groupBy("customer_id").agg(
        F.count_if(F.col("segment") == "high").alias("high_months"),
        F.sum("failed_invoices").cast(T.LongType()).alias("failed_events"),
        F.count_if(F.col("has_cancel_intent") == 1).alias("cancel_months"))
    order = [F.col("high_months").desc(), F.col("failed_events").desc(),
             F.col("cancel_months").desc(), F.col("customer_id").asc_nulls_last()]
    return _ranked_top(per, order, k, ["customer_id", "high_months", "failed_events", "cancel_months"])


def payment_recovery_lag(billing: DataFrame, payments: DataFrame) -> DataFrame:
    """How long retries take to rescue revenue: per invoice month and plan, recovered invoices and
    the hours from the first failed terminal event to the first success after it.

    An invoice counts as recovered when its first success comes after its first
    failure.  Month and plan come from the invoice's first invoice_created row
    (NULL when there is none).  One aggregation per invoice, joined to the
    invoice rows on the same key.
    """
    name = F.col("event_name")
    per_inv = (payments.where(name.isin(SUCCEEDED, "payment_failed")).groupBy("invoice_id")
               .agg(F.min(F.when(name == "payment_failed", F.col("event_ts"))).alias("first_fail"),
                    F.min(F.when(name == SUCCEEDED, F.col("event_ts"))).alias("first_success")))
    recovered = per_inv.where(F.col("first_success") > F.col("first_fail")).select(
        "invoice_id",
        ((F.unix_micros("first_success") - F.unix_micros("first_fail")).cast(T.DoubleType()) / F.lit(3.6e9))
        .alias("lag_hours"))
    rows = recovered.join(first_invoice_rows(billing), "invoice_id", "left")
    return rows.groupBy(F.col("invoice_month").alias("month"), "plan_id").agg(
        F.count(F.lit(1)).alias("recovered_invoices"),
        F.avg("lag_hours").alias("avg_lag_hours"),
        F.max("lag_hours").alias("max_lag_hours"))


def cohort_retention(billing: DataFrame) -> DataFrame:
    """Share of each first-invoice-month cohort of customers invoiced again n months later.

    A customer's cohort is the month of their first invoice_created row; a
    customer is retained at offset n when they have an invoice_created row in
    cohort + n months.  Customer-months are aggregated first, so joins and
    counts run on one row per customer-month.
    """
    inv = (billing.where((F.col("event_name") == "invoice_created") & F.col("customer_id").isNotNull())
           .select("customer_id", utc_month("event_ts").alias("month")).distinct())
    cohorts = inv.groupBy("customer_id").agg(F.min("month").alias("cohort_month"))
    sized = cohorts.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_customers"))
    active = inv.join(cohorts, "customer_id").select(
        "cohort_month", F.months_between("month", "cohort_month").cast(T.IntegerType()).alias("months_since"))
    kept = active.groupBy("cohort_month", "months_since").agg(F.count(F.lit(1)).alias("retained_customers"))
    return kept.join(sized, "cohort_month").select(
        "cohort_month", "months_since", "cohort_customers", "retained_customers",
        div_or_null("retained_customers", "cohort_customers").alias("retention_rate"))


def plan_change_revenue(changes: DataFrame) -> DataFrame:
    """Monthly recurring revenue gained and lost per month and pair of plans.

    An event sent again, under another event_id or loaded at another time, is one change.
    Plans count without case and surrounding spaces; an unknown plan costs as much as BASIC.
    """
    plans = {c: F.btrim(F.upper(c), F.lit(" ")) for c in ("plan_id", "old_plan_id", "new_plan_id")}
    once = (changes.withColumns(plans).where("old_plan_id <> '' and new_plan_id <> '' and old_plan_id <> new_plan_id")
            .drop("event_id", "ingested_ts").distinct())
    prices = F.create_map(*[F.lit(x) for plan in PLAN_PRICE_USD.items() for x in plan])

    def price(plan: str) -> F.Column:
        return F.coalesce(F.try_element_at(prices, F.col(plan)), F.lit(PLAN_PRICE_USD["BASIC"])).cast("decimal(12,2)")

    pairs = once.groupBy(utc_month("event_ts").alias("month"), "old_plan_id", "new_plan_id").agg(
        F.count(F.lit(1)).alias("plan_changes"), F.count_distinct("customer_id").alias("customers"))
    moved = F.col("plan_changes").cast("decimal(18,0)") * (price("new_plan_id") - price("old_plan_id"))
    return pairs.withColumn("revenue_change_usd", moved.cast("decimal(22,2)"))


def revenue_change_drivers(billing: DataFrame) -> DataFrame:
    """Each month's invoiced revenue and the five parts of its change from the calendar month before.

    One row per calendar month from the first to the last with invoices.  A customer's months are
    compared with each other only; a month without an invoice puts the revenue before it under lost.
    """
    month = F.col("month")
    per = billing.where("event_name = 'invoice_created'").groupBy("customer_id", utc_month("event_ts").alias("month")).agg(
        F.coalesce(F.sum("amount_usd"), F.lit(0)).cast("decimal(22,2)").alias("usd"))
    w = Window.partitionBy("customer_id").orderBy("month")
    per = per.select("month", "usd", F.lag("month").over(w).alias("before"), F.lag("usd").over(w).alias("usd_before"),
                     F.lead("month").over(w).alias("after"))
    in_row = F.col("before") == F.add_months("month", -1)
    change = F.when(in_row, F.col("usd") - F.col("usd_before"))
    parts = {"revenue_usd": F.col("usd"), "new_usd": F.when(F.col("before").isNull(), F.col("usd")),
             "returning_usd": F.when(~in_row, F.col("usd")), "growing_usd": F.when(change > 0, change),
             "shrinking_usd": F.when(change < 0, change), "lost_usd": F.lit(None)}
    names = list(parts)

    def row(at: F.Column, billed: bool, values: dict[str, F.Column]) -> F.Column:
        return F.struct(at.alias("month"), F.lit(billed).alias("billed"),
                        *[values.get(c, F.lit(None)).cast("decimal(23,2)").alias(c) for c in names])

    gone = F.col("after").isNull() | (F.col("after") > F.add_months("month", 1))
    rows = F.array_compact(F.array(row(month, True, parts), F.when(gone, row(F.add_months("month", 1), False, {"lost_usd": -F.col("usd")}))))
    monthly = per.select(F.inline(rows)).groupBy("month").agg(F.max("billed").alias("billed"), *[F.sum(c).alias(c) for c in names])
    # From here on there is one row per month.
    monthly = monthly.withColumn("last", F.max(F.when(F.col("billed"), month)).over(Window.partitionBy())).where("month <= last")
    until = F.coalesce(F.add_months(F.lead("month").over(Window.orderBy("month")), -1), month)
    filled = monthly.select("*", until.alias("until")).select(
        "*", F.explode(F.sequence("month", "until", F.expr("interval 1 month"))).alias("at"))
    return filled.select(F.col("at").alias("month"), *[
        F.coalesce(F.when(F.col("at") == month, F.col(c)), F.lit(0)).cast("decimal(22,2)").alias(c) for c in names])


def reconcile_invoices(invoices: DataFrame, billing: DataFrame, payments: DataFrame) -> DataFrame:
    """One row per invoice and way in which the base table, the billing log and the payment log disagree on it.

    Both logs are reduced to one row per invoice in one aggregation before they meet the base table.
    Rows without an invoice_id are ignored.
    """
    outcome = F.when(F.col("event_name").isin("payment_succeeded", "payment_failed"), F.struct("event_ts", "event_id", "event_name"))
    seen = billing.where("event_name = 'invoice_created'").select("invoice_id", "amount_usd", F.lit(1).alias("billed"), F.lit(None).alias("outcome")) \
        .unionByName(payments.select("invoice_id", "amount_usd", F.lit(0).alias("billed"), outcome.alias("outcome"))) \
        .where("invoice_id is not null").groupBy("invoice_id").agg(
            F.sum("billed").alias("billed"), F.min("amount_usd").alias("low"), F.max("amount_usd").alias("high"),
            F.max("outcome")["event_name"].alias("outcome"))
    base = invoices.where("invoice_id is not null").select(
        "invoice_id", F.col("amount_usd").cast("decimal(12,2)").alias("amount_usd"),
        F.btrim(F.lower("final_status"), F.lit(" ")).alias("status"), F.lit(True).alias("known"))
    known, billed, outcome = F.col("known").isNotNull(), F.coalesce("billed", F.lit(0)), F.col("outcome")
    issues = {
        "not_in_base": ~known,
        "not_billed": known & (billed == 0),
        "billed_again": known & (billed > 1),
        "amount_differs": (F.col("low") != F.col("amount_usd")) | (F.col("high") != F.col("amount_usd")),
        "no_outcome": known & outcome.isNull(),
        "outcome_differs": F.col("status").isin("succeeded", "failed") & (outcome != F.concat(F.lit("payment_"), F.col("status"))),
    }
    found = F.array_compact(F.array(*[F.when(holds, F.lit(issue)) for issue, holds in issues.items()]))
    return base.join(seen, "invoice_id", "full").select("invoice_id", F.explode(found).alias("issue"), "amount_usd")


def revenue_leakage_monthly(billing: DataFrame, payments: DataFrame) -> DataFrame:
    """Where billed revenue ends up, per invoice month and plan: paid at once, after retries, lost, open or returned.

    Every invoice counts once, by its earliest invoice_created row, so events sent again change
    nothing.  ``returned_usd`` is the part of the paid amounts that the invoice's payload marks as refunded or charged back.
    """
    created = billing.where((F.col("event_name") == INVOICE_CREATED) & F.col("customer_id").isNotNull()
                            & F.col("invoice_id").isNotNull())
    # Payloads are read before the shuffle and never travel.
    first = F.min(F.struct("event_ts", "event_id", F.upper("plan_id").alias("plan_id"),
                           F.coalesce("amount_usd", F.lit(0)).cast(T.DecimalType(12, 2)).alias("amount_usd"),
                           (payload_flag("refund_flag") | payload_flag("chargeback_flag")).alias("returned")))
    invoices = created.groupBy("invoice_id").agg(first.alias("r")).select("invoice_id", "r.*")
    name = F.col("event_name")
    outcomes = payments.where(name.isin(SUCCEEDED, FAILED)).groupBy("invoice_id").agg(
        F.max(name == SUCCEEDED).alias("paid"), F.min(F.when(name == SUCCEEDED, F.col("attempt_number"))).alias("attempt"))
    fate = (F.when(F.col("paid").isNull(), "open").when(~F.col("paid"), "lost")
            .when(F.col("attempt") > 1, "retried").otherwise("first_try"))
    rows = invoices.join(outcomes, "invoice_id", "left").withColumn("fate", fate)

    def usd(condition, column: str):
        return F.sum(F.when(condition, F.col("amount_usd")).otherwise(0)).cast(T.DecimalType(22, 2)).alias(column)

    return rows.groupBy(utc_month("event_ts").alias("month"), "plan_id").agg(
        usd(F.lit(True), "billed_usd"), *[usd(F.col("fate") == f, f"{f}_usd") for f in ("first_try", "retried", "lost", "open")],
        usd(F.col("fate").isin("first_try", "retried") & F.col("returned"), "returned_usd"))
