"""Dashboard measures derived from the marts and logs.

Distinct counts and rates are recomputed from their parts: summing monthly
distinct counts or averaging monthly rates would give wrong totals.
Window functions here only ever span small, bounded sets (the months of one
mart, the plans of one month, one row per failure reason), so a window over
a whole frame of per-reason rows is cheaper than recomputing it for a total.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from subledger.functions import div_or_null, half_up, payload_reason, utc_month
from subledger.operators.marts import FAILED, INVOICE_CREATED, SUCCEEDED, invoice_payment_facts


def executive_kpis(billing: DataFrame, payments: DataFrame, customer_360: DataFrame) -> DataFrame:
    """One row of headline measures: revenue, invoiced customers, failure rate, attempts, cancel rate.

    Each measure is a global aggregate.  The three one-row aggregates are
    unioned, each filling its own columns, and folded into one row with
    ``max``: one job, every aggregate computed once, no join.
    """
    out = ["total_revenue_usd", "paying_customers", "payment_failure_rate", "avg_payment_attempts",
           "cancel_intent_rate"]
    types = [T.DecimalType(22, 2), T.LongType(), T.DoubleType(), T.DoubleType(), T.DoubleType()]

    def fill(df: DataFrame, given: dict[str, F.Column]) -> DataFrame:
        return df.select(*[(given[c] if c in given else F.lit(None)).cast(t).alias(c) for c, t in zip(out, types)])

    inv = billing.where((F.col("event_name") == INVOICE_CREATED) & F.col("customer_id").isNotNull())
    bill = fill(inv.agg(F.sum("amount_usd").alias("r"), F.count_distinct("customer_id").alias("c")),
                {"total_revenue_usd": F.col("r"), "paying_customers": F.col("c")})
    facts = invoice_payment_facts(payments).where((F.col("succeeded") == 1) | (F.col("failed") == 1))
    pay = fill(facts.agg(F.count(F.lit(1)).alias("n"), F.sum("failed").alias("f"),
                         F.avg(F.col("max_attempt").cast(T.DoubleType())).alias("a")),
               {"payment_failure_rate": div_or_null("f", "n"), "avg_payment_attempts": F.col("a")})
    cust = fill(customer_360.groupBy("customer_id").agg(F.max("has_cancel_intent").alias("c"))
                .agg(F.count(F.lit(1)).alias("n"), F.sum("c").alias("c")),
                {"cancel_intent_rate": div_or_null("c", "n")})
    return bill.unionByName(pay).unionByName(cust).agg(*[F.max(c).alias(c) for c in out])


def revenue_trend(revenue_monthly: DataFrame) -> DataFrame:
    """Each plan-month's revenue with the month total and the plan's share of it."""
    w = Window.partitionBy("month")
    total = F.sum("revenue_usd").over(w)
    return revenue_monthly.select("month", "plan_id", "revenue_usd",
                     total.cast(T.DecimalType(22, 2)).alias("month_revenue_usd"),
                     F.when(total != 0, div_or_null(F.col("revenue_usd"), total)).alias("plan_share"))


def reliability_trend(reliability: DataFrame) -> DataFrame:
    """Monthly failure fraction and attempts with the change from the previous month present.

    The window orders the monthly mart (one row per month, a bounded set).
    """
    w = Window.orderBy("month")
    return reliability.select(
        "month", "failure_rate_pct", "avg_attempts",
        (F.col("failure_rate_pct") - F.lag("failure_rate_pct").over(w)).alias("failure_rate_change"),
        (F.col("avg_attempts") - F.lag("avg_attempts").over(w)).cast(T.DecimalType(11, 2))
        .alias("avg_attempts_change"))


def failure_rate_by_plan(plan_reliability: DataFrame) -> DataFrame:
    """Failure fraction per plan from summed counts."""
    agg = plan_reliability.groupBy("plan_id").agg(F.sum("invoices").alias("invoices"),
                                    F.sum("failed_invoices").alias("failed_invoices"))
    return agg.select("plan_id", "invoices", "failed_invoices",
                      div_or_null("failed_invoices", "invoices").alias("failure_rate"))


def failure_reason_breakdown(reason_monthly: DataFrame) -> DataFrame:
    """Failed invoices per normalized reason over all months and each reason's share of failures."""
    agg = reason_monthly.groupBy("failure_reason").agg(F.sum("failed_invoices").alias("failed_invoices"))
    total = F.sum("failed_invoices").over(Window.partitionBy())
    return agg.select("failure_reason", "failed_invoices",
                      div_or_null(F.col("failed_invoices"), total).alias("failure_share"))


def engagement_trend(engagement: DataFrame) -> DataFrame:
    """Active customers, sessions and feature actions per month."""
    return engagement.groupBy("month").agg(
        F.count(F.lit(1)).alias("active_customers"),
        F.sum("sessions").cast(T.LongType()).alias("sessions"),
        F.sum("feature_actions").cast(T.LongType()).alias("feature_actions"))


def customer_risk_segments(customer_360: DataFrame) -> DataFrame:
    """high: a failure and a cancel intent in the month; medium: one of them; low: neither."""
    f = F.col("failed_invoices") > 0
    c = F.col("has_cancel_intent") == 1
    seg = F.when(f & c, "high").when(f | c, "medium").otherwise("low")
    return customer_360.select("month", "customer_id", "failed_invoices", "has_cancel_intent", seg.alias("segment"))


def cancel_intent_rate_monthly(customer_360: DataFrame) -> DataFrame:
    """Share of the month's active customers with a cancel intent."""
    agg = customer_360.groupBy("month").agg(F.count(F.lit(1)).alias("customers"),
                                  F.count_if(F.col("has_cancel_intent") == 1).alias("with_cancel_intent"))
    return agg.select("month", "customers", "with_cancel_intent",
                      div_or_null("with_cancel_intent", "customers").alias("cancel_intent_rate"))


def first_invoice_rows(billing: DataFrame) -> DataFrame:
    """Each invoice once, from its earliest invoice_created row (ties by least event_id).

    ``min`` over a struct is a partial aggregate, so a repeated invoice never
    gathers its rows in one task.
    """
    inv = billing.where((F.col("event_name") == INVOICE_CREATED) & F.col("customer_id").isNotNull()
                        & F.col("invoice_id").isNotNull())
    first = F.min(F.struct("event_ts", "event_id", F.upper("plan_id").alias("plan_id"), "amount_usd"))
    return (inv.groupBy("invoice_id").agg(first.alias("r"), F.count(F.lit(1)).alias("invoice_created_rows"))
            .select("invoice_id", utc_month("r.event_ts").alias("invoice_month"),
                    F.col("r.plan_id").alias("plan_id"), F.col("r.amount_usd").alias("amount_usd"),
                    "invoice_created_rows"))


def unrecovered_invoices(payments: DataFrame) -> DataFrame:
    """Invoices with a failed terminal event and never a successful one, in any month."""
    return (invoice_payment_facts(payments)
            .where((F.col("failed") == 1) & (F.col("succeeded") == 0)).select("invoice_id"))


def recoverable_revenue(billing: DataFrame, payments: DataFrame, rate: float = 1.0) -> DataFrame:
    """Failed-and-never-paid invoice amounts per invoice month and plan, times a recovery rate."""
    rows = first_invoice_rows(billing).join(unrecovered_invoices(payments), "invoice_id", "left_semi")
    agg = rows.groupBy(F.col("invoice_month").alias("month"), "plan_id").agg(
        F.count(F.lit(1)).alias("failed_invoices"),
        F.sum("amount_usd").cast(T.DecimalType(22, 2)).alias("failed_amount_usd"))
    rate_lit = F.lit(str(rate)).cast(T.DecimalType(20, 10))
    return agg.select("month", "plan_id", "failed_invoices", "failed_amount_usd",
                      half_up(F.col("failed_amount_usd") * rate_lit, 2, 22).alias("recoverable_usd"))


def recoverable_revenue_by_reason(billing: DataFrame, payments: DataFrame) -> DataFrame:
    """Unrecovered failed amounts per reason of each invoice's latest failed event, ranked.

    One aggregation per invoice yields both outcome flags and the latest
    failed event's reason (parsed before the shuffle, so payloads never
    travel); it joins the first invoice_created rows on the shared key.
    """
    name = F.col("event_name")
    last_fail = F.max(F.when(name == FAILED, F.struct("event_ts", "event_id",
                                                      payload_reason("raw_payload").alias("reason"))))
    per_inv = (payments.where(name.isin(SUCCEEDED, FAILED)).groupBy("invoice_id")
               .agg(F.max(name == SUCCEEDED).alias("paid"), last_fail.alias("last"))
               .where(~F.col("paid") & F.col("last").isNotNull())
               .select("invoice_id", F.col("last.reason").alias("failure_reason")))
    rows = first_invoice_rows(billing).join(per_inv, "invoice_id", "inner")
    agg = rows.groupBy("failure_reason").agg(
        F.count(F.lit(1)).alias("failed_invoices"),
        F.sum("amount_usd").cast(T.DecimalType(22, 2)).alias("failed_amount_usd"))
    total = F.sum("failed_amount_usd").over(Window.partitionBy())
    w = Window.orderBy(F.col("failed_amount_usd").desc_nulls_last(), F.col("failure_reason").asc())
    return agg.select(F.row_number().over(w).cast(T.IntegerType()).alias("rank"), "failure_reason",
                      "failed_invoices", "failed_amount_usd",
                      F.when(total != 0, div_or_null(F.col("failed_amount_usd"), total)).alias("amount_share"))
