"""Gold marts: monthly aggregates over the silver views.

Every mart takes silver DataFrames (see ``staging``) and returns a
DataFrame at its stated grain.  Shapes are chosen for one shuffle per
business key: usage, revenue and payment facts are unioned as narrow rows
and aggregated once instead of being full-outer-joined, and per-invoice
facts are gathered with a single ``groupBy(invoice_id)``.  Aggregations are
partial (map-side) so a customer holding a large share of events does not
load one task with its raw rows.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from subledger.functions import bool_flag, div_or_null, half_up, payload_reason, utc_month

INVOICE_CREATED = "invoice_created"
ATTEMPTED, SUCCEEDED, FAILED = "payment_attempted", "payment_succeeded", "payment_failed"
SESSION, FEATURE, CANCEL = "session_started", "feature_used", "cancel_intent"

MART_GRAINS = {
    "mart_revenue_monthly": ["month", "plan_id"],
    "mart_payment_reliability": ["month"],
    "mart_payment_reliability_plan_monthly": ["month", "plan_id"],
    "mart_failure_reason_monthly": ["month_start", "failure_reason"],
    "mart_engagement": ["month", "customer_id"],
    "mart_customer_360": ["month", "customer_id"],
    "mart_failure_to_churn_signal": ["month", "customer_id"],
}


def mean2(total: F.Column, n: F.Column, precision: int) -> F.Column:
    """Exact mean rounded half away from zero to 2 places, in whole cents; NULL when n is 0."""
    whole = T.DecimalType(38, 0)
    twice = (F.abs(total.cast(T.DecimalType(30, 2))) * 200).cast(whole) + n.cast(whole)
    parts = (n * 2).cast(whole)
    cents = ((twice - twice % parts) / parts).cast(whole) * F.when(total < 0, -1).otherwise(1)
    return F.when(n > 0, (cents.cast(T.DecimalType(30, 0)) * F.lit(Decimal("0.01"))).cast(T.DecimalType(precision, 2)))


def mart_revenue_monthly(billing: DataFrame) -> DataFrame:
    """Invoiced revenue per (month, plan): distinct invoiced customers, billed sum, mean invoice amount."""
    inv = (billing.where((F.col("event_name") == INVOICE_CREATED) & F.col("customer_id").isNotNull())
           .select(utc_month("event_ts").alias("month"), "plan_id", "customer_id", "amount_usd"))
    agg = inv.groupBy("month", "plan_id").agg(
        F.count_distinct("customer_id").alias("paying_customers"),
        F.sum("amount_usd").alias("revenue_usd"),
        F.count("amount_usd").alias("_n"))
    return agg.select("month", "plan_id", "paying_customers",
                      F.col("revenue_usd").cast(T.DecimalType(22, 2)).alias("revenue_usd"),
                      mean2(F.col("revenue_usd"), F.col("_n"), 12).alias("arpu_usd"))


def invoice_payment_facts(payments: DataFrame) -> DataFrame:
    """Per invoice over all months: any success, any failure, highest attempted number.

    One partial aggregation keyed by invoice_id; later joins on invoice_id
    reuse its partitioning.
    """
    name = F.col("event_name")
    return payments.groupBy("invoice_id").agg(
        F.max(bool_flag(name == SUCCEEDED)).alias("succeeded"),
        F.max(bool_flag(name == FAILED)).alias("failed"),
        F.max(F.when(name == ATTEMPTED, F.col("attempt_number"))).alias("max_attempt"))


def mart_payment_reliability(payments: DataFrame) -> DataFrame:
    """Monthly outcomes over (event month, invoice) pairs with terminal events.

    One ``groupBy(invoice_id)`` gathers the invoice's all-time highest
    attempt and the set of (month, outcome) terminal facts (bounded by two
    per month, however often a row repeats); the per-(month, invoice) flags
    then aggregate within that partitioning, and only month-sized partials
    cross the final shuffle.
    """
    name = F.col("event_name")
    terminal = name.isin(SUCCEEDED, FAILED)
    per_invoice = payments.where(name.isin(ATTEMPTED, SUCCEEDED, FAILED)).groupBy("invoice_id").agg(
        F.max(F.when(name == ATTEMPTED, F.col("attempt_number"))).alias("max_attempt"),
        F.collect_set(F.when(terminal, F.struct(utc_month("event_ts").alias("month"),
                                                 (name == SUCCEEDED).alias("s")))).alias("terms"))
    pairs = (per_invoice.select("invoice_id", "max_attempt", F.explode("terms").alias("t"))
             .groupBy("invoice_id", F.col("t.month").alias("month"))
             .agg(F.max(bool_flag(F.col("t.s"))).alias("succeeded"),
                  F.max(bool_flag(~F.col("t.s"))).alias("failed"),
                  F.max("max_attempt").alias("max_attempt")))
    agg = pairs.groupBy("month").agg(
        F.count(F.lit(1)).alias("invoices"),
        F.sum("succeeded").cast(T.LongType()).alias("succeeded_invoices"),
        F.sum("failed").cast(T.LongType()).alias("failed_invoices"),
        F.sum("max_attempt").alias("_att_sum"),
        F.count("max_attempt").alias("_att_n"))
    return agg.select("month", "invoices", "succeeded_invoices", "failed_invoices",
                      div_or_null("failed_invoices", "invoices").alias("failure_rate_pct"),
                      mean2(F.col("_att_sum"), F.col("_att_n"), 10).alias("avg_attempts"))


def invoice_rows(billing: DataFrame) -> DataFrame:
    """invoice_created rows with customer, invoice and plan present: month, upper-cased plan."""
    return (billing.where((F.col("event_name") == INVOICE_CREATED) & F.col("customer_id").isNotNull()
                          & F.col("invoice_id").isNotNull() & F.col("plan_id").isNotNull())
            .select("invoice_id", utc_month("event_ts").alias("month"),
                    F.upper("plan_id").alias("plan_id")))


def mart_payment_reliability_plan_monthly(billing: DataFrame, payments: DataFrame) -> DataFrame:
    """Lifetime payment outcome of each invoice, attributed to its invoice_created month and plan."""
    facts = invoice_payment_facts(payments).where((F.col("succeeded") == 1) | (F.col("failed") == 1))
    rows = invoice_rows(billing).join(facts, "invoice_id", "inner")
    agg = rows.groupBy("month", "plan_id").agg(
        F.count(F.lit(1)).alias("invoices"),
        F.sum("succeeded").cast(T.LongType()).alias("succeeded_invoices"),
        F.sum("failed").cast(T.LongType()).alias("failed_invoices"),
        F.sum("max_attempt").alias("_att_sum"),
        F.count("max_attempt").alias("_att_n"))
    return agg.select("month", "plan_id", "invoices", "succeeded_invoices", "failed_invoices",
                      div_or_null("failed_invoices", "invoices").alias("failure_rate_pct"),
                      mean2(F.col("_att_sum"), F.col("_att_n"), 10).alias("avg_attempts"))


def mart_failure_reason_monthly(payments: DataFrame) -> DataFrame:
    """Distinct failed invoices per (month, payload reason) against all terminal invoices of the month.

    One aggregation per (month, invoice) gathers the invoice's set of failure
    reasons that month (a handful at most, however often a row repeats);
    both the month totals and the per-reason counts are then counts of those
    rows, so the log is scanned once.
    """
    name = F.col("event_name")
    per_pair = (payments.where(name.isin(SUCCEEDED, FAILED))
                .groupBy(utc_month("event_ts").alias("month_start"), "invoice_id")
                .agg(F.collect_set(F.when(name == FAILED, payload_reason("raw_payload"))).alias("reasons")))
    # A NULL beside an invoice's reasons counts the invoice itself; from here on there is one row per month and reason.
    counts = (per_pair.select("month_start", F.explode(F.concat("reasons", F.array(F.lit(None).cast("string")))).alias("failure_reason"))
              .groupBy("month_start", "failure_reason").agg(F.count(F.lit(1)).alias("failed_invoices")))
    total = F.max(F.when(F.col("failure_reason").isNull(), F.col("failed_invoices"))).over(Window.partitionBy("month_start"))
    return (counts.withColumn("total_invoices", total).where("failure_reason is not null")
            .select("month_start", "failure_reason", "failed_invoices", "total_invoices",
                    div_or_null("failed_invoices", "total_invoices").alias("failure_rate_pct")))


def _usage_counts(product: DataFrame) -> DataFrame:
    name = F.col("event_name")
    return (product.where(F.col("customer_id").isNotNull())
            .groupBy(utc_month("event_ts").alias("month"), "customer_id")
            .agg(F.count_if(name == SESSION).alias("sessions"),
                 F.count_if(name == FEATURE).alias("feature_actions"),
                 F.max(bool_flag(name == CANCEL)).alias("has_cancel_intent")))


def mart_engagement(product: DataFrame) -> DataFrame:
    """Sessions, feature uses and a cancel flag per customer-month with any usage (one scan, one aggregate)."""
    return (_usage_counts(product)
            .where(F.col("sessions") + F.col("feature_actions") > 0)
            .select("month", "customer_id", "sessions", "feature_actions", "has_cancel_intent"))


def mart_customer_360(billing: DataFrame, payments: DataFrame, product: DataFrame) -> DataFrame:
    """Revenue, terminal payment events, attempt numbers and usage per customer-month.

    The three logs are projected to one narrow shape, unioned and aggregated
    once on (month, customer_id).
    """
    dec0 = F.lit(None).cast(T.DecimalType(12, 2))
    zero = F.lit(0).cast(T.IntegerType())
    null_int = F.lit(None).cast(T.IntegerType())
    pname = F.col("event_name")
    bill = (billing.where((F.col("event_name") == INVOICE_CREATED) & F.col("customer_id").isNotNull())
            .select(utc_month("event_ts").alias("month"), "customer_id",
                    F.col("amount_usd").alias("amount"), zero.alias("succ"), zero.alias("fail"),
                    null_int.alias("attempt"), zero.alias("sess"), zero.alias("feat"), zero.alias("cancel")))
    pay = (payments.where(pname.isin(ATTEMPTED, SUCCEEDED, FAILED) & F.col("customer_id").isNotNull())
           .select(utc_month("event_ts").alias("month"), "customer_id", dec0.alias("amount"),
                   bool_flag(pname == SUCCEEDED).alias("succ"), bool_flag(pname == FAILED).alias("fail"),
                   F.when(pname == ATTEMPTED, F.col("attempt_number")).alias("attempt"),
                   zero.alias("sess"), zero.alias("feat"), zero.alias("cancel")))
    prod = (product.where(F.col("customer_id").isNotNull())
            .select(utc_month("event_ts").alias("month"), "customer_id", dec0.alias("amount"),
                    zero.alias("succ"), zero.alias("fail"), null_int.alias("attempt"),
                    bool_flag(pname == SESSION).alias("sess"), bool_flag(pname == FEATURE).alias("feat"),
                    bool_flag(pname == CANCEL).alias("cancel")))
    agg = bill.unionByName(pay).unionByName(prod).groupBy("month", "customer_id").agg(
        F.sum("amount").alias("_rev"),
        F.sum("succ").cast(T.LongType()).alias("succeeded_invoices"),
        F.sum("fail").cast(T.LongType()).alias("failed_invoices"),
        F.sum("attempt").alias("_att_sum"), F.count("attempt").alias("_att_n"),
        F.sum("sess").cast(T.LongType()).alias("sessions"),
        F.sum("feat").cast(T.LongType()).alias("feature_actions"),
        F.max("cancel").cast(T.IntegerType()).alias("has_cancel_intent"))
    terminal = F.col("succeeded_invoices") + F.col("failed_invoices")
    rate = F.when(terminal > 0, half_up(
        F.col("failed_invoices").cast(T.DecimalType(20, 0)) * F.lit(100) / terminal.cast(T.DecimalType(20, 0)),
        2, 10))
    return agg.select(
        "month", "customer_id",
        F.coalesce(F.col("_rev"), F.lit(0)).cast(T.DecimalType(22, 2)).alias("revenue_usd"),
        "succeeded_invoices", "failed_invoices", rate.alias("payment_failure_rate_pct"),
        F.coalesce(mean2(F.col("_att_sum"), F.col("_att_n"), 10),
                   F.lit(1).cast(T.DecimalType(10, 2))).alias("avg_attempt_number"),
        "sessions", "feature_actions", "has_cancel_intent")


def mart_failure_to_churn_signal(payments: DataFrame, product: DataFrame) -> DataFrame:
    """Failed payment events beside cancel intents per customer-month, flagging months with both."""
    fails = (payments.where((F.col("event_name") == FAILED) & F.col("customer_id").isNotNull())
             .select(utc_month("event_ts").alias("month"), "customer_id",
                     F.lit(1).alias("f"), F.lit(0).alias("c")))
    cancels = (product.where((F.col("event_name") == CANCEL) & F.col("customer_id").isNotNull())
               .select(utc_month("event_ts").alias("month"), "customer_id",
                       F.lit(0).alias("f"), F.lit(1).alias("c")))
    agg = fails.unionByName(cancels).groupBy("month", "customer_id").agg(
        F.sum("f").cast(T.LongType()).alias("failed_invoices"),
        F.sum("c").cast(T.LongType()).alias("cancel_intents"))
    return agg.select("month", "customer_id", "failed_invoices", "cancel_intents",
                      bool_flag((F.col("failed_invoices") > 0) & (F.col("cancel_intents") > 0))
                      .alias("failure_and_cancel_same_month"))


def build_marts(billing_stg: DataFrame, payment_stg: DataFrame, product_stg: DataFrame) -> dict[str, DataFrame]:
    """All seven marts from the three silver views, keyed by mart name."""
    return {
        "mart_revenue_monthly": mart_revenue_monthly(billing_stg),
        "mart_payment_reliability": mart_payment_reliability(payment_stg),
        "mart_payment_reliability_plan_monthly": mart_payment_reliability_plan_monthly(billing_stg, payment_stg),
        "mart_failure_reason_monthly": mart_failure_reason_monthly(payment_stg),
        "mart_engagement": mart_engagement(product_stg),
        "mart_customer_360": mart_customer_360(billing_stg, payment_stg, product_stg),
        "mart_failure_to_churn_signal": mart_failure_to_churn_signal(payment_stg, product_stg),
    }
