"""Figures over time that monthly marts can't give: any period, any past closing date, and the plan in force on the day."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from subledger.functions import div_or_null, utc_date, utc_month
from subledger.operators.marts import ATTEMPTED, FAILED, INVOICE_CREATED, SUCCEEDED, mean2


def _months(first: F.Column | str, last: F.Column | str) -> F.Column:
    """The first days of all calendar months from one to another."""
    return F.sequence(first, last, F.expr("interval 1 month"))


def invoiced_gaps(billing: DataFrame) -> DataFrame:
    """How many customers were invoiced in ``month`` and last before that in ``before`` (null: never), per plan and in all.

    These counts answer a distinct count over any period, for a customer belongs to a period exactly if one of
    its months there has the month before it outside.  They can be stored: there are at most months x months rows a plan.
    """
    rows = billing.where((F.col("event_name") == INVOICE_CREATED) & F.col("customer_id").isNotNull())
    groups = F.array(F.struct(F.lit(False).alias("all_plans"), F.upper("plan_id").alias("plan_id")),
                     F.struct(F.lit(True).alias("all_plans"), F.lit(None).cast("string").alias("plan_id")))
    months = rows.select("customer_id", utc_month("event_ts").alias("month"), F.inline(groups)).distinct()
    past = Window.partitionBy("customer_id", "all_plans", "plan_id").orderBy("month")
    return (months.withColumn("before", F.lag("month").over(past))
            .groupBy("all_plans", "plan_id", "before", "month").agg(F.count(F.lit(1)).alias("customers")))


def paying_customers_any_period(gaps: DataFrame) -> DataFrame:
    """Distinct invoiced customers of every run of calendar months, from the counts of ``invoiced_gaps``.

    Returns from_month, to_month, all_plans, plan_id and paying_customers for periods with at least one customer.
    """
    everything = Window.partitionBy()  # as few rows as invoiced_gaps has
    spans = gaps.select("*", F.min("month").over(everything).alias("first"), F.max("month").over(everything).alias("last"))
    start = F.coalesce(F.add_months("before", 1), F.col("first"))
    joined = spans.select("*", F.explode(_months(start, "month")).alias("from_month")) \
        .groupBy("all_plans", "plan_id", "from_month", "month", "last").agg(F.sum("customers").alias("joined"))
    growing = Window.partitionBy("all_plans", "plan_id", "from_month").orderBy("month")
    until = F.coalesce(F.add_months(F.lead("month").over(growing), -1), F.col("last"))
    return joined.select("*", F.sum("joined").over(growing).alias("paying_customers"), until.alias("until")).select(
        "from_month", F.explode(_months("month", "until")).alias("to_month"), "all_plans", "plan_id", "paying_customers")


def figures_as_known(billing: DataFrame, payments: DataFrame) -> DataFrame:
    """Monthly revenue and payment reliability as a report of each past month end showed them.

    A row is known from the first month start after its ``ingested_ts``.  Every figure is kept as its changes
    per (month, closing date from which they are known), which are then summed up over closing dates; the logs are not read once per
    closing date.
    """
    known = F.add_months(utc_month("ingested_ts"), 1).alias("known")
    last = billing.select("ingested_ts").unionByName(payments.select("ingested_ts")).agg(F.max(known)).scalar()
    month, name = utc_month("event_ts").alias("month"), F.col("event_name")
    nothing = {"revenue_usd": "decimal(32,2)", "paying_customers": "long", "invoices": "long", "failed_invoices": "long",
               "attempts": "long", "attempted": "long"}

    def changes(df: DataFrame, **sums) -> DataFrame:
        return df.groupBy("month", "known").agg(*[sums.get(c, F.lit(None)).cast(t).alias(c) for c, t in nothing.items()])

    billed = (billing.where((name == INVOICE_CREATED) & F.col("customer_id").isNotNull())
              .groupBy(month, known, "customer_id").agg(F.sum("amount_usd").alias("usd")))
    seen_before = F.row_number().over(Window.partitionBy("month", "customer_id").orderBy("known")) > 1
    revenue = changes(billed.withColumn("new", F.when(seen_before, 0).otherwise(1)),
                      revenue_usd=F.sum("usd"), paying_customers=F.sum("new"))

    ended = name.isin(SUCCEEDED, FAILED)
    # A few rows per invoice, however often its events were sent.
    facts = payments.where(F.col("invoice_id").isNotNull() & (ended | (name == ATTEMPTED))).groupBy("invoice_id", known, month).agg(
        F.max(F.when(name == ATTEMPTED, F.col("attempt_number"))).alias("attempt"), F.max(ended).alias("ended"), F.max(name == FAILED).alias("failed"))
    outcomes = facts.where("ended").groupBy("invoice_id", "month").agg(
        F.min("known").alias("since"), F.min(F.when(F.col("failed"), F.col("known"))).alias("failed_since"))
    counted = changes(outcomes.withColumnRenamed("since", "known"), invoices=F.count(F.lit(1)))
    failures = changes(outcomes.where("failed_since is not null").withColumnRenamed("failed_since", "known"), failed_invoices=F.count(F.lit(1)))
    # An invoice's highest attempt counts in each month in which it ended, and rises as later attempts become known.
    attempts = facts.where("attempt is not null").groupBy("invoice_id", "known").agg(F.max("attempt").alias("attempt"))
    steps = outcomes.join(attempts, "invoice_id").groupBy("invoice_id", "month", F.greatest("known", "since").alias("known")).agg(
        F.max("attempt").alias("attempt"))
    upto = Window.partitionBy("invoice_id", "month").orderBy("known")
    steps = steps.withColumn("highest", F.max("attempt").over(upto))
    before = F.lag("highest").over(upto)
    rises = changes(steps.select("month", "known", (F.col("highest") - F.coalesce(before, F.lit(0))).alias("rise"),
                                 F.when(before.isNull(), 1).otherwise(0).alias("new")), attempts=F.sum("rise"), attempted=F.sum("new"))

    both = revenue.unionByName(counted).unionByName(failures).unionByName(rises)
    # From here on there is at most one row per month and closing date.
    totals = both.groupBy("month", "known").agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in nothing])
    closings = Window.partitionBy("month").orderBy("known")
    until = F.coalesce(F.add_months(F.lead("known").over(closings), -1), F.lit(last).cast("date"))
    sums = totals.select("month", "known", until.alias("until"), *[F.sum(c).over(closings).alias(c) for c in nothing])
    return sums.select(
        F.explode(_months("known", "until")).alias("closing_date"), "month",
        F.col("revenue_usd").cast("decimal(22,2)").alias("revenue_usd"), "paying_customers", "invoices", "failed_invoices",
        div_or_null("failed_invoices", "invoices").alias("failure_rate_pct"), mean2(F.col("attempts"), F.col("attempted"), 10).alias("avg_attempts"))


def failure_rate_by_plan_in_force(billing: DataFrame, payments: DataFrame, changes: DataFrame) -> DataFrame:
    """Monthly payment failure rate by the plan that the customer was on when paying.

    The plan in force is that of the customer's last change at or before the payment; before the first change it is the
    plan changed from, and without changes the plan subscribed to.  A customer's payments are searched one
    day at a time, each day starting from the plan that the days before left, so a customer with a large part of all
    payments is spread over many tasks.
    """
    def plan(column: str) -> F.Column:
        return F.nullif(F.btrim(F.upper(column), F.lit(" ")), F.lit(""))

    day, name = utc_date("event_ts").alias("day"), F.col("event_name")
    moves = changes.select("customer_id", "event_ts", "event_id", day, plan("old_plan_id").alias("old"), plan("new_plan_id").alias("new")) \
        .where("customer_id is not null and new is not null")
    paid = payments.where(name.isin(SUCCEEDED, FAILED)).select(
        "customer_id", "event_ts", day, "invoice_id", (name == FAILED).alias("failed"))
    subscribed = billing.where((name == "subscription_created") & F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        F.max(F.struct("event_ts", "event_id", plan("plan_id").alias("plan")))["plan"].alias("subscribed"))

    # One row per customer and day with a payment or a change.
    by_day = moves.groupBy("customer_id", "day").agg(F.max(F.struct("event_ts", "event_id", "new")).alias("latest"),
                                                     F.min(F.struct("event_ts", "event_id", "old")).alias("earliest")) \
        .unionByName(paid.select("customer_id", "day").distinct(), allowMissingColumns=True) \
        .groupBy("customer_id", "day").agg(F.max("latest").alias("latest"), F.min("earliest").alias("earliest"))
    customer = Window.partitionBy("customer_id")
    carried = by_day.select(
        "customer_id", "day", F.max("latest").over(customer.orderBy("day").rowsBetween(Window.unboundedPreceding, -1))["new"].alias("carried"),
        F.min("earliest").over(customer).alias("first_change")).join(subscribed, "customer_id", "left")
    start = F.when(F.col("carried").isNotNull(), F.col("carried")).when(F.col("first_change").isNotNull(), F.col("first_change.old")) \
        .otherwise(F.col("subscribed"))
    morning = carried.select(F.col("customer_id").alias("c"), F.col("day").alias("d"), start.alias("morning_plan"))

    rows = paid.withColumn("is_payment", F.lit(True)).unionByName(
        moves.select("customer_id", "event_ts", "event_id", "day", "new", F.lit(False).alias("is_payment")), allowMissingColumns=True)
    so_far = Window.partitionBy("customer_id", "day").orderBy("event_ts", "is_payment", "event_id")
    rows = rows.withColumn("today", F.last("new", ignorenulls=True).over(so_far)).where("is_payment") \
        .join(morning, F.col("customer_id").eqNullSafe(F.col("c")) & (F.col("day") == F.col("d")), "left")
    per_invoice = rows.groupBy(F.trunc("day", "month").alias("month"), F.coalesce("today", "morning_plan").alias("plan_id"), "invoice_id").agg(
        F.max("failed").alias("failed"))
    return per_invoice.groupBy("month", "plan_id").agg(
        F.count("invoice_id").alias("invoices"), F.count_if(F.col("failed") & F.col("invoice_id").isNotNull()).alias("failed_invoices")) \
        .withColumn("failure_rate", div_or_null("failed_invoices", "invoices"))
