"""Preparing base tables a user supplies: customers, signup dates, ids, invoice schedule and outcomes.

Where a preparation step needs an arbitrary but repeatable choice (a day in
a range, which rows to sample) it uses a hash of the row's key, never
``rand()``, so reruns and task retries choose the same.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from subledger.session import shared_dir

PLANS = ["BASIC", "PRO", "TEAM"]
# Monthly list price in USD of each plan.
PLAN_PRICE_USD = {"BASIC": "29.00", "PRO": "99.00", "TEAM": "249.00"}


def conform_customers(customers: DataFrame) -> DataFrame:
    """Fill, clip and round customer numbers and force the plan into BASIC, PRO or TEAM.

    ``least``/``greatest`` skip NULLs, so values are filled before clipping.
    """
    churn = F.col("churn_propensity")
    churn = F.when(churn.isNull() | F.isnan(churn), F.lit(0.25)).otherwise(churn)
    plan = F.upper("plan_id")
    plan = (F.when(plan.isin(*PLANS), plan)
            .when(plan.isin(*[p + " " for p in PLANS]), F.rtrim(plan))
            .otherwise(F.lit("BASIC")))
    return customers.select(
        "customer_id", "country", "channel", F.col("signup_date").cast(T.StringType()).alias("signup_date"),
        plan.alias("plan_id"),
        F.least(F.greatest(F.coalesce("team_size", F.lit(3)), F.lit(1)), F.lit(200)).cast(T.IntegerType())
        .alias("team_size"),
        "industry", "device_preference",
        F.least(F.greatest(F.coalesce("engagement_score", F.lit(50)), F.lit(0)), F.lit(100)).cast(T.IntegerType())
        .alias("engagement_score"),
        F.bround(F.least(F.greatest(churn, F.lit(0.02)), F.lit(0.75)), 4).alias("churn_propensity"))


def history_start(as_of: dt.date, months: int = 12) -> dt.date:
    """First day of the month holding ``as_of - 30 * months`` days."""
    d = as_of - dt.timedelta(days=30 * months)
    return d.replace(day=1)


# An ISO 8601 date, extended (2025-03-01) or basic (20250301), and a possible time of day.
_HOUR, _SIXTY = r"(?:[01][0-9]|2[0-3])", r"[0-5][0-9]"
_ISO_DATE_TIME = (r"\A([0-9]{4})(-?)([0-9]{2})\2([0-9]{2})"
                  rf"(?:[T ]{_HOUR}(?::?{_SIXTY}(?::?{_SIXTY}(?:[.,][0-9]+)?)?)?(?:Z|[+-]{_HOUR}(?::?{_SIXTY})?)?)?\z")


def _key_pick(key: F.Column, n) -> F.Column:
    """A repeatable pick in 0..n-1 from a hash of the key."""
    return F.pmod(F.xxhash64(key), F.lit(n)).cast(T.IntegerType())


def clamp_signup_dates(customers: DataFrame, as_of: dt.date, months: int = 12) -> DataFrame:
    """Parse signup dates and force them into the history window ``start..as_of``.

    Unparsed dates land on a repeatable day in the window, early ones just
    after its start and future ones just before ``as_of``.
    """
    start = history_start(as_of, months)
    s = F.col("signup_date").cast(T.StringType())
    parsed = F.when(s.rlike(_ISO_DATE_TIME), F.try_to_date(F.regexp_replace(s, _ISO_DATE_TIME, "$1-$3-$4"), "yyyy-MM-dd"))
    start_l, asof_l = F.lit(start), F.lit(as_of)
    key = F.col("customer_id")
    outcome = (F.when(parsed.isNull(), "unparsed").when(parsed < start_l, "early")
               .when(parsed > asof_l, "future").otherwise("kept"))
    day = (F.when(outcome == "unparsed", F.date_add(start_l, _key_pick(key, 30 * months - 14)))
           .when(outcome == "early", F.date_add(start_l, _key_pick(key, 11)))
           .when(outcome == "future", F.date_sub(asof_l, _key_pick(key, 11)))
           .otherwise(parsed))
    return customers.select("customer_id", day.alias("signup_date"), outcome.alias("outcome"))


def assign_customer_ids(customers: DataFrame, prefix: str = "CUST-") -> DataFrame:
    """Dense ids ``CUST-000001..`` in code-point order of the current id, with no global window.

    Rows are range-partitioned and sorted on the id; each partition numbers
    its own rows, a small per-partition count table (one row per partition)
    gives each partition its offset, and the offsets are broadcast back.
    The numbered rows are written once, so that counts and rows come from the same partitions.
    """
    order = [F.col("customer_id").asc_nulls_last()] + [F.col(c).asc_nulls_last()
                                                      for c in customers.columns if c != "customer_id"]
    ranged = customers.repartitionByRange(*order).sortWithinPartitions(*order)
    ranged = ranged.select("customer_id", F.spark_partition_id().alias("_p"),
                           F.monotonically_increasing_id().alias("_mid"))
    local = F.col("_mid") - F.shiftleft(F.col("_p").cast(T.LongType()), 33)
    path = shared_dir(customers.sparkSession, "customer-ids")
    ranged.select("customer_id", "_p", local.alias("_i")).write.parquet(path)
    ranged = customers.sparkSession.read.parquet(path)
    counts = ranged.groupBy("_p").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select("_p", (F.sum("_n").over(Window.orderBy("_p")) - F.col("_n")).alias("_off"))
    pos = F.col("_off") + F.col("_i") + 1
    return ranged.join(F.broadcast(offsets), "_p").select(
        F.col("customer_id").alias("old_customer_id"),
        F.concat(F.lit(prefix), F.format_string("%06d", pos)).alias("customer_id"))


def invoice_schedule(subscriptions: DataFrame, customers: DataFrame, as_of: dt.date, months: int = 12,
                     step: str = "thirty_days") -> DataFrame:
    """Monthly invoices per subscription over the history window, priced by the customer's plan.

    ``step="thirty_days"`` bills on the 1st of the month holding first + 30m
    days (two steps can land in one month and a month can be skipped);
    ``step="calendar"`` bills consecutive calendar months.
    Raises ValueError when a subscription has no customer.
    """
    start = history_start(as_of, months)
    cust = conform_customers(customers).groupBy("customer_id").agg(
        F.min(F.struct("plan_id", "country", "channel")).alias("c")).select("customer_id", "c.*")
    orphans = subscriptions.join(cust, "customer_id", "left_anti").select(F.count(F.lit(1))).first()[0]
    if orphans:
        raise ValueError(f"{orphans} subscriptions have no customer")
    first = F.trunc("start_date", "month")
    m = F.col("step")
    if step == "calendar":
        inv_date = F.add_months(first, m)
    else:
        inv_date = F.trunc(F.date_add(first, m * 30), "month")
    price = F.create_map(*[x for p, v in PLAN_PRICE_USD.items() for x in (F.lit(p), F.lit(v))])
    subs = subscriptions.select("subscription_id", "customer_id", "start_date")
    s = subs.join(cust, "customer_id", "inner").select(
        "subscription_id", "customer_id", "start_date", "plan_id", "country", "channel",
        F.explode(F.sequence(F.lit(0), F.lit(months - 1))).alias("step"))
    s = s.select("*", inv_date.alias("invoice_date")).where(
        F.col("invoice_date").between(F.lit(start), F.lit(as_of)))
    return s.select(
        "subscription_id", F.col("step").cast(T.IntegerType()).alias("step"),
        F.concat(F.lit("INV-"), F.md5(F.concat_ws(":", "subscription_id", "step"))).alias("invoice_id"),
        "customer_id", "invoice_date", "plan_id", "country", "channel",
        F.coalesce(F.try_element_at(price, F.col("plan_id")), F.lit(PLAN_PRICE_USD["BASIC"]))
        .cast(T.DecimalType(12, 2)).alias("amount_usd"))


def conform_invoice_outcomes(invoices: DataFrame, fill_reason: str = "unknown") -> DataFrame:
    """Attempts 1..4, status succeeded or failed, reasons only on failures, flags only on successes."""
    status = F.lower("final_status")
    status = F.when(status.isin("succeeded", "failed"), status).otherwise(F.lit("succeeded"))
    failed = status == "failed"
    flag = lambda c: F.when(failed, F.lit(0)).otherwise(F.coalesce(F.col(c), F.lit(0))).cast(T.IntegerType())
    return invoices.select(
        "invoice_id", "subscription_id", "customer_id", "invoice_date", "plan_id", "country", "channel",
        F.col("amount_usd").cast(T.DecimalType(12, 2)).alias("amount_usd"),
        F.least(F.greatest(F.coalesce("attempts", F.lit(1)), F.lit(1)), F.lit(4)).cast(T.IntegerType())
        .alias("attempts"),
        status.alias("final_status"),
        F.when(failed, F.coalesce(F.col("failure_reason"), F.lit(fill_reason))).alias("failure_reason"),
        flag("refund_flag").alias("refund_flag"), flag("chargeback_flag").alias("chargeback_flag"))


def enrich_invoices(invoices: DataFrame, customers: DataFrame) -> DataFrame:
    """Each invoice with its customer's stored country, channel and plan; invoices without a customer kept."""
    # customer_id is unique in the customer table: joined as it is, a customer with very many invoices can be split.
    cust = customers.select("customer_id", F.col("country").alias("customer_country"),
                            F.col("channel").alias("customer_channel"), F.col("plan_id").alias("customer_plan_id"))
    return invoices.join(cust, "customer_id", "left").select(
        "invoice_id", "customer_id", "invoice_date", "amount_usd", "final_status",
        "customer_country", "customer_channel", "customer_plan_id")


def sample_exact(df: DataFrame, n: int, key: list[str], order: list[str], seed: int = 42) -> DataFrame:
    """Exactly ``n`` rows without replacement (all rows when there are fewer), repeatable for a seed.

    Each row gets a 64-bit hash of (seed, key); the n smallest hashes win,
    which is a uniform sample for a good hash.  Rows are counted by the hash's
    first 16 bits: slices below the cut are taken whole, and only the slice
    that holds the cut is ordered.
    """
    h = F.xxhash64(F.lit(seed), *[F.col(k) for k in key], *[F.col(c) for c in df.columns if c not in key])
    hashed = df.select("*", h.alias("_h"))
    part = F.shiftright("_h", 48)
    left, cut = n, None
    for r in sorted(hashed.groupBy(part.alias("part")).agg(F.count(F.lit(1)).alias("rows")).collect()):
        if r["rows"] > left:
            cut = r["part"]
            break
        left -= r["rows"]
    if cut is None:
        return df.orderBy(*order)
    rest = hashed.where(part == cut).orderBy("_h", *df.columns).limit(left)
    return hashed.where(part < cut).union(rest).drop("_h").orderBy(*order)


def sample_users_exact(users: DataFrame, n: int = 130_000, seed: int = 42) -> DataFrame:
    """Cap the user table at exactly n rows, sorted by customer and user."""
    return sample_exact(users, n, ["user_id"], ["customer_id", "user_id"], seed)


def score_customer_risk(customers: DataFrame) -> DataFrame:
    """Hand-set churn propensity and payment-failure probability (heuristics, not a fitted model).

    churn = clip(0.45 - engagement/200 + 0.06 if paid + (0.05 if BASIC else -0.03), 0.02, 0.65);
    fail_prob = clip(0.35 * churn + 0.03 if IN - 0.01 if US or CA, 0.02, 0.25), using churn unrounded.
    """
    c = conform_customers(customers)
    churn = (F.lit(0.45) - F.col("engagement_score") / F.lit(200.0)
             + F.when(F.col("channel") == "paid", 0.06).otherwise(0.0)
             + F.when(F.col("plan_id") == "BASIC", 0.05).otherwise(-0.03))
    churn = F.least(F.greatest(churn, F.lit(0.02)), F.lit(0.65))
    fail = (F.lit(0.35) * churn + F.when(F.col("country") == "IN", 0.03).otherwise(0.0)
            - F.when(F.col("country").isin("US", "CA"), 0.01).otherwise(0.0))
    fail = F.least(F.greatest(fail, F.lit(0.02)), F.lit(0.25))
    return c.select("customer_id", F.bround(churn, 4).alias("churn_propensity"), fail.alias("fail_prob"))
