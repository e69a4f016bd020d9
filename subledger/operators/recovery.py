"""What follows a failed payment: whether the invoice is still paid, and how soon its customer thinks of leaving."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from subledger.functions import payload_reason
from subledger.operators.churn import LEAST_OUTCOMES, USUAL_CHURN, USUAL_ENGAGEMENT
from subledger.operators.marts import CANCEL, FAILED, SUCCEEDED

#: An invoice paid later than this many days after its first failure counts as lost.
RECOVERY_DAYS = 45
#: Days before the last payment event: invoices that failed since then get a forecast, those before it are learned from.
SCORED_DAYS, LEARNED_DAYS = 135, 180
#: A reason's own share of recoveries counts as much as the overall share once it has this many invoices.
REASON_WEIGHT = 50


def cancel_after_failed_payment(payments: DataFrame, product: DataFrame) -> DataFrame:
    """Share of customers with a cancel intent by each day after their first failed payment, per failure reason.

    Customers who have not cancelled count as at risk for as long as they were observed (Kaplan and Meier's estimate), so
    recent failures don't make the share look small.
    """
    until = product.agg(F.max("event_ts").alias("until"))  # one row
    start = F.min(F.struct("event_ts", "event_id", payload_reason("raw_payload").alias("reason")))
    starts = payments.where((F.col("event_name") == FAILED) & F.col("customer_id").isNotNull()).groupBy("customer_id").agg(start.alias("s")) \
        .select("customer_id", F.col("s.event_ts").alias("start"), F.col("s.reason").alias("failure_reason"))
    cancels = product.where(F.col("event_name") == CANCEL).select("customer_id", F.col("event_ts").alias("cancel_ts")).distinct()
    after = starts.join(cancels, "customer_id").where("cancel_ts > start").groupBy("customer_id").agg(F.min("cancel_ts").alias("cancel_ts"))
    seen = starts.join(after, "customer_id", "left").crossJoin(F.broadcast(until)).where("start <= until")
    day = F.floor((F.unix_micros(F.coalesce("cancel_ts", "until")) - F.unix_micros("start")) / F.lit(86_400_000_000)).cast("int")
    daily = seen.groupBy("failure_reason", day.alias("day")).agg(F.count(F.lit(1)).alias("customers"), F.count("cancel_ts").alias("cancelled"))
    # Day 0 always has a row.  From here on there is one row per reason and day.
    daily = daily.unionByName(daily.select("failure_reason", F.lit(0).alias("day"), F.lit(0).alias("customers"), F.lit(0).alias("cancelled")).distinct()) \
        .groupBy("failure_reason", "day").agg(F.sum("customers").alias("customers"), F.sum("cancelled").alias("cancelled"))
    onwards = Window.partitionBy("failure_reason").orderBy("day")
    at_risk = F.sum("customers").over(onwards.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    kept = daily.withColumn("at_risk", at_risk).where("day = 0 or cancelled > 0")
    stay = F.product(1 - F.col("cancelled") / F.col("at_risk")).over(onwards)
    return kept.select("failure_reason", "day", "at_risk", "cancelled", (1 - stay).alias("cancelled_share"))


def recovery_examples(payments: DataFrame, customers: DataFrame) -> DataFrame:
    """One row per invoice that ever failed, with what was known of it at that moment.

    ``age_days`` counts back from the last payment event.  ``recovered`` is 1 if the invoice was paid within ``RECOVERY_DAYS`` after its first failure and
    null if that time is not over yet.
    """
    name = F.col("event_name")
    last = payments.agg(F.max("event_ts").alias("last_ts"))  # one row
    known = payments.where(name.isin(SUCCEEDED, FAILED) & F.col("invoice_id").isNotNull())
    failure = F.struct("event_ts", "event_id", "customer_id", "amount_usd", "attempt_number", payload_reason("raw_payload").alias("reason"))
    first = known.where(name == FAILED).groupBy("invoice_id").agg(F.min(failure).alias("f")).select(
        "invoice_id", F.col("f.event_ts").alias("failed_ts"), "f.customer_id", "f.amount_usd", "f.attempt_number", "f.reason")
    paid = known.where(name == SUCCEEDED).select("invoice_id", F.col("event_ts").alias("paid_ts")).join(first.select("invoice_id", "failed_ts"), "invoice_id") \
        .where("paid_ts > failed_ts").groupBy("invoice_id").agg(F.min("paid_ts").alias("paid_ts"))
    traits = customers.where("customer_id is not null").groupBy("customer_id").agg(F.min(F.struct("churn_propensity", "engagement_score")).alias("t"))
    days = F.lit(86_400_000_000.0)
    rows = first.join(paid, "invoice_id", "left").join(traits, "customer_id", "left").crossJoin(F.broadcast(last)) \
        .withColumn("age_days", (F.unix_micros("last_ts") - F.unix_micros("failed_ts")) / days)
    in_time = F.coalesce(F.unix_micros("paid_ts") - F.unix_micros("failed_ts") <= RECOVERY_DAYS * days, F.lit(False))
    churn, engagement = F.col("t.churn_propensity"), F.col("t.engagement_score")
    return rows.select(
        "invoice_id", "failed_ts", "age_days", F.col("amount_usd").cast("decimal(12,2)").alias("amount_usd"), "reason",
        F.when(F.col("age_days") >= RECOVERY_DAYS, in_time.cast("int")).alias("recovered"),
        F.log1p(F.greatest(F.coalesce("amount_usd", F.lit(0)).cast("double"), F.lit(0.0))).alias("f_amount"),
        F.least(F.coalesce("attempt_number", F.lit(1)), F.lit(4)).cast("double").alias("f_attempt"),
        F.coalesce(F.when(churn.between(0, 1), churn), F.lit(USUAL_CHURN)).cast("double").alias("f_churn"),
        (F.coalesce(F.when(engagement.between(0, 100), engagement), F.lit(USUAL_ENGAGEMENT)) / 100).alias("f_engagement"))


def expected_recoveries(examples: DataFrame) -> DataFrame:
    """Chance that each recently failed invoice is still paid, and the revenue to expect from it.

    Learned from invoices that failed ``LEARNED_DAYS`` ago or earlier.  ``examples`` is read several times and should be a written table.
    With fewer than ``LEAST_OUTCOMES`` recoveries (or losses) to learn from, every invoice gets the mean chance.
    """
    known, scored = examples.where(F.col("age_days") >= LEARNED_DAYS), examples.where(F.col("age_days") < SCORED_DAYS)
    n, paid = known.agg(F.count(F.lit(1)), F.coalesce(F.sum("recovered"), F.lit(0))).first()
    mean = (paid + 1) / (n + 8)
    if min(paid, n - paid) < LEAST_OUTCOMES:
        chances = scored.withColumn("recovery_probability", F.lit(mean))
    else:
        share = (F.sum("recovered") + REASON_WEIGHT * mean) / (F.count(F.lit(1)) + REASON_WEIGHT)
        reasons = known.groupBy("reason").agg(F.log(share / (1 - share)).alias("f_reason"))
        usual = F.log(F.lit(mean / (1 - mean)))
        gathered = VectorAssembler(inputCols=[*[c for c in examples.columns if c.startswith("f_")], "f_reason"], outputCol="features")

        def features(rows: DataFrame) -> DataFrame:
            return gathered.transform(rows.join(reasons, "reason", "left").withColumn("f_reason", F.coalesce("f_reason", usual)))

        model = LogisticRegression(labelCol="recovered", regParam=0.02, maxIter=50).fit(features(known))
        chances = model.transform(features(scored)).withColumn("recovery_probability", F.get(vector_to_array("probability"), F.lit(1)))
    return chances.select("invoice_id", "failed_ts", "amount_usd", "recovery_probability",
                          (F.col("amount_usd").cast("double") * F.col("recovery_probability")).alias("expected_usd"), "recovered")
