"""Early warning of churn: which active customers will show a cancel intent next month.

A logistic regression is fitted where the data lie, on customer-months whose outcome is known, and scores later months.
What it knows of a customer-month are that month's usage and payments, the months before, and the customer's traits; nothing later.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Months scored up to the last one; only earlier months are learned from.
SCORED_MONTHS = 4
#: With fewer cancel intents to learn from, every customer gets the mean chance.
LEAST_OUTCOMES = 30
#: Stands in for an unknown churn propensity and engagement score.
USUAL_CHURN, USUAL_ENGAGEMENT = 0.25, 50
_PLANS, _CHANNELS = ("BASIC", "PRO", "TEAM"), ("organic", "paid", "referral", "partner")


def cancel_examples(customer_360: DataFrame, customers: DataFrame) -> DataFrame:
    """One row per row of the customer view: month, customer_id, cancelled_next_month and the features.

    ``cancelled_next_month`` is 1 if the customer shows a cancel intent in the next calendar month, and null in the last
    month.  Customers that the base table lacks have usual traits.
    """
    past = Window.partitionBy("customer_id").orderBy("month")
    before = past.rowsBetween(Window.unboundedPreceding, -1)
    last = customer_360.select(F.max("month").alias("last_month"))
    follows = F.lead("month").over(past) == F.add_months("month", 1)
    recent = F.lag("month").over(past) == F.add_months("month", -1)
    rows = customer_360.select(
        "month", "customer_id",
        F.when(follows, F.lead("has_cancel_intent").over(past)).otherwise(0).alias("next"),
        F.log1p("sessions").alias("f_sessions"), F.log1p("feature_actions").alias("f_features"),
        F.col("has_cancel_intent").alias("f_cancel"), F.signum("failed_invoices").alias("f_failed"),
        F.log1p(F.greatest(F.col("revenue_usd").cast("double"), F.lit(0.0))).alias("f_revenue"),
        F.coalesce(F.avg("has_cancel_intent").over(before), F.lit(0.0)).alias("f_cancels_before"),
        F.log1p(F.count(F.lit(1)).over(before)).alias("f_months_before"),
        F.when(recent, F.log1p("sessions") - F.log1p(F.lag("sessions").over(past))).otherwise(0.0).alias("f_trend"))
    plan, channel = F.upper(F.trim("plan_id")), F.lower(F.trim("channel"))
    traits = customers.groupBy("customer_id").agg(F.min(F.struct("churn_propensity", "engagement_score", "plan_id", "channel")).alias("t")) \
        .select("customer_id", "t.*").select(
            "customer_id", F.when(F.col("churn_propensity").between(0, 1), F.col("churn_propensity")).alias("churn"),
            F.when(F.col("engagement_score").between(0, 100), F.col("engagement_score")).alias("engagement"),
            *[(plan == p).cast("int").alias(f"f_{p}") for p in _PLANS], *[(channel == c).cast("int").alias(f"f_{c}") for c in _CHANNELS])
    marks = [f"f_{name}" for name in (*_PLANS, *_CHANNELS)]
    return (rows.join(traits, "customer_id", "left").crossJoin(last)  # one row
            .withColumn("cancelled_next_month", F.when(F.col("month") < F.col("last_month"), F.col("next")).cast("int"))
            .withColumn("f_churn", F.coalesce("churn", F.lit(USUAL_CHURN)).cast("double"))
            .withColumn("f_engagement", F.coalesce("engagement", F.lit(USUAL_ENGAGEMENT)) / 100)
            .fillna(0, marks).drop("next", "churn", "engagement"))


def cancel_probabilities(examples: DataFrame) -> DataFrame:
    """Chance of a cancel intent next month for the last months of ``examples``, learned from the months before those.

    ``examples`` is read several times and should be a written table.  Returns month, customer_id, cancel_probability and
    cancelled_next_month.
    """
    first_scored = F.add_months("last_month", 1 - SCORED_MONTHS)
    known, scored = examples.where(F.col("month") < first_scored), examples.where(F.col("month") >= first_scored)
    n, cancels = known.agg(F.count("cancelled_next_month"), F.coalesce(F.sum("cancelled_next_month"), F.lit(0))).first()
    if min(cancels, n - cancels) < LEAST_OUTCOMES:
        return scored.select("month", "customer_id", F.lit((cancels + 1) / (n + 20)).alias("cancel_probability"), "cancelled_next_month")
    gathered = VectorAssembler(inputCols=[c for c in examples.columns if c.startswith("f_")], outputCol="features")
    model = LogisticRegression(labelCol="cancelled_next_month", regParam=0.01, maxIter=50).fit(gathered.transform(known))
    return model.transform(gathered.transform(scored)).select(
        "month", "customer_id", F.get(vector_to_array("probability"), F.lit(1)).alias("cancel_probability"), "cancelled_next_month")
