"""The cancel-intent forecast: outcomes, no look ahead, and as good as the limits that make it useful."""

import os

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from subledger.operators import churn, marts
from subledger.plans import jobs
from subledger.plans.silver_gold import silver_views
from subledger.sources.tables import read_base


def _loss(p, y):
    return -np.mean(np.where(y == 1, np.log(p), np.log(1 - p)))


def _area(score, y):
    rank = pd.Series(np.asarray(score)).rank().to_numpy()
    ones = y.sum()
    return (rank[y == 1].sum() - ones * (ones + 1) / 2) / (ones * (len(y) - ones))


@pytest.fixture(scope="module")
def view(spark, data_root, tmp_path_factory):
    """The customer view of the largest tables, with their customers."""
    folder, path = os.path.join(data_root, "sf0.1"), str(tmp_path_factory.mktemp("churn") / "view")
    marts.mart_customer_360(*silver_views(spark, folder)).write.parquet(path)
    return spark.read.parquet(path), read_base(spark, folder, "base_customers")


def _forecast(spark, view, customers, path):
    churn.cancel_examples(view, customers).write.parquet(path)
    return churn.cancel_probabilities(spark.read.parquet(path)).toPandas()


def test_forecast_of_later_months(spark, view, scratch):
    rows, customers = view
    got = _forecast(spark, rows, customers, f"{scratch}/a")
    all_rows = rows.select("month", "customer_id", "has_cancel_intent").toPandas()
    months = sorted(all_rows.month.unique())
    cancelled = {(m, c) for m, c, k in all_rows.itertuples(index=False) if k}
    follow = dict(zip(months, months[1:]))
    assert all(b == (pd.Timestamp(a) + pd.DateOffset(months=1)).date() for a, b in follow.items())
    all_rows["y"] = [int((follow.get(m), c) in cancelled) for m, c in zip(all_rows.month, all_rows.customer_id)]
    want = all_rows[all_rows.month >= months[-4]]
    merged = want.merge(got, on=["month", "customer_id"])
    assert len(merged) == len(want) == len(got) and got.cancel_probability.between(0, 1).all()
    assert got[got.month == months[-1]].cancelled_next_month.isna().all()
    tested = merged[merged.month < months[-1]]
    assert (tested.cancelled_next_month == tested.y).all()
    earlier = all_rows[all_rows.month < months[-4]].y
    assert tested.y.sum() >= churn.LEAST_OUTCOMES <= earlier.sum()
    y = tested.y.to_numpy()
    assert _loss(tested.cancel_probability.to_numpy(), y) <= 1.05 * _loss(np.full(len(y), earlier.mean()), y)
    given = customers.select("customer_id", "churn_propensity").toPandas()
    known = tested[["customer_id"]].merge(given, on="customer_id", how="left").churn_propensity.fillna(0.25)
    assert _area(tested.cancel_probability, y) >= _area(known, y) - 0.1


def test_later_events_reach_no_probability(spark, view, scratch):
    rows, customers = view
    last = rows.select(F.max("month")).first()[0]
    late = F.col("month") > F.add_months(F.lit(last), -2)
    other = rows.withColumn("sessions", F.when(late, F.col("sessions") * 50 + 7).otherwise(F.col("sessions"))) \
        .withColumn("has_cancel_intent", F.when(late, 1 - F.col("has_cancel_intent")).otherwise(F.col("has_cancel_intent")))
    a, b = (_forecast(spark, r, customers, f"{scratch}/{n}").set_index(["month", "customer_id"]).cancel_probability for n, r in (("a", rows), ("b", other)))
    early = a.index.get_level_values(0) <= (pd.Timestamp(last) - pd.DateOffset(months=2)).date()
    assert early.any() and np.allclose(a[early], b.reindex(a.index)[early])
    assert not np.allclose(a[~early], b.reindex(a.index)[~early])


def test_unknown_customers_and_few_outcomes(spark, data_root):
    got = jobs.predict_cancel_intent(spark, os.path.join(data_root, "odd"))
    assert got.count() > 0 and got.where("cancel_probability is null or cancel_probability not between 0 and 1").isEmpty()
