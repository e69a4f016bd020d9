"""Dates of sudden, lasting shifts in how often payments fail.

A daily series is cut where that explains it best: each period has one failure rate, and every further period must earn
its cost in likelihood (optimal partitioning, Jackson et al., "An algorithm for optimal partitioning of data on an interval", 2005).
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from subledger.functions import payload_reason, utc_date
from subledger.operators.marts import FAILED, SUCCEEDED
from subledger.operators.measures import first_invoice_rows

cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: What a period costs; with 15, quiet series stay whole and an incident of some dozen failures shows.
PERIOD_COST = 15.0
_TIE = 1e-7


def cheapest_cut(invoices: np.ndarray, failures: np.ndarray, period_cost: float = PERIOD_COST) -> list[int]:
    """First positions of the periods with the least total cost; of equal cuts, the one with fewest, then earliest periods.

    Works backwards: the best cut of a series' end needs only the best cuts of its shorter ends.
    """
    days = len(invoices)
    n_upto, k_upto = (np.concatenate([[0], np.cumsum(x)]).astype(float) for x in (invoices, failures))
    cost, periods, after = np.zeros(days + 1), np.zeros(days + 1, int), np.zeros(days + 1, int)
    for i in range(days - 1, -1, -1):
        n, k = n_upto[i + 1:] - n_upto[i], k_upto[i + 1:] - k_upto[i]
        good = n - k
        likelihood = k * np.log(np.where(k > 0, k / n, 1)) + good * np.log(np.where(good > 0, good / n, 1))
        total = period_cost - 2 * likelihood + cost[i + 1:]
        best = np.flatnonzero(total <= total.min() + _TIE)
        j = best[np.argmin(periods[i + 1:][best])]  # the first of those with fewest periods
        cost[i], periods[i], after[i] = total[j], periods[i + 1 + j] + 1, i + 1 + j
    starts, i = [], 0
    while i < days:
        starts.append(i)
        i = int(after[i])
    return starts


def _periods(batches):
    for batch in batches:
        found = []
        for plan, reason, series in batch.itertuples(index=False):
            day, n, k = (np.array([row[c] for row in series]) for c in ("day", "n", "k"))
            starts = cheapest_cut(n, k)
            for a, b in zip(starts, [*starts[1:], len(n)]):
                found.append((plan, reason, day[a], day[b - 1], int(n[a:b].sum()), int(k[a:b].sum())))
        yield pd.DataFrame(found, columns=["plan_id", "failure_reason", "from_day", "to_day", "invoices", "failed_invoices"])


def failure_rate_shifts(billing: DataFrame, payments: DataFrame) -> DataFrame:
    """Periods of steady failure rate per plan and failure reason; where one ends and the next begins, the rate shifted.

    An invoice counts once, on the day of its first outcome.  Spark reduces the logs to daily counts, so a series holds one
    entry a day whatever the number of payments.
    """
    name = F.col("event_name")
    outcome = F.struct("event_ts", "event_id", F.when(name == FAILED, payload_reason("raw_payload")).alias("reason"))
    first = payments.where(name.isin(SUCCEEDED, FAILED) & F.col("invoice_id").isNotNull()).groupBy("invoice_id").agg(F.min(outcome).alias("o"))
    daily = first.join(first_invoice_rows(billing).select("invoice_id", "plan_id"), "invoice_id", "left").groupBy(
        "plan_id", utc_date("o.event_ts").alias("day"), F.col("o.reason").alias("failure_reason")).agg(F.count(F.lit(1)).alias("n"))
    days = daily.groupBy("plan_id", "day").agg(F.sum("n").alias("n")).groupBy(F.col("plan_id").alias("p")).agg(
        F.array_sort(F.collect_list(F.struct("day", "n"))).alias("days"))
    failures = daily.where("failure_reason is not null").groupBy("plan_id", "failure_reason").agg(
        F.map_from_entries(F.collect_list(F.struct("day", "n"))).alias("failures"))
    series = F.transform("days", lambda d: F.struct(
        d["day"].alias("day"), d["n"].alias("n"), F.coalesce(F.try_element_at("failures", d["day"]), F.lit(0)).alias("k")))
    rows = failures.join(days, F.col("plan_id").eqNullSafe(F.col("p"))).select("plan_id", "failure_reason", series.alias("series"))
    cut = rows.mapInPandas(_periods, "plan_id string, failure_reason string, from_day date, to_day date, invoices long, failed_invoices long")
    return cut.withColumn("failure_rate", F.col("failed_invoices") / F.col("invoices"))
