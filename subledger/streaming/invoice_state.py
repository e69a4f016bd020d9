"""Per-invoice streaming state for the payment reliability mart.

The state of an invoice is the set of months in which it had terminal
events (with success and failure flags) and its highest attempt number.
``invoice_deltas`` merges a trigger's new events into that state and emits
how the invoice's contribution to each month's figures changed.

This module imports nothing from the rest of the package and is shipped to
Python workers by value, so executors need no installed copy of it.
"""

from __future__ import annotations

import datetime as dt
import sys
from typing import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupState

cloudpickle.register_pickle_by_value(sys.modules[__name__])

DELTA_SCHEMA = T.StructType([
    T.StructField("month", T.DateType()), T.StructField("d_invoices", T.LongType()),
    T.StructField("d_succeeded", T.LongType()), T.StructField("d_failed", T.LongType()),
    T.StructField("d_att_sum", T.LongType()), T.StructField("d_att_n", T.LongType())])
STATE_SCHEMA = T.StructType([T.StructField("months", T.StringType()), T.StructField("max_attempt", T.LongType())])


def _decode(text: str) -> dict[str, tuple[int, int]]:
    out = {}
    for part in filter(None, (text or "").split(";")):
        m, s, f = part.split(":")
        out[m] = (int(s), int(f))
    return out


def _encode(months: dict[str, tuple[int, int]]) -> str:
    return ";".join(f"{m}:{int(s)}:{int(f)}" for m, (s, f) in sorted(months.items()))


def _contribution(months: dict[str, tuple[int, int]], max_attempt) -> dict[str, tuple[int, int, int, int, int]]:
    has = max_attempt is not None
    return {m: (1, int(s), int(f), int(max_attempt) if has else 0, 1 if has else 0) for m, (s, f) in months.items()}


def invoice_deltas(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Per invoice: merge new events into its state and emit the change of its monthly contribution.

    Groups hold a handful of rows, so the rows are walked as plain lists.
    """
    if state.exists:
        months_text, max_attempt = state.get
        max_attempt = None if max_attempt is None or max_attempt != max_attempt else int(max_attempt)
    else:
        months_text, max_attempt = "", None
    months = _decode(months_text)
    before = _contribution(months, max_attempt)
    for pdf in batches:
        for m, k, a in zip(pdf["month"].tolist(), pdf["kind"].tolist(), pdf["attempt_number"].tolist()):
            if k == "a":
                if a is not None and a == a:
                    max_attempt = int(a) if max_attempt is None else max(max_attempt, int(a))
            else:
                m = m.isoformat() if hasattr(m, "isoformat") else str(m)
                s, f = months.get(m, (0, 0))
                months[m] = (s | (k == "s"), f | (k == "f"))
    after = _contribution(months, max_attempt)
    state.update((_encode(months), max_attempt))
    cols = {f.name: [] for f in DELTA_SCHEMA.fields}
    for m in sorted(set(before) | set(after)):
        b, a = before.get(m, (0,) * 5), after.get(m, (0,) * 5)
        d = [x - y for x, y in zip(a, b)]
        if any(d):
            cols["month"].append(dt.date.fromisoformat(m))
            for name, v in zip(list(cols)[1:], d):
                cols[name].append(v)
    if cols["month"]:
        yield pd.DataFrame(cols)


