"""Ingestion rules for landed event batches.

A landed batch (``load_batch``) is written whole or not at all: any row
with a NULL in a required column, a value out of its column's range or a
payload that is not a JSON object rejects the batch.  Of accepted rows,
the first arrival per ``event_id`` wins, and ids already stored are never
written again, so replaying a batch inserts nothing.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from subledger.functions.columns import is_json_object
from subledger.sources.schemas import REQUIRED, log_fields

INT_MIN, INT_MAX = -(2 ** 31), 2 ** 31 - 1
# decimal(12,2) holds at most 10 integer digits.
MAX_ABS_AMOUNT = 10 ** 10

# A bare NaN token in value position, outside any string literal: the lookahead
# requires an even number of quotes (string literals) between it and the end.
_NAN_TOKEN = (r'([:,\[]\s*+)NaN(?=\s*+[,}\]])'
              r'(?=(?:[^"\\]++|\\.)*+(?:"(?:[^"\\]++|\\.)*+"(?:[^"\\]++|\\.)*+)*+$)')


def nan_to_null(payload: Column) -> Column:
    """Payload text with every bare NaN value replaced by JSON null; everything else kept as sent."""
    return F.regexp_replace(payload, _NAN_TOKEN, "$1null")


def clean_payload(payload: Column) -> tuple[Column, Column]:
    """(valid, cleaned) for a landed payload: NULL is valid and stays NULL; invalid gives NULL text."""
    cleaned = nan_to_null(payload)
    valid = payload.isNull() | is_json_object(cleaned)
    return valid, F.when(payload.isNotNull() & valid, cleaned)


def clean_landing_payloads(landing: dict[str, DataFrame]) -> DataFrame:
    """Every landed row's payload made storable, flagged when it is not a JSON object."""
    frames = []
    for log, df in landing.items():
        valid, cleaned = clean_payload(F.col("raw_payload"))
        frames.append(df.select(F.lit(log).alias("log"), "arrival_seq", valid.alias("payload_valid"),
                                cleaned.alias("raw_payload")))
    return reduce(lambda a, b: a.unionByName(b), frames)


def _nullish(name: str, dtype: T.DataType) -> Column:
    c = F.col(name)
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def row_flags(landing: DataFrame, log: str) -> DataFrame:
    """Landing rows with their rule flags: null_bad, range_bad, payload_bad (a row may break several)."""
    types = {f.name: f.dataType for f in landing.schema.fields}
    required = [c for c in REQUIRED[log] if c != "ingested_ts"]
    null_bad = reduce(lambda a, b: a | b, [_nullish(c, types[c]) for c in required])
    range_terms = [~F.col("event_version").between(INT_MIN, INT_MAX)]
    if "attempt_number" in types:
        range_terms.append(~F.col("attempt_number").between(INT_MIN, INT_MAX))
    if "amount_usd" in types:
        amt = F.col("amount_usd")
        cents = F.round(amt.try_cast(T.DecimalType(38, 18)), 2)
        too_big = F.coalesce(F.abs(cents) >= F.lit(MAX_ABS_AMOUNT), F.abs(amt) >= F.lit(float(MAX_ABS_AMOUNT)))
        range_terms.append(F.when(~F.isnan(amt), too_big))
    range_bad = reduce(lambda a, b: a | b, [F.coalesce(t, F.lit(False)) for t in range_terms])
    valid, cleaned = clean_payload(F.col("raw_payload"))
    return landing.select("*", null_bad.alias("null_bad"), range_bad.alias("range_bad"),
                          (~valid).alias("payload_bad"), cleaned.alias("_payload"))


def batch_decisions(flagged: DataFrame, log: str) -> DataFrame:
    """Per load_batch: rows and rule-breaking row counts; accepted when all counts are 0."""
    agg = flagged.groupBy("load_batch").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if("null_bad").alias("null_rows"),
        F.count_if("range_bad").alias("range_rows"), F.count_if("payload_bad").alias("payload_rows"))
    ok = (F.col("null_rows") == 0) & (F.col("range_rows") == 0) & (F.col("payload_rows") == 0)
    return agg.select(F.lit(log).alias("log"), "load_batch", "rows", "null_rows", "range_rows",
                      "payload_rows", ok.alias("accepted"))


def validate_landing_batches(landing: dict[str, DataFrame]) -> DataFrame:
    """One decision row per (log, load_batch) over the landing tables."""
    return reduce(lambda a, b: a.unionByName(b),
                  [batch_decisions(row_flags(df, log), log) for log, df in landing.items()])


def quarantine(landing: DataFrame, log: str) -> DataFrame:
    """Rows of rejected batches, with the rules each one breaks."""
    flagged = row_flags(landing, log)
    rejected = batch_decisions(flagged, log).where(~F.col("accepted")).select("load_batch")
    return flagged.join(rejected, "load_batch", "left_semi").drop("_payload")


def to_log_rows(flagged: DataFrame, log: str, load_time) -> DataFrame:
    """Landing rows in the log's 16 columns and types, stamped and with cleaned payloads.

    Amounts are rounded half away from zero to cents; a NaN amount is NULL.
    """
    cols = []
    for name, dtype in log_fields(log):
        c = F.col(name)
        if name == "ingested_ts":
            c = F.coalesce(c, F.lit(load_time).cast(T.TimestampType()))
        elif name == "amount_usd":
            c = F.when(~F.isnan(c), F.round(c.cast(T.DecimalType(38, 18)), 2)).cast(dtype)
        elif name == "raw_payload":
            c = F.col("_payload")
        else:
            c = c.cast(dtype)
        cols.append(c.alias(name))
    return flagged.select("arrival_seq", "load_batch", *cols)


def accepted_log_rows(landing: DataFrame, log: str, load_time) -> DataFrame:
    """Rows of accepted batches, typed for the log, with arrival order and batch kept."""
    flagged = row_flags(landing, log)
    return accepted_flagged_rows(flagged, batch_decisions(flagged, log), log, load_time)


def accepted_flagged_rows(flagged: DataFrame, decisions: DataFrame, log: str, load_time) -> DataFrame:
    """Flagged landing rows of accepted batches, typed for the log."""
    accepted = decisions.where(F.col("accepted")).select("load_batch")
    return to_log_rows(flagged.join(accepted, "load_batch", "left_semi"), log, load_time)


def first_arrivals(rows: DataFrame, columns: list[str]) -> DataFrame:
    """One row per event_id: the one with the least arrival_seq.

    ``min`` over (arrival_seq, row) is a partial aggregate: an id sent a
    million times is reduced map-side, not gathered in one task.
    """
    first = F.min(F.struct("arrival_seq", "load_batch", *[c for c in columns if c != "event_id"]))
    return rows.groupBy("event_id").agg(first.alias("r")).select(
        "r.arrival_seq", "r.load_batch", "event_id", *[F.col(f"r.{c}") for c in columns if c != "event_id"])


def new_events(landing: DataFrame, stored_ids: DataFrame, log: str, load_time) -> DataFrame:
    """Accepted, first-arriving rows whose event_id is not stored yet (with arrival_seq and load_batch)."""
    return new_from_accepted(accepted_log_rows(landing, log, load_time), stored_ids, log)


def new_from_accepted(accepted: DataFrame, stored_ids: DataFrame, log: str) -> DataFrame:
    """First arrival per event_id among accepted rows, skipping ids already stored."""
    cols = [n for n, _ in log_fields(log)]
    firsts = first_arrivals(accepted, cols)
    return firsts.join(stored_ids.select("event_id"), "event_id", "left_anti").select(
        "arrival_seq", "load_batch", *cols)


def conform_events(events: DataFrame, log: str, load_time) -> DataFrame:
    """Derived events in the log's 16 columns, stamped with the load time and cleaned payloads."""
    have = set(events.columns)
    cols = []
    for name, dtype in log_fields(log):
        if name == "ingested_ts":
            c = F.lit(load_time).cast(T.TimestampType()) if name not in have else \
                F.coalesce(F.col(name), F.lit(load_time).cast(T.TimestampType()))
        elif name == "raw_payload":
            c = nan_to_null(F.col(name)) if name in have else F.lit(None).cast(dtype)
        else:
            c = F.col(name).cast(dtype) if name in have else F.lit(None).cast(dtype)
        cols.append(c.alias(name))
    return events.select(*cols)


def required_violations(events: DataFrame, log: str) -> Column:
    """Count of rows with a NULL in a column the log requires (as a scalar-aggregate expression)."""
    return F.count_if(reduce(lambda a, b: a | b, [F.col(c).isNull() for c in REQUIRED[log]]))
