"""Column helpers: UTC calendar arithmetic, exact rounding, keys and payload fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

_MICROS_PER_DAY = 86_400_000_000


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def utc_date(ts) -> Column:
    """UTC calendar date of a timestamp, whatever the session time zone."""
    micros = F.unix_micros(_c(ts))
    days = F.floor(micros / F.lit(_MICROS_PER_DAY))
    return F.date_from_unix_date(days.cast(T.IntegerType()))


def utc_month(ts) -> Column:
    """First day of the UTC calendar month of a timestamp."""
    return F.trunc(utc_date(ts), "month")


def utc_midnight(d, plus_hours=None) -> Column:
    """Timestamp of 00:00 UTC on a date, optionally plus whole hours."""
    secs = F.unix_date(_c(d)).cast(T.LongType()) * F.lit(86_400)
    if plus_hours is not None:
        secs = secs + _c(plus_hours).cast(T.LongType()) * F.lit(3_600)
    return F.timestamp_seconds(secs)


def half_up(num: Column, scale: int, precision: int) -> Column:
    """Round a decimal expression half away from zero and fix its type."""
    return F.round(num, scale).cast(T.DecimalType(precision, scale))


def div_or_null(num, den) -> Column:
    """num / den as a double; NULL when den is 0 or NULL."""
    return F.try_divide(_c(num).cast(T.DoubleType()), _c(den).cast(T.DoubleType()))


def bool_flag(cond: Column) -> Column:
    """1 when a condition holds, else 0, as an int."""
    return F.when(cond, F.lit(1)).otherwise(F.lit(0)).cast(T.IntegerType())


def grain_key(*cols) -> Column:
    """Grain columns as text joined with '|'; NULL when any part is NULL.

    Dates render as YYYY-MM-DD.  ``concat`` (not ``concat_ws``) keeps the
    NULL-propagation, so every row with a NULL part shares one NULL key.
    """
    parts = []
    for i, c in enumerate(cols):
        if i:
            parts.append(F.lit("|"))
        parts.append(_c(c).cast(T.StringType()))
    return F.concat(*parts)


def stable_uuid(*parts) -> Column:
    """A UUID-shaped id that is a pure function of its parts (md5), stable across runs and retries."""
    h = F.md5(F.concat_ws("\u001f", *[F.coalesce(_c(p).cast(T.StringType()), F.lit("\u0000")) for p in parts]))
    return F.concat_ws("-", F.substring(h, 1, 8), F.substring(h, 9, 4), F.substring(h, 13, 4),
                       F.substring(h, 17, 4), F.substring(h, 21, 12))


def is_json_object(text) -> Column:
    """True when the whole text is one JSON object, whatever the session's settings.

    The text is read as the first of two array elements; anything after the
    object would change the number of elements or the second one, a hash of the text.
    """
    t = F.btrim(_c(text), F.lit(" \t\r\n"))
    mark = F.md5(t)
    read = F.from_json(F.concat(F.lit("["), t, F.lit(',"'), mark, F.lit('"]')), "array<string>",
                       {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"})
    return F.coalesce(F.startswith(t, F.lit("{")) & (F.size(read) == 2) & (F.get(read, F.lit(1)) == mark), F.lit(False))


def payload_flag(name: str, payload="raw_payload") -> Column:
    """True when a payload's top-level field ``name`` is the number 1; false for text, other values and unreadable payloads."""
    value = F.from_json(_c(payload), f"{name} double", {"allowSingleQuotes": "false"})[name]
    return F.coalesce(is_json_object(payload) & (value == 1), F.lit(False))


def payload_reason(payload="raw_payload") -> Column:
    """Failure reason from a payload's top-level ``failure_reason`` field.

    Lower-cased, then leading and trailing U+0020 spaces removed; a missing or
    JSON-null field, an unparseable payload or an empty result is 'unknown'.
    A key repeated in the payload keeps its last value.
    """
    fields = F.from_json(_c(payload), "failure_reason string", {"allowSingleQuotes": "false"})
    raw = F.when(is_json_object(payload), fields["failure_reason"])
    norm = F.btrim(F.lower(raw), F.lit(" "))
    return F.when(norm.isNull() | (norm == ""), F.lit("unknown")).otherwise(norm)
