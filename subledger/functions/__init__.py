"""Column expressions shared by the operators (all JVM-side, codegen friendly)."""

from subledger.functions.columns import (
    bool_flag, div_or_null, grain_key, half_up, payload_flag, payload_reason, stable_uuid,
    utc_date, utc_midnight, utc_month,
)

__all__ = ["bool_flag", "div_or_null", "grain_key", "half_up", "payload_flag", "payload_reason",
           "stable_uuid", "utc_date", "utc_midnight", "utc_month"]
