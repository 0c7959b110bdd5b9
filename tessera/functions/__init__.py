"""Column expressions used by the jobs (all built-in, codegen-friendly)."""

from tessera.functions.scalar import (
    cents, fold_text, haversine_km, month_text, parse_timestamp_text, product_volume,
    seconds_between, days_between, timestamp_text, day_text, ntz_to_micros, micros_to_ntz,
)

__all__ = [
    "cents", "fold_text", "haversine_km", "month_text", "parse_timestamp_text",
    "product_volume", "seconds_between", "days_between", "timestamp_text",
]
