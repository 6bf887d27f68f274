"""Reusable Column expressions and join helpers."""

from martflow.functions.columns import (
    DECIMAL_TEXT,
    INTEGER_TEXT,
    ISO_TIMESTAMP_TEXT,
    elapsed_micros,
    elapsed_seconds,
    money_mean,
    parse_decimal_text,
    parse_int_text,
    parse_iso_timestamp,
    round_half_up,
    rounded_ratio,
    route_label,
    sorted_with_repeats,
    to_cents,
)
from martflow.functions.joins import bounded_broadcast, left_join_skip_null_keys
