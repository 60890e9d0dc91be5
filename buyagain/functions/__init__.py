"""Scalar column functions: pure expressions that stay inside whole-stage codegen."""

from buyagain.functions.columns import (
    apply_threshold,
    listing_days,
    nan_to_null,
    parse_double_text,
    parse_integer_text,
    parse_time_text,
    pay_date,
    recency_days,
    trimmed_text,
)
