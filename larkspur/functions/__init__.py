"""Column expressions used by the warehouse: cleansing rules, labels and dates.

Every function takes and returns ``pyspark.sql.Column`` values built from
Spark built-ins, so they stay inside whole-stage code generation.
"""

from larkspur.functions.cleanse import (
    decode_codes,
    fill_default,
    null_future_date,
    parse_int_date,
    prefer_source,
    remove_separator,
    repair_amount,
    repair_price,
    split_composite_key,
    standardize_values,
    strip_prefix,
    to_calendar_date,
    trim_text,
)
from larkspur.functions.labels import (
    band,
    int_div,
    label_by_sign,
    month_span,
    percent_text,
    segment_customer,
)

__all__ = [
    "band",
    "decode_codes",
    "fill_default",
    "int_div",
    "label_by_sign",
    "month_span",
    "null_future_date",
    "parse_int_date",
    "percent_text",
    "prefer_source",
    "remove_separator",
    "repair_amount",
    "repair_price",
    "segment_customer",
    "split_composite_key",
    "standardize_values",
    "strip_prefix",
    "to_calendar_date",
    "trim_text",
]
