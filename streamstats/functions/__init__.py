"""Column expressions shared by the operators."""

from streamstats.functions.parsing import (
    DECIMAL_PATTERN,
    SPECIAL_PATTERN,
    is_decimal,
    is_message_number,
    parse_finite_number,
    parse_message_number,
    split_record,
    trim_spaces,
)
from streamstats.functions.time import bucket_start, seconds_between, utc_day, utc_hour

__all__ = [
    "DECIMAL_PATTERN",
    "SPECIAL_PATTERN",
    "bucket_start",
    "is_decimal",
    "is_message_number",
    "parse_finite_number",
    "parse_message_number",
    "seconds_between",
    "split_record",
    "trim_spaces",
    "utc_day",
    "utc_hour",
]
