"""Column expressions shared by every domain job."""

from agrolake.functions.parsing import (
    VALID_TIME_PATTERN,
    blank_to_null,
    is_valid_time,
    parse_decimal_double,
    parse_event_time,
    parse_whole_int,
)
from agrolake.functions.text import lower_trimmed, normalize_plate, upper_trimmed
from agrolake.functions.measures import (
    days_between,
    event_date,
    first_non_null,
    kg_to_tonnes,
    minutes_between,
    ratio,
)

__all__ = [
    "VALID_TIME_PATTERN", "blank_to_null", "is_valid_time", "parse_decimal_double",
    "parse_event_time", "parse_whole_int", "lower_trimmed", "normalize_plate",
    "upper_trimmed", "days_between", "event_date", "first_non_null", "kg_to_tonnes",
    "minutes_between", "ratio",
]
