"""Column expressions built only from Spark's built-in functions."""

from ridelake.functions.codes import PAYMENT_DESCRIPTIONS, payment_description
from ridelake.functions.keys import surrogate_key
from ridelake.functions.numbers import is_whole_or_blank, whole_number
from ridelake.functions.timestamps import (
    TIME_TEXT_PATTERN,
    calendar_date,
    day_bounds,
    duration_hours,
    duration_seconds,
    month_start,
    on_day,
    parse_time_text,
)

__all__ = [
    "PAYMENT_DESCRIPTIONS", "payment_description", "surrogate_key",
    "is_whole_or_blank", "whole_number", "TIME_TEXT_PATTERN", "calendar_date",
    "day_bounds", "duration_hours", "duration_seconds", "month_start",
    "on_day", "parse_time_text",
]
