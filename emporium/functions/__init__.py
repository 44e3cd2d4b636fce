"""Column expressions used across the layers: money, rounding, calendar and text rules."""

from emporium.functions.casts import conform_column, parse_int
from emporium.functions.numeric import (
    exact_sum,
    int_mean_2dp,
    mean_2dp,
    mean_2dp_of,
    money,
    percent_2dp,
    sum_2dp,
)
from emporium.functions.text import (
    first_upper,
    flatten_line_breaks,
    present,
    trim_spaces,
)
from emporium.functions.time import (
    duration_days,
    parse_utc_timestamp,
    utc_day,
    utc_month,
    utc_week,
    utc_year,
)

__all__ = [
    "conform_column",
    "duration_days",
    "exact_sum",
    "first_upper",
    "flatten_line_breaks",
    "int_mean_2dp",
    "mean_2dp",
    "mean_2dp_of",
    "money",
    "parse_int",
    "parse_utc_timestamp",
    "percent_2dp",
    "present",
    "sum_2dp",
    "trim_spaces",
    "utc_day",
    "utc_month",
    "utc_week",
    "utc_year",
]
