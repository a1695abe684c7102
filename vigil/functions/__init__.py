"""Column helpers shared by all operators: clock literals, text keys, rounding."""

from vigil.functions.columns import (
    DEFAULT_AS_OF,
    as_datetime,
    as_date,
    day_end,
    day_start,
    norm,
    ts_lit,
    date_lit,
    hours_before,
    days_before,
    on_day,
    count_where,
    pct,
    string_key,
)

__all__ = [
    "DEFAULT_AS_OF",
    "as_datetime",
    "as_date",
    "day_end",
    "day_start",
    "norm",
    "ts_lit",
    "date_lit",
    "hours_before",
    "days_before",
    "on_day",
    "count_where",
    "pct",
    "string_key",
]
