"""Column expressions shared by the reports: exact money, calendar parts, text keys."""

from ledgerline.functions.calendar import hour_start, month_of, month_start, weekday_of
from ledgerline.functions.money import (
    HALF_EVEN,
    HALF_UP,
    as_money,
    exact_line_sum,
    exact_mean,
    exact_sum,
    line_value,
    money_double,
    round_money,
)

__all__ = [
    "HALF_EVEN", "HALF_UP", "as_money", "exact_line_sum", "exact_mean", "exact_sum",
    "line_value", "money_double", "round_money",
    "hour_start", "month_of", "month_start", "weekday_of",
]
