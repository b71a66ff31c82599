"""Column expressions shared by the reports: period labels and exact ratios."""

from shoplens.functions.periods import day_label, iso_weekday, monday_week_number, month_label, week_label
from shoplens.functions.ratios import micros_to_units, ratio, rounded_percent, rounded_ratio, rounded_units_per

__all__ = [
    "day_label",
    "iso_weekday",
    "micros_to_units",
    "monday_week_number",
    "month_label",
    "ratio",
    "rounded_percent",
    "rounded_ratio",
    "rounded_units_per",
    "week_label",
]
