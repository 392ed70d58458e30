"""Column expressions shared by the staging, mart and metric plans."""

from marketlens.functions.dates import (
    as_date,
    days_between,
    month_start,
    quarter_start,
    seconds_between,
    year_start,
)
from marketlens.functions.numeric import (
    MONEY,
    money,
    money_units,
    round_half_away,
    rounded_money_mean,
    rounded_ratio,
    to_double,
)
from marketlens.functions.text import blank_to_null, concat_key, title_case

__all__ = [
    "MONEY", "as_date", "blank_to_null", "concat_key",
    "days_between", "money", "money_units", "month_start", "quarter_start",
    "round_half_away", "rounded_money_mean", "rounded_ratio",
    "seconds_between", "title_case", "to_double", "year_start",
]
