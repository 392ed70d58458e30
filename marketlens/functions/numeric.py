"""Exact money and ratio arithmetic.

Money columns are doubles holding decimal amounts. Summing them as doubles
makes the last digit depend on row order, which changes from run to run on a
cluster, so money is summed as a decimal with six places and converted back
to double only on output. Rounded means and rates are computed from exact
integer numerators and denominators and rounded half away from zero.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

MONEY_SCALE = 6
MONEY = DecimalType(24, MONEY_SCALE)
_WIDE = DecimalType(38, 0)


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def money(col: Column | str) -> Column:
    """A money double as an exact decimal with six places."""
    return _c(col).cast(MONEY)


def money_units(col: Column | str) -> Column:
    """A money decimal as an integer count of millionths."""
    return (_c(col) * F.lit(10**MONEY_SCALE)).cast(_WIDE)


def to_double(col: Column | str) -> Column:
    return _c(col).cast("double")


def rounded_ratio(num: Column | str, den: Column | str, scale: int) -> Column:
    """``num / den`` rounded half away from zero to ``scale`` places, as double.

    ``num`` and ``den`` must hold whole numbers. The quotient is formed with
    integer division only, ``(2*|num|*10^scale + den) div (2*den)``, so no
    intermediate rounding can turn a value just below a half into a half.
    NULL when ``den`` is NULL or not positive.
    """
    n = _c(num).cast(_WIDE)
    d = _c(den).cast(_WIDE)
    p = F.lit(10**scale).cast(_WIDE)
    q = F.call_function("div", F.abs(n) * F.lit(2) * p + d, d * F.lit(2))
    signed = F.when(n < 0, -q).otherwise(q)
    return F.when(d > 0, signed.cast("double") / F.lit(float(10**scale)))


def rounded_money_mean(total: Column | str, count: Column | str, scale: int = 2) -> Column:
    """Mean of a money sum (decimal, six places) over a count, rounded half away."""
    return rounded_ratio(
        money_units(total), _c(count).cast(_WIDE) * F.lit(10**MONEY_SCALE), scale
    )


def round_half_away(col: Column | str, scale: int) -> Column:
    """Round an exact decimal half away from zero; returns double."""
    return F.round(_c(col), scale).cast("double")
