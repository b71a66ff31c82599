"""Ratios, percentages and currency conversion with exact decimal rounding.

Reports round rates "to two decimals, halves away from zero". Rounding a
floating-point quotient gets ties wrong (``100 * 23 / 160`` is stored just
below 14.375), so these helpers round the exact rational ``num / den`` with
integer arithmetic on ``DECIMAL(38, 0)`` and convert to DOUBLE only at the end.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_UNIT = 1_000_000

_WIDE = "decimal(38,0)"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def rounded_ratio(num, den, scale: int = 2, factor: int = 1) -> Column:
    """``round(factor * num / den, scale)`` computed exactly, halves away from zero.

    ``num`` and ``den`` are integer columns. The result is DOUBLE and is NULL when
    either side is NULL or ``den`` is 0.
    """
    n = _col(num).cast(_WIDE) * F.lit(factor * 10**scale).cast(_WIDE)
    d = _col(den).cast(_WIDE)
    an, ad = F.abs(n), F.abs(d)
    # floor((2|n| + |d|) / (2|d|)) is |n|/|d| rounded half up, as an exact integer.
    magnitude = F.call_function("div", an * F.lit(2) + ad, ad * F.lit(2))
    signed = F.when((n < 0) != (d < 0), -magnitude).otherwise(magnitude)
    return F.when(d != 0, signed.cast("double") / F.lit(float(10**scale)))


def rounded_percent(num, den, scale: int = 2) -> Column:
    """``100 * num / den`` rounded exactly to ``scale`` decimals; NULL when ``den`` is NULL or 0."""
    return rounded_ratio(num, den, scale=scale, factor=100)


def ratio(num, den) -> Column:
    """``num / den`` as DOUBLE, NULL when ``den`` is NULL or 0 (never an error or infinity)."""
    return F.try_divide(_col(num).cast("double"), _col(den).cast("double"))


def micros_to_units(micros) -> Column:
    """Money in millionths of a currency unit to currency units, as DOUBLE."""
    return _col(micros).cast("double") / F.lit(float(MICROS_PER_UNIT))


def rounded_units_per(micros_sum, count, scale: int = 2) -> Column:
    """``micros_sum / count / 1e6`` rounded exactly to ``scale`` decimals; NULL when ``count`` is 0."""
    return F.when(
        _col(count) != 0,
        rounded_ratio(micros_sum, _col(count).cast(_WIDE) * F.lit(MICROS_PER_UNIT).cast(_WIDE), scale=scale),
    )
