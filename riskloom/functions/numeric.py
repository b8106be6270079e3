"""Exact rounding.

Report percentages are ``round(100 * num / den, places)`` of the *exact*
ratio, half away from zero (23 of 4000 gives 0.58).  Rounding a double
quotient gets such cases wrong, so ``ratio_pct`` works in integer decimal
arithmetic: ``floor((2 * 100 * 10^p * |num| + den) / (2 * den))``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from riskloom.functions.strings import _col

_EXACT = "decimal(38,0)"


def _floor_div(a: Column, b: Column) -> Column:
    """Floor of a / b for non-negative exact integers a and b > 0."""
    return ((a - F.pmod(a, b)) / b).cast("long")


def ratio_pct(num: Column | str, den: Column | str, places: int = 2, scale: int = 100) -> Column:
    """``round(scale * num / den, places)`` half away from zero; NULL when den is 0 or NULL."""
    n = _col(num).cast(_EXACT)
    d = _col(den).cast(_EXACT)
    factor = F.lit(2 * scale * 10**places).cast(_EXACT)
    magnitude = _floor_div(factor * F.abs(n) + d, F.lit(2).cast(_EXACT) * d)
    signed = F.when(n < 0, -magnitude).otherwise(magnitude)
    return F.when(d > 0, signed.cast("double") / F.lit(10.0**places))


def round_half_away(c: Column | str, places: int = 2) -> Column:
    """Round a double half away from zero through its decimal value."""
    return F.round(_col(c).cast("decimal(38,18)"), places).cast("double")
