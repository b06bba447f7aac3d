"""Exact decimal arithmetic for marts: percent change and ratios.

Spark's decimal division keeps a limited number of fraction digits, so
rounding its result again can round twice. These helpers round the exact
quotient half away from zero using an integer quotient and its remainder.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dimsmith.functions.text import ColumnOrName, _col

_WIDE = T.DecimalType(32, 2)


def round_half_away_div(num: ColumnOrName, den: ColumnOrName, places: int) -> Column:
    """``num / den`` rounded half away from zero to ``places`` decimals, as a double.

    Exact for integers and decimals with up to two fraction digits. NULL when
    either side is NULL or ``den`` is 0.
    """
    n = _col(num).cast(_WIDE) * F.lit(10 ** places).cast(T.DecimalType(6, 0))
    d = _col(den).cast(_WIDE)
    q = (n / d).cast("long")
    r = n - q.cast(T.DecimalType(20, 0)) * d
    step = F.when(F.abs(r) * 2 >= F.abs(d), F.signum(r) * F.signum(d)).otherwise(F.lit(0.0))
    rounded = q + step.cast("long")
    return F.when(d != 0, rounded.cast("double") / F.lit(float(10 ** places)))


def pct_change(cur: ColumnOrName, prev: ColumnOrName, places: int = 1) -> Column:
    """``round((cur - prev) * 100 / prev, places)``; NULL unless ``prev > 0``."""
    c, p = _col(cur), _col(prev)
    return F.when(p > 0, round_half_away_div((c - p) * 100, p, places))


def ratio(num: ColumnOrName, den: ColumnOrName, places: int = 0) -> Column:
    """``round(num / den, places)``; NULL unless ``den > 0``."""
    d = _col(den)
    return F.when(d > 0, round_half_away_div(num, d, places))
