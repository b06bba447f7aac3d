"""Calendar expressions: date keys, month labels, weekday names and literals."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from dimsmith.functions.text import ColumnOrName, _col

# Japanese weekday names, Monday first, as the calendar dimension shows them.
WEEKDAY_NAMES = ("月", "火", "水", "木", "金", "土", "日")


def date_key(c: ColumnOrName) -> Column:
    """The date as the number yyyymmdd (bigint); NULL stays NULL."""
    d = _col(c)
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("long")


def month_label(c: ColumnOrName) -> Column:
    """``yyyy-MM`` with a zero-padded month."""
    return F.date_format(_col(c), "yyyy-MM")


def weekday_name(c: ColumnOrName) -> Column:
    """Weekday name of a date, Monday first (``F.weekday`` counts Monday as 0)."""
    names = F.array(*[F.lit(n) for n in WEEKDAY_NAMES])
    d = _col(c)
    return F.when(d.isNotNull(), F.element_at(names, F.weekday(d) + 1))


def ts_literal(value: str) -> Column:
    """A ``timestamp_ntz`` literal from ``yyyy-MM-dd[ HH:mm:ss]`` text.

    Folded to a constant, so a comparison with a column reaches the Parquet
    scan as a pushed filter.
    """
    return F.lit(value).cast("timestamp_ntz")


def first_instant_of_year(year: int) -> Column:
    return ts_literal(f"{year:04d}-01-01 00:00:00")


def day_start(c: ColumnOrName) -> Column:
    """Midnight at the start of the timestamp's day, as ``timestamp_ntz``."""
    return F.to_date(_col(c)).cast("timestamp_ntz")
