"""Row filters and column selections.

Predicates are plain ``Column`` expressions, so Catalyst folds them and pushes
those on stored columns into the Parquet scan; date ranges are written as
half-open timestamp ranges for that reason.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dimsmith.functions import first_instant_of_year, ts_literal


def since_year(df: DataFrame, ts: str, year: int) -> DataFrame:
    """Rows from the first instant of ``year`` on, as a range the scan can push down."""
    return df.where(F.col(ts) >= first_instant_of_year(year))


def filter_range(df: DataFrame, col: str, start: str, end: str, amount: str | None = None,
                 min_amount=None) -> DataFrame:
    """Rows whose ``col`` falls on a day from ``start`` to ``end`` (both included),
    and with ``amount`` at least ``min_amount`` when given."""
    lo = ts_literal(f"{start} 00:00:00")
    hi = F.date_add(F.lit(end).cast("date"), 1).cast("timestamp_ntz")
    cond = (F.col(col) >= lo) & (F.col(col) < hi)
    if min_amount is not None:
        cond = cond & (F.col(amount) >= F.lit(min_amount))
    return df.where(cond)


_OPS = {"=": lambda c, v: c == v, "!=": lambda c, v: c != v, ">": lambda c, v: c > v,
        ">=": lambda c, v: c >= v, "<": lambda c, v: c < v, "<=": lambda c, v: c <= v}


def filter_optional(df: DataFrame, predicates) -> DataFrame:
    """AND the predicates ``(column, value)`` or ``(column, op, value)`` whose value is given.

    ``op`` defaults to ``=``; a predicate with value None is skipped, and with
    none given every row is kept. Values are cast to the column's type.
    """
    cond = None
    for p in predicates:
        col, op, value = (p[0], "=", p[1]) if len(p) == 2 else p
        if value is None:
            continue
        target = df.schema[col].dataType.simpleString()
        term = _OPS[op](F.col(col), F.lit(value).cast(target))
        cond = term if cond is None else cond & term
    return df if cond is None else df.where(cond)


def exclude_test_rows(df: DataFrame, col: str, include: bool = False,
                      prefix: str = "TEST") -> DataFrame:
    """Drop rows whose ``col`` starts with ``prefix`` (NULL drops too) unless ``include``."""
    if include:
        return df
    return df.where(~F.col(col).startswith(prefix))


def select_except(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Every column but ``cols``."""
    return df.drop(*cols)


def sort_by(df: DataFrame, cols: Sequence[Column | str]) -> DataFrame:
    """A total order: the given sort columns, then every column as a tiebreak."""
    order = [F.col(c) if isinstance(c, str) else c for c in cols]
    return df.orderBy(*order, *[F.col(c).asc_nulls_first() for c in df.columns])
