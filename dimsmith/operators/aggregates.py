"""Small aggregates shared by marts and reports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def distinct_count(df: DataFrame, keys: Sequence[str], id_col: str, name: str) -> DataFrame:
    """Exact count of distinct non-NULL ``id_col`` per group."""
    return df.groupBy(*keys).agg(F.count_distinct(id_col).alias(name))


def distinct_count_if(df: DataFrame, keys: Sequence[str], id_col: str, cond: Column,
                      name: str) -> DataFrame:
    """Distinct non-NULL ids of the rows meeting ``cond``; 0 for a group with none."""
    return df.groupBy(*keys).agg(F.count_distinct(F.when(cond, F.col(id_col))).alias(name))


def row_count(df: DataFrame) -> int:
    """Number of rows (an action)."""
    return df.count()


def row_counts(named: Sequence[tuple[str, DataFrame]], col: str = "row_count") -> DataFrame:
    """One row per named table with its row count, as a single job."""
    out = None
    for name, df in named:
        one = df.agg(F.count(F.lit(1)).alias(col)).select(F.lit(name).alias("table_name"), col)
        out = one if out is None else out.unionByName(one)
    return out
