"""Incremental loads: each function returns the next state of a target table.

Storing that state is left to the caller (a ``VersionedTable`` or a
partitioned write), so every load can be rerun and tested as a plain query.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def latest_by(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str]) -> DataFrame:
    """One row per key: the row greatest in ``order`` (NULL lowest).

    An aggregate, not a window: partial aggregation keeps one candidate per
    key and task before the shuffle, so a key held by many rows is cheap.
    """
    order_cols = [F.col(c) if isinstance(c, str) else c for c in order]
    payload = [c for c in df.columns if c not in keys]
    packed = F.struct(*[o.alias(f"__o{i}") for i, o in enumerate(order_cols)],
                      *[F.col(c) for c in payload])
    best = df.groupBy(*keys).agg(F.max(packed).alias("__best"))
    return best.select(*keys, *[F.col(f"__best.{c}").alias(c) for c in payload])


def high_water_mark(target: DataFrame | None, col: str) -> str | None:
    """Greatest value of ``col`` in the target, as text; None when missing or empty.

    Text keeps the exact value of a zone-less timestamp on its way through
    Python; it is cast back to the column's type where it is used.
    """
    if target is None:
        return None
    return target.agg(F.max(col).cast("string")).first()[0]


def new_rows(source: DataFrame, target: DataFrame | None, col: str,
             lookback_days: int = 0) -> DataFrame:
    """Rows strictly after the target's high-water mark minus ``lookback_days``.

    Every row is new when the target is missing, empty or has only NULLs.
    Rows with a NULL ``col`` are never after the mark.
    """
    mark = high_water_mark(target, col)
    if mark is None:
        return source
    cutoff = F.lit(mark).cast(source.schema[col].dataType)
    if lookback_days:
        cutoff = cutoff - F.make_interval(days=F.lit(lookback_days))
    return source.where(F.col(col) > cutoff)


def load_append(target: DataFrame | None, batch: DataFrame) -> DataFrame:
    """Target rows plus batch rows; nothing is deduplicated."""
    return batch if target is None else target.unionByName(batch)


def _null_safe_on(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> Column:
    cond = None
    for k in keys:
        term = left[k].eqNullSafe(right[k])
        cond = term if cond is None else cond & term
    return cond


def assert_unique(df: DataFrame, keys: Sequence[str], what: str = "batch") -> None:
    """Fail when a key occurs twice; reads until the first repeat."""
    dup = df.groupBy(*keys).count().where(F.col("count") > 1).limit(1).collect()
    if dup:
        shown = {k: dup[0][k] for k in keys}
        raise ValueError(f"{what} repeats key {shown}")


def load_merge(target: DataFrame | None, batch: DataFrame, keys: Sequence[str],
               check_unique: bool = True) -> DataFrame:
    """Upsert on ``keys``: batch rows replace or add, other target rows stay.

    A batch that repeats a key is rejected. Merging the same batch again
    gives the same state.
    """
    if check_unique:
        assert_unique(batch, keys)
    if target is None:
        return batch
    keys_only = batch.select(*keys)
    kept = target.join(keys_only, _null_safe_on(target, keys_only, keys), "left_anti")
    return kept.unionByName(batch)


def load_delete_insert(target: DataFrame | None, batch: DataFrame,
                       keys: Sequence[str]) -> DataFrame:
    """Delete every target row whose key is in the batch, then insert the batch.

    A key may have many rows on either side.
    """
    if target is None:
        return batch
    keys_only = batch.select(*keys).distinct()
    kept = target.join(keys_only, _null_safe_on(target, keys_only, keys), "left_anti")
    return kept.unionByName(batch)


def merge_distinct(target: DataFrame | None, batch: DataFrame) -> DataFrame:
    """Merge on the whole row, NULL equal to NULL: rows already present add nothing."""
    batch = batch.distinct()
    if target is None:
        return batch
    cols = target.columns
    fresh = batch.join(target, _null_safe_on(batch, target, cols), "left_anti")
    return target.unionByName(fresh)


def unseen_rows(target: DataFrame | None, batch: DataFrame) -> DataFrame:
    """The distinct batch rows that the target lacks, compared on the batch's columns, NULL equal to NULL.

    One aggregation over both sides drops repeats and known rows together, so
    neither side is sorted for a join.
    """
    if target is None:
        return batch.distinct()
    both = batch.withColumn("__known", F.lit(False)).unionByName(
        target.select(*batch.columns, F.lit(True).alias("__known")))
    rows = both.groupBy(*batch.columns).agg(F.bool_or("__known").alias("__known"))
    return rows.where(~F.col("__known")).drop("__known")


POLICIES = ("ignore", "fail", "append_new_columns", "sync_all_columns")


def schema_diff(target: T.StructType, batch: T.StructType) -> dict[str, list[str]]:
    """Columns only in the target, only in the batch, and in both with other types."""
    t = {f.name: f.dataType for f in target.fields}
    b = {f.name: f.dataType for f in batch.fields}
    return {"missing": [c for c in t if c not in b], "new": [c for c in b if c not in t],
            "retyped": [c for c in t if c in b and t[c] != b[c]]}


def align_schema(target: DataFrame, batch: DataFrame, policy: str = "ignore") -> DataFrame:
    """Combine target and batch rows when their schemas differ.

    ``ignore`` keeps the target's columns; ``fail`` stops on any difference;
    ``append_new_columns`` adds the batch's new columns (NULL on old rows) and
    keeps target columns (NULL on batch rows); ``sync_all_columns`` takes the
    batch's columns, dropping target columns the batch lacks.
    """
    if policy not in POLICIES:
        raise ValueError(f"unknown schema policy {policy!r}")
    diff = schema_diff(target.schema, batch.schema)
    changed = any(diff.values())
    if policy == "fail" and changed:
        raise ValueError(f"batch schema differs from the target: {diff}")
    t_types = {f.name: f.dataType for f in target.schema.fields}
    b_types = {f.name: f.dataType for f in batch.schema.fields}
    if policy in ("ignore", "fail"):
        cols = list(target.columns)
        types = t_types
    elif policy == "append_new_columns":
        cols = list(target.columns) + diff["new"]
        types = {**b_types, **t_types}
    else:
        cols = list(batch.columns)
        types = b_types

    def shape(df: DataFrame, have: dict) -> DataFrame:
        return df.select(*[(F.col(c) if c in have else F.lit(None)).cast(types[c]).alias(c)
                           for c in cols])

    return shape(target, t_types).unionByName(shape(batch, b_types))


def apply_retention(df: DataFrame, col: str, as_of: str, days: int = 90) -> DataFrame:
    """Rows at or after ``as_of - days``, and rows whose ``col`` is NULL."""
    cutoff = F.lit(as_of).cast("timestamp_ntz") - F.make_interval(days=F.lit(days))
    return df.where((F.col(col) >= cutoff) | F.col(col).isNull())
