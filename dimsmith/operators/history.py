"""Type-2 history: versions with a half-open validity interval [valid_from, valid_to).

A history row carries the tracked entity's columns plus ``version_id``,
``valid_from`` and ``valid_to``; the open version has a NULL ``valid_to``.
Each update takes the history and one snapshot of the source and returns
the next history. A key missing from a snapshot keeps its open version.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dimsmith.functions import hash_key, ts_literal


def _null_safe_differs(cols: Sequence[str], a: str, b: str) -> Column:
    cond = None
    for c in cols:
        term = ~F.col(f"{a}.{c}").eqNullSafe(F.col(f"{b}.{c}"))
        cond = term if cond is None else cond | term
    return cond


def _guard(df: DataFrame, bad: Column, message: str) -> DataFrame:
    """Fail the job that computes ``df`` as soon as a row meets ``bad``.

    The check runs inside the job that writes the next state, so it costs no
    extra pass; a failed write is never committed.
    """
    return df.where(F.when(bad, F.raise_error(F.lit(message))).isNull())


def _scd2(history: DataFrame | None, snapshot: DataFrame, key: str, updated_at: str,
          changed: Column, check_order: bool) -> DataFrame:
    cols = snapshot.columns
    per_key = Window.partitionBy(key)
    snap = _guard(snapshot.withColumn("__n", F.count(F.lit(1)).over(per_key)),
                  F.col("__n") > 1, "snapshot repeats a key").drop("__n")

    def new_version(df: DataFrame) -> DataFrame:
        return df.select(hash_key([key, updated_at]).alias("version_id"), *cols,
                         F.col(updated_at).alias("valid_from"),
                         F.lit(None).cast("timestamp_ntz").alias("valid_to"))

    if history is None:
        return new_version(snap)
    closed = history.where(F.col("valid_to").isNotNull())
    open_ = history.where(F.col("valid_to").isNull())
    j = open_.alias("h").join(snap.alias("s"), F.col(f"h.{key}") == F.col(f"s.{key}"), "full")
    is_new = F.col(f"h.{key}").isNull()
    is_changed = F.col(f"h.{key}").isNotNull() & F.col(f"s.{key}").isNotNull() & changed
    if check_order:
        j = _guard(j, is_changed & (F.col(f"s.{updated_at}") <= F.col("h.valid_from")),
                   "a snapshot would open a version at or before the open one")
    # One full join makes all rows of a key. Separate joins for kept, closed and new versions
    # would each read both sides again, and could broadcast a history that is small only on disk.
    stays = [F.col(f"h.{c}").alias(c) for c in history.columns]
    closes = [(F.col(f"s.{updated_at}") if c == "valid_to" else F.col(f"h.{c}")).alias(c) for c in history.columns]
    new = {"version_id": hash_key([F.col(f"s.{key}"), F.col(f"s.{updated_at}")]), "valid_from": F.col(f"s.{updated_at}"),
           "valid_to": F.lit(None).cast("timestamp_ntz")}
    opens = [new.get(c, F.col(f"s.{c}") if c in cols else F.lit(None)).alias(c) for c in history.columns]
    versions = (F.when(is_new, F.array(F.struct(*opens)))
                .when(is_changed, F.array(F.struct(*closes), F.struct(*opens))).otherwise(F.array(F.struct(*stays))))
    return closed.unionByName(j.select(F.inline(versions)))


def scd2_check(history: DataFrame | None, snapshot: DataFrame, key: str,
               check_cols: Sequence[str], updated_at: str = "updated_at") -> DataFrame:
    """Open a new version when a tracked column changes (NULL equal to NULL).

    Changes to other columns alone leave the open version as it is. A snapshot
    that repeats a key is rejected, and so is a change that would start at or
    before the open version. Applying a snapshot twice changes nothing.
    """
    return _scd2(history, snapshot, key, updated_at,
                 _null_safe_differs(check_cols, "h", "s"), check_order=True)


def scd2_timestamp(history: DataFrame | None, snapshot: DataFrame, key: str,
                   updated_at: str = "updated_at") -> DataFrame:
    """Open a new version, with all the snapshot's values, when ``updated_at`` advances."""
    return _scd2(history, snapshot, key, updated_at,
                 F.col(f"s.{updated_at}") > F.col(f"h.{updated_at}"), check_order=False)


def current_rows(history: DataFrame) -> DataFrame:
    """The open version of every key."""
    return history.where(F.col("valid_to").isNull())


def rows_as_of(history: DataFrame, t: str) -> DataFrame:
    """Versions valid at ``t``: ``valid_from <= t`` and ``valid_to`` after ``t`` or open."""
    at = ts_literal(t)
    return history.where((F.col("valid_from") <= at)
                         & (F.col("valid_to").isNull() | (F.col("valid_to") > at)))
