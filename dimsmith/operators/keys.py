"""Surrogate keys: gap-free sequences, dense attribute ranks and hash keys.

A gap-free key in a global order needs a total order over a whole table. Rows
are range-partitioned on the order, each partition numbers its rows locally, and
a broadcast table of per-partition counts (one row per partition) turns local
positions into global keys, so no task ever holds the whole table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dimsmith.functions import hash_key
from dimsmith.workspace import shared_root

_POS_BITS = 33  # monotonically_increasing_id keeps the row index in its low 33 bits


def _asc(c: Column | str) -> Column:
    return (F.col(c) if isinstance(c, str) else c).asc_nulls_first()


def sequence_key(df: DataFrame, order_by: Sequence[Column | str], name: str,
                 tiebreak: Sequence[Column | str] | None = None, start: int = 1) -> DataFrame:
    """Number rows ``start, start+1, ...`` without gaps in ascending ``order_by``.

    NULLs sort first and strings compare by code point. Rows tied on
    ``order_by`` are ordered by ``tiebreak`` (by default the remaining columns
    in their listed order), so a rebuild over the same rows gives the same
    keys; exact copies take consecutive keys. The key column comes first, as
    a bigint.
    """
    cols = df.columns
    if tiebreak is None:
        named = {c for c in order_by if isinstance(c, str)}
        tiebreak = [c for c in cols if c not in named]
    order = [_asc(c) for c in order_by] + [_asc(c) for c in tiebreak]
    # A last tiebreak makes every row distinct, so range partitioning can split
    # even a value held by a large share of the rows across many partitions.
    src = "__src_pos"
    sort = order + [F.col(src).asc()]
    ranged = (df.withColumn(src, F.monotonically_increasing_id())
              .repartitionByRange(*sort)
              .sortWithinPartitions(*sort)
              .withColumn("__mid", F.monotonically_increasing_id())
              .select(*cols, F.shiftright("__mid", _POS_BITS).alias("__part"),
                      (F.col("__mid") % (1 << _POS_BITS)).alias("__pos")))
    shared_root(df.sparkSession)  # names the folder of the checkpoint
    # Materialize once so that the counts and the numbering see the same partitions.
    ranged = ranged.checkpoint(eager=True)
    counts = ranged.groupBy("__part").agg(F.count(F.lit(1)).alias("__rows"))
    before = Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("__part", F.coalesce(F.sum("__rows").over(before), F.lit(0))
                            .alias("__offset"))
    # One row per partition: a size bound that holds at any data size.
    keyed = ranged.join(F.broadcast(offsets), "__part")
    key = (F.col("__offset") + F.col("__pos") + start).cast("long").alias(name)
    return keyed.select(key, *cols)


def attribute_key(df: DataFrame, col: str, name: str) -> DataFrame:
    """Add the dense rank of ``col`` among the values present, ascending.

    NULL counts as the lowest value, so when any row has a NULL the smallest
    real value ranks 2; the NULL rows themselves get a NULL key.
    """
    values = df.select(col).distinct()
    ranked = sequence_key(values, [col], "__rank")
    ranked = ranked.where(F.col(col).isNotNull()).select(F.col(col).alias("__value"), "__rank")
    joined = df.join(ranked, df[col] == ranked["__value"], "left")
    return joined.withColumn(name, F.col("__rank")).drop("__value", "__rank")


def add_hash_key(df: DataFrame, cols: Sequence[str], name: str) -> DataFrame:
    """Add an MD5 key over ``cols``; it depends only on the row's values."""
    return df.select(hash_key(cols).alias(name), *df.columns)


def extend_sequence(existing: DataFrame, candidates: DataFrame, key: str,
                    match_on: Sequence[str], order_by: Sequence[Column | str],
                    tiebreak: Sequence[Column | str] | None = None) -> DataFrame:
    """Keep the keys of rows already keyed; number new rows on from the maximum.

    ``existing`` holds ``key`` plus ``match_on``; a candidate matching an
    existing row null-safely on every ``match_on`` column keeps that row's key.
    The result is the existing rows plus the new ones, so old keys never move.
    """
    cond = None
    for c in match_on:
        term = candidates[c].eqNullSafe(existing[c])
        cond = term if cond is None else cond & term
    new_rows = candidates.join(existing.select(*match_on), cond, "left_anti")
    top = existing.agg(F.max(key)).first()[0] or 0
    numbered = sequence_key(new_rows, order_by, key, tiebreak=tiebreak, start=top + 1)
    return existing.select(key, *candidates.columns).unionByName(numbered)
