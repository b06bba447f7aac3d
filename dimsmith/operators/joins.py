"""Joins of a star schema: lookups folded into dimensions, natural keys swapped
for surrogate keys, prior-period and point-in-time matches.

Spark chooses the join algorithm: adaptive execution broadcasts a side that turns
out small at run time, and splits skewed partitions of a sort-merge join when one
key holds many rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def flatten_lookups(base: DataFrame, lookups: Sequence[tuple[DataFrame, str, Sequence[str]]]) -> DataFrame:
    """Left-join each ``(lookup, key, columns)`` on ``key``; no match gives NULLs.

    A key listed k times in a lookup yields k rows, as in any equi-join. The
    planner broadcasts a lookup whose stored size is under its threshold.
    """
    out = base
    for lookup, key, cols in lookups:
        side = lookup.select(F.col(key).alias("__lk"), *cols)
        out = out.join(side, out[key] == side["__lk"], "left").drop("__lk")
    return out


def resolve_key(facts: DataFrame, dim: DataFrame, fact_col: Column | str, dim_nk: str,
                dim_sk: str, salt_buckets: int = 0) -> DataFrame:
    """Left-join one dimension to swap a natural key for its surrogate key.

    Orphans stay with a NULL key; a natural key repeated in the dimension
    multiplies the fact row. With ``salt_buckets`` the join is salted: each
    fact row takes a deterministic salt from a hash of its own values, and
    the dimension's key columns are replicated once per salt, so the rows of
    one hot natural key spread over that many tasks instead of one. It costs
    ``salt_buckets`` copies of two dimension columns; adaptive skew handling
    does the same split only where a partition is measured to be skewed.
    """
    nk = f"__nk_{dim_sk}"
    side = dim.select(F.col(dim_nk).alias(nk), dim_sk)
    left = F.col(fact_col) if isinstance(fact_col, str) else fact_col
    if not salt_buckets:
        return facts.join(side, left == side[nk], "left").drop(nk)
    salt = f"__salt_{dim_sk}"
    salted = facts.withColumn(salt, F.pmod(F.xxhash64(*facts.columns), F.lit(salt_buckets)))
    copies = side.withColumn(salt, F.explode(F.sequence(F.lit(0), F.lit(salt_buckets - 1))))
    cond = (left == copies[nk]) & (salted[salt] == copies[salt])
    return salted.join(copies, cond, "left").drop(nk, salt)


def frequent_keys(facts: DataFrame, groups: dict[str, Sequence[str]], top: int = 20) -> dict[str, list[int]]:
    """Hashes of the ``top`` most frequent values of each group of columns, found in one scan."""
    found = facts.select(*[F.xxhash64(*cols).alias(name) for name, cols in groups.items()]).agg(
        *[F.expr(f"approx_top_k(`{name}`, {top})").alias(name) for name in groups]).first()
    return {name: [row["item"] for row in found[name] or []] for name in groups}


def spread_join(facts: DataFrame, dim: DataFrame, on: Sequence[str], frequent: Sequence[int], row_id: str,
                tasks: int = 32) -> DataFrame:
    """Left-join ``dim`` on the columns ``on``, NULL equal to NULL, with frequent keys spread over many tasks.

    Facts whose key is in ``frequent`` (see ``frequent_keys``) are dealt over
    ``tasks`` by their ``row_id``, and only the dimension rows of these keys are
    copied. Adaptive skew handling cannot split a hot key whose rows lie
    together in one input file, as they do after an earlier join on that key.
    """
    hot = F.xxhash64(*on).isin(list(frequent))
    left = facts.withColumn("__salt", F.when(hot, F.pmod(F.xxhash64(row_id), F.lit(tasks))).otherwise(0))
    salts = F.when(hot, F.sequence(F.lit(0), F.lit(tasks - 1))).otherwise(F.array(F.lit(0)))
    right = dim.withColumn("__copy", F.explode(salts)).select(
        F.col("__copy").cast("long"), *[F.col(c).alias(f"__{c}") if c in on else F.col(c) for c in dim.columns])
    cond = left["__salt"] == right["__copy"]
    for c in on:
        cond = cond & left[c].eqNullSafe(right[f"__{c}"])
    return left.join(right, cond, "left").drop("__salt", "__copy", *[f"__{c}" for c in on])


def join_dimension(fact: DataFrame, dim: DataFrame, key: str) -> DataFrame:
    """Inner equi-join on ``key``; facts with a NULL or unknown key drop."""
    return fact.join(dim, key, "inner")


def join_prior_period(df: DataFrame, keys: Sequence[str], year: str = "year",
                      offset: int = 1, suffix: str = "_py") -> DataFrame:
    """Left-join each row to the row ``offset`` years earlier with equal ``keys``.

    Columns of the earlier row get ``suffix``. A join rather than ``lag``,
    because a period may be missing.
    """
    measures = [c for c in df.columns if c not in (year, *keys)]
    prior = df.select((F.col(year) + offset).alias(year), *keys,
                      *[F.col(c).alias(c + suffix) for c in measures])
    return df.join(prior, [year, *keys], "left")


def join_as_of(facts: DataFrame, history: DataFrame, key: str, ts: str,
               valid_from: str = "valid_from", valid_to: str = "valid_to") -> DataFrame:
    """Attach to each fact the history version valid at its time ``ts``.

    An equi-join on ``key`` plus ``valid_from <= ts < valid_to`` (or an open
    ``valid_to``). Intervals of one key do not overlap, so at most one version
    matches; facts without one keep NULL version columns.
    """
    h = history.alias("h")
    f = facts.alias("f")
    cond = ((F.col(f"f.{key}") == F.col(f"h.{key}"))
            & (F.col(f"h.{valid_from}") <= F.col(f"f.{ts}"))
            & (F.col(f"h.{valid_to}").isNull() | (F.col(f"f.{ts}") < F.col(f"h.{valid_to}"))))
    return f.join(h, cond, "left")


def resolve_parent(df: DataFrame, id_col: str, parent_col: str,
                   take: Sequence[tuple[str, str]]) -> DataFrame:
    """One-level parent lookup by a self-join: ``take`` maps parent columns to new names.

    A NULL or unknown parent gives NULLs; a parent id held by k rows yields k rows.
    """
    parent = df.select(F.col(id_col).alias("__pid"), *[F.col(a).alias(b) for a, b in take])
    return df.join(parent, df[parent_col] == parent["__pid"], "left").drop("__pid")
