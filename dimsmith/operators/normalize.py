"""Normalization: unnest parallel lists (1NF), extract entities (2NF) and
lookups (3NF), and the checks that decide whether a split is lossless.

Unnesting works row by row inside each task (``split`` plus ``posexplode``),
so it needs no shuffle; only the entity extraction aggregates.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LIST_SEPARATOR = ","
# Token that stands for a missing value inside a list.
NULL_TOKEN = "NULL"


def split_list(c: Column | str, sep: str = LIST_SEPARATOR) -> Column:
    """Array of the tokens of a list cell, without spaces around them; NULL for a NULL or blank cell."""
    cell = F.col(c) if isinstance(c, str) else c
    return F.when(F.trim(cell) != "", F.transform(F.split(cell, sep), lambda x: F.trim(x)))


def unnest_parallel(df: DataFrame, keep: Sequence[str], lists: Mapping[str, str],
                    types: Mapping[str, str] | None = None, position: str = "position",
                    sep: str = LIST_SEPARATOR, null_token: str = NULL_TOKEN,
                    outer: bool = False) -> DataFrame:
    """One row per list position: the i-th token of every list together.

    ``lists`` maps an output column to the list column it comes from. Lists
    shorter than the longest are padded with NULL, empty tokens and the
    ``null_token`` become NULL, and ``types`` casts tokens leniently (unparsable gives NULL).
    Positions start at 1. Rows without any list give no row unless ``outer``.
    """
    types = dict(types or {})
    # A NULL list counts as empty, so it pads with NULL instead of voiding the row.
    empty = F.array().cast("array<string>")
    zipped = F.arrays_zip(*[F.coalesce(split_list(src, sep), empty).alias(out)
                            for out, src in lists.items()])
    explode = F.posexplode_outer if outer else F.posexplode
    rows = df.select(*keep, explode(zipped).alias("__pos", "__item"))
    out = [F.when(F.col("__pos").isNotNull(), F.col("__pos") + 1).cast("int").alias(position)]
    for name in lists:
        token = F.nullif(F.nullif(F.col(f"__item.{name}"), F.lit(null_token)), F.lit(""))
        out.append((token.try_cast(types[name]) if name in types else token).alias(name))
    return rows.select(*keep, *out)


def unnest_groups(df: DataFrame, keep: Sequence[str],
                  groups: Sequence[tuple[str, Mapping[str, str], Mapping[str, str]]],
                  sep: str = LIST_SEPARATOR, required: Sequence[str] = ()) -> DataFrame:
    """1NF with independent repeating groups: the positions of each group crossed
    within their own row (items times payments of one order).

    Each group is ``(position column, lists, types)``; a row with an empty
    group keeps one NULL entry for it so that the other groups survive, unless
    the group's position column is ``required``.
    """
    out = df
    for position, lists, types in groups:
        carry = [c for c in out.columns if c not in lists.values()]
        out = unnest_parallel(out, carry, lists, types, position=position, sep=sep, outer=position not in required)
    cols = [c for c in out.columns]
    return out.select(*[c for c in keep if c in cols],
                      *[c for c in cols if c not in keep])


def most_frequent(df: DataFrame, key: str, value: str, name: str | None = None,
                  variants: str | None = None) -> DataFrame:
    """Per non-NULL ``key``: its most frequent non-NULL ``value`` (ties to the
    smallest by code point), NULL when it never has one.

    Counts are aggregated per (key, value) first, so a key held by many rows
    costs one partial aggregate, not one large group.
    """
    name = name or value
    counts = (df.where(F.col(key).isNotNull())
              .groupBy(key, value).agg(F.count(F.lit(1)).alias("__n")))
    # A NULL value scores 0, so any real value (seen at least once) wins over it.
    score = F.when(F.col(value).isNotNull(), -F.col("__n")).otherwise(F.lit(0))
    best = F.min(F.struct(score.alias("s"), F.col(value).alias("v")))
    extra = [F.count(F.col(value)).alias(variants)] if variants else []
    return counts.groupBy(key).agg(best["v"].alias(name), *extra)


def dependency_violations(df: DataFrame, lhs: str, rhs: Sequence[str],
                          label: str | None = None) -> DataFrame:
    """Left-hand values (NULL skipped) seen with more than one right-hand combination.

    Values compare exactly, NULL counting as a value. Returns ``dependency``,
    ``lhs_value`` and ``distinct_values``.
    """
    label = label or f"{lhs} -> {', '.join(rhs)}"
    combos = df.where(F.col(lhs).isNotNull()).select(lhs, *rhs).distinct()
    return (combos.groupBy(lhs).agg(F.count(F.lit(1)).alias("distinct_values"))
            .where(F.col("distinct_values") > 1)
            .select(F.lit(label).alias("dependency"),
                    F.col(lhs).cast("string").alias("lhs_value"), "distinct_values"))


def mint_ids(df: DataFrame, order_by: Sequence[str], name: str, prefix: str,
             digits: int) -> DataFrame:
    """Mint ids such as ``PAY000000001``: prefix plus a gap-free rank, zero-padded."""
    from dimsmith.operators.keys import sequence_key

    keyed = sequence_key(df, order_by, "__rank")
    return keyed.select(F.format_string(f"{prefix}%0{digits}d", "__rank").alias(name),
                        *df.columns)


def reconcile_derived(df: DataFrame, stored: str, computed: Column | str) -> DataFrame:
    """Rows whose stored value differs from the computed one (NULL-safe)."""
    comp = F.col(computed) if isinstance(computed, str) else computed
    return df.where(~F.col(stored).eqNullSafe(comp))

