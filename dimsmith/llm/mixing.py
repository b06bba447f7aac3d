"""Order documents so that every stretch of the result holds each source at its target weight.

Each source is cut into blocks of about equal length. Block number i of a source
with weight w may run from slot floor(i / w) on and must run before slot
ceil((i + 1) / w); among the blocks that may run, the one with the earliest
deadline goes first. Weights are not rounded and the schedule covers the whole
run. While all sources last, none is ever a whole block ahead of or behind its
weight.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

SLOTS = 1000
BLOCK_CHARS = 100_000
#: Blocks planned before they are added to the plan, so that it is not copied for each one.
STRETCH = 500
#: Allowance for rounding errors in release and deadline, in slots.
EXACT = 1e-6


def _periods(sizes: DataFrame, weights: dict[str, float] | None, slots: int) -> DataFrame:
    """``source``, its number of ``blocks`` and its ``period``, the number of slots per block."""
    if weights is None:
        weight = F.sqrt(F.greatest("size", F.lit(1)))
    else:
        known = {name: float(weight) for name, weight in weights.items() if weight > 0}
        listed = F.create_map(*[F.lit(x) for pair in known.items() for x in pair])[F.col("source")] if known else F.lit(None).cast("double")
        sizes = sizes.withColumn("listed", listed)
        weight = F.coalesce("listed", F.sum("listed").over(Window.partitionBy()) / slots, F.lit(1.0))
    return (sizes.withColumn("weight", weight)
            .select("source", "blocks", (F.sum("weight").over(Window.partitionBy()) / F.col("weight")).alias("period")))


def block_schedule(periods: DataFrame) -> DataFrame:
    """Earliest deadline first over all blocks: ``source``, ``block``, ``release``, ``deadline`` and ``slot``.

    The table has one row per block, whatever the number of documents. Slots
    that only a used-up source could fill stay empty.
    """
    one = periods.agg(F.array_sort(F.collect_list(F.struct("source", "blocks", "period"))).alias("all"), F.sum("blocks").alias("n"))
    zero = F.lit(0).cast("long")

    def step(state: Column, _: Column) -> Column:
        def head(x: Column, i: Column) -> Column:
            block = F.get(state["done"], i)
            return F.struct(F.ceil((block + 1) * x["period"] - EXACT).alias("deadline"), i.alias("at"), block.alias("block"),
                            F.floor(block * x["period"] + EXACT).alias("release"), (block < x["blocks"]).alias("left"))

        def choose(heads: Column) -> Column:
            now = F.greatest(state["slot"], F.array_min(F.transform(heads, lambda x: x["release"])))
            return F.transform(F.array(now), lambda slot: F.struct(
                slot.alias("slot"), F.array_min(F.filter(heads, lambda x: x["release"] <= slot)).alias("of")))[0]

        heads = F.filter(F.transform("all", head), lambda x: x["left"])
        picked = F.transform(F.array(heads), choose)
        return F.transform(picked, lambda pick: F.struct(
            F.transform(state["done"], lambda n, i: n + F.when(i == pick["of"]["at"], 1).otherwise(0).cast("long")).alias("done"),
            (pick["slot"] + 1).alias("slot"), F.concat(state["plan"], F.array(pick)).alias("plan")))[0]

    pick = "struct<slot:bigint,of:struct<deadline:bigint,at:int,block:bigint,release:bigint,left:boolean>>"

    def stretch(state: Column, start: Column) -> Column:
        begin = F.struct(state["done"].alias("done"), state["slot"].alias("slot"), F.array().cast(f"array<{pick}>").alias("plan"))
        made = F.aggregate(F.sequence(start, F.least(start + STRETCH, F.col("n")) - 1), begin, step)
        return F.transform(F.array(made), lambda x: F.struct(
            x["done"].alias("done"), x["slot"].alias("slot"), F.concat(state["plan"], F.array(x["plan"])).alias("plan")))[0]

    start = F.struct(F.transform("all", lambda x: zero).alias("done"), zero.alias("slot"), F.array().cast(f"array<array<{pick}>>").alias("plan"))
    plan = F.aggregate(F.sequence(zero, F.col("n") - 1, F.lit(STRETCH).cast("long")), start, stretch, lambda state: F.flatten(state["plan"]))
    return (one.filter("n > 0").select("all", F.explode(plan).alias("pick"))
            .select(F.get("all", F.col("pick.of.at"))["source"].alias("source"), "pick.of.block", "pick.of.release", "pick.of.deadline", "pick.slot"))


def schedule_sources(docs: DataFrame, weights: dict[str, float] | None = None, slots: int = SLOTS,
                     block_chars: int = BLOCK_CHARS) -> DataFrame:
    """Place of every document in the mix.

    Returns ``doc_id``, ``source``, ``n_chars``, the ``block`` of the source, its
    ``release`` and ``deadline``, the ``slot`` it runs in, and ``place``, the
    offset of the document within the block; ``slot`` and ``place`` give the
    order. ``weights`` maps sources to relative weights; without it each source
    weighs the square root of its length. No document is dropped: a source without
    a weight above zero in ``weights`` gets one slot for every ``slots`` of the
    others. Once a source is used up, the
    others go on in their own proportions.

    Null sources form one source of their own, named by an empty string. Null
    and empty texts take no room. Within a source documents are taken in the
    order of a hash of their id, so that neighbours in the input are spread.
    """
    rows = docs.select("doc_id", F.coalesce("source", F.lit("")).alias("source"),
                       F.coalesce(F.length("text"), F.lit(0)).cast("long").alias("n_chars"),
                       F.xxhash64("doc_id").alias("draw")).withColumn("part", F.shiftrightunsigned("draw", 52))
    # running lengths: within the 4,096 parts of a source, then over the parts
    parts = rows.groupBy("source", "part").agg(F.sum("n_chars").alias("size"))
    before = F.coalesce(F.sum("size").over(Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    starts = parts.select("source", "part", before.alias("start"))
    inside = F.coalesce(F.sum("n_chars").over(Window.partitionBy("source", "part").orderBy("draw", "doc_id", "n_chars")
                                              .rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    placed = rows.withColumn("inside", inside).join(starts, ["source", "part"]).withColumn("at", F.col("start") + F.col("inside"))
    placed = placed.withColumn("block", F.expr(f"at div {block_chars}")).withColumn("place", F.col("at") % block_chars)
    sizes = parts.groupBy("source").agg(F.sum("size").alias("size")).withColumn("blocks", F.expr(f"size div {block_chars} + 1"))
    return (placed.join(F.broadcast(block_schedule(_periods(sizes, weights, slots))), ["source", "block"])
            .select("doc_id", "source", "n_chars", "block", "release", "deadline", "slot", "place"))


def mix_sources(docs: DataFrame, weights: dict[str, float] | None = None, slots: int = SLOTS,
                block_chars: int = BLOCK_CHARS) -> DataFrame:
    """All rows of ``docs`` with the same columns, sorted into the mixed order."""
    order = (schedule_sources(docs, weights, slots, block_chars).groupBy(F.col("doc_id").alias("_id"))
             .agg(F.min(F.struct("slot", "place")).alias("_order")))
    return docs.join(order, F.col("doc_id").eqNullSafe(F.col("_id"))).select(*docs.columns, "_order").orderBy("_order", "doc_id").drop("_order")


def run_source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Schedule all documents so that sources appear by the square root of their length."""
    return schedule_sources(spark.read.parquet(f"{sf_dir}/documents.parquet"))
