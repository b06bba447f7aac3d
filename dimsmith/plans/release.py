"""Releases of the sales warehouse: bad events set aside, every data test passed, all tables published at once.

Each event gets a verdict. Rows that cannot be used go to a quarantine table
with the reason, exact copies collapse into one row, and the rest builds the
warehouse. Accepted, collapsed and quarantined rows add up to the source.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dimsmith.functions import code_to_number
from dimsmith.operators.cleanse import stage
from dimsmith.operators.quality import Check, run_checks
from dimsmith.operators.releases import Releases
from dimsmith.operators.sinks import publish_view
from dimsmith.plans.quality import require_passed, warehouse_checks
from dimsmith.plans.warehouse import MONEY_SUM, STAGED_VIEWS, WarehouseBuild
from dimsmith.sources.tables import Sources
from dimsmith.workspace import Warehouse

EVENT_COLUMNS = ("event_id", "sales_person_id", "customer_id", "product_id", "branch_id", "stage_id", "event_timestamp",
                 "expected_amount", "contract_amount")
# The natural key of each master table, and those that an event must point to.
MASTER_KEYS = {"sales_persons": "sales_person_id", "customers": "customer_id", "branches": "branch_id", "products": "product_id",
               "stages": "stage_id", "channels": "channel_id", "regions": "region_id", "categories": "category_id", "services": "service_id"}
EVENT_MASTERS = ("sales_persons", "customers", "branches", "stages", "products")
YEARS = (2020, 2030)
COPY = "copy"


def one_row_per_key(df: DataFrame, key: str) -> DataFrame:
    """The greatest row of each ``key`` that is not NULL, comparing its other columns from the left."""
    rest = [c for c in df.columns if c != key]
    picked = df.where(F.col(key).isNotNull()).groupBy(key).agg(F.max(F.struct(*rest)).alias("row"))
    return picked.select(*[F.col(key) if c == key else F.col(f"row.{c}").alias(c) for c in df.columns])


def clean_masters(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """The staged masters with one row per key. Stages need a name and an order."""
    src = Sources(spark, data_dir)
    staged = {name: stage(src[name], name) for name in MASTER_KEYS}
    staged["stages"] = staged["stages"].dropna(subset=["stage_name", "stage_order"])
    return {name: one_row_per_key(df, MASTER_KEYS[name]) for name, df in staged.items()}


def repeated_ids(events: DataFrame) -> DataFrame:
    """Hashes of the event ids found on more than one row."""
    ids = events.where("event_id is not null").select(F.xxhash64("event_id").alias("id_hash"))
    return ids.groupBy("id_hash").count().where("count > 1").select("id_hash")


def usable_or_why_not(rows: DataFrame, masters: dict[str, DataFrame]) -> DataFrame:
    """The rows with a ``reason`` why each cannot be used on its own, or NULL."""
    year = F.year("event_timestamp")
    reason = (F.when(F.col("event_id").isNull(), "no event id").when(year.isNull(), "no event time")
              .when(~year.between(*YEARS), "event time out of range"))
    for name in EVENT_MASTERS:
        key = MASTER_KEYS[name]
        known = masters[name].select(F.col(key).alias("known_key"), F.lit(True).alias(f"in_{name}"))
        rows = rows.join(known, rows[key] == known["known_key"], "left").drop("known_key")
        reason = reason.when(F.col(f"in_{name}").isNull(), f"unknown {key}")
    return rows.withColumn("reason", reason).select(*EVENT_COLUMNS, "reason")


def judge_events(events: DataFrame, masters: dict[str, DataFrame], repeated: DataFrame | None = None) -> DataFrame:
    """Staged events with a ``verdict``: NULL if accepted, ``copy`` if equal to an accepted row, else why not.

    An id used by different rows rejects all of them. Product codes become numbers.
    Only rows whose id is ``repeated`` (see ``repeated_ids``) are sorted and compared;
    pass these ids stored, so that the planner knows how few they are.
    """
    repeated = repeated_ids(events) if repeated is None else repeated
    rows = events.withColumn("product_id", code_to_number("product_id")).select(
        *EVENT_COLUMNS, F.when(F.col("event_id").isNotNull(), F.xxhash64("event_id")).alias("id_hash"))
    single = usable_or_why_not(rows.join(repeated, "id_hash", "left_anti"), masters).withColumnRenamed("reason", "verdict")
    several = usable_or_why_not(rows.join(repeated, "id_hash", "left_semi"), masters)
    same_id = Window.partitionBy("event_id", "reason")
    in_order = same_id.orderBy(*EVENT_COLUMNS[1:])
    several = several.withColumns({"nth_row": F.row_number().over(in_order), "nth_distinct": F.dense_rank().over(in_order)})
    verdict = (F.when(F.col("reason").isNotNull(), F.col("reason"))
               .when(F.max("nth_distinct").over(same_id) > 1, "event id used by different rows")
               .when(F.col("nth_row") > 1, COPY))
    return single.unionByName(several.withColumn("verdict", verdict).select(*EVENT_COLUMNS, "verdict"))


def judged_events(spark: SparkSession, data_dir: str, store: Warehouse) -> DataFrame:
    """Every event of the source with its verdict, stored."""
    events = stage(Sources(spark, data_dir).opportunity_events, "opportunity_events")
    repeated = store.write(repeated_ids(events), "repeated_ids")
    return store.write(judge_events(events, clean_masters(spark, data_dir), repeated), "judged_events")


def release_warehouse(spark: SparkSession, data_dir: str, releases: Releases,
                      tests: Callable[[WarehouseBuild], Sequence[Check]] = warehouse_checks) -> DataFrame:
    """Build, test and publish the warehouse; returns the accepted events.

    The quarantine table is written in any case. If a test fails, the job ends
    with an error that names it, and the release before stays in place.
    """
    store = Warehouse.for_run(spark, "release")
    judged = judged_events(spark, data_dir, store)
    store.write(judged.where(~F.coalesce(F.col("verdict") == COPY, F.lit(True))).withColumnRenamed("verdict", "reason"), "quarantined_events")
    accepted = store.write(judged.where("verdict is null").drop("verdict"), "accepted_events")
    build = WarehouseBuild(spark, data_dir, warehouse=store, masters=clean_masters(spark, data_dir),
                           events=accepted.withColumn("product_id", F.col("product_id").cast("string")))
    for name in STAGED_VIEWS:
        publish_view(stage(build.sources[name], name), f"stg_{name}")
    models = build.build_all()
    require_passed(run_checks(tests(build)))
    releases.publish({name: store.path(name) for name in (*models, "accepted_events", "quarantined_events")})
    return releases.table("accepted_events")


def run_warehouse_release(spark: SparkSession, data_dir: str) -> DataFrame:
    """Release the warehouse under the name ``sales``."""
    return release_warehouse(spark, data_dir, Releases.named(spark, "sales"))


LEVELS = {7: "total", 3: "region", 1: "branch", 0: "person"}


def quarterly_sales(events: DataFrame, branches: DataFrame) -> DataFrame:
    """Leads, contracts and contract amount per quarter at four levels: total, region, branch and person.

    Events are summed once at the finest level; the subtotals come from those
    sums. A branch listed with several regions takes the smallest; branches
    without one form a region of their own, with a NULL id.
    """
    regions = branches.where("branch_id is not null").groupBy("branch_id").agg(F.min("region_id").alias("region_id"))
    quarter = F.concat(F.year("event_timestamp"), F.lit("-Q"), F.quarter("event_timestamp"))
    finest = events.groupBy(quarter.alias("quarter"), "branch_id", "sales_person_id").agg(
        F.count_if(F.col("stage_id") == "STG001").alias("leads"), F.count_if(F.col("contract_amount") > 0).alias("contracts"),
        F.sum("contract_amount").alias("contract_amount")).join(regions, "branch_id", "left")
    q, r, b, p = map(F.col, ("quarter", "region_id", "branch_id", "sales_person_id"))
    sums = finest.groupingSets([[q], [q, r], [q, r, b], [q, r, b, p]], q, r, b, p).agg(
        F.grouping_id().alias("level"), F.sum("leads").alias("leads"), F.sum("contracts").alias("contracts"),
        F.sum("contract_amount").cast(MONEY_SUM).alias("contract_amount"))
    level = F.create_map(*[F.lit(x) for pair in LEVELS.items() for x in pair])[F.col("level").cast("int")]
    return sums.select("quarter", level.alias("level"), "region_id", "branch_id", "sales_person_id", "leads", "contracts", "contract_amount")


def run_quarterly_sales_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarterly sales with subtotals, over the events that a release accepts."""
    judged = judged_events(spark, data_dir, Warehouse.for_run(spark, "quarters"))
    return quarterly_sales(judged.where("verdict is null"), stage(Sources(spark, data_dir).branches, "branches"))
