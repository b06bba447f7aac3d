"""Analyst-facing tables over the sales warehouse: the wide event table, its
split back into a star, contracted sales by category, product rankings,
manager lookups, drill-across and inventory snapshots.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dimsmith.functions import date_key, hash_key, initial_mask, month_label, sha256_hex
from dimsmith.operators.cleanse import stage
from dimsmith.operators.joins import frequent_keys, resolve_parent, spread_join
from dimsmith.operators.keys import sequence_key
from dimsmith.plans.shop import latest_orders
from dimsmith.plans.warehouse import MONEY_SUM, WarehouseBuild
from dimsmith.sources.tables import Sources
from dimsmith.workspace import Warehouse


def wide_table(fact: DataFrame, dim_sp: DataFrame, dim_cust: DataFrame, dim_prod: DataFrame,
               dim_st: DataFrame, dim_br: DataFrame) -> DataFrame:
    """Each fact row with the attributes of every dimension it points to.

    Customers outgrow a broadcast, and a few of them hold much of the events.
    """
    hot = frequent_keys(fact, {"customer": ["customer_key"]})["customer"]
    customers = dim_cust.select("customer_key", "customer_name", "account_name", "channel_name")
    f = spread_join(fact, customers, ["customer_key"], hot, "event_id")
    for dim, key, cols in (
            (dim_sp, "sales_person_key", ["sales_person_name"]),
            (dim_prod, "product_key", ["product_name", "category_name", "service_name"]),
            (dim_st, "stage_key", ["stage_name", "stage_order"]),
            (dim_br, "branch_key", ["branch_name", "region_name"])):
        f = f.join(dim.select(key, *cols), key, "left")
    return f.select(
        "event_id", "event_timestamp", "date_key",
        F.year("event_timestamp").alias("year"), F.month("event_timestamp").alias("month"),
        "sales_person_name", "customer_name", "account_name", "channel_name", "product_name",
        "category_name", "service_name", "stage_name", "stage_order", "branch_name",
        "region_name", "expected_amount", "contract_amount")


def run_opportunity_wide_table(spark: SparkSession, data_dir: str) -> DataFrame:
    b = WarehouseBuild(spark, data_dir)
    return wide_table(b.fact(), b.dim_sales_person(), b.dim_customer(), b.dim_product(),
                      b.dim_stage(), b.dim_branch())


# Attribute groups of the flat event table, each becoming one dimension.
WIDE_GROUPS = {
    "sales_person": ("sales_person_name",),
    "customer": ("customer_name", "account_name", "channel_name"),
    "product": ("product_name", "category_name", "service_name"),
    "stage": ("stage_name", "stage_order"),
    "branch": ("branch_name", "region_name"),
}


def star_from_events(flat: DataFrame, groups: dict[str, tuple[str, ...]],
                     wh: Warehouse, row_id: str = "event_id") -> tuple[DataFrame, dict[str, DataFrame]]:
    """Split a flat event table into one dimension per attribute group and a fact.

    Each group's distinct value combinations (NULL equal to NULL) get a
    gap-free bigint key; the fact keeps the other columns and swaps each group
    for its key through a NULL-safe join, in which rows of frequent combinations
    are spread by ``row_id``. Dimensions are stored in ``wh``.
    """
    dims = {}
    frequent = frequent_keys(flat, groups)
    fact = flat
    for name, cols in groups.items():
        key = f"{name}_key"
        dim = wh.write(sequence_key(flat.select(*cols).distinct(), list(cols), key),
                       f"dim_{name}")
        dims[name] = dim
        fact = spread_join(fact, dim, cols, frequent[name], row_id).drop(*cols)
    return fact, dims


def run_star_from_wide_events(spark: SparkSession, data_dir: str) -> DataFrame:
    wide = run_opportunity_wide_table(spark, data_dir)
    wh = Warehouse.for_run(spark, "star_from_wide")
    flat = wh.write(wide, "wide_events")
    fact, _ = star_from_events(flat, WIDE_GROUPS, wh)
    return fact.select("event_id", "sales_person_key", "customer_key", "product_key",
                       "stage_key", "branch_key", "date_key", "event_timestamp",
                       "expected_amount", "contract_amount")


def run_sales_person_managers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each sales person with the surrogate key and name of the manager one level up."""
    dim = WarehouseBuild(spark, data_dir).dim_sales_person()
    j = resolve_parent(dim, "sales_person_id", "manager_id",
                       [("sales_person_key", "manager_key"), ("sales_person_name", "manager_name")])
    return j.select("sales_person_key", "sales_person_id", "sales_person_name", "manager_id",
                    "manager_key", "manager_name")


def monthly_category_sales(fact: DataFrame, dim_prod: DataFrame) -> DataFrame:
    """Contracted sales and contracts per event month and product category."""
    f = fact.where(F.col("event_timestamp").isNotNull() & F.col("product_key").isNotNull())
    j = f.join(dim_prod.select("product_key", "category_key", "category_name"), "product_key")
    contract_id = F.when(F.col("contract_amount") > 0, F.col("event_id"))
    return j.groupBy(month_label("event_timestamp").alias("year_month"), "category_key",
                     "category_name").agg(
        F.sum("contract_amount").cast(MONEY_SUM).alias("contract_amount"),
        F.count_distinct(contract_id).alias("contracts"))


def run_monthly_category_contracts(spark: SparkSession, data_dir: str) -> DataFrame:
    b = WarehouseBuild(spark, data_dir)
    return monthly_category_sales(b.fact(), b.dim_product())


def product_ranking(fact: DataFrame, n: int = 5, per: tuple[str, ...] = ("branch_key",),
                    measure: str = "contract_amount") -> DataFrame:
    """Products ranked ``n`` or better by summed ``measure`` within each ``per`` group.

    Equal totals share a rank, so a tie at the boundary keeps all of its rows.
    The total is returned as ``contract_total``.
    """
    totals = (fact.where(F.col("product_key").isNotNull())
              .groupBy(*per, "product_key").agg(F.sum(measure).cast(MONEY_SUM).alias("contract_total")))
    w = Window.partitionBy(*per).orderBy(F.col("contract_total").desc())
    return totals.withColumn("rank", F.rank().over(w)).where(F.col("rank") <= n)


def run_top_products_per_branch(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """The five products with the largest contract amount in each branch."""
    b = WarehouseBuild(spark, data_dir)
    ranked = product_ranking(b.fact().where(F.col("branch_key").isNotNull()), n)
    return (ranked.join(b.dim_branch().select("branch_key", "branch_name"), "branch_key")
            .join(b.dim_product().select("product_key", "product_name"), "product_key")
            .select("branch_key", "branch_name", "product_key", "product_name", "contract_total", "rank"))


def run_event_hash_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """MD5 key of each staged event over event id, customer id and stage id."""
    ev = stage(Sources(spark, data_dir).opportunity_events, "opportunity_events")
    cols = ["event_id", "customer_id", "stage_id"]
    return ev.select(hash_key(cols).alias("event_key"), *cols)


def secure_view(df: DataFrame, row_filter, hidden: list[str],
                masks: dict[str, object]) -> DataFrame:
    """Row filter, hidden columns and masked columns for restricted readers.

    ``masks`` maps an output column to the masking expression that makes it.
    """
    kept = df.where(row_filter).drop(*hidden)
    return kept.select(*[c for c in kept.columns], *[e.alias(n) for n, e in masks.items()])


def run_redacted_customers(spark: SparkSession, data_dir: str, channel_id: str = "CH001") -> DataFrame:
    """Customers of one channel with contact data hashed or masked, stored as a table."""
    cust = stage(Sources(spark, data_dir).customers, "customers")
    red = secure_view(cust, F.col("channel_id") == channel_id, ["phone_number", "manager_name"],
                      {"email_sha256": sha256_hex("email"),
                       "representative_initial": initial_mask("representative_name")})
    red = red.select("customer_id", "customer_name", "account_name", "email_sha256",
                     "representative_initial", "channel_id")
    return Warehouse.for_run(spark, "restricted").write(red, "redacted_customers")


def drill_across(opportunity_fact: DataFrame, orders: DataFrame) -> DataFrame:
    """Pipeline amounts and shop sales side by side per calendar month.

    Each fact is aggregated to the conformed month first, then the two small
    results are full-outer-joined.
    """
    pipe = (opportunity_fact.where(F.col("event_timestamp").isNotNull())
            .groupBy(month_label("event_timestamp").alias("year_month")).agg(
                F.sum("expected_amount").cast(MONEY_SUM).alias("expected_amount"),
                F.sum("contract_amount").cast(MONEY_SUM).alias("contract_amount")))
    shop = orders.groupBy(month_label("order_date").alias("year_month")).agg(
        F.count(F.lit(1)).alias("order_count"),
        F.sum("total_amount").cast(MONEY_SUM).alias("order_sales"))
    return pipe.join(shop, "year_month", "full").select(
        "year_month", "expected_amount", "contract_amount", "order_count", "order_sales")


def run_drill_across_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    fact = WarehouseBuild(spark, data_dir).fact()
    return drill_across(fact, latest_orders(Sources(spark, data_dir).order_sheets, "order_date", "total_amount"))


def periodic_snapshot(movements: DataFrame, keys: list[str], day: str, qty: str) -> DataFrame:
    """Month-end quantity on hand per key from signed movements, carried over idle months.

    Movements are summed per key and month first, and a running sum over those
    months gives the quantity on hand. Each such row is then repeated until the
    month before the key's next movement, or through the latest month of the
    whole table, so that only months with movements are shuffled and sorted.
    """
    m = movements.where(F.col(day).isNotNull()).select(
        *keys, F.trunc(F.to_date(day), "month").alias("month"), F.col(qty).alias("qty"))
    last = F.lit(m.agg(F.max("month")).first()[0]).cast("date")
    monthly = m.groupBy(*keys, "month").agg(F.sum("qty").alias("qty"))
    w = Window.partitionBy(*keys).orderBy("month")
    on_hand = F.sum(F.coalesce("qty", F.lit(0.0))).over(w.rowsBetween(Window.unboundedPreceding, 0))
    until = F.coalesce(F.add_months(F.lead("month").over(w), -1), last)
    held = monthly.select(*keys, "month", on_hand.alias("quantity_on_hand"), until.alias("until"))
    months = F.explode(F.sequence("month", "until", F.expr("INTERVAL 1 MONTH")))
    return held.select(*keys, months.alias("month"), "quantity_on_hand")


def run_inventory_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly stock per part and supplier from line quantities (returns negative)."""
    li = Sources(spark, data_dir).lineitem
    moves = li.select(F.col("l_partkey").alias("product_id"),
                      F.col("l_suppkey").alias("warehouse_id"), "l_shipdate",
                      F.when(F.col("l_returnflag") == "R", -F.col("l_quantity"))
                      .otherwise(F.col("l_quantity")).alias("qty"))
    snap = periodic_snapshot(moves, ["product_id", "warehouse_id"], "l_shipdate", "qty")
    month_end = F.last_day("month")
    return snap.select(F.date_format("month", "yyyy-MM").alias("snapshot_month"),
                       date_key(month_end).alias("snapshot_date_key"), "product_id",
                       "warehouse_id", F.col("quantity_on_hand").cast("double"))
