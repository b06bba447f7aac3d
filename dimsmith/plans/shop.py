"""Online-shop jobs over the order export and the customer change feed.

``order_sheets`` holds one unnormalized row per exported version of an order;
most jobs start from each order's latest version. Item and payment lists are
unnested inside each task, without a shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dimsmith.functions import date_key, month_label, segment
from dimsmith.operators.filters import exclude_test_rows, filter_optional, filter_range
from dimsmith.operators.incremental import latest_by
from dimsmith.operators.normalize import reconcile_derived, unnest_parallel
from dimsmith.sources.tables import Sources

MONEY_SUM = "decimal(25,2)"

# Output column -> list column of the item group, in position order.
ITEM_LISTS = {
    "order_detail_id": "order_detail_ids", "product_id": "product_ids",
    "product_name": "product_names", "category_id": "category_ids",
    "category_name": "category_names", "quantity": "quantities", "unit_price": "unit_prices",
    "subtotal": "subtotals", "warehouse_id": "warehouse_ids", "warehouse_name": "warehouse_names",
}
ITEM_TYPES = {"quantity": "int", "unit_price": "decimal(15,2)", "subtotal": "decimal(15,2)"}

# Output column -> list column of the payment group.
PAYMENT_LISTS = {
    "payment_method": "payment_methods", "payment_status": "payment_statuses",
    "amount": "payment_amounts", "payment_date": "payment_dates",
    "transaction_id": "transaction_ids",
}
PAYMENT_TYPES = {"amount": "decimal(15,2)", "payment_date": "date"}


def latest_orders(order_sheets: DataFrame, *columns: str) -> DataFrame:
    """Each order's version with the greatest ``updated_at``.

    Keeps ``columns`` (by default all). They are chosen before the versions are
    compared, so that the scan and the shuffle carry no others.
    """
    wanted = list(columns) or order_sheets.columns
    read = order_sheets.select(*dict.fromkeys(["order_id", "updated_at", *wanted]))
    return latest_by(read, ["order_id"], ["updated_at"]).select(*wanted)


def order_lines(orders: DataFrame, *keep: str, outer: bool = False) -> DataFrame:
    """One row per order and item position (from 1), with typed values.

    Columns of the order in ``keep`` are repeated on its lines. Orders without
    lines give no row unless ``outer``.
    """
    return unnest_parallel(orders, ["order_id", *keep], ITEM_LISTS, ITEM_TYPES, outer=outer)


def order_payments(orders: DataFrame, outer: bool = False) -> DataFrame:
    """One row per order and payment position; orders without payments give none unless ``outer``."""
    return unnest_parallel(orders, ["order_id"], PAYMENT_LISTS, PAYMENT_TYPES, outer=outer)


def line_amount(quantity: str = "quantity", unit_price: str = "unit_price"):
    """Quantity times unit price, exact in decimal; NULL if either is NULL."""
    return (F.col(quantity).cast("decimal(10,0)") * F.col(unit_price)).cast(MONEY_SUM)


def _orders(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    return latest_orders(Sources(spark, data_dir).order_sheets, *columns)


def _lines(spark: SparkSession, data_dir: str, *keep: str, outer: bool = False) -> DataFrame:
    return order_lines(_orders(spark, data_dir, "order_id", *keep, *ITEM_LISTS.values()), *keep, outer=outer)


# --- aggregates -----------------------------------------------------------------

def daily_sales(orders: DataFrame) -> DataFrame:
    return orders.groupBy(F.to_date("order_date").alias("order_day")).agg(
        F.count(F.lit(1)).alias("order_count"),
        F.sum("total_amount").cast(MONEY_SUM).alias("total_sales"))


def monthly_sales(orders: DataFrame) -> DataFrame:
    return orders.groupBy(month_label("order_date").alias("order_month")).agg(
        F.sum("total_amount").cast(MONEY_SUM).alias("total_sales"))


def daily_customer_orders(orders: DataFrame) -> DataFrame:
    """Per calendar day and customer (NULL its own group): count, total, latest update."""
    return orders.groupBy(F.to_date("order_date").alias("order_day"), "customer_id").agg(
        F.count(F.lit(1)).alias("order_count"),
        F.sum("total_amount").cast(MONEY_SUM).alias("total_amount"),
        F.max("updated_at").alias("last_updated_at"))


def customer_totals(orders: DataFrame) -> DataFrame:
    return orders.where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("order_count"),
        F.sum("total_amount").cast(MONEY_SUM).alias("total"))


def customer_segment_sales(orders: DataFrame) -> DataFrame:
    """Customers banded by total spend; per band: customers, orders and sales."""
    per = customer_totals(orders).withColumn("segment", segment("total"))
    return per.groupBy("segment").agg(
        F.count(F.lit(1)).alias("customer_count"),
        F.sum("order_count").cast("long").alias("order_count"),
        F.sum("total").cast(MONEY_SUM).alias("total_sales"))


def new_vs_existing(orders: DataFrame) -> DataFrame:
    """Monthly sales of new customers (in the month of their first order) and existing ones."""
    months = orders.where(F.col("customer_id").isNotNull()).groupBy(
        "customer_id", F.trunc(F.to_date("order_date"), "month").alias("m")).agg(
        F.count(F.lit(1)).alias("orders"), F.sum("total_amount").alias("sales"))
    first = F.min("m").over(Window.partitionBy("customer_id"))
    typed = months.withColumn("customer_type", F.when(F.col("m") == first, "new").otherwise("existing"))
    return typed.groupBy(F.date_format("m", "yyyy-MM").alias("order_month"), "customer_type").agg(
        F.count(F.lit(1)).alias("customer_count"), F.sum("orders").cast("long").alias("order_count"),
        F.sum("sales").cast(MONEY_SUM).alias("total_sales"))


def order_totals(lines: DataFrame) -> DataFrame:
    """Per order: line count and the sum of quantity times unit price."""
    return lines.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("line_count"),
        F.sum(line_amount()).cast(MONEY_SUM).alias("computed_total"))


def product_totals(lines: DataFrame) -> DataFrame:
    """Per product: lines, units ordered, units on shipped or delivered orders, sales.

    ``lines`` carry the ``status`` of their order.
    """
    shipped = F.col("status").isin("shipped", "delivered")
    return lines.where(F.col("product_id").isNotNull()).groupBy("product_id").agg(
        F.count(F.lit(1)).alias("line_count"),
        F.sum("quantity").cast("long").alias("units_ordered"),
        F.coalesce(F.sum(F.when(shipped, F.col("quantity"))), F.lit(0)).cast("long")
        .alias("units_shipped"),
        F.sum(line_amount()).cast(MONEY_SUM).alias("sales_amount"))


def customer_behavior(customers: DataFrame, orders: DataFrame, more_than: int = 5) -> DataFrame:
    """Customers with more than ``more_than`` orders: count, total and average, top spenders first."""
    o = orders.select("customer_id", "order_id", "total_amount")
    j = customers.select("customer_id", "full_name").join(o, "customer_id", "left")
    agg = j.groupBy("customer_id", "full_name").agg(
        F.count("order_id").alias("order_count"),
        F.sum("total_amount").cast(MONEY_SUM).alias("total_spent"))
    return (agg.where(F.col("order_count") > more_than)
            .withColumn("avg_order_value",
                        F.col("total_spent").cast("double") / F.col("order_count"))
            .orderBy(F.col("total_spent").desc(), F.col("customer_id").asc()))


def payment_outcomes(payments: DataFrame) -> DataFrame:
    """Per order: attempts, failures, amount paid, and the latest payment's status.

    An order without payments has one row without a ``position``.
    """
    p = payments.groupBy("order_id").agg(
        F.count("position").alias("attempts"),
        F.count_if(F.col("payment_status") == "failed").alias("failures"),
        F.sum(F.when(F.col("payment_status") == "paid", F.col("amount"))).alias("paid"),
        F.max_by("payment_status", F.struct("payment_date", "position")).alias("latest_status"))
    return p.select(
        "order_id", F.col("attempts").cast("long").alias("attempts"), F.col("failures").cast("long").alias("failures"),
        F.coalesce("paid", F.lit(0)).cast(MONEY_SUM).alias("amount_paid"), "latest_status")


def fact_order_lines(lines: DataFrame) -> DataFrame:
    """Transaction fact per order line with the order's customer, date key and line total.

    ``lines`` carry ``customer_id``, ``order_date`` and ``status`` of their order.
    """
    return lines.select("order_id", "position", F.col("order_detail_id").alias("order_item_id"),
                        "customer_id", "product_id", date_key("order_date").alias("order_date_key"),
                        "quantity", "unit_price", line_amount().alias("total_amount"), "status")


MILESTONES = ("confirmed", "shipped", "delivered")


def order_process_snapshot(order_sheets: DataFrame) -> DataFrame:
    """Accumulating snapshot: one row per order with milestone date keys and lags."""
    firsts = [F.min(F.when(F.col("status") == m, F.col("updated_at"))).alias(m)
              for m in MILESTONES]
    g = order_sheets.groupBy("order_id").agg(
        F.min("order_date").alias("order_date"), *firsts,
        F.max_by("status", "updated_at").alias("status"))
    lags = {"confirmed": "days_to_confirm", "shipped": "days_to_ship",
            "delivered": "days_to_deliver"}
    return g.select(
        "order_id", date_key("order_date").alias("order_date_key"),
        *[date_key(m).alias(f"{m}_date_key") for m in MILESTONES],
        *[F.datediff(F.to_date(m), F.to_date("order_date")).cast("int").alias(lags[m])
          for m in MILESTONES],
        "status")


# --- jobs -------------------------------------------------------------------------

def run_daily_order_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders and their total per calendar day (latest version of every order)."""
    return daily_sales(_orders(spark, data_dir, "order_date", "total_amount"))


def run_monthly_order_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total of order amounts per yyyy-MM month."""
    return monthly_sales(_orders(spark, data_dir, "order_date", "total_amount"))


def run_daily_customer_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily_customer_orders(_orders(spark, data_dir, "order_date", "customer_id", "total_amount", "updated_at"))


def run_customer_segment_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return customer_segment_sales(_orders(spark, data_dir, "customer_id", "total_amount"))


def run_new_vs_existing_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return new_vs_existing(_orders(spark, data_dir, "customer_id", "order_date", "total_amount"))


def run_unnest_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """First normal form of the item group: one row per order line of each latest version."""
    return _lines(spark, data_dir)


def run_order_line_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    lines = _lines(spark, data_dir)
    return lines.select("order_id", "position", "quantity", "unit_price",
                        line_amount().alias("line_amount"))


def run_order_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return order_totals(_lines(spark, data_dir))


def run_product_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return product_totals(_lines(spark, data_dir, "status"))


def run_order_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    return _orders(spark, data_dir, "order_id", "total_amount").withColumn("segment", segment("total_amount"))


def run_orders_in_range(spark: SparkSession, data_dir: str, start_date: str = "2024-01-01",
                        end_date: str = "2024-12-31", min_order_amount: int = 5000) -> DataFrame:
    """Orders placed from ``start_date`` to ``end_date`` with at least ``min_order_amount``."""
    kept = filter_range(_orders(spark, data_dir, "order_id", "customer_id", "order_date", "total_amount"), "order_date", start_date, end_date,
                        "total_amount", min_order_amount)
    return kept.select("order_id", "customer_id", "order_date", "total_amount")


def run_optional_filter_orders(spark: SparkSession, data_dir: str, predicates=(
        ("customer_id", "=", None), ("order_date", ">=", "2025-01-01 00:00:00"),
        ("status", "=", "delivered"))) -> DataFrame:
    """Orders filtered by the given optional predicates."""
    shown = ["order_id", "customer_id", "order_date", "status", "total_amount"]
    read = dict.fromkeys([*shown, *(predicate[0] for predicate in predicates)])
    return filter_optional(_orders(spark, data_dir, *read), predicates).select(*shown)


def run_exclude_test_orders(spark: SparkSession, data_dir: str,
                            include_test_orders: bool = False) -> DataFrame:
    kept = exclude_test_rows(_orders(spark, data_dir, "order_id", "customer_id", "order_date", "total_amount"), "customer_id", include_test_orders)
    return kept.select("order_id", "customer_id", "order_date", "total_amount")


def run_fact_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return fact_order_lines(_lines(spark, data_dir, "customer_id", "order_date", "status"))


def run_order_process_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    return order_process_snapshot(Sources(spark, data_dir).order_sheets)


def run_payment_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    return payment_outcomes(order_payments(_orders(spark, data_dir, "order_id", *PAYMENT_LISTS.values()), outer=True))


def reconcile_order_totals(lines: DataFrame) -> DataFrame:
    """Orders whose stored total differs from the sum of their lines.

    The computed total is NULL when any line lacks a factor; a NULL on one
    side only counts as a difference. ``lines`` carry the order's
    ``total_amount``; an order without lines has one row of NULLs.
    """
    per = lines.groupBy("order_id", "total_amount").agg(
        F.sum(line_amount()).alias("s"),
        F.count_if(F.col("quantity").isNull() | F.col("unit_price").isNull()).alias("bad"))
    per = per.withColumn("computed_total", F.when(F.col("bad") == 0, F.col("s")).cast(MONEY_SUM))
    return reconcile_derived(per, "total_amount", "computed_total").select(
        "order_id", "total_amount", "computed_total",
        (F.col("total_amount") - F.col("computed_total")).cast("decimal(26,2)").alias("difference"))


def run_reconcile_order_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return reconcile_order_totals(_lines(spark, data_dir, "total_amount", outer=True))


def apply_order_retention(spark: SparkSession, data_dir: str, as_of: str = "2025-07-01 00:00:00",
                          days: int = 90) -> DataFrame:
    """Keep order rows dated within ``days`` before ``as_of`` (and undated rows).

    The shop's order table is copied into a versioned table once, and each
    retention run commits the kept rows as its next version.
    """
    from dimsmith.operators.incremental import apply_retention
    from dimsmith.operators.versioned import VersionedTable
    from dimsmith.workspace import Warehouse

    table = VersionedTable(spark, Warehouse.for_run(spark, "retention").path("order_sheets"),
                           new=True)
    table.commit(Sources(spark, data_dir).order_sheets)
    stored = table.commit(apply_retention(table.current(), "order_date", as_of, days))
    return stored.select("order_id", "customer_id", "order_date", "status", "total_amount",
                         "updated_at")
