"""The online shop's star schema, and its mart of monthly sales per category."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimsmith.plans.customers import replica
from dimsmith.plans.normalization import shop_products
from dimsmith.plans.shop import ITEM_LISTS, MONEY_SUM, fact_order_lines, latest_orders, order_lines
from dimsmith.sources.calendar import date_spine
from dimsmith.sources.tables import Sources
from dimsmith.workspace import Warehouse

NEW_FOR_DAYS = 30


def dim_shop_customer(customers: DataFrame, new_for_days: int = NEW_FOR_DAYS) -> DataFrame:
    """Current customers with ``registration_date`` and ``is_new_customer``.

    New are those who registered within ``new_for_days`` days before the latest registration.
    """
    registered = F.to_date("created_at")
    latest = customers.agg(F.max(registered)).first()[0]
    return customers.select("customer_id", "full_name", "email", "city", registered.alias("registration_date"),
                            (F.datediff(F.lit(latest).cast("date"), registered) < new_for_days).alias("is_new_customer"))


def monthly_category_sales(fact: DataFrame, products: DataFrame) -> DataFrame:
    """Orders, units and sales per order month and category of the product dimension.

    Lines are summed per order and product first, so that one popular product
    does not make a large join or a large set of distinct orders.
    """
    month = F.date_format(F.to_date(F.col("order_date_key").cast("string"), "yyyyMMdd"), "yyyy-MM")
    sold = fact.groupBy("order_id", month.alias("year_month"), "product_id").agg(
        F.sum("quantity").alias("units"), F.sum("total_amount").alias("sales"))
    categories = products.where("category_id is not null").select("product_id", "category_id", "category_name")
    per_order = sold.join(categories, "product_id", "left").groupBy("order_id", "year_month", "category_id", "category_name").agg(
        F.sum("units").alias("units"), F.sum("sales").alias("sales"))
    return per_order.groupBy("year_month", "category_id", "category_name").agg(
        F.count("*").alias("order_count"), F.sum("units").alias("units"), F.sum("sales").cast(MONEY_SUM).alias("sales"))


def run_shop_warehouse_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store customers, products, categories, calendar and order lines, then the mart made from them."""
    src, store = Sources(spark, data_dir), Warehouse.for_run(spark, "shop_star")
    orders = latest_orders(src.order_sheets, "order_id", "customer_id", "order_date", "status", *ITEM_LISTS.values())
    lines = store.write(order_lines(orders, "customer_id", "order_date", "status"), "order_lines")
    store.write(dim_shop_customer(store.write(replica(src.customer_profiles), "customers")), "dim_customer")
    products, categories = shop_products(lines)
    categories = store.write(categories, "dim_category")
    products = store.write(products.join(categories, "category_id", "left")
                           .select("product_id", "product_name", "category_id", "category_name"), "dim_product")
    first, last = lines.agg(F.min("order_date"), F.max("order_date")).first()
    if first is not None:
        store.write(date_spine(spark, f"{first.year}-01-01", f"{last.year}-12-31"), "dim_date")
    else:
        store.write(date_spine(spark), "dim_date")
    fact = store.write(fact_order_lines(lines), "fact_order_lines")
    return store.write(monthly_category_sales(fact, products), "mart_monthly_category_sales")
