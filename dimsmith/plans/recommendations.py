"""Products bought together, for the shop's recommendation table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dimsmith.operators.normalize import unnest_parallel
from dimsmith.plans.shop import latest_orders
from dimsmith.sources.tables import Sources
from dimsmith.workspace import Warehouse


def bought_together(lines: DataFrame, most: int = 10) -> DataFrame:
    """For each product the ``most`` products found in most of its orders, ties by id.

    ``lines`` has ``order_id`` and ``product_id``; repeated and NULL products do
    not count. An order gives each pair of its products once, and pairs are
    counted where they arise before they are shuffled, so a product found in
    most orders is no burden. The pairs of one order grow with the square of its
    products.
    """
    orders = (lines.where("product_id is not null").groupBy("order_id")
              .agg(F.sort_array(F.collect_set("product_id")).alias("products")))
    # a product meets those behind it in its order's sorted list
    firsts = orders.select("products", F.posexplode("products").alias("at", "first"))
    pairs = (firsts.select("first", F.explode(F.slice("products", F.col("at") + 2, F.size("products"))).alias("second"))
             .groupBy("first", "second").agg(F.count("*").alias("orders_together")))
    both = F.explode(F.array(F.struct(F.col("first").alias("product_id"), F.col("second").alias("recommended_product_id")),
                             F.struct(F.col("second").alias("product_id"), F.col("first").alias("recommended_product_id"))))
    best = Window.partitionBy("product_id").orderBy(F.desc("orders_together"), "recommended_product_id")
    ranked = (pairs.select(both.alias("pair"), "orders_together").select("pair.*", "orders_together")
              .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= most))
    sold = orders.select(F.explode("products").alias("product_id")).groupBy("product_id").agg(F.count("*").alias("orders"))
    return ranked.join(sold, "product_id").select("product_id", "recommended_product_id", "orders_together",
                                                  (F.col("orders_together") / F.col("orders")).alias("confidence"), "rank")


def run_product_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten best companions of every product, over the latest version of each order."""
    orders = latest_orders(Sources(spark, data_dir).order_sheets, "order_id", "product_ids")
    lines = unnest_parallel(orders, ["order_id"], {"product_id": "product_ids"}, {})
    return Warehouse.for_run(spark, "recommendations").write(bought_together(lines), "product_recommendations")
