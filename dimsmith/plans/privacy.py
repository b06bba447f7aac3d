"""Erasure of personal data from stored tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimsmith.plans.customers import winning_changes
from dimsmith.sources.tables import Sources
from dimsmith.workspace import Warehouse

ORDER_DETAILS = ("customer_name", "customer_email", "customer_phone", "postal_code", "street_address")
FEED_DETAILS = ("full_name", "email")
RETURNED = ("order_id", "updated_at", "customer_id", "customer_name", "customer_email", "customer_phone", "postal_code",
            "prefecture_code", "city", "street_address", "total_amount")


def departed_customers(changes: DataFrame) -> DataFrame:
    """Ids of customers whose last change deleted them."""
    return winning_changes(changes).where("change_type = 'D'").select("customer_id")


def erase(table: DataFrame, departed: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``table`` with ``columns`` set to NULL in the rows of departed customers; all rows and other columns stay."""
    gone = departed.select(F.col("customer_id").alias("gone_id"))
    kept = {c: F.when(F.col("gone_id").isNull(), F.col(c)) for c in columns}
    return table.join(gone, table["customer_id"] == gone["gone_id"], "left").withColumns(kept).select(*table.columns)


def erase_stored(store: Warehouse, name: str, departed: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Erase within a stored table of this run, so that no file of it holds the old values.

    The erased rows are stored beside the table first and then replace its
    files, so at any moment one whole copy exists. Erasing again changes nothing.
    """
    erased = store.write(erase(store.read(name), departed, columns), f"{name}_erased", mode="overwrite")
    return store.write(erased, name, mode="overwrite")


def run_erase_departed_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shop's orders, stored without the personal data of customers who deleted their account.

    Their names and e-mail addresses go from the stored change feed as well.
    """
    src, store = Sources(spark, data_dir), Warehouse.for_run(spark, "privacy")
    store.write(src.order_sheets, "order_sheets")
    feed = store.write(src.customer_profiles, "customer_profiles")
    departed = store.write(departed_customers(feed), "departed_customers")
    erase_stored(store, "customer_profiles", departed, FEED_DETAILS)
    return erase_stored(store, "order_sheets", departed, ORDER_DETAILS).select(*RETURNED)
