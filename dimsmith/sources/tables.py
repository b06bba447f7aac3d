"""Declared schemas of the source tables and a reader that enforces them.

The CRM and catalog tables feed the sales warehouse; ``customer_profiles`` and
``order_sheets`` come from the online shop. Every column is nullable, as the
sources declare no constraints; keys are checked afterwards by data tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_S = T.StringType()
_TS = T.TimestampNTZType()
_MONEY = T.DecimalType(15, 2)


def _schema(*cols: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in cols])


SOURCE_SCHEMAS: dict[str, T.StructType] = {
    "regions": _schema(("region_id", _S), ("region_name", _S)),
    "branches": _schema(("branch_id", _S), ("branch_name", _S), ("region_id", _S)),
    "channels": _schema(("channel_id", _S), ("channel_name", _S)),
    "stages": _schema(("stage_id", _S), ("stage_name", _S), ("stage_order", T.IntegerType())),
    "categories": _schema(("category_id", T.LongType()), ("category_name", _S)),
    "services": _schema(("service_id", T.LongType()), ("service_name", _S)),
    "sales_persons": _schema(
        ("sales_person_id", _S), ("sales_person_name", _S), ("phone_number", _S),
        ("email", _S), ("manager_id", _S)),
    "customers": _schema(
        ("customer_id", _S), ("customer_name", _S), ("account_name", _S), ("phone_number", _S),
        ("email", _S), ("representative_name", _S), ("channel_id", _S), ("manager_name", _S)),
    "products": _schema(
        ("product_id", T.LongType()), ("product_name", _S), ("category_id", T.LongType()),
        ("service_id", T.LongType())),
    "opportunity_events": _schema(
        ("event_id", _S), ("sales_person_id", _S), ("customer_id", _S), ("product_id", _S),
        ("branch_id", _S), ("event_timestamp", _TS), ("stage_id", _S),
        ("expected_amount", _MONEY), ("contract_amount", _MONEY)),
    "customer_profiles": _schema(
        ("customer_id", _S), ("full_name", _S), ("email", _S), ("city", _S),
        ("created_at", _TS), ("updated_at", _TS), ("change_type", _S)),
    "order_sheets": _schema(
        ("order_id", _S), ("customer_id", _S), ("customer_name", _S), ("customer_email", _S),
        ("customer_phone", _S), ("address_id", _S), ("postal_code", _S), ("prefecture_code", _S),
        ("prefecture_name", _S), ("city", _S), ("street_address", _S), ("order_date", _TS),
        ("status", _S), ("total_amount", _MONEY), ("updated_at", _TS),
        ("order_detail_ids", _S), ("product_ids", _S), ("product_names", _S),
        ("category_ids", _S), ("category_names", _S), ("quantities", _S), ("unit_prices", _S),
        ("subtotals", _S), ("warehouse_ids", _S), ("warehouse_names", _S),
        ("payment_methods", _S), ("payment_statuses", _S), ("payment_amounts", _S),
        ("payment_dates", _S), ("transaction_ids", _S), ("shipment_date", T.DateType()),
        ("carrier", _S), ("tracking_number", _S)),
    "lineitem": _schema(
        ("l_orderkey", T.LongType()), ("l_partkey", T.LongType()), ("l_suppkey", T.LongType()),
        ("l_linenumber", T.IntegerType()), ("l_quantity", T.DoubleType()),
        ("l_extendedprice", T.DoubleType()), ("l_discount", T.DoubleType()),
        ("l_tax", T.DoubleType()), ("l_returnflag", _S), ("l_linestatus", _S),
        ("l_shipdate", _TS)),
}

CRM_SOURCES = ("sales_persons", "customers", "channels", "regions", "branches", "stages",
               "opportunity_events")
CATALOG_SOURCES = ("products", "categories", "services")
LOOKUP_SOURCES = ("regions", "branches", "channels", "stages", "categories", "services")
SHOP_SOURCES = ("customer_profiles", "order_sheets")
ALL_SOURCES = ("regions", "branches", "channels", "stages", "categories", "services",
               "sales_persons", "customers", "products", "opportunity_events",
               "customer_profiles", "order_sheets")


def source_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_source(spark: SparkSession, data_dir: str, name: str,
                schema: T.StructType | None = None) -> DataFrame:
    """Scan a declared source table stored as Parquet under ``data_dir``.

    Only the columns that a job uses are read. A column whose type has drifted
    fails the scan, one that the file lacks reads as NULL, and undeclared ones
    are not seen; ``schema_changes`` reports all three.
    """
    schema = schema or SOURCE_SCHEMAS[name]
    return spark.read.schema(schema).parquet(source_path(data_dir, name))


class Sources:
    """Lazy access to every source table under one folder."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def __getitem__(self, name: str) -> DataFrame:
        return read_source(self.spark, self.data_dir, name)

    def __getattr__(self, name: str) -> DataFrame:
        if name in SOURCE_SCHEMAS:
            return self[name]
        raise AttributeError(name)
