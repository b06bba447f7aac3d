"""Loading and keeping stored tables: the product catalog load, audited writes,
table statistics and backups.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from dimsmith.operators.releases import Releases
from dimsmith.operators.sinks import audited_write, refresh_statistics
from dimsmith.operators.versioned import VersionedTable
from dimsmith.plans.warehouse import WarehouseBuild
from dimsmith.sources.tables import Sources
from dimsmith.workspace import Warehouse

# Declared column types of the catalog tables: ids are 64-bit, names text of bounded length.
CATALOG_DDL = {
    "categories": "category_id BIGINT, category_name VARCHAR({length})",
    "services": "service_id BIGINT, service_name VARCHAR({length})",
    "products": "product_id BIGINT, product_name VARCHAR({length}), category_id BIGINT, service_id BIGINT",
}
NAME_LENGTHS = {"categories": 100, "services": 200, "products": 1000}
CATALOG_IDS = {"categories": "category_id", "services": "service_id", "products": "product_id"}


def preview(df: DataFrame, n: int = 10, order_by: tuple[str, ...] = ()) -> list:
    """The first ``n`` rows in a repeatable order."""
    return (df.orderBy(*order_by) if order_by else df).limit(n).collect()


def load_catalog_table(spark: SparkSession, df: DataFrame, table: str, ddl: str,
                       location: str) -> int:
    """Overwrite a catalog table declared with ``ddl`` and count it after the write.

    Values that do not fit the declared types (text longer than its bound)
    fail the write; the error names the table.
    """
    spark.sql(f"CREATE TABLE IF NOT EXISTS {table} ({ddl}) USING parquet LOCATION '{location}'")
    try:
        df.write.mode("overwrite").insertInto(table)
    except Exception as exc:
        raise RuntimeError(f"loading table {table} failed: {exc}") from exc
    return spark.table(table).count()


def run_product_catalog_load(spark: SparkSession, data_dir: str, name_lengths: dict[str, int] | None = None) -> DataFrame:
    """Copy categories, services and products into declared warehouse tables; report row counts.

    ``name_lengths`` bounds the names of a table (``NAME_LENGTHS`` by default); a
    longer name fails the load. Each table's first rows are shown, and later jobs
    find the tables under their names in the releases called ``catalog``.
    """
    lengths = NAME_LENGTHS | (name_lengths or {})
    src = Sources(spark, data_dir)
    wh = Warehouse.for_run(spark, "catalog")
    suffix = uuid.uuid4().hex[:8]
    rows = []
    for name in ("categories", "services", "products"):
        table = f"catalog_{name}_{suffix}"
        count = load_catalog_table(spark, src[name], table, CATALOG_DDL[name].format(length=lengths[name]), wh.path(name))
        print(name, *preview(spark.table(table), 10, (CATALOG_IDS[name],)), sep="\n")
        rows.append((name, count))
    Releases.named(spark, "catalog").publish({f"catalog_{name}": wh.path(name) for name, _ in rows})
    return spark.createDataFrame(rows, "table_name string, row_count bigint")


def run_audited_write(spark: SparkSession, data_dir: str, run_id: str = "r1") -> DataFrame:
    """Write the opportunity fact with run id ``run_id`` and return its audit log row."""
    build = WarehouseBuild(spark, data_dir)
    fact = build.fact_frame()
    return audited_write(fact, build.wh.path("fact_opportunity_events"),
                         build.wh.path("audit_log"), run_id, "fact_opportunity_events")


def run_refresh_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the fact and dimensions, then recompute their table and column statistics."""
    build = WarehouseBuild(spark, data_dir)
    build.fact()
    suffix = uuid.uuid4().hex[:8]
    tables = {f"{n}_{suffix}": build.wh.path(n) for n in (
        "fact_opportunity_events", "dim_sales_person", "dim_customer", "dim_product",
        "dim_branch", "dim_stage")}
    return refresh_statistics(spark, tables)


def run_table_backup(spark: SparkSession, data_dir: str, table: str = "customers",
                     store: Warehouse | None = None) -> DataFrame:
    """Back up a source table as ``<table>_backup`` in ``store``, replacing an older backup.

    The new copy is complete before it takes the place of the old one.
    """
    store = store or Warehouse.for_run(spark, "backups")
    return VersionedTable(spark, store.path(f"{table}_backup")).commit(Sources(spark, data_dir)[table])
