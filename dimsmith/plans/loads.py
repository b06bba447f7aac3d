"""Incremental load jobs: each run reads a batch, computes the target's next
state from its current one, and commits it to a versioned table, so reruns
and restarts never duplicate or lose rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimsmith.operators.incremental import (
    align_schema, assert_unique, load_append, load_delete_insert, load_merge, new_rows, unseen_rows,
)
from dimsmith.operators.keys import extend_sequence, sequence_key
from dimsmith.operators.versioned import VersionedTable
from dimsmith.plans.shop import daily_customer_orders
from dimsmith.plans.warehouse import WarehouseBuild, fact_opportunity_events


def append_run(table: VersionedTable, batch: DataFrame) -> DataFrame:
    """Add a batch to the stored target without deduplicating."""
    return table.append(batch)


def merge_run(table: VersionedTable, batch: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Upsert a batch on ``keys``; a batch that repeats a key fails the run."""
    return table.commit(load_merge(table.current(), batch, keys))


def delete_insert_run(table: VersionedTable, batch: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Replace every stored row of the batch's keys by the batch's rows."""
    return table.commit(load_delete_insert(table.current(), batch, keys))


def schema_change_run(table: VersionedTable, batch: DataFrame, policy: str) -> DataFrame:
    """Load a batch whose schema may differ from the target's, under ``policy``.

    The schemas are compared before anything is written; ``fail`` stops here.
    """
    current = table.current()
    if current is None:
        return table.commit(batch)
    return table.commit(align_schema(current, batch, policy))


# Columns of a staged event that the fact replaces by keys. They are stored beside it, so that
# a later run can tell which events are already loaded.
NATURAL_KEYS = ("sales_person_id", "customer_id", "product_id", "branch_id", "stage_id")


def incremental_fact_run(build: WarehouseBuild, table: VersionedTable, events: DataFrame,
                         lookback_days: int = 3, stop_after_write: bool = False) -> DataFrame:
    """One incremental run of the opportunity fact.

    Takes the staged events newer than the stored fact's latest event time
    minus ``lookback_days`` (all of them on a first run), drops those already
    loaded (compared on the whole staged event row, NULL equal to NULL),
    resolves the rest against the current dimensions and appends them. Only
    commits that reach into the lookback window are read, so a run costs its
    batch, not the table. The stored rows carry the events' natural keys;
    ``fact_rows`` drops them.
    """
    mark = table.mark
    if mark is None:
        stored = table.current()
    else:
        start = F.lit(mark).cast("timestamp_ntz") - F.make_interval(days=F.lit(lookback_days))
        cutoff = build.spark.range(1).select(start.cast("string")).first()[0]
        recent = F.col("event_timestamp") > F.lit(cutoff).cast("timestamp_ntz")
        events = events.where(recent)
        # A stored row equal to a fresh one shares its event time, which is after the cutoff.
        stored = table.later_than(cutoff)
        stored = None if stored is None else stored.where(recent)
    fact = fact_opportunity_events(
        unseen_rows(stored, events), build.dim_sales_person(), build.dim_customer(), build.dim_product(),
        build.dim_branch(), build.dim_stage(), strict=build.strict, carry=NATURAL_KEYS)
    return table.append(fact, stop_before_manifest=stop_after_write,
                        mark_column="event_timestamp")


def fact_rows(stored: DataFrame) -> DataFrame:
    """The fact columns of an incrementally loaded fact."""
    return stored.drop(*NATURAL_KEYS)


def incremental_daily_orders_run(table: VersionedTable, orders: DataFrame) -> DataFrame:
    """Recompute daily customer totals for days after the target's last day and merge them."""
    current = table.current()
    last = None if current is None else current.agg(F.max("order_day").cast("string")).first()[0]
    fresh = orders if last is None else orders.where(
        F.to_date("order_date") > F.lit(last).cast("date"))
    batch = daily_customer_orders(fresh)
    return table.commit(load_merge(current, batch, ["order_day", "customer_id"]))


CUSTOMER_COLUMNS = ("customer_id", "customer_name", "account_name", "phone_number", "email",
                    "representative_name", "channel_id", "manager_name")


def incremental_dim_customer_run(table: VersionedTable, staged_customers: DataFrame) -> DataFrame:
    """Key the distinct staged customers, keeping the keys of rows already stored.

    New rows are numbered on from the current maximum, by customer id and then
    the other columns, so earlier keys never move.
    """
    rows = staged_customers.select(*CUSTOMER_COLUMNS).distinct()
    order = ["customer_id"]
    tiebreak = list(CUSTOMER_COLUMNS[1:])
    current = table.current()
    if current is None:
        return table.commit(sequence_key(rows, order, "customer_key", tiebreak=tiebreak))
    return table.commit(extend_sequence(current, rows, "customer_key", CUSTOMER_COLUMNS,
                                        order, tiebreak))


def microbatch_run(spark: SparkSession, source: DataFrame, table: str, path: str,
                   event_time: str, start: str, end: str, day_col: str = "event_day") -> DataFrame:
    """Load every event day from ``start`` to ``end`` (inclusive) into a table
    partitioned by day; each covered day is replaced and no other day touched.

    Days the run covers that now have no source rows end empty. Rows with a
    NULL event time belong to no day.
    """
    lo = F.lit(start).cast("date")
    hi = F.lit(end).cast("date")
    # Rebalance by day: few files per day partition, with skewed days split by
    # adaptive execution rather than written by one task.
    rows = source.withColumn(day_col, F.to_date(event_time)).where(
        F.col(day_col).between(lo, hi)).hint("rebalance", day_col)
    cols = rows.columns
    if not spark.catalog.tableExists(table):
        ddl = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema.fields)
        spark.sql(f"CREATE TABLE {table} ({ddl}) USING parquet PARTITIONED BY ({day_col}) "
                  f"LOCATION '{path}'")
    conf = "spark.sql.sources.partitionOverwriteMode"
    before = spark.conf.get(conf)
    spark.conf.set(conf, "dynamic")
    try:
        rows.select(*cols).write.mode("overwrite").insertInto(table)
    finally:
        spark.conf.set(conf, before)
    loaded = {r[0] for r in rows.select(day_col).distinct().collect()}
    stored = {r[0] for r in spark.table(table).where(F.col(day_col).between(lo, hi))
              .select(day_col).distinct().collect()}
    emptied = sorted(stored - loaded)
    if emptied:
        # A static-partition overwrite with no rows leaves that day empty.
        view = f"__no_rows_{table}"
        rows.select(*[c for c in cols if c != day_col]).limit(0).createOrReplaceTempView(view)
        for day in emptied:
            spark.sql(f"INSERT OVERWRITE TABLE {table} PARTITION ({day_col} = DATE'{day}') "
                      f"SELECT * FROM {view}")
        spark.catalog.dropTempView(view)
    return spark.table(table)


def new_since_watermark(source: DataFrame, target: DataFrame | None, col: str,
                        lookback_days: int = 0) -> DataFrame:
    """Source rows strictly newer than the target's latest ``col`` minus the lookback."""
    return new_rows(source, target, col, lookback_days)


__all__ = ["append_run", "merge_run", "delete_insert_run", "schema_change_run",
           "incremental_fact_run", "fact_rows", "incremental_daily_orders_run", "incremental_dim_customer_run",
           "microbatch_run", "new_since_watermark", "load_append", "assert_unique"]
