"""Streaming jobs: exactly-once ingestion across a restart, idempotent upserts,
replicas that ignore arrival order, and daily totals equal to the batch result."""

from __future__ import annotations

from pyspark.sql import functions as F

from dimsmith.functions import ts_literal
from dimsmith.operators.cleanse import stage
from dimsmith.operators.versioned import VersionedTable
from dimsmith.plans.customers import replica, visible
from dimsmith.plans.shop import latest_orders
from dimsmith.sources.tables import Sources
from dimsmith.streaming import jobs
from dimsmith.workspace import Warehouse
from tests.conftest import data_dir

CUTS = ["2022-01-01", "2023-01-01", "2024-01-01", "2030-01-01"]


def _land(df, col, inbox, parts):
    for i in parts:
        lo, hi = ts_literal(f"{CUTS[i]} 00:00:00"), ts_literal(f"{CUTS[i + 1]} 00:00:00")
        part = df.where((F.col(col) >= lo) & (F.col(col) < hi))
        if i == 0:
            part = part.unionByName(df.where(F.col(col).isNull()))
        part.coalesce(1).write.parquet(f"{inbox}/part{i}")


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda r: tuple((x is None, str(x)) for x in r))


def test_event_ingest_exactly_once_across_restart(spark):
    src = Sources(spark, data_dir("sf0.001")).opportunity_events
    wh = Warehouse.for_run(spark, "test_stream_ingest")
    inbox, ckpt, target = wh.path("inbox"), wh.path("ckpt"), wh.path("staged")
    _land(src, "event_timestamp", inbox, [0])
    jobs.start_event_ingest(spark, inbox, target, ckpt).awaitTermination()
    _land(src, "event_timestamp", inbox, [1, 2])
    jobs.start_event_ingest(spark, inbox, target, ckpt).awaitTermination()
    jobs.start_event_ingest(spark, inbox, target, ckpt).awaitTermination()
    got = spark.read.parquet(target).drop("batch_id")
    assert _rows(got) == _rows(stage(src, "opportunity_events"))


def test_order_upserts_keep_latest_versions(spark):
    src = Sources(spark, data_dir("sf0.001")).order_sheets
    wh = Warehouse.for_run(spark, "test_stream_orders")
    table = VersionedTable(spark, wh.path("orders"))
    # Newer versions land first, so older ones arrive late.
    _land(src, "updated_at", wh.path("inbox"), [2, 1])
    jobs.start_order_upserts(spark, wh.path("inbox"), table, wh.path("ckpt")).awaitTermination()
    _land(src, "updated_at", wh.path("inbox"), [0])
    jobs.start_order_upserts(spark, wh.path("inbox"), table, wh.path("ckpt")).awaitTermination()
    assert _rows(table.current()) == _rows(latest_orders(src))


def test_customer_changes_in_any_order(spark):
    src = Sources(spark, data_dir("sf0.001")).customer_profiles
    wh = Warehouse.for_run(spark, "test_stream_customers")
    table = VersionedTable(spark, wh.path("state"))
    _land(src, "updated_at", wh.path("inbox"), [2, 0])
    jobs.start_customer_changes(spark, wh.path("inbox"), table, wh.path("ckpt")).awaitTermination()
    _land(src, "updated_at", wh.path("inbox"), [1])
    jobs.start_customer_changes(spark, wh.path("inbox"), table, wh.path("ckpt")).awaitTermination()
    assert _rows(visible(table.current())) == _rows(replica(src))


def test_closed_days_are_stored_once(spark):
    src = Sources(spark, data_dir("sf0.001")).opportunity_events
    wh = Warehouse.for_run(spark, "test_stream_totals")
    _land(src, "event_timestamp", wh.path("inbox"), [0, 1, 2])
    for _ in range(2):
        jobs.start_daily_event_totals(spark, wh.path("inbox"), wh.path("totals"), wh.path("ckpt")).awaitTermination()
    staged = stage(src, "opportunity_events").where(F.col("event_timestamp").isNotNull())
    latest = staged.agg(F.max("event_timestamp")).first()[0]
    batch = staged.groupBy(F.to_date("event_timestamp").alias("event_day")).agg(
        F.count(F.lit(1)).alias("event_count"),
        F.sum("expected_amount").cast("decimal(25,2)").alias("expected_amount"),
        F.sum("contract_amount").cast("decimal(25,2)").alias("contract_amount"))
    closed = batch.where(F.date_add("event_day", 47).cast("timestamp_ntz") <= F.lit(latest).cast("timestamp_ntz"))
    assert _rows(spark.read.parquet(wh.path("totals")).select(*batch.columns)) == _rows(closed)
