"""The plans Spark runs: no Python in the hot path, filters pushed to the scan,
no single-partition window over a growing table, and broadcasts only of
small sides."""

from __future__ import annotations

import contextlib
import io

from dimsmith.plans import analytics, shop, warehouse
from dimsmith.plans.warehouse import WarehouseBuild, mart_funnel_long, monthly_summary
from tests.conftest import data_dir


def _plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain()
    return buf.getvalue()


def test_fact_and_marts_stay_in_the_jvm(spark):
    build = WarehouseBuild(spark, data_dir("sf0.001"))
    for df in (build.fact_frame(), monthly_summary(build.fact()),
               mart_funnel_long(build.fact(), build.dim_stage())):
        plan = _plan(df)
        assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan


def test_year_filter_reaches_the_scan(spark):
    build = WarehouseBuild(spark, data_dir("sf0.001"))
    plan = _plan(monthly_summary(build.fact(), 2023))
    assert "PushedFilters: [IsNotNull(event_timestamp), GreaterThanOrEqual(event_timestamp,2023-01-01T00:00)]" in plan


def test_fact_scan_reads_only_needed_columns(spark):
    build = WarehouseBuild(spark, data_dir("sf0.001"))
    plan = _plan(build.fact_frame())
    assert "ReadSchema: struct<customer_key:bigint,customer_id:string>" in plan


def test_latest_order_version_has_no_global_window(spark):
    plan = _plan(shop.latest_orders(warehouse.Sources(spark, data_dir("sf0.001")).order_sheets))
    assert "Window" not in plan and "SinglePartition" not in plan


def test_salted_fact_equals_plain_fact(spark):
    plain = WarehouseBuild(spark, data_dir("sf0.001"))
    salted = WarehouseBuild(spark, data_dir("sf0.001"), salt_buckets=4)

    def rows(df):
        return sorted((tuple(r) for r in df.collect()), key=lambda r: tuple((x is None, str(x)) for x in r))

    assert rows(plain.fact_frame()) == rows(salted.fact_frame())


def test_daily_sales_reads_four_columns(spark):
    plan = _plan(shop.run_daily_order_sales(spark, data_dir("sf0.001")))
    assert plan.count("FileScan") == 1
    columns = plan.split("ReadSchema: struct<")[1].split(">")[0].replace("decimal(15,2)", "decimal")
    assert sorted(c.split(":")[0] for c in columns.split(",")) == ["order_date", "order_id", "total_amount", "updated_at"]


def test_order_line_fact_scans_the_export_once(spark):
    plan = _plan(shop.run_fact_order_lines(spark, data_dir("sf0.001")))
    assert plan.count("FileScan") == 1 and "Join" not in plan


def test_idle_months_of_stock_are_filled_in_after_the_last_shuffle(spark):
    moves = spark.sql("select 1L as product, date'2024-01-05' as day, 4.0D as qty")
    plan = _plan(analytics.periodic_snapshot(moves, ["product"], "day", "qty"))
    assert "Join" not in plan
    assert "explode" in plan.split("Window")[0] and "explode" not in plan.split("Exchange", 1)[1]
