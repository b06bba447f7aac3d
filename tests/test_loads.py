"""Incremental loads: high-water marks, append, merge, delete+insert, schema
policies, retention, versioned commits that survive a stop, and day-partitioned
microbatches."""

from __future__ import annotations

import datetime as dt
import uuid
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from dimsmith.operators.incremental import (
    align_schema, apply_retention, latest_by, load_append, load_delete_insert, load_merge,
    merge_distinct, new_rows, unseen_rows,
)
from dimsmith.operators.versioned import VersionedTable
from dimsmith.plans.loads import fact_rows, incremental_fact_run, microbatch_run
from dimsmith.plans.warehouse import FACT_COLUMNS, WarehouseBuild
from dimsmith.sources.tables import SOURCE_SCHEMAS
from dimsmith.workspace import Warehouse
from tests.conftest import data_dir

T0 = dt.datetime(2024, 1, 1)
SCHEMA = "id string, t timestamp_ntz, v int"


def _t(h):
    return T0 + dt.timedelta(hours=h)


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda r: tuple((x is None, str(x)) for x in r))


def test_new_rows_high_water_mark(spark):
    src = spark.createDataFrame([("a", _t(1), 1), ("b", _t(2), 2), ("c", _t(3), 3), ("d", None, 4)], SCHEMA)
    target = spark.createDataFrame([("a", _t(1), 1), ("b", _t(2), 2)], SCHEMA)
    assert [r.id for r in new_rows(src, target, "t").collect()] == ["c"]
    assert sorted(r.id for r in new_rows(src, target, "t", lookback_days=1).collect()) == ["a", "b", "c"]
    assert new_rows(src, None, "t").count() == 4
    assert new_rows(src, target.limit(0), "t").count() == 4
    nulls = spark.createDataFrame([("x", None, 0)], SCHEMA)
    assert new_rows(src, nulls, "t").count() == 4


def test_append_merge_delete_insert(spark):
    target = spark.createDataFrame([("a", _t(1), 1), ("b", _t(1), 2), ("b", _t(2), 3)], SCHEMA)
    batch = spark.createDataFrame([("b", _t(5), 9), ("c", _t(5), 7)], SCHEMA)
    assert load_append(target, batch).count() == 5
    with pytest.raises(ValueError, match="repeats"):
        load_merge(target, target, ["id"])
    merged = load_merge(target.where("v != 3"), batch, ["id"])
    assert _rows(merged) == _rows(spark.createDataFrame(
        [("a", _t(1), 1), ("b", _t(5), 9), ("c", _t(5), 7)], SCHEMA))
    assert _rows(load_merge(merged, batch, ["id"])) == _rows(merged)
    di = load_delete_insert(target, batch, ["id"])
    assert _rows(di) == _rows(spark.createDataFrame(
        [("a", _t(1), 1), ("b", _t(5), 9), ("c", _t(5), 7)], SCHEMA))


def test_merge_on_whole_rows_with_nulls(spark):
    target = spark.createDataFrame([("a", None, 1)], SCHEMA)
    batch = spark.createDataFrame([("a", None, 1), ("a", None, 1), ("b", None, None)], SCHEMA)
    assert merge_distinct(target, batch).count() == 2


def test_unseen_rows_are_new_and_distinct(spark):
    target = spark.createDataFrame([("a", None, 1, "x"), ("b", _t(1), None, "y")], SCHEMA + ", kept string")
    batch = spark.createDataFrame([("a", None, 1), ("b", _t(1), None), ("b", _t(1), 2), ("b", _t(1), 2), (None, None, None)], SCHEMA)
    assert _rows(unseen_rows(target, batch)) == _rows(spark.createDataFrame([("b", _t(1), 2), (None, None, None)], SCHEMA))
    assert unseen_rows(None, batch).count() == 4


def test_incremental_fact_reads_only_commits_in_the_lookback(spark):
    # events made up for the test: one on the first day of each month, the last one sent again with a correction
    schema = SOURCE_SCHEMAS["opportunity_events"]
    events = [spark.createDataFrame([(f"E{m}", "P", None, "PROD1", "B", dt.datetime(2024, m, 1), "S", Decimal(m), None)], schema)
              for m in range(1, 5)]
    build = WarehouseBuild(spark, data_dir("sf0.001"))
    table = VersionedTable(spark, build.wh.path("fact"), new=True)
    for batch in events:
        incremental_fact_run(build, table, batch)
    whole, recent = table.current(), table.later_than("2024-03-29 00:00:00")
    assert len(whole.inputFiles()) == 4 and len(recent.inputFiles()) == 1
    assert table.later_than("2024-04-01 00:00:00") is None
    again = events[3].unionByName(events[3].withColumn("contract_amount", F.lit(5).cast("decimal(15,2)")))
    incremental_fact_run(build, table, again)
    assert sorted((r.event_id, r.contract_amount) for r in fact_rows(table.current()).collect() if r.event_id == "E4" and r.contract_amount) == [
        ("E4", Decimal(5))]
    assert table.current().count() == 5 and fact_rows(table.current()).columns == list(FACT_COLUMNS)


def test_latest_by_handles_a_hot_key(spark):
    rows = [("hot", _t(i % 50), i) for i in range(2000)] + [("cold", _t(1), 5)]
    df = spark.createDataFrame(rows, SCHEMA).repartition(8)
    got = {r.id: r.v for r in latest_by(df, ["id"], ["t", "v"]).collect()}
    assert got == {"hot": 1999, "cold": 5}


def test_schema_policies(spark):
    target = spark.createDataFrame([("a", _t(1), 1)], SCHEMA)
    batch = spark.createDataFrame([("b", _t(2), "crm")], "id string, t timestamp_ntz, src string")
    added = align_schema(target, batch, "append_new_columns")
    assert added.columns == ["id", "t", "v", "src"]
    assert _rows(added) == [("a", _t(1), 1, None), ("b", _t(2), None, "crm")]
    assert align_schema(target, batch, "ignore").columns == ["id", "t", "v"]
    assert align_schema(target, batch, "sync_all_columns").columns == ["id", "t", "src"]
    with pytest.raises(ValueError, match="differs"):
        align_schema(target, batch, "fail")


def test_retention_keeps_undated_rows(spark):
    df = spark.createDataFrame([("a", dt.datetime(2025, 4, 2), 1), ("b", dt.datetime(2025, 4, 1, 23, 59, 59), 2),
                                ("c", None, 3)], SCHEMA)
    kept = apply_retention(df, "t", "2025-07-01 00:00:00", 90)
    assert sorted(r.id for r in kept.collect()) == ["a", "c"]


def test_versioned_table_survives_a_stop(spark):
    table = VersionedTable(spark, Warehouse.for_run(spark, "test_versions").path("t"))
    assert table.current() is None
    table.commit(spark.createDataFrame([("a", _t(1), 1)], SCHEMA))
    with pytest.raises(InterruptedError):
        table.append(spark.createDataFrame([("b", _t(2), 2)], SCHEMA), stop_before_manifest=True)
    fresh = VersionedTable(spark, table.root)
    assert [r.id for r in fresh.current().collect()] == ["a"]
    fresh.append(spark.createDataFrame([("b", _t(2), 2)], SCHEMA), mark_column="t")
    assert sorted(r.id for r in VersionedTable(spark, table.root).current().collect()) == ["a", "b"]
    assert VersionedTable(spark, table.root).mark == "2024-01-01 02:00:00"


def test_microbatch_reload_replaces_only_its_days(spark):
    wh = Warehouse.for_run(spark, "test_micro")
    name = "micro_" + uuid.uuid4().hex[:8]
    rows = [("a", dt.datetime(2024, 3, 1, 5), 1), ("b", dt.datetime(2024, 3, 2, 5), 2),
            ("c", dt.datetime(2024, 3, 3, 5), 3), ("d", None, 4)]
    src = spark.createDataFrame(rows, SCHEMA)
    out = microbatch_run(spark, src, name, wh.path("t"), "t", "2024-03-01", "2024-03-03")
    assert sorted(r.id for r in out.collect()) == ["a", "b", "c"]
    changed = src.where("id != 'b'").union(spark.createDataFrame([("e", dt.datetime(2024, 3, 1, 9), 5)], SCHEMA))
    out = microbatch_run(spark, changed, name, wh.path("t"), "t", "2024-03-01", "2024-03-02")
    assert sorted(r.id for r in out.collect()) == ["a", "c", "e"]
    assert F is not None
