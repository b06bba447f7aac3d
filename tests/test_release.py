"""Releases, tables replaced by month, and deals, on rows made up for the tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from dimsmith.operators.parts import PartedTable
from dimsmith.operators.releases import Releases
from dimsmith.plans.deals import deal_cohort_funnel, deal_milestones, open_pipeline_snapshot
from dimsmith.plans.release import judge_events, repeated_ids
from dimsmith.sources.tables import SOURCE_SCHEMAS, Sources
from dimsmith.workspace import Warehouse
from tests.conftest import data_dir


def at(text):
    return dt.datetime.fromisoformat(text)


def test_only_events_with_a_repeated_id_are_sorted(spark):
    # events made up for the test: one id comes twice
    ids = spark.range(1000).selectExpr("if(id = 7, 8, id) as id")
    events = ids.selectExpr("cast(id as string) event_id", "'P' sales_person_id", "'C' customer_id", "'1' product_id", "'B' branch_id", "'S' stage_id",
                            "timestamp_ntz'2024-01-01' event_timestamp", "1.00BD expected_amount", "0.00BD contract_amount")
    masters = {name: spark.createDataFrame([(key,)], f"{column} {kind}") for name, column, key, kind in (
        ("sales_persons", "sales_person_id", "P", "string"), ("customers", "customer_id", "C", "string"),
        ("branches", "branch_id", "B", "string"), ("stages", "stage_id", "S", "string"), ("products", "product_id", 1, "long"))}
    store = Warehouse.for_run(spark, "judged")
    stored = store.write(events, "events")
    judged = judge_events(stored, masters, store.write(repeated_ids(stored), "repeated_ids"))
    assert {r.verdict: r["count"] for r in judged.groupBy("verdict").count().collect()} == {None: 999, "copy": 1}
    plan = judged._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Union") < plan.index("Window") and "LeftAnti" in plan


def test_every_event_gets_one_verdict(spark):
    good = ["E1", "P", "C", "PROD01", "B", at("2024-01-01"), "S", 1, 2]
    changes = {"E2": {0: None}, "E3": {5: None}, "E4": {5: at("2031-01-01")}, "E5": {1: "X"}, "E6": {2: None}, "E7": {3: "PROD"},
               "E8": {4: "X"}, "E9": {6: "X"}}
    rows = [good, good, ["F1", *good[1:]], ["F1", *good[1:]], ["F1", *good[1:8], 3]]
    for name, change in changes.items():
        rows.append([change.get(i, name if i == 0 else value) for i, value in enumerate(good)])
    events = spark.createDataFrame([(*r[:7], *map(Decimal, r[7:])) for r in rows],
                                   SOURCE_SCHEMAS["opportunity_events"])
    masters = {name: spark.createDataFrame([(key,)], f"{column} {kind}") for name, column, key, kind in (
        ("sales_persons", "sales_person_id", "P", "string"), ("customers", "customer_id", "C", "string"),
        ("branches", "branch_id", "B", "string"), ("stages", "stage_id", "S", "string"), ("products", "product_id", 1, "long"))}
    got = sorted(((r.event_id or "E2", r.verdict) for r in judge_events(events, masters).collect()), key=str)
    assert got == sorted([
        ("E1", None), ("E1", "copy"), *[("F1", "event id used by different rows")] * 3, ("E2", "no event id"), ("E3", "no event time"),
        ("E4", "event time out of range"), ("E5", "unknown sales_person_id"), ("E6", "unknown customer_id"), ("E7", "unknown product_id"),
        ("E8", "unknown branch_id"), ("E9", "unknown stage_id")], key=str)


def test_parts_are_replaced_alone(spark):
    table = PartedTable(spark, Warehouse.for_run(spark, "parts").path("t"), F.col("month"))
    schema = "month string, n int, _part_of string"
    table.replace(spark.createDataFrame([("a", 1, ""), ("b", 2, ""), (None, 3, "")], schema))
    untouched = table.parts()["a"]
    table.replace(spark.createDataFrame([("b", 5, ""), ("c", 6, "")], schema), only=["b", "d"])
    assert sorted((r.month, r.n) for r in table.read().where("month is not null").collect()) == [("a", 1), ("b", 5)]
    assert table.read(["none"]).first()["n"] == 3 and table.parts()["a"] == untouched and table.loads == 2
    table.replace(spark.createDataFrame([], schema), only=["b"])
    assert table.read(["b"]).count() == 0 and table.read().columns == ["month", "n", "_part_of"] and table.read().count() == 2


def test_deals_start_at_each_lead(spark):
    def event(number, time, stage, expected=None, contract=None):
        return (f"E{number}", " P", "C", "PROD07", "B", at(time), stage, expected and Decimal(expected), contract and Decimal(contract))

    rows = [event(0, "2024-01-01", "STG002"), event(1, "2024-01-10", "STG001", 100), event(2, "2024-01-11T12:00", "STG002"),
            event(3, "2024-03-05", "STG005", 90, 80), event(3, "2024-03-05", "STG005", 90, 80), event(4, "2024-03-20", "STG001", 7),
            event(5, "2024-05-02", "STG001", 5), event(5, "2024-05-02", "STG004", 6), event(6, "2024-06-01", "STG007", 9)]
    events = spark.createDataFrame([*rows, rows[1]], SOURCE_SCHEMAS["opportunity_events"])
    funnel = {(r.lead_month, r.stage_id): (r.deals, r.reached, r.conversion_rate, r.avg_days) for r in deal_cohort_funnel(events).collect()}
    assert len(funnel) == 18 and funnel["2024-01", "STG002"] == (1, 1, 1.0, 1.5) and funnel["2024-03", "STG005"] == (1, 0, 0.0, None)
    open_deals = {(r.snapshot_date_key, r.stage_id): (r.open_deals, float(r.expected_amount)) for r in open_pipeline_snapshot(events).collect()}
    assert open_deals == {
        (20240131, "STG002"): (1, 100.0), (20240229, "STG002"): (1, 100.0), (20240331, "STG001"): (1, 7.0), (20240430, "STG001"): (1, 7.0),
        (20240531, "STG001"): (1, 7.0), (20240630, "STG001"): (1, 7.0), (20240531, "STG004"): (1, 6.0), (20240630, "STG004"): (1, 9.0)}
    deals = {r.lead_date_key: (r.outcome, float(r.contract_amount), r.days_to_contract) for r in deal_milestones(events).collect()}
    assert deals == {20240110: ("won", 80.0, 55), 20240320: ("open", 0.0, None), 20240502: ("open", 0.0, None)}
    assert deal_cohort_funnel(events.limit(0)).count() == open_pipeline_snapshot(events.limit(0)).count() == 0
