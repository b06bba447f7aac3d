"""Recommendations, membership, erasure, the data catalog and churn scores, on the given tables and on rows made up for the tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from dimsmith.plans import churn
from dimsmith.plans.customers import membership_snapshot
from dimsmith.plans.privacy import erase_stored
from dimsmith.plans.profile import describe_columns, run_data_catalog
from dimsmith.plans.recommendations import bought_together
from dimsmith.sources.tables import SOURCE_SCHEMAS, Sources
from dimsmith.workspace import Warehouse
from tests.conftest import data_dir, duck


def test_companions_of_a_hot_product_and_a_large_order(spark):
    lines = [(f"o{i}", p) for i in range(50) for p in ("hot", f"p{i % 5}", f"p{i % 5}", None)]
    lines += [("big", f"b{i:03}") for i in range(120)] + [("lone", "alone")]
    got = {(r.product_id, r["rank"]): r for r in bought_together(spark.createDataFrame(lines, "order_id string, product_id string")).collect()}
    assert [got["hot", i].recommended_product_id for i in range(1, 6)] == [f"p{i}" for i in range(5)] and ("hot", 6) not in got
    assert got["hot", 1].confidence == 0.2 and got["p3", 1].confidence == 1.0
    assert got["b100", 10].recommended_product_id == "b009" and ("b100", 11) not in got and ("alone", 1) not in got


def test_members_who_leave_and_return(spark):
    def change(who, day, kind, hour=0):
        at = dt.datetime(2024, 1, day, hour)
        return (who, "n", "e", "c", at, at, kind)

    rows = [change("a", 1, "I"), change("a", 1, "I"), change("a", 3, "D"), change("a", 5, "I"), change("b", 3, "I"), change("b", 3, "D", 5),
            change("c", 3, "U"), change("c", 5, "U"), change("c", 5, "D")]
    feed = spark.createDataFrame(rows, SOURCE_SCHEMAS["customer_profiles"])
    got = [tuple(r) for r in membership_snapshot(feed).orderBy("snapshot_date_key").collect()]
    assert got == [(20240101, 1, 1, 0), (20240102, 1, 0, 0), (20240103, 1, 1, 1), (20240104, 1, 0, 0), (20240105, 1, 1, 1)]


def test_no_file_keeps_erased_values(spark):
    store = Warehouse.for_run(spark, "erasure")
    store.write(spark.createDataFrame([("a", "Ann", 1), ("b", "Bob", 2), (None, "Cy", 3)], "customer_id string, name string, n int"), "people")
    departed = spark.createDataFrame([("a",), ("x",)], "customer_id string")
    for _ in range(2):
        left = erase_stored(store, "people", departed, ["name"])
        assert sorted(map(tuple, left.collect()), key=str) == [("a", None, 1), ("b", "Bob", 2), (None, "Cy", 3)]
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").option("pathGlobFilter", "*.parquet").load(store.root)
    stored = b"".join(bytes(r.content) for r in files.collect())
    assert b"Bob" in stored and b"Ann" not in stored


def test_catalog_counts(spark):
    folder = data_dir("odd")
    rows = run_data_catalog(spark, folder).collect()
    assert len(rows) == 80
    con = duck(folder)
    for r in rows:
        c = r.column_name
        n, filled, distinct = con.sql(f"SELECT count(*), count({c}), count(DISTINCT {c}) FROM {r.table_name}").fetchall()[0]
        assert (r.row_count, r.null_count) == (n, n - filled) and abs(r.distinct_count - distinct) <= max(1, 0.05 * distinct), c
    empty = describe_columns(spark.createDataFrame([], "a string, b timestamp_ntz, c decimal(15,2)"), "t").collect()
    assert [tuple(r)[1:] for r in empty] == [("a", "string", 0, 0, 0, None, 0), ("b", "timestamp_ntz", 0, 0, 0, None, 0),
                                             ("c", "decimal(15,2)", 0, 0, 0, None, 0)]


def test_later_rows_leave_churn_scores_alone(spark):
    sheets = Sources(spark, data_dir("sf0.1")).order_sheets
    store = Warehouse.for_run(spark, "churn-test")
    scores = {r.customer_id: r.churn_probability for r in churn.churn_scores(sheets, store).collect()}
    assert store.read("churn_model_quality").first().area_under_roc > 0.5
    known = sheets.where(F.col("updated_at") < F.lit("2025-01-01").cast("timestamp_ntz"))
    again = churn.churn_scores(known, Warehouse.for_run(spark, "churn-test"))
    assert {r.customer_id: r.churn_probability for r in again.collect()} == scores
    back = {r.customer_id for r in sheets.where("order_date >= '2025-01-01' and order_date < '2025-06-30'").select("customer_id").distinct().collect()}
    left, stayed = ([s for c, s in scores.items() if (c in back) == there] for there in (False, True))
    right = sum((a > b) + (a == b) / 2 for a in left for b in stayed)
    assert right / (len(left) * len(stayed)) >= 0.55
    assert churn.churn_scores(sheets.limit(0), Warehouse.for_run(spark, "churn-test")).count() == 0
