"""Row filters: inclusive day ranges, optional predicates, test-account exclusion
and total orders."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from dimsmith.operators.aggregates import distinct_count, distinct_count_if, row_counts
from dimsmith.operators.filters import (
    exclude_test_rows, filter_optional, filter_range, select_except, since_year, sort_by,
)
from pyspark.sql import functions as F

SCHEMA = "order_id string, customer_id string, order_date timestamp_ntz, status string, total decimal(15,2)"
# Made-up orders, with a test account and a NULL customer.
ROWS = [("O1", "C1", dt.datetime(2023, 12, 31, 23, 59, 59), "delivered", Decimal("9000")),
        ("O2", "C2", dt.datetime(2024, 1, 1, 0, 0, 0), "delivered", Decimal("5000")),
        ("O3", "TEST0000000001", dt.datetime(2024, 12, 31, 23, 59, 59), "shipped", Decimal("7000")),
        ("O4", None, dt.datetime(2025, 1, 1, 0, 0, 0), "delivered", Decimal("4999.99")),
        ("O5", "test9", dt.datetime(2025, 3, 1), "Delivered", Decimal("100"))]


def _ids(df):
    return sorted(r.order_id for r in df.collect())


def test_filter_range_includes_the_whole_end_day(spark):
    df = spark.createDataFrame(ROWS, SCHEMA)
    assert _ids(filter_range(df, "order_date", "2024-01-01", "2024-12-31", "total", 5000)) == ["O2", "O3"]
    assert _ids(filter_range(df, "order_date", "2024-01-01", "2024-12-31")) == ["O2", "O3"]


def test_filter_optional_skips_missing_values(spark):
    df = spark.createDataFrame(ROWS, SCHEMA)
    preds = [("customer_id", "=", None), ("order_date", ">=", "2025-01-01 00:00:00"),
             ("status", "=", "delivered")]
    assert _ids(filter_optional(df, preds)) == ["O4"]
    assert _ids(filter_optional(df, [("customer_id", None), ("status", None)])) == ["O1", "O2", "O3", "O4", "O5"]
    assert _ids(filter_optional(df, [("total", ">", 6000)])) == ["O1", "O3"]


def test_exclude_test_rows_is_case_sensitive_and_drops_nulls(spark):
    df = spark.createDataFrame(ROWS, SCHEMA)
    assert _ids(exclude_test_rows(df, "customer_id")) == ["O1", "O2", "O5"]
    assert _ids(exclude_test_rows(df, "customer_id", include=True)) == ["O1", "O2", "O3", "O4", "O5"]


def test_since_year_and_projections(spark):
    df = spark.createDataFrame(ROWS, SCHEMA)
    assert _ids(since_year(df, "order_date", 2024)) == ["O2", "O3", "O4", "O5"]
    assert select_except(df, ["status", "total"]).columns == ["order_id", "customer_id", "order_date"]
    ordered = [r.order_id for r in sort_by(df, [F.col("total").desc()]).collect()]
    assert ordered == ["O1", "O3", "O2", "O4", "O5"]


def test_small_aggregates(spark):
    df = spark.createDataFrame([("m1", "e1", 5), ("m1", "e1", 0), ("m1", "e2", 0), ("m1", None, 9),
                                ("m2", "e3", 0)], "m string, e string, a int")
    assert {r.m: r.n for r in distinct_count(df, ["m"], "e", "n").collect()} == {"m1": 2, "m2": 1}
    assert {r.m: r.n for r in distinct_count_if(df, ["m"], "e", F.col("a") > 0, "n").collect()} == {"m1": 1, "m2": 0}
    assert {r.table_name: r.row_count for r in row_counts([("a", df), ("b", df.limit(2))]).collect()} == {"a": 5, "b": 2}
