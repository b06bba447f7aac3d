"""Normalization: the worked examples of unnesting parallel lists, entity
extraction with minted ids, most-frequent values and dependency checks."""

from __future__ import annotations

from dimsmith.operators.normalize import (
    dependency_violations, mint_ids, most_frequent, unnest_groups, unnest_parallel,
)

# Made-up shipments: lists of length 2, 1 and 3, with NULL tokens and a ", " separator.
SHIPMENTS = [
    ("S1", "D1,D2", "P1,P2", "2024-01-05,NULL"),
    ("S2", "D3", "P3", "NULL"),
    ("S3", "D4, D5, D6", "P1, P4, P5", "2024-01-07,2024-01-08,NULL"),
]


def test_unnest_parallel_lists(spark):
    df = spark.createDataFrame(SHIPMENTS, "sid string, details string, products string, shipped string")
    out = unnest_parallel(df, ["sid"], {"detail": "details", "product": "products",
                                        "shipped": "shipped"}, {"shipped": "date"})
    rows = sorted(tuple(r) for r in out.collect())
    assert len(rows) == 6
    assert sum(1 for r in rows if r[4] is None) == 3
    assert rows[0][:4] == ("S1", 1, "D1", "P1")
    assert [r[3] for r in rows if r[0] == "S3"] == ["P1", "P4", "P5"]


def test_short_and_missing_lists_pad_with_null(spark):
    df = spark.createDataFrame([("O1", "1,2,3", "10,20"), ("O2", None, "5"), ("O3", "", None)],
                               "o string, q string, p string")
    out = unnest_parallel(df, ["o"], {"q": "q", "p": "p"}, {"q": "int", "p": "int"})
    rows = sorted(tuple(r) for r in out.collect())
    assert rows == [("O1", 1, 1, 10), ("O1", 2, 2, 20), ("O1", 3, 3, None), ("O2", 1, None, 5)]


def test_unnest_groups_crosses_items_and_payments(spark):
    # Made-up orders with 2x2, 1x1 and 3x2 items times payments: 4 + 1 + 6 = 11 rows.
    rows = [("A", "i1,i2", "card,bank"), ("B", "i3", "cash"), ("C", "i4,i5,i6", "card,card")]
    df = spark.createDataFrame(rows, "order_id string, items string, pays string")
    out = unnest_groups(df, ["order_id"], [("item_position", {"item": "items"}, {}),
                                           ("payment_position", {"pay": "pays"}, {})])
    assert out.count() == 11
    none = spark.createDataFrame([("D", "i7", None)], "order_id string, items string, pays string")
    kept = unnest_groups(none, ["order_id"], [("item_position", {"item": "items"}, {}),
                                              ("payment_position", {"pay": "pays"}, {})])
    assert [tuple(r) for r in kept.select("order_id", "item", "pay").collect()] == [("D", "i7", None)]


def test_mint_ids(spark):
    df = spark.createDataFrame([("O2", 1), ("O1", 2), ("O1", 1)], "order_id string, position int")
    got = [tuple(r) for r in mint_ids(df, ["order_id", "position"], "payment_id", "PAY", 9)
           .orderBy("payment_id").collect()]
    assert got == [("PAY000000001", "O1", 1), ("PAY000000002", "O1", 2), ("PAY000000003", "O2", 1)]


def test_most_frequent_prefers_count_then_code_point(spark):
    rows = [("13", "東京都"), ("13", "東京都"), ("13", "東京"), ("27", "大阪府"), ("27", "大阪"),
            ("40", None), (None, "x")]
    df = spark.createDataFrame(rows, "code string, name string")
    got = {r.code: (r.name, r.n) for r in most_frequent(df, "code", "name", variants="n").collect()}
    assert got == {"13": ("東京都", 2), "27": ("大阪", 2), "40": (None, 0)}


def test_dependency_violations(spark):
    rows = [("C1", "Ann", "a@x"), ("C1", "Ann", None), ("C2", "Bo", "b@x"), ("C2", "Bo", "b@x"),
            (None, "Zed", "z@x"), (None, "Yu", "y@x")]
    df = spark.createDataFrame(rows, "customer_id string, name string, email string")
    got = [tuple(r) for r in dependency_violations(df, "customer_id", ["name", "email"]).collect()]
    assert got == [("customer_id -> name, email", "C1", 2)]


def test_list_elements_are_trimmed_and_empty_ones_are_null(spark):
    df = spark.createDataFrame([("O1", " a ,b ,,NULL ")], "order_id string, items string")
    got = [tuple(r) for r in unnest_parallel(df, ["order_id"], {"item": "items"}).collect()]
    assert got == [("O1", 1, "a"), ("O1", 2, "b"), ("O1", 3, None), ("O1", 4, None)]


def test_required_group_gives_no_row_when_empty(spark):
    df = spark.createDataFrame([("O1", None, "p"), ("O2", "a,b", None)], "order_id string, items string, paid string")
    got = unnest_groups(df, ["order_id"], [("i", {"item": "items"}, {}), ("p", {"payment": "paid"}, {})], required=["i"])
    assert sorted((r.order_id, r.i, r.payment) for r in got.collect()) == [("O2", 1, None), ("O2", 2, None)]
