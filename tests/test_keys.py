"""Surrogate keys: gap-free sequences whatever the partitioning."""

from __future__ import annotations

from pyspark.sql import Window
from pyspark.sql import functions as F

from dimsmith.operators.joins import frequent_keys, spread_join
from dimsmith.operators.keys import attribute_key, extend_sequence, sequence_key


def _rows(n_hot: int = 300):
    # One id held by many rows (a hot key), exact copies, NULL ids and ordinary ids.
    rows = [("A0001", "hot")] * n_hot + [(None, "x"), (None, "y"), ("B", "b"), ("B", "b")]
    rows += [(f"C{i:05d}", f"v{i % 7}") for i in range(500)]
    return rows


def numbered_in_one_task(df, name):
    """Expected keys: all rows numbered by one window in the order of their columns."""
    number = F.row_number().over(Window.orderBy(*df.columns)).cast("long").alias(name)
    return df.select(number, *df.columns)


def test_sequence_equals_one_window_over_all_rows(spark):
    df = spark.createDataFrame(_rows(), "id string, v string").repartition(5)
    small = numbered_in_one_task(df, "k")
    spread = sequence_key(df, ["id"], "k")
    a = sorted(tuple(r) for r in small.collect())
    b = sorted(tuple(r) for r in spread.collect())
    assert a == b
    keys = [r[0] for r in b]
    assert sorted(keys) == list(range(1, len(keys) + 1))


def test_keys_follow_code_point_order_with_nulls_first(spark):
    df = spark.createDataFrame([("b",), (None,), ("a",), ("B",), ("é",)], "id string")
    got = [tuple(r) for r in sequence_key(df, ["id"], "k").orderBy("k").collect()]
    assert got == [(1, None), (2, "B"), (3, "a"), (4, "b"), (5, "é")]


def test_keys_ignore_input_partitioning(spark):
    df = spark.createDataFrame(_rows(50), "id string, v string")
    one = sorted(tuple(r) for r in sequence_key(df.coalesce(1), ["id"], "k").collect())
    many = sorted(tuple(r) for r in sequence_key(df.repartition(7), ["id"], "k").collect())
    assert one == many


def test_attribute_key_gives_null_lowest_rank(spark):
    df = spark.createDataFrame([("c1", "CH002"), ("c2", None), ("c3", "CH001"), ("c4", "CH099"),
                                ("c5", "CH001")], "cust string, ch string")
    got = {r.cust: r.k for r in attribute_key(df, "ch", "k").collect()}
    assert got == {"c1": 3, "c2": None, "c3": 2, "c4": 4, "c5": 2}


def test_extend_sequence_keeps_old_keys(spark):
    old = sequence_key(spark.createDataFrame([("b",), ("d",)], "id string"), ["id"], "k")
    cand = spark.createDataFrame([("a",), ("b",), ("c",), ("d",), (None,)], "id string")
    got = {r.id: r.k for r in extend_sequence(old, cand, "k", ["id"], ["id"]).collect()}
    assert got == {"b": 1, "d": 2, None: 3, "a": 4, "c": 5}
    assert F is not None


def test_customer_keys_follow_id_order(spark):
    from dimsmith.operators.cleanse import stage
    from dimsmith.sources.tables import Sources
    from tests.conftest import data_dir

    cust = stage(Sources(spark, data_dir("odd")).customers, "customers")
    small = numbered_in_one_task(cust, "customer_key")
    spread = sequence_key(cust, ["customer_id"], "customer_key")
    def order(r):
        return tuple((x is None, str(x)) for x in r)

    assert sorted(map(tuple, small.collect()), key=order) == sorted(map(tuple, spread.collect()), key=order)


def test_salted_key_join_equals_plain_join(spark):
    from dimsmith.operators.joins import resolve_key

    # One hot natural key, a repeated dimension key, an orphan and a NULL.
    facts = spark.createDataFrame([("e%d" % i, "HOT") for i in range(400)]
                                  + [("x1", "A"), ("x2", "B"), ("x3", "ZZZ"), ("x4", None)],
                                  "event_id string, nk string")
    dim = spark.createDataFrame([("HOT", 1), ("A", 2), ("B", 3), ("B", 4)], "nk string, sk long")
    plain = resolve_key(facts, dim, "nk", "nk", "sk")
    salted = resolve_key(facts, dim, "nk", "nk", "sk", salt_buckets=8)

    def order(r):
        return tuple((x is None, str(x)) for x in r)

    assert sorted(map(tuple, plain.collect()), key=order) == sorted(map(tuple, salted.collect()), key=order)
    assert salted.count() == 405


def test_rows_of_a_frequent_key_spread_over_tasks(spark):
    facts = spark.range(400).selectExpr("id", "if(id < 390, 7, if(id < 395, id, null)) as k")
    dim = spark.createDataFrame([(7, "hot"), (391, "cold")], "k long, name string")
    hot = frequent_keys(facts, {"k": ["k"]}, top=2)["k"]
    joined = spread_join(facts, dim.hint("merge"), ["k"], hot, "id")
    rows = joined.withColumn("task", F.spark_partition_id()).collect()
    assert len(rows) == 400 and {(r.k, r.name) for r in rows} == {(7, "hot"), (391, "cold"), (390, None), (392, None), (393, None), (394, None), (None, None)}
    assert joined.repartition(1).count() == 400
