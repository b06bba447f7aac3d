"""Column expressions: exact rounding, codes, keys, bands and calendar parts."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from dimsmith.functions import (
    code_to_number, date_key, hash_key, initial_mask, month_label, pct_change, ratio, segment,
    weekday_name,
)


def test_pct_change_rounds_half_away_from_zero(spark):
    rows = [(52, 45), (17, 16), (16, 17), (10, 0), (5, None), (1, 8000000)]
    df = spark.createDataFrame(rows, "cy long, py long")
    got = [r[0] for r in df.select(pct_change("cy", "py")).collect()]
    # 7/45 = 15.55..; 1/16 = 6.25 exactly rounds up; -1/17 = -5.88..; 0 and NULL priors give NULL.
    assert got == [15.6, 6.3, -5.9, None, None, -100.0]


def test_pct_change_on_money_is_exact(spark):
    rows = [(Decimal("14800000.00"), Decimal("12500000.00")),
            (Decimal("12000000.00"), Decimal("8500000.00")),
            (Decimal("100.25"), Decimal("100.00"))]
    df = spark.createDataFrame(rows, "cy decimal(25,2), py decimal(25,2)")
    got = [r[0] for r in df.select(pct_change("cy", "py")).collect()]
    assert got == [18.4, 41.2, 0.3]


def test_ratio_rounds_to_whole_yen_and_guards_zero(spark):
    df = spark.createDataFrame([(Decimal("4800000.00"), 1), (Decimal("10.50"), 2),
                                (Decimal("10.00"), 0), (Decimal("-7.50"), 1)],
                               "a decimal(25,2), n long")
    assert [r[0] for r in df.select(ratio("a", "n")).collect()] == [4800000.0, 5.0, None, -8.0]


def test_product_codes(spark):
    codes = ["PROD007", "7", "PROD", "X1", None, "PROD000042", "prod5", "PROD-3"]
    df = spark.createDataFrame([(c,) for c in codes], "c string")
    got = [r[0] for r in df.select(code_to_number("c")).collect()]
    assert got == [7, 7, None, None, None, 42, None, -3]


def test_strict_product_codes_fail(spark):
    df = spark.createDataFrame([("PROD",)], "c string")
    try:
        df.select(code_to_number("c", strict=True)).collect()
    except Exception as exc:
        assert "integer" in str(exc)
    else:
        raise AssertionError("an unreadable code must fail in strict mode")


def test_hash_key_treats_null_as_empty_and_collides_on_joins(spark):
    df = spark.createDataFrame([("a-b", "c"), ("a", "b-c"), (None, "x"), ("", "x")],
                               "p string, q string")
    keys = [r[0] for r in df.select(hash_key(["p", "q"])).collect()]
    assert keys[0] == keys[1] and keys[2] == keys[3]
    import hashlib
    assert keys[0] == hashlib.md5("a-b-c".encode()).hexdigest()


def test_segment_bands(spark):
    df = spark.createDataFrame([(50000,), (5000,), (500,), (10000,), (1000,), (None,)], "a int")
    assert [r[0] for r in df.select(segment("a")).collect()] == [
        "premium", "regular", "light", "premium", "regular", "light"]


def test_calendar_parts(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 1, 15, 10, 30),), (None,)], "t timestamp_ntz")
    r = df.select(date_key("t"), month_label("t"), weekday_name(F.to_date("t"))).collect()
    assert tuple(r[0]) == (20240115, "2024-01", "月")
    assert tuple(r[1]) == (None, None, None)


def test_initial_mask_keeps_one_code_point(spark):
    # Made-up names for the test.
    df = spark.createDataFrame([("山田太郎",), ("",), (None,), ("Ann",)], "s string")
    assert [r[0] for r in df.select(initial_mask("s")).collect()] == ["山***", None, None, "A***"]
