"""Sources and sinks: delimited round trips, malformed lines, the calendar,
stored tables that refuse to overwrite their own input, and copies."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from dimsmith.operators.sinks import copy_table, write_table
from dimsmith.sources.calendar import date_spine
from dimsmith.sources.delimited import read_delimited, write_delimited
from dimsmith.sources.tables import SOURCE_SCHEMAS
from dimsmith.workspace import Warehouse

EV = SOURCE_SCHEMAS["opportunity_events"]


def _events(spark):
    # Made-up events: padding, a tab, a quote, a line break, an empty string and NULLs.
    rows = [("EVT1", " SP1 ", "C\t1", 'PROD"7"', "BR1\nx", dt.datetime(2024, 1, 2, 3, 4, 5), "",
             Decimal("10.50"), None),
            (None, None, None, None, None, None, None, None, Decimal("-3.00"))]
    return spark.createDataFrame(rows, EV)


def test_delimited_round_trip_keeps_values_and_nulls(spark):
    path = Warehouse.for_run(spark, "test_tsv").path("events")
    src = _events(spark)
    write_delimited(src, path)
    back = read_delimited(spark, path, EV)
    assert sorted(map(tuple, back.collect()), key=str) == sorted(map(tuple, src.collect()), key=str)
    assert back.schema == EV


def test_delimited_fails_on_a_malformed_line(spark):
    path = Warehouse.for_run(spark, "test_tsv_bad").path("bad")
    header = "\t".join(EV.fieldNames())
    good = "EVT1\tSP1\tC1\tP1\tB1\t2024-01-02 03:04:05\tSTG001\t1.00\t2.00"
    bad = "EVT2\tSP1\tC1\tP1\tB1\tnot a time\tSTG001\t1.00\t2.00"
    spark.createDataFrame([(header,), (good,), (bad,)], "value string").coalesce(1) \
        .write.text(path)
    with pytest.raises(Exception):
        read_delimited(spark, path, EV).collect()


def test_date_spine(spark):
    cal = date_spine(spark, "2020-01-01", "2030-12-31")
    assert cal.count() == 4018
    row = cal.where(F.col("date_key") == 20240101).first()
    assert (row.year, row.month, row.day, row.quarter, row.day_of_week) == (2024, 1, 1, 1, "月")


def test_write_refuses_to_overwrite_its_own_input(spark):
    wh = Warehouse.for_run(spark, "test_sink")
    stored = wh.write(spark.range(5), "t")
    with pytest.raises(ValueError, match="refusing"):
        write_table(stored.where("id > 1"), wh.path("t"), mode="overwrite")
    with pytest.raises(Exception, match="already exists"):
        write_table(spark.range(2), wh.path("t"))
    copy = copy_table(spark, wh.path("t"), wh.path("t_backup"))
    assert sorted(r.id for r in copy.collect()) == [0, 1, 2, 3, 4]


def test_a_large_delimited_table_is_read_by_many_tasks(spark):
    path = Warehouse.for_run(spark, "test_tsv_files").path("t")
    rows = spark.range(0, 10, 1, 1).selectExpr("cast(id as string) as a", "'x\\ny' as b")
    write_delimited(rows, path, rows_per_file=4)
    back = read_delimited(spark, path, rows.schema)
    assert len({f for f in back.inputFiles()}) == 3
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, rows.collect()))
