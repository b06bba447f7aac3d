"""Calendar dimension generated by Spark: one row per day, both ends included."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimsmith.functions import date_key, weekday_name


def date_spine(spark: SparkSession, start: str = "2020-01-01", end: str = "2030-12-31") -> DataFrame:
    """Days from ``start`` to ``end`` with key, parts and Japanese weekday name.

    Columns: date_key, date_value, year, month, day, quarter, day_of_week.
    """
    first = _dt.date.fromisoformat(start)
    days = (_dt.date.fromisoformat(end) - first).days + 1
    d = F.date_add(F.lit(start).cast("date"), F.col("id").cast("int"))
    return spark.range(days).select(d.alias("date_value")).select(
        date_key("date_value").alias("date_key"), "date_value",
        F.year("date_value").alias("year"), F.month("date_value").alias("month"),
        F.dayofmonth("date_value").alias("day"), F.quarter("date_value").alias("quarter"),
        weekday_name("date_value").alias("day_of_week"))


def dim_date(calendar: DataFrame) -> DataFrame:
    """Cast a calendar (generated or read from a seed file) to the dimension's types."""
    return calendar.select(
        F.col("date_key").cast("long"), F.col("date_value").cast("date"),
        F.col("year").cast("int"), F.col("month").cast("int"), F.col("day").cast("int"),
        F.col("quarter").cast("int"), F.col("day_of_week").cast("string"))


def lookup_table(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    """A small typed code table to join to large ones."""
    return spark.createDataFrame(rows, schema)
