"""Data catalog: what every column of the source tables holds."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dimsmith.operators.quality import type_name
from dimsmith.sources.tables import ALL_SOURCES, Sources
from dimsmith.workspace import Warehouse

#: A sketch has 2^SKETCH_BITS places, which gives distinct counts a standard error below one percent.
SKETCH_BITS = 14


def _column_facts(field: T.StructField) -> Column:
    value = F.col(field.name)
    is_time = isinstance(field.dataType, (T.DateType, T.TimestampType, T.TimestampNTZType))
    latest = F.max(value).cast("timestamp_ntz") if is_time else F.lit(None).cast("timestamp_ntz")
    emails = F.count_if(value.contains("@")) if isinstance(field.dataType, T.StringType) else F.lit(0).cast("long")
    return F.struct(F.lit(field.name).alias("column_name"), F.lit(type_name(field.dataType)).alias("data_type"),
                    F.count("*").alias("row_count"), F.count_if(value.isNull()).alias("null_count"),
                    F.hll_sketch_estimate(F.hll_sketch_agg(value.cast("string"), SKETCH_BITS)).alias("distinct_count"), latest.alias("latest_value"),
                    emails.alias("email_values"))


def describe_columns(df: DataFrame, name: str) -> DataFrame:
    """One row per column of ``df``, from a single scan that keeps one small sketch per column and task."""
    facts = df.agg(F.array(*[_column_facts(field) for field in df.schema]).alias("facts"))
    return facts.select(F.lit(name).alias("table_name"), F.explode("facts").alias("fact")).select("table_name", "fact.*")


def run_data_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type, fill, distinct values, freshness and e-mail addresses of every source column, stored as a table."""
    src = Sources(spark, data_dir)
    catalog = reduce(DataFrame.unionByName, [describe_columns(src[name], name) for name in ALL_SOURCES])
    return Warehouse.for_run(spark, "catalog").write(catalog, "data_catalog")
