"""Sinks: full-refresh tables, copies, views, JDBC tables, audited writes and statistics."""

from __future__ import annotations

import datetime as _dt
import re

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _plain(path: str) -> str:
    """A path without its scheme and leading slashes, so that ``file:/a`` equals ``file:///a``."""
    return re.sub(r"^[A-Za-z][\w+.-]*:", "", path).lstrip("/")


def _reads_path(df: DataFrame, path: str) -> bool:
    target = _plain(path.rstrip("/") + "/")
    return any(_plain(f).startswith(target) for f in df.inputFiles())


def write_table(df: DataFrame, path: str, partition_by: tuple[str, ...] | list[str] = (),
                mode: str = "errorifexists", dynamic_partitions: bool = False) -> None:
    """Write the Parquet table at ``path``; by default the path must be new.

    A full refresh writes the next state to a new folder (see
    ``VersionedTable``) rather than deleting the old one. With
    ``mode="overwrite"`` a table that the same plan reads is refused, since
    that would delete the plan's own input; ``dynamic_partitions`` replaces
    only the partitions present in ``df``.
    """
    if mode == "overwrite" and not dynamic_partitions and _reads_path(df, path):
        raise ValueError(f"refusing to overwrite {path}: the plan reads it")
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if dynamic_partitions:
        writer = writer.option("partitionOverwriteMode", "dynamic")
    writer.parquet(path)


def copy_table(spark: SparkSession, source_path: str, target_path: str) -> DataFrame:
    """Physical copy of a table to a new path: schema and rows as they are now."""
    src = spark.read.parquet(source_path)
    write_table(src, target_path)
    return spark.read.parquet(target_path)


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """Expose a result under ``name`` without storing it."""
    df.createOrReplaceTempView(name)
    return df


def write_jdbc(df: DataFrame, url: str, table: str, column_types: str | None = None,
               properties: dict[str, str] | None = None) -> int:
    """Overwrite a schema-qualified JDBC table, with optional DDL column types.

    Executors write their partitions in parallel; the row count is read back
    from the target after the write.
    """
    writer = df.write.mode("overwrite")
    if column_types:
        writer = writer.option("createTableColumnTypes", column_types)
    props = dict(properties or {})
    writer.jdbc(url, table, properties=props)
    back = df.sparkSession.read.jdbc(url, table, properties=props)
    return back.count()


AUDIT_SCHEMA = T.StructType([
    T.StructField("run_id", T.StringType()), T.StructField("model", T.StringType()),
    T.StructField("started_at", T.TimestampNTZType()),
    T.StructField("ended_at", T.TimestampNTZType()),
    T.StructField("seconds", T.LongType()), T.StructField("row_count", T.LongType()),
])


def audited_write(df: DataFrame, path: str, audit_path: str, run_id: str, model: str,
                  partition_by: tuple[str, ...] = ()) -> DataFrame:
    """Write ``df`` and append one log row: model, run id, start, end, seconds, rows.

    Rows are counted by an observation during the write itself, not by a
    second scan of the written table. Returns the appended log row.
    """
    spark = df.sparkSession
    obs = Observation(f"audit_{model}")
    observed = df.observe(obs, F.count(F.lit(1)).alias("rows"))
    started = _dt.datetime.now().replace(microsecond=0)
    write_table(observed, path, partition_by=partition_by)
    ended = _dt.datetime.now().replace(microsecond=0)
    rows = int(obs.get["rows"])
    log = spark.createDataFrame(
        [(run_id, model, started, ended, int((ended - started).total_seconds()), rows)],
        AUDIT_SCHEMA)
    log.write.mode("append").parquet(audit_path)
    back = spark.read.schema(AUDIT_SCHEMA).parquet(audit_path)
    return back.where((F.col("run_id") == run_id) & (F.col("model") == model))


def refresh_statistics(spark: SparkSession, tables: dict[str, str]) -> DataFrame:
    """Register each stored table and recompute its table and column statistics.

    ``tables`` maps a catalog name to a Parquet path. Returns one row per table
    and column with the statistics Spark now holds for planning.
    """
    rows = []
    for name, path in tables.items():
        spark.sql(f"DROP TABLE IF EXISTS {name}")
        spark.catalog.createTable(name, path=path, source="parquet")
        spark.sql(f"ANALYZE TABLE {name} COMPUTE STATISTICS FOR ALL COLUMNS")
        stats = {r.col_name: r.data_type for r in
                 spark.sql(f"DESCRIBE TABLE EXTENDED {name}").collect()}
        table_stats = stats.get("Statistics", "")
        for col in spark.table(name).columns:
            desc = {r.info_name: r.info_value for r in
                    spark.sql(f"DESCRIBE TABLE EXTENDED {name} {col}").collect()}
            rows.append((name, table_stats, col, desc.get("distinct_count"),
                         desc.get("num_nulls"), desc.get("min"), desc.get("max")))
    schema = ("table_name string, table_statistics string, column_name string, "
              "distinct_count string, num_nulls string, min string, max string")
    return spark.createDataFrame(rows, schema)
