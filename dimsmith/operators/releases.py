"""Sets of tables that become visible together, under names that stay the same.

A release lists, in one small file, where each of its tables lies. Readers look
a table up in the newest release, so they see either all tables of a release or
all of the one before, and a job that stops early changes nothing for them.
"""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimsmith.operators.sinks import publish_view
from dimsmith.workspace import shared_root

SCHEMA = "release long, table_name string, path string, published_at timestamp_ntz"


class Releases:
    """The releases listed under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    @classmethod
    def named(cls, spark: SparkSession, name: str) -> "Releases":
        """The releases called ``name`` in the cluster's shared folder, where every job finds them."""
        return cls(spark, f"{shared_root(spark)}/dimsmith/releases/{name}")

    def current(self) -> dict[str, str]:
        """Path of each table of the newest release; empty before the first."""
        try:
            listed = self.spark.read.schema(SCHEMA).parquet(self.root)
            rows = listed.where(F.col("release") == (listed.agg(F.max("release")).first()[0] or 0)).collect()
        except AnalysisException:
            return {}
        return {row["table_name"]: row["path"] for row in rows}

    def table(self, name: str) -> DataFrame:
        """Table ``name`` as last released."""
        return self.spark.read.parquet(self.current()[name])

    def publish(self, tables: dict[str, str]) -> None:
        """Make the tables at these paths the new release, and name a view after each."""
        number = 1
        if self.current():
            number += self.spark.read.schema(SCHEMA).parquet(self.root).agg(F.max("release")).first()[0]
        now = dt.datetime.now().replace(microsecond=0)
        rows = self.spark.createDataFrame([(number, name, path, now) for name, path in tables.items()], SCHEMA)
        rows.coalesce(1).write.mode("append").parquet(self.root)
        for name, path in tables.items():
            publish_view(self.spark.read.parquet(path), name)
