"""Stored tables whose parts, such as months, are replaced one by one.

Every load writes the parts it covers to a new folder and lists them in a small
file. Readers take the newest folder of each part, so parts that a load does not
cover are neither read nor written, and a load that stops early changes nothing.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dimsmith.operators.sinks import write_table

SCHEMA = "load long, part string, path string"
NO_PART = "none"


class PartedTable:
    """A table at ``root``; ``part`` gives the part of a row as text, NULL being a part of its own."""

    def __init__(self, spark: SparkSession, root: str, part: Column):
        self.spark = spark
        self.root = root.rstrip("/")
        self.part = F.coalesce(part, F.lit(NO_PART))

    def _listed(self) -> list:
        try:
            return self.spark.read.schema(SCHEMA).parquet(f"{self.root}/_parts").orderBy("load").collect()
        except AnalysisException:
            return []

    @property
    def loads(self) -> int:
        """How many loads the table has taken."""
        return max((row["load"] for row in self._listed()), default=0)

    def parts(self) -> dict[str, str | None]:
        """The newest folder of each part, or None where a load emptied it."""
        return {row["part"]: row["path"] for row in self._listed()}

    def read(self, only: list[str] | None = None) -> DataFrame:
        """The table, or just the parts ``only``; the files of other parts are not touched."""
        found = [path for part, path in sorted(self.parts().items()) if path and (only is None or part in only)]
        schema = self.spark.read.parquet(f"{self.root}/_columns").schema
        return self.spark.read.schema(schema).parquet(*found) if found else self.spark.createDataFrame([], schema)

    def replace(self, df: DataFrame, only: list[str] | None = None) -> DataFrame:
        """Make ``df`` the new content of its parts and return the table.

        With ``only`` exactly these parts are replaced: rows of others are not
        stored, and a part without rows becomes empty.
        """
        loads = self.loads + 1
        folder = f"{self.root}/load-{uuid.uuid4().hex[:12]}"
        rows = df.withColumn("_part", self.part)
        if only is not None:
            rows = rows.where(F.col("_part").isin(only))
        write_table(rows.hint("rebalance", "_part"), folder, partition_by=["_part"])
        if loads == 1:
            df.limit(0).write.mode("overwrite").parquet(f"{self.root}/_columns")
        stored = self.spark.read.schema(rows.schema).parquet(folder).select("_part").distinct()
        found = {row["_part"]: f"{folder}/_part={row['_part']}" for row in stored.collect()}
        listed = [(loads, part, found.get(part)) for part in {*found, *(only or ())}]
        self.spark.createDataFrame(listed, SCHEMA).coalesce(1).write.mode("append").parquet(f"{self.root}/_parts")
        return self.read()
