"""Where jobs keep the tables they write.

A job's tables live under the cluster's shared checkpoint folder
(``spark.checkpoint.dir``), so that every executor can read what another wrote
and a lost executor can be replaced without losing stored state. Each run takes
its own sub-folder, so concurrent runs never touch each other's files.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Only a local session (tests, a laptop) without that setting gets a fresh
    folder of its own; a cluster session without it is refused, because a
    machine-local folder is not visible to other executors.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    root = tempfile.mkdtemp(prefix="dimsmith-")
    sc.setCheckpointDir(root)
    return sc.getCheckpointDir() or root


class Warehouse:
    """A folder of Parquet tables, one sub-folder per table name."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    @classmethod
    def for_run(cls, spark: SparkSession, name: str = "run") -> "Warehouse":
        """A fresh warehouse under the shared root, unique to this run."""
        return cls(spark, f"{shared_root(spark)}/dimsmith/{name}-{uuid.uuid4().hex[:12]}")

    def path(self, table: str) -> str:
        return f"{self.root}/{table}"

    def read(self, table: str) -> DataFrame:
        return self.spark.read.parquet(self.path(table))

    def write(self, df: DataFrame, table: str, partition_by: tuple[str, ...] = (),
              mode: str = "errorifexists") -> DataFrame:
        """Store ``df`` as ``table`` (new in this warehouse) and return the stored table.

        Reading the result back cuts the lineage: later steps start from the
        files, not from the plan that made them.
        """
        from dimsmith.operators.sinks import write_table

        write_table(df, self.path(table), partition_by=partition_by, mode=mode)
        return self.read(table)
