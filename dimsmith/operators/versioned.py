"""Stored tables that change by whole versions.

Plain Parquet cannot be changed in place, and overwriting files that the same
plan reads deletes its own input. A versioned table therefore writes each next
state to a new folder and then appends one row to a small manifest naming it.
Readers take the newest version in the manifest, so a run that stops after
its data write started but before the manifest row leaves the table as it
was, and repeating the run is safe.
"""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dimsmith.operators.sinks import write_table

_MANIFEST = T.StructType([
    T.StructField("version", T.LongType()), T.StructField("path", T.StringType()),
    T.StructField("committed_at", T.TimestampNTZType()), T.StructField("rows", T.LongType()),
    T.StructField("kind", T.StringType()), T.StructField("mark", T.StringType()),
])


class VersionedTable:
    """A table at ``root`` whose states are folders listed in ``root/_manifest``."""

    def __init__(self, spark: SparkSession, root: str, new: bool = False):
        """``new`` declares a root made in this run, so there is no manifest to read yet."""
        self.spark = spark
        self.root = root.rstrip("/")
        self._manifest = f"{self.root}/_manifest"
        self._cache: list | None = [] if new else None
        self._schema = None  # schema of the rows this writer committed, when known

    def _all_entries(self) -> list:
        # One writer per table: the manifest is read once, then kept up to date here.
        if self._cache is None:
            try:
                m = self.spark.read.schema(_MANIFEST).parquet(self._manifest)
                self._cache = sorted(m.collect(), key=lambda r: r["version"])
            except AnalysisException:
                self._cache = []
        return self._cache

    def _entries(self) -> list:
        """Manifest rows from the newest full state on, oldest first (one row per commit)."""
        rows = self._all_entries()
        last_full = max((i for i, r in enumerate(rows) if r["kind"] == "full"), default=0)
        return rows[last_full:]

    @property
    def mark(self) -> str | None:
        """The text value recorded with the newest commit (a high-water mark), if any."""
        entries = self._entries()
        return entries[-1]["mark"] if entries else None

    @property
    def version(self) -> int:
        entries = self._entries()
        return 0 if not entries else int(entries[-1]["version"])

    def current(self) -> DataFrame | None:
        """The newest committed state, or None before the first commit."""
        return self._read(self._entries())

    def later_than(self, mark: str) -> DataFrame | None:
        """The commits that may hold rows after ``mark``, or None if there are none.

        A commit records the greatest value in the table up to then, so one
        whose own mark is not after ``mark`` holds no later row and stays unread.
        """
        return self._read([r for r in self._entries() if r["mark"] is None or r["mark"] > mark])

    def _read(self, entries: list) -> DataFrame | None:
        if not entries:
            return None
        reader = self.spark.read if self._schema is None else self.spark.read.schema(self._schema)
        return reader.parquet(*[r["path"] for r in entries])

    def commit(self, df: DataFrame, partition_by: tuple[str, ...] = (),
               stop_before_manifest: bool = False, mark: str | None = None) -> DataFrame:
        """Write ``df`` as the next state and make it current; returns the stored state.

        The state is rebalanced before the write, so adaptive execution sizes
        its files: a next state assembled from unions of many small pieces
        would otherwise leave one file per piece, and the count would grow
        with every commit. ``mark`` is stored with the commit (for example a
        high-water mark). ``stop_before_manifest`` ends the commit after the
        data write, as a run that stops there would (used to prove that a
        rerun is safe).
        """
        return self._write(df.hint("rebalance"), "full", partition_by, stop_before_manifest, mark)

    def append(self, df: DataFrame, stop_before_manifest: bool = False,
               mark_column: str | None = None) -> DataFrame:
        """Add the rows of ``df`` to the current state without rewriting it.

        With ``mark_column`` the commit records the greatest value of that
        column over the whole table (the previous mark and the added rows),
        observed during the write instead of by another scan.
        """
        self._write(df, "append", (), stop_before_manifest, None, mark_column)
        return self.current()

    def _write(self, df: DataFrame, kind: str, partition_by: tuple[str, ...],
               stop_before_manifest: bool, mark: str | None,
               mark_column: str | None = None) -> DataFrame:
        version = self.version + 1
        path = f"{self.root}/v{version:06d}-{uuid.uuid4().hex[:8]}"
        from pyspark.sql import Observation

        obs = Observation(f"commit_{uuid.uuid4().hex[:8]}")
        metrics = [F.count(F.lit(1)).alias("rows")]
        if mark_column:
            metrics.append(F.max(mark_column).cast("string").alias("mark"))
        write_table(df.observe(obs, *metrics), path, partition_by=partition_by)
        if stop_before_manifest:
            raise InterruptedError(f"stopped after writing {path}")
        got = obs.get
        rows = int(got["rows"])
        if mark_column:
            mark = max([m for m in (self.mark, got["mark"]) if m is not None], default=None)
        row = Row(version=version, path=path, committed_at=_dt.datetime.now().replace(
            microsecond=0), rows=rows, kind=kind, mark=mark)
        entry = self.spark.createDataFrame([tuple(row)], _MANIFEST)
        entry.coalesce(1).write.mode("append").parquet(self._manifest)
        self._all_entries().append(row)
        if kind == "full" or self._schema is None:
            self._schema = df.schema
        return self.spark.read.schema(df.schema).parquet(path)
