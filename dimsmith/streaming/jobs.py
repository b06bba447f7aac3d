"""Streaming jobs over inbox folders of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from dimsmith.operators.cleanse import stage
from dimsmith.operators.incremental import latest_by
from dimsmith.operators.versioned import VersionedTable
from dimsmith.plans.customers import apply_changes
from dimsmith.sources.tables import SOURCE_SCHEMAS


def read_inbox(spark: SparkSession, inbox: str, schema: T.StructType,
               files_per_trigger: int | None = None) -> DataFrame:
    """A stream of the Parquet files that land under ``inbox``, all new ones at a time by default."""
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", "true")
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(inbox)


def _run(writer, available_now: bool) -> StreamingQuery:
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def start_event_ingest(spark: SparkSession, inbox: str, target: str, checkpoint: str,
                       available_now: bool = True, files_per_trigger: int | None = None) -> StreamingQuery:
    """Stage arriving opportunity-event files into ``target``, exactly once per row.

    Each micro-batch is written to its own folder named by batch id, replacing
    it if Spark replays that batch, so the target (all batch folders) holds
    every row once across stops and restarts.
    """
    stream = read_inbox(spark, inbox, SOURCE_SCHEMAS["opportunity_events"], files_per_trigger)

    def write(batch: DataFrame, batch_id: int) -> None:
        (stage(batch, "opportunity_events").withColumn("batch_id", F.lit(batch_id))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("batch_id").parquet(target))

    writer = stream.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    return _run(writer, available_now)


def start_order_upserts(spark: SparkSession, inbox: str, table: VersionedTable, checkpoint: str,
                        available_now: bool = True, files_per_trigger: int | None = None) -> StreamingQuery:
    """Keep each order's latest exported version from an arriving order export.

    A micro-batch is merged with the current table by keeping, per order, the
    version with the greatest ``updated_at``; a replayed or late batch cannot
    replace a newer version.
    """
    stream = read_inbox(spark, inbox, SOURCE_SCHEMAS["order_sheets"], files_per_trigger)
    cols = stream.columns

    def write(batch: DataFrame, batch_id: int) -> None:
        current = table.current()
        merged = batch if current is None else current.select(*cols).unionByName(batch)
        table.commit(latest_by(merged, ["order_id"], ["updated_at"]).select(*cols))

    writer = stream.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    return _run(writer, available_now)


def start_customer_changes(spark: SparkSession, inbox: str, table: VersionedTable,
                           checkpoint: str, available_now: bool = True,
                           files_per_trigger: int | None = None) -> StreamingQuery:
    """Apply arriving customer changes to the replica's state (deletes kept as tombstones)."""
    stream = read_inbox(spark, inbox, SOURCE_SCHEMAS["customer_profiles"], files_per_trigger)

    def write(batch: DataFrame, batch_id: int) -> None:
        table.commit(apply_changes(table.current(), batch))

    writer = stream.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    return _run(writer, available_now)


def _instant(ntz_col: str):
    """The instant whose UTC wall time equals a zone-less timestamp."""
    t = F.col(ntz_col)
    secs = (F.unix_date(F.to_date(t)).cast("long") * 86400 + F.hour(t) * 3600
            + F.minute(t) * 60 + F.second(t).cast("long"))
    return F.timestamp_seconds(secs)


def daily_totals_stream(events: DataFrame, ts: str = "event_timestamp",
                        delay: str = "46 days") -> DataFrame:
    """Tumbling one-day totals of an event stream; rows up to ``delay`` late still count.

    Days are calendar days of the zone-less event time, whatever the session
    time zone. Returns ``event_day``, ``event_count``, ``expected_amount`` and
    ``contract_amount``.
    """
    timed = events.where(F.col(ts).isNotNull()).withColumn("__t", _instant(ts))
    g = (timed.withWatermark("__t", delay)
         .groupBy(F.window("__t", "1 day").alias("w"))
         .agg(F.count(F.lit(1)).alias("event_count"),
              F.sum("expected_amount").alias("expected_amount"),
              F.sum("contract_amount").alias("contract_amount")))
    day = F.date_from_unix_date((F.unix_seconds(F.col("w.start")) / 86400).cast("int"))
    return g.select(day.alias("event_day"), F.col("event_count").cast("long"),
                    F.col("expected_amount").cast("decimal(25,2)").alias("expected_amount"),
                    F.col("contract_amount").cast("decimal(25,2)").alias("contract_amount"))


def start_daily_event_totals(spark: SparkSession, inbox: str, target: str,
                             checkpoint: str, delay: str = "46 days",
                             available_now: bool = True,
                             files_per_trigger: int | None = None) -> StreamingQuery:
    """Add each event day's totals to ``target`` once, after the day has closed.

    A day closes when the latest event is ``delay`` past its end. Each
    micro-batch writes a folder of its own, which a replay of it replaces, so
    a stored day is never repeated or revised.
    """
    stream = stage(read_inbox(spark, inbox, SOURCE_SCHEMAS["opportunity_events"],
                              files_per_trigger), "opportunity_events")

    def write(batch: DataFrame, batch_id: int) -> None:
        (batch.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(target))

    writer = (daily_totals_stream(stream, delay=delay).writeStream.outputMode("append")
              .foreachBatch(write).option("checkpointLocation", checkpoint))
    return _run(writer, available_now)
