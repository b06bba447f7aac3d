"""Quality jobs: source checks before a build, the warehouse's declared data
tests after it, load gates and report tables, and volume and freshness monitors.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dimsmith.functions import ts_literal
from dimsmith.operators.aggregates import row_counts
from dimsmith.operators.cleanse import stage
from dimsmith.operators.quality import Check, run_checks
from dimsmith.plans.warehouse import WarehouseBuild
from dimsmith.sources.tables import ALL_SOURCES, CATALOG_SOURCES, CRM_SOURCES, Sources

log = logging.getLogger(__name__)


def run_source_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows in each of the twelve source tables, as one job."""
    src = Sources(spark, data_dir)
    return row_counts([(n, src[n]) for n in ALL_SOURCES])


STAGED_SOURCES = (*CRM_SOURCES, *CATALOG_SOURCES)


def run_staging_load_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Source and staged row counts of the CRM and catalog sources; stops on an empty source."""
    src = Sources(spark, data_dir)
    raw = row_counts([(n, src[n]) for n in STAGED_SOURCES], "source_rows")
    staged = row_counts([(n, stage(src[n], n)) for n in STAGED_SOURCES], "staged_rows")
    gate = raw.join(staged, "table_name").select(
        "table_name", "source_rows", "staged_rows",
        (F.col("source_rows") == F.col("staged_rows")).alias("equal"),
        (F.col("source_rows") == 0).alias("empty"))
    rows = gate.collect()
    empty = [r["table_name"] for r in rows if r["empty"]]
    if empty:
        raise ValueError(f"empty sources {empty}; load stopped before any write")
    return spark.createDataFrame(rows, gate.schema)


def source_checks(spark: SparkSession, data_dir: str) -> list[Check]:
    src = Sources(spark, data_dir)
    s = {n: stage(src[n], n) for n in ("customers", "sales_persons", "branches", "channels",
                                       "regions", "stages", "products", "opportunity_events")}
    checks = [Check("unique", t, c, s[t]) for t, c in (
        ("customers", "customer_id"), ("sales_persons", "sales_person_id"),
        ("branches", "branch_id"), ("channels", "channel_id"), ("regions", "region_id"),
        ("stages", "stage_id"), ("products", "product_id"))]
    rel = (("customers", "channel_id", "channels", "channel_id"),
           ("branches", "region_id", "regions", "region_id"),
           ("sales_persons", "manager_id", "sales_persons", "sales_person_id"),
           ("opportunity_events", "customer_id", "customers", "customer_id"),
           ("opportunity_events", "sales_person_id", "sales_persons", "sales_person_id"),
           ("opportunity_events", "branch_id", "branches", "branch_id"),
           ("opportunity_events", "stage_id", "stages", "stage_id"))
    checks += [Check("relationships", t, c, s[t], s[p], f) for t, c, p, f in rel]
    checks += [Check("not_null", "opportunity_events", c, s["opportunity_events"])
               for c in ("event_id", "event_timestamp")]
    return checks


def run_source_key_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sixteen checks on the staged CRM sources before a build."""
    return run_checks(source_checks(spark, data_dir))


def warehouse_checks(build: WarehouseBuild) -> list[Check]:
    """The 31 declared data tests over the built dimensions, fact and marts."""
    dims = {"dim_sales_person": (build.dim_sales_person(), "sales_person_key"),
            "dim_customer": (build.dim_customer(), "customer_key"),
            "dim_branch": (build.dim_branch(), "branch_key"),
            "dim_stage": (build.dim_stage(), "stage_key"),
            "dim_product": (build.dim_product(), "product_key"),
            "dim_date": (build.dim_date(), "date_key")}
    checks = []
    for name, (df, key) in dims.items():
        checks += [Check("unique", name, key, df), Check("not_null", name, key, df)]
    fact = build.fact()
    checks += [Check("unique", "fact_opportunity_events", "event_id", fact),
               Check("not_null", "fact_opportunity_events", "event_id", fact)]
    for dim_name, (dim_df, key) in dims.items():
        checks += [Check("not_null", "fact_opportunity_events", key, fact),
                   Check("relationships", "fact_opportunity_events", key, fact, dim_df, key)]
    checks.append(Check("not_null", "fact_opportunity_events", "event_timestamp", fact))
    yoy = build.mart_yoy_comparison()
    funnel = build.mart_funnel_long()
    checks.append(Check("not_null", "mart_yoy_comparison", "year_month", yoy))
    checks += [Check("not_null", "mart_funnel_long", c, funnel)
               for c in ("year_month", "stage_name", "stage_order")]
    return checks


def run_warehouse_data_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the warehouse and report the failures of each of its 31 data tests.

    ``require_passed`` turns the report into a failure status.
    """
    checks = warehouse_checks(WarehouseBuild(spark, data_dir))
    named = spark.createDataFrame([(c.name, c.test, c.model, c.column) for c in checks],
                                  "check_name string, test string, model string, column_name string")
    return named.join(run_checks(checks), "check_name")


def require_passed(results: DataFrame) -> None:
    """Raise, and so end a job with a failure status, when any data test in ``results`` failed."""
    failed = [row["check_name"] for row in results.where(~F.col("passed")).select("check_name").collect()]
    if failed:
        raise ValueError(f"{len(failed)} data tests failed: {', '.join(sorted(failed))}")


def daily_counts(df: DataFrame, ts: str, start: str, end: str) -> DataFrame:
    """Rows per calendar day from ``start`` to ``end``, zero on days without rows.

    Counts are aggregated before the calendar join, so the window that
    follows works on one row per day, whatever the data size.
    """
    counts = (df.where(F.col(ts).isNotNull())
              .groupBy(F.to_date(ts).alias("day")).agg(F.count(F.lit(1)).alias("row_count")))
    spine = df.sparkSession.range(1).select(F.explode(F.sequence(
        F.lit(start).cast("date"), F.lit(end).cast("date"))).alias("day"))
    return spine.join(counts, "day", "left").select(
        "day", F.coalesce("row_count", F.lit(0)).cast("long").alias("row_count"))


def volume_anomalies(df: DataFrame, ts: str, start: str, end: str, sensitivity: float = 0.3,
                     backfill_days: int = 30) -> DataFrame:
    """Days whose row count departs from the mean of the ``backfill_days`` before
    by more than ``sensitivity`` times that mean."""
    days = daily_counts(df, ts, start, end)
    w = Window.orderBy("day").rowsBetween(-backfill_days, -1)
    out = days.select("day", "row_count", F.avg("row_count").over(w).alias("trailing_mean"),
                      F.count("row_count").over(w).alias("__n"))
    out = out.where(F.col("__n") == backfill_days)
    return out.select("day", "row_count", "trailing_mean",
                      (F.abs(F.col("row_count") - F.col("trailing_mean"))
                       > F.lit(sensitivity) * F.col("trailing_mean")).alias("is_anomaly"))


def run_volume_anomalies(spark: SparkSession, data_dir: str, sensitivity: float = 0.3,
                         backfill_days: int = 30) -> DataFrame:
    """Daily opportunity-event volume against its trailing 30-day mean."""
    ev = Sources(spark, data_dir).opportunity_events
    return volume_anomalies(ev, "event_timestamp", "2022-01-01", "2025-06-30", sensitivity,
                            backfill_days)


def epoch_seconds(c: str):
    """Seconds since 1970-01-01 00:00 of a zone-less timestamp, independent of the session zone."""
    t = F.col(c)
    return (F.unix_date(F.to_date(t)).cast("long") * 86400 + F.hour(t) * 3600
            + F.minute(t) * 60 + F.second(t).cast("long"))


def longest_daily_gaps(df: DataFrame, ts: str, start: str, end: str) -> DataFrame:
    """Per day: the longest interval in seconds between consecutive distinct update
    times, counting from the day's start and to its end; 86400 for a day without updates.

    Times are whole seconds, so a day has at most 86,400 distinct values: the
    per-day window works on a bounded group however large one day grows.
    """
    distinct = (df.where(F.col(ts).isNotNull()).select(F.col(ts).alias("t")).distinct()
                .select(F.to_date("t").alias("day"), epoch_seconds("t").alias("s")))
    w = Window.partitionBy("day").orderBy("s")
    gaps = distinct.select("day", "s", (F.col("s") - F.lag("s").over(w)).alias("gap"))
    midnight = F.unix_date("day").cast("long") * 86400
    per_day = gaps.groupBy("day").agg(
        F.max("gap").alias("inner"), F.min("s").alias("first"), F.max("s").alias("last"))
    per_day = per_day.select("day", F.greatest(
        F.coalesce("inner", F.lit(0)), F.col("first") - midnight,
        midnight + 86400 - F.col("last")).alias("gap"))
    spine = df.sparkSession.range(1).select(F.explode(F.sequence(
        F.lit(start).cast("date"), F.lit(end).cast("date"))).alias("day"))
    return spine.join(per_day, "day", "left").select(
        "day", F.coalesce("gap", F.lit(86400)).cast("long").alias("longest_gap_seconds"))


def freshness_anomalies(df: DataFrame, ts: str, start: str, end: str,
                        backfill_days: int = 7) -> DataFrame:
    """Days whose longest gap exceeds twice the mean of the ``backfill_days`` before."""
    days = longest_daily_gaps(df, ts, start, end)
    w = Window.orderBy("day").rowsBetween(-backfill_days, -1)
    out = days.select("day", "longest_gap_seconds",
                      F.avg("longest_gap_seconds").over(w).alias("trailing_mean"))
    first = F.date_add(F.lit(start).cast("date"), backfill_days)
    return out.where(F.col("day") >= first).select(
        "day", "longest_gap_seconds", "trailing_mean",
        (F.col("longest_gap_seconds") > 2 * F.col("trailing_mean")).alias("is_anomaly"))


def freshness_age_seconds(df: DataFrame, ts: str, as_of: str) -> int | None:
    """Seconds from the newest ``ts`` to ``as_of``."""
    newest = df.agg(F.max(ts).alias("m"), ts_literal(as_of).alias("a"))
    age = newest.select((epoch_seconds("a") - epoch_seconds("m")).alias("age"))
    return age.first()["age"]


def run_freshness_anomalies(spark: SparkSession, data_dir: str,
                            as_of: str = "2025-07-01 00:00:00",
                            backfill_days: int = 7) -> DataFrame:
    """Days on which the order export went unusually long without an update."""
    sheets = Sources(spark, data_dir).order_sheets
    age = freshness_age_seconds(sheets, "updated_at", as_of)
    log.warning("newest order update is %s seconds old at %s", age, as_of)
    return freshness_anomalies(sheets, "updated_at", "2022-01-01", "2025-06-30", backfill_days)
