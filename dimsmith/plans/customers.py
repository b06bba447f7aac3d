"""Shop customer master: a current replica from the change feed, and type-2
history built from month-end snapshots of that replica.

The feed has inserts (I), updates (U) and deletes (D). For each customer the
change with the greatest ``updated_at`` wins; among changes at the same time
D outranks U outranks I, then the greater city, email and full name (NULL
lowest). Deleted customers stay in the replica's state as tombstones, so an
older change that arrives late cannot bring them back.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dimsmith.functions import date_key, ts_literal
from dimsmith.operators.history import current_rows, rows_as_of, scd2_check, scd2_timestamp
from dimsmith.operators.incremental import latest_by
from dimsmith.operators.joins import join_as_of
from dimsmith.operators.versioned import VersionedTable
from dimsmith.plans.shop import latest_orders
from dimsmith.sources.tables import Sources
from dimsmith.workspace import Warehouse

REPLICA_COLUMNS = ("customer_id", "full_name", "email", "city", "created_at", "updated_at")
STATE_COLUMNS = (*REPLICA_COLUMNS, "change_type")
HISTORY_COLUMNS = ("version_id", *REPLICA_COLUMNS, "valid_from", "valid_to")
TRACKED = ("email", "city")

# Precedence of change types at equal updated_at: higher wins.
CHANGE_RANK = {"I": 1, "U": 2, "D": 3}


def _change_rank():
    expr = None
    for op, rank in CHANGE_RANK.items():
        expr = (F.when(F.col("change_type") == op, rank) if expr is None
                else expr.when(F.col("change_type") == op, rank))
    return expr.otherwise(0)


def winning_changes(changes: DataFrame) -> DataFrame:
    """The winning change per customer, deletes included (the replica's state)."""
    order = [F.col("updated_at"), _change_rank(), F.col("city"), F.col("email"),
             F.col("full_name")]
    return latest_by(changes.select(*STATE_COLUMNS), ["customer_id"], order)


def apply_changes(state: DataFrame | None, changes: DataFrame) -> DataFrame:
    """Next state of the replica after a batch of changes, in any order.

    Reapplying a batch, or applying a feed split into batches, gives the
    same state as applying the whole feed at once.
    """
    batch = changes.select(*STATE_COLUMNS)
    return winning_changes(batch if state is None else state.unionByName(batch))


def visible(state: DataFrame) -> DataFrame:
    """The replica: customers whose winning change is not a delete."""
    return state.where(F.col("change_type") != "D").select(*REPLICA_COLUMNS)


def replica(changes: DataFrame) -> DataFrame:
    return visible(winning_changes(changes))


def month_starts(first: str = "2022-01-01", last: str = "2025-06-01") -> list[str]:
    """First days of the months from ``first`` to ``last``, both included."""
    d = _dt.date.fromisoformat(first)
    end = _dt.date.fromisoformat(last)
    out = []
    while d <= end:
        out.append(d.isoformat())
        d = (d.replace(day=28) + _dt.timedelta(days=4)).replace(day=1)
    return out


def _next_month(day: str) -> str:
    d = _dt.date.fromisoformat(day)
    return (d.replace(day=28) + _dt.timedelta(days=4)).replace(day=1).isoformat()


def history_from_snapshots(spark: SparkSession, changes: DataFrame, root: str,
                           mode: str = "check", first: str = "2022-01-01",
                           last: str = "2025-06-01", new: bool = False) -> DataFrame:
    """Type-2 history from one snapshot per month of the replica.

    Each month's snapshot is the replica over the changes before the next
    month's first day (the feed is small beside the facts, so each snapshot
    re-reads its prefix rather than storing 42 replica states). The history
    is stored as a versioned table under ``root`` and updated once per
    snapshot. ``mode`` is ``check`` (a new version when email or city
    changes) or ``timestamp`` (when ``updated_at`` advances). ``new`` declares
    a root made in this run.
    """
    hist_t = VersionedTable(spark, f"{root}/history", new=new)
    feed = changes.select(*STATE_COLUMNS)
    history = hist_t.current()
    for month in month_starts(first, last):
        hi = ts_literal(f"{_next_month(month)} 00:00:00")
        snapshot = replica(feed.where(F.col("updated_at") < hi))
        if mode == "check":
            nxt = scd2_check(history, snapshot, "customer_id", TRACKED)
        else:
            nxt = scd2_timestamp(history, snapshot, "customer_id")
        history = hist_t.commit(nxt.select(*HISTORY_COLUMNS))
    return history


def _feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return Sources(spark, data_dir).customer_profiles


def run_apply_customer_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current replica of the shop customers, stored as the next state of its table."""
    table = VersionedTable(spark, Warehouse.for_run(spark, "replica").path("customers"),
                           new=True)
    state = table.commit(apply_changes(table.current(), _feed(spark, data_dir)))
    return visible(state)


def run_customer_snapshot_check(spark: SparkSession, data_dir: str) -> DataFrame:
    root = Warehouse.for_run(spark, "scd2_check").root
    return history_from_snapshots(spark, _feed(spark, data_dir), root, "check", new=True)


def run_customer_snapshot_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    root = Warehouse.for_run(spark, "scd2_timestamp").root
    return history_from_snapshots(spark, _feed(spark, data_dir), root, "timestamp", new=True)


def run_current_customer_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    return current_rows(run_customer_snapshot_check(spark, data_dir))


def run_customer_versions_as_of(spark: SparkSession, data_dir: str,
                                t: str = "2024-07-01 00:00:00") -> DataFrame:
    return rows_as_of(run_customer_snapshot_check(spark, data_dir), t)


def run_orders_with_customer_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each order with the customer version valid when it was placed."""
    history = run_customer_snapshot_check(spark, data_dir)
    orders = latest_orders(Sources(spark, data_dir).order_sheets,
                           "order_id", "customer_id", "order_date", "total_amount")
    j = join_as_of(orders, history.select("customer_id", "version_id", "email", "city",
                                          "valid_from", "valid_to"),
                   "customer_id", "order_date")
    return j.select("f.order_id", "f.customer_id", "f.order_date", "f.total_amount",
                    "h.version_id", "h.email", "h.city", "h.valid_from")


def run_customer_behavior(spark: SparkSession, data_dir: str, more_than: int = 5) -> DataFrame:
    """Frequent customers of the current replica, highest spenders first."""
    from dimsmith.plans.shop import customer_behavior

    customers = replica(_feed(spark, data_dir))
    orders = latest_orders(Sources(spark, data_dir).order_sheets, "order_id", "customer_id", "total_amount")
    return customer_behavior(customers, orders, more_than)


def membership_snapshot(changes: DataFrame) -> DataFrame:
    """Per day from the first change to the last: members at its end, and how many joined and departed.

    Each customer's last change of a day says whether they are a member from then
    on. Only days on which that differs from before are counted, and a running
    sum over the days gives the members.
    """
    last = F.max(F.struct("updated_at", _change_rank().alias("rank"), "change_type"))
    states = changes.groupBy("customer_id", F.to_date("updated_at").alias("day")).agg((last["change_type"] != "D").alias("member"))
    before = F.coalesce(F.lag("member").over(Window.partitionBy("customer_id").orderBy("day")), F.lit(False))
    moves = states.withColumn("before", before).groupBy("day").agg(
        F.count_if(F.col("member") & ~F.col("before")).alias("joined"), F.count_if(~F.col("member") & F.col("before")).alias("departed"))
    days = moves.agg(F.explode(F.sequence(F.min("day"), F.max("day"))).alias("day"))
    filled = days.join(moves, "day", "left").na.fill(0, ["joined", "departed"])
    members = F.sum(F.col("joined") - F.col("departed")).over(Window.orderBy("day"))
    return filled.select(date_key("day").alias("snapshot_date_key"), members.alias("members"), "joined", "departed")


def run_membership_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily membership of the online shop."""
    return membership_snapshot(Sources(spark, data_dir).customer_profiles)
