"""Deals: runs of opportunity events from one lead to the next.

The sources give deals no id. A deal starts whenever a sales person, customer,
product and branch have a Lead event together, and takes their events until the
next such start. Rows are grouped by all four, so a customer with very many
events is spread over the tasks. Repeated events change nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dimsmith.functions import code_to_number, date_key, month_label, trim_spaces
from dimsmith.plans.quality import epoch_seconds
from dimsmith.sources.tables import Sources

DEAL_KEYS = ("sales_person_id", "customer_id", "product_id", "branch_id")
DEAL = (*DEAL_KEYS, "started_at")
LEAD, CONTRACT, LOST = "STG001", "STG005", "STG006"
# The stages of a deal in progress, in order, and the milestone that each stage marks.
OPEN_STAGES = (LEAD, "STG002", "STG003", "STG004")
MILESTONES = {LEAD: "lead", "STG002": "quote", "STG003": "proposal", "STG004": "negotiation", CONTRACT: "contract", LOST: "lost"}
MONEY_SUM = "decimal(25,2)"


def deal_events(events: DataFrame) -> DataFrame:
    """Events that belong to a deal, with its start as ``started_at``.

    Ids are trimmed and the product code becomes its number. Events without a
    time or one of the four ids, and those before the first lead, are left out.
    """
    ids = {c: trim_spaces(c) for c in ("event_id", "sales_person_id", "customer_id", "branch_id", "stage_id")}
    rows = events.withColumns({**ids, "product_id": code_to_number(trim_spaces("product_id"))})
    rows = rows.dropna(subset=["event_timestamp", *DEAL_KEYS])
    # the frame takes in events at the same time as the current one
    until_now = Window.partitionBy(*DEAL_KEYS).orderBy("event_timestamp")
    start = F.max(F.when(F.col("stage_id") == LEAD, F.col("event_timestamp"))).over(until_now)
    return rows.withColumn("started_at", start).where("started_at is not null")


def first_times(events: DataFrame) -> DataFrame:
    """One row per deal with the time of its first event of each stage, in columns named by stage id."""
    return events.groupBy(*DEAL).agg(*[
        F.min(F.when(F.col("stage_id") == stage, F.col("event_timestamp"))).alias(stage) for stage in MILESTONES])


def deal_cohort_funnel(events: DataFrame) -> DataFrame:
    """Per month of the first lead and stage: deals, how many reached the stage, and after how many days on average."""
    deals = first_times(deal_events(events))

    def days(stage: str) -> Column:
        return (epoch_seconds(stage) - epoch_seconds("started_at")) / 86400

    months = deals.groupBy(month_label("started_at").alias("lead_month")).agg(
        F.count("*").alias("deals"), *[F.struct(F.lit(stage).alias("stage_id"), F.count(stage).alias("reached"),
                                                F.avg(days(stage)).alias("avg_days")).alias(stage) for stage in MILESTONES])
    rows = months.select("lead_month", "deals", F.explode(F.array(*MILESTONES)).alias("stage"))
    return rows.select("lead_month", "stage.stage_id", "deals", "stage.reached",
                       (F.col("stage.reached") / F.col("deals")).alias("conversion_rate"), "stage.avg_days")


def open_pipeline_snapshot(events: DataFrame) -> DataFrame:
    """Open deals per month end, branch and stage, with the sum of their latest expected amounts.

    A deal gives rows only for months in which it changes: one that takes it out
    of its old branch and stage, and one that puts it into the new. Their running
    sums are the standing deals, repeated for months without changes.
    """
    rank = sum((F.when(F.col("stage_id") == stage, i).otherwise(0) for i, stage in enumerate(OPEN_STAGES, 1)), F.lit(0))
    amount = F.when(F.col("expected_amount").isNotNull(), F.struct("event_timestamp", "expected_amount"))
    monthly = deal_events(events).groupBy(*DEAL, F.trunc("event_timestamp", "month").alias("month")).agg(
        F.max(rank).alias("rank"), F.max(F.col("stage_id").isin(CONTRACT, LOST)).alias("closed"), F.max(amount).alias("latest"))
    so_far = Window.partitionBy(*DEAL).orderBy("month")
    standing = F.when(~F.coalesce(F.max("closed").over(so_far), F.lit(False)), F.struct(
        F.element_at(F.array(*map(F.lit, OPEN_STAGES)), F.max("rank").over(so_far)).alias("stage_id"),
        F.coalesce(F.max("latest").over(so_far)["expected_amount"], F.lit(0)).alias("amount")))
    states = monthly.select(*DEAL, "month", standing.alias("now"))
    states = states.withColumn("before", F.lag("now").over(so_far))
    moves = states.select("branch_id", "month", F.explode(F.array(
        F.struct(F.lit(1).alias("sign"), F.col("now").alias("state")), F.struct(F.lit(-1).alias("sign"), F.col("before").alias("state")))).alias("move"))
    changes = (moves.where("move.state is not null").groupBy("month", "branch_id", F.col("move.state.stage_id").alias("stage_id"))
               .agg(F.sum("move.sign").alias("deals"), F.sum(F.col("move.sign") * F.col("move.state.amount")).alias("amount")))
    last = events.agg(F.trunc(F.max("event_timestamp"), "month")).first()[0]
    place = Window.partitionBy("branch_id", "stage_id").orderBy("month")
    until = F.coalesce(F.add_months(F.lead("month").over(place), -1), F.lit(last).cast("date"))
    held = changes.select("branch_id", "stage_id", F.sum("deals").over(place).alias("open_deals"),
                          F.sum("amount").over(place).cast(MONEY_SUM).alias("expected_amount"), "month", until.alias("until"))
    months = F.explode(F.sequence("month", "until", F.expr("INTERVAL 1 MONTH")))
    return (held.where("open_deals > 0").withColumn("month", months)
            .select(date_key(F.last_day("month")).alias("snapshot_date_key"), "branch_id", "stage_id", "open_deals", "expected_amount"))


def deal_milestones(events: DataFrame) -> DataFrame:
    """Accumulating snapshot: one row per deal with the date of each stage, its outcome and its contract amount.

    ``outcome`` is won (a contract event), lost (a lost event and no contract) or
    open. Each contract event counts once, however often it was sent.
    """
    rows = deal_events(events).select(*DEAL, "event_id", "event_timestamp", "stage_id", "contract_amount")
    # copies of an event meet where the deal's events are already gathered
    copy = F.row_number().over(Window.partitionBy(*rows.columns).orderBy("event_timestamp"))
    signed = F.when((F.col("stage_id") == CONTRACT) & (F.col("copy") == 1), F.col("contract_amount"))
    deals = rows.withColumn("copy", copy).groupBy(*DEAL).agg(
        *[F.min(F.when(F.col("stage_id") == stage, F.col("event_timestamp"))).alias(name) for stage, name in MILESTONES.items()],
        F.coalesce(F.sum(signed), F.lit(0)).cast(MONEY_SUM).alias("contract_amount"))
    outcome = F.when(F.col("contract").isNotNull(), "won").when(F.col("lost").isNotNull(), "lost").otherwise("open")
    names = list(MILESTONES.values())
    return deals.select(
        *DEAL, *[date_key(name).alias(f"{name}_date_key") for name in names],
        *[F.datediff(F.to_date(name), F.to_date("lead")).alias(f"days_to_{name}") for name in names[1:]],
        outcome.alias("outcome"), "contract_amount")


def run_deal_cohort_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conversion of deals by month of their first lead."""
    return deal_cohort_funnel(Sources(spark, data_dir).opportunity_events)


def run_open_pipeline_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """The undecided deals at the end of every month."""
    return open_pipeline_snapshot(Sources(spark, data_dir).opportunity_events)


def run_deal_milestones(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per deal with the first date of each pipeline stage and its outcome."""
    return deal_milestones(Sources(spark, data_dir).opportunity_events)
