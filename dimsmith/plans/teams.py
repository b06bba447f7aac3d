"""Sales results of whole teams, through all levels of the organization."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimsmith.operators.cleanse import stage
from dimsmith.plans.release import judged_events
from dimsmith.plans.warehouse import MONEY_SUM
from dimsmith.sources.tables import Sources
from dimsmith.workspace import Warehouse


def team_members(persons: DataFrame, store: Warehouse) -> DataFrame:
    """``manager_id`` and ``sales_person_id`` for every person of every manager's team, the manager included.

    ``persons`` lists who reports to whom. A person may report to several
    managers, and people who report in a circle are in each other's teams. Each
    turn joins the teams known so far with themselves, so that a chain of n
    levels takes about log2(n) turns. Managers who are not persons themselves have no team.
    """
    lines = persons.select("manager_id", "sales_person_id").dropna().distinct()
    known = persons.select(F.col("sales_person_id").alias("manager_id")).dropna().distinct()
    managers = lines.select("manager_id").distinct().join(known, "manager_id", "left_semi")
    own = managers.select("manager_id", F.col("manager_id").alias("sales_person_id"))
    teams = store.write(lines.join(managers, "manager_id", "left_semi").union(own).distinct(), "teams-0")
    turn, before, size = 0, 0, teams.count()
    while size > before:
        turn += 1
        above = teams.select("manager_id", F.col("sales_person_id").alias("between"))
        below = teams.select(F.col("manager_id").alias("between"), "sales_person_id")
        # every manager is in the own team, so the pairs known before come out again
        teams = store.write(above.join(below, "between").select("manager_id", "sales_person_id").union(teams).distinct(), f"teams-{turn}")
        before, size = size, teams.count()
    return teams


def team_sales(events: DataFrame, teams: DataFrame) -> DataFrame:
    """Team size, contracts and contract amount per manager and quarter in which the team has events.

    Events are summed per person and quarter before they meet the teams.
    """
    quarter = F.concat(F.year("event_timestamp"), F.lit("-Q"), F.quarter("event_timestamp"))
    persons = events.groupBy("sales_person_id", quarter.alias("quarter")).agg(
        F.count_if(F.col("contract_amount") > 0).alias("contracts"), F.sum("contract_amount").alias("contract_amount"))
    sizes = teams.groupBy("manager_id").agg(F.count("*").alias("team_size"))
    sums = teams.join(persons, "sales_person_id").groupBy("manager_id", "quarter").agg(
        F.sum("contracts").alias("contracts"), F.sum("contract_amount").cast(MONEY_SUM).alias("contract_amount"))
    return sums.join(sizes, "manager_id").select("manager_id", "quarter", "team_size", "contracts", "contract_amount")


def run_team_sales_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarterly results of every manager's team, over the events that a release accepts."""
    store = Warehouse.for_run(spark, "teams")
    accepted = judged_events(spark, data_dir, store).where("verdict is null")
    return team_sales(accepted, team_members(stage(Sources(spark, data_dir).sales_persons, "sales_persons"), store))
