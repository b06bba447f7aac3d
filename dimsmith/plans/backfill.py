"""The sales warehouse stored by month, so that past months can be loaded again.

The event fact and its monthly summary are kept in one part per month. Reloading
a month replaces its part of the fact, sums up that part alone, and derives the
year-over-year mart from the stored summaries. Other months are not read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimsmith.functions import month_label
from dimsmith.operators.parts import PartedTable
from dimsmith.plans.warehouse import WarehouseBuild, fact_opportunity_events, mart_yoy_comparison, monthly_summary


class MonthlyWarehouse:
    """A fact and a mart under ``root`` that are kept up to date month by month."""

    def __init__(self, spark: SparkSession, data_dir: str, root: str):
        self.build = WarehouseBuild(spark, data_dir)
        self.root = root.rstrip("/")
        self.fact = PartedTable(spark, f"{self.root}/fact_opportunity_events", month_label("event_timestamp"))
        self.summary = PartedTable(spark, f"{self.root}/monthly_summary", F.format_string("%04d-%02d", "year", "month"))

    def load(self, events: DataFrame, months: list[str] | None = None) -> DataFrame:
        """Replace ``months`` (yyyy-MM, by default all that occur) by the staged ``events`` of these months.

        Returns the year-over-year mart, stored anew. Loading the same months
        again changes nothing.
        """
        b = self.build
        b.dimensions()
        if months is not None:
            # the range reaches the scan; the labels then pick single months within it
            first, last = F.lit(f"{min(months)}-01").cast("date"), F.lit(f"{max(months)}-01").cast("date")
            events = events.where((F.col("event_timestamp") >= first.cast("timestamp_ntz"))
                                  & (F.col("event_timestamp") < F.add_months(last, 1).cast("timestamp_ntz"))
                                  & month_label("event_timestamp").isin(months))
        rows = fact_opportunity_events(events, b.dim_sales_person(), b.dim_customer(), b.dim_product(), b.dim_branch(), b.dim_stage())
        self.fact.replace(rows, months)
        self.summary.replace(monthly_summary(self.fact.read(months), b.base_year), months)
        mart = mart_yoy_comparison(None, b.base_year, summary=self.summary.read())
        return b.wh.write(mart, f"mart_yoy_comparison-{self.summary.loads}")
