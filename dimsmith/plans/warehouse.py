"""The sales warehouse: staging, five dimensions, the calendar, the event fact
and two marts, built from the CRM and product catalog sources.

Lineage::

    sales_persons                    -> staged -> dim_sales_person -+
    customers + channels             -> staged -> dim_customer -----+
    products + categories + services -> staged -> dim_product ------+-> fact_opportunity_events
    branches + regions               -> staged -> dim_branch -------+     -> mart_yoy_comparison
    stages                           -> staged -> dim_stage --------+     -> mart_funnel_long
    opportunity_events               -> staged ---------------------+

Staging stays lazy; dimensions, the fact and the marts are stored, so each
later step starts from files and the fact is scanned, not recomputed.
"""

from __future__ import annotations

import threading
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimsmith.functions import (
    code_to_number, date_key, month_label, pct_change, ratio,
)
from dimsmith.operators.cleanse import stage
from dimsmith.operators.filters import since_year
from dimsmith.operators.joins import flatten_lookups, resolve_key
from dimsmith.operators.keys import attribute_key, sequence_key
from dimsmith.operators.releases import Releases
from dimsmith.operators.sinks import publish_view
from dimsmith.sources.calendar import date_spine
from dimsmith.sources.calendar import dim_date as _dim_date
from dimsmith.sources.tables import Sources
from dimsmith.workspace import Warehouse

BASE_YEAR = 2023
MONEY_SUM = "decimal(25,2)"


# --- dimensions -------------------------------------------------------------

def dim_sales_person(persons: DataFrame) -> DataFrame:
    """Key in ``sales_person_id`` order; the raw ``manager_id`` is kept."""
    return sequence_key(persons, ["sales_person_id"], "sales_person_key").select(
        "sales_person_key", "sales_person_id", "sales_person_name", "phone_number", "email",
        "manager_id")


def dim_customer(customers: DataFrame, channels: DataFrame) -> DataFrame:
    """Key in ``customer_id`` order; the channel folded in as a rank and a name."""
    joined = flatten_lookups(customers, [(channels, "channel_id", ["channel_name"])])
    ranked = attribute_key(joined, "channel_id", "channel_key")
    return sequence_key(ranked, ["customer_id"], "customer_key").select(
        "customer_key", "customer_id", "customer_name", "account_name", "phone_number", "email",
        "representative_name", "channel_key", "channel_name", "manager_name")


def dim_branch(branches: DataFrame, regions: DataFrame) -> DataFrame:
    """Key in ``branch_id`` order; the region folded in as a rank and a name."""
    joined = flatten_lookups(branches, [(regions, "region_id", ["region_name"])])
    ranked = attribute_key(joined, "region_id", "region_key")
    return sequence_key(ranked, ["branch_id"], "branch_key").select(
        "branch_key", "branch_id", "branch_name", "region_key", "region_name")


def dim_product(products: DataFrame, categories: DataFrame, services: DataFrame) -> DataFrame:
    """Key in ``product_id`` order; category and service keys are the source ids."""
    joined = flatten_lookups(products, [(categories, "category_id", ["category_name"]),
                                        (services, "service_id", ["service_name"])])
    return sequence_key(joined, ["product_id"], "product_key").select(
        "product_key", "product_id", "product_name", F.col("category_id").alias("category_key"),
        "category_name", F.col("service_id").alias("service_key"), "service_name")


def dim_stage(stages: DataFrame) -> DataFrame:
    """Key in ``stage_order`` order, then ``stage_id``."""
    return sequence_key(stages, ["stage_order", "stage_id"], "stage_key").select(
        "stage_key", "stage_id", "stage_name", "stage_order")


# --- fact -------------------------------------------------------------------

FACT_COLUMNS = ("event_id", "sales_person_key", "customer_key", "product_key", "branch_key",
                "stage_key", "date_key", "event_timestamp", "expected_amount", "contract_amount")

# The planner broadcasts a stored dimension whose size is under
# spark.sql.autoBroadcastJoinThreshold, and adaptive execution re-plans with
# the sizes measured at run time. A dimension that grows past the threshold is
# joined by sort-merge, where adaptive skew handling splits the partitions of
# hot keys (one customer holds a tenth of all events).



def fact_opportunity_events(events: DataFrame, dim_sp: DataFrame, dim_cust: DataFrame,
                            dim_prod: DataFrame, dim_br: DataFrame, dim_st: DataFrame,
                            strict: bool = False, carry: tuple[str, ...] = (),
                            salt_buckets: int = 0) -> DataFrame:
    """Swap the natural keys of staged events for surrogate keys.

    Product codes lose a ``PROD`` prefix and are read as integers; an
    unreadable code gives a NULL key, or fails the job when ``strict``. Every
    event row stays; a natural key repeated in a dimension multiplies it.
    ``carry`` names extra event columns kept after the fact's own.
    ``salt_buckets`` salts the joins of the dimensions that grow with the
    data (sales person, customer, product) so a hot natural key spreads over
    that many tasks even without adaptive skew handling.
    """
    f = events.withColumn("__product_no", code_to_number("product_id", strict=strict))
    f = resolve_key(f, dim_sp, "sales_person_id", "sales_person_id", "sales_person_key", salt_buckets=salt_buckets)
    f = resolve_key(f, dim_cust, "customer_id", "customer_id", "customer_key", salt_buckets=salt_buckets)
    f = resolve_key(f, dim_prod, "__product_no", "product_id", "product_key", salt_buckets=salt_buckets)
    f = resolve_key(f, dim_br, "branch_id", "branch_id", "branch_key")
    f = resolve_key(f, dim_st, "stage_id", "stage_id", "stage_key")
    return f.select("event_id", "sales_person_key", "customer_key", "product_key", "branch_key",
                    "stage_key", date_key("event_timestamp").alias("date_key"),
                    "event_timestamp", "expected_amount", "contract_amount", *carry)


# --- marts ------------------------------------------------------------------

def mart_funnel_long(fact: DataFrame, dim_st: DataFrame, base_year: int = BASE_YEAR) -> DataFrame:
    """Distinct events per month and stage from ``base_year`` on.

    Facts without a known stage drop (inner join). Months and stages without
    events have no row; there are no conversion rates.
    """
    f = since_year(fact, "event_timestamp", base_year).select(
        "event_id", "stage_key", month_label("event_timestamp").alias("year_month"))
    st = dim_st.select("stage_key", "stage_name", "stage_order")
    return (f.join(st, "stage_key", "inner")
            .groupBy("year_month", "stage_name", "stage_order")
            .agg(F.count_distinct("event_id").alias("event_count")))


def monthly_summary(fact: DataFrame, base_year: int = BASE_YEAR) -> DataFrame:
    """Per event year and month: deals, expected amount, contracts, contract amount.

    Deals and contracts are distinct event ids (a contract has
    ``contract_amount > 0``). Grouping by event id first turns both distinct
    counts into plain counts, with map-side partial aggregation at each step.
    """
    f = since_year(fact, "event_timestamp", base_year).select(
        F.year("event_timestamp").alias("year"), F.month("event_timestamp").alias("month"),
        "event_id", "expected_amount", "contract_amount")
    per_event = f.groupBy("year", "month", "event_id").agg(
        F.sum("expected_amount").alias("expected"), F.sum("contract_amount").alias("contract"),
        F.max(F.col("contract_amount") > 0).alias("has_contract"))
    return per_event.groupBy("year", "month").agg(
        F.count("event_id").alias("deals"),
        F.sum("expected").cast(MONEY_SUM).alias("expected_amount"),
        F.count_if(F.col("has_contract") & F.col("event_id").isNotNull()).alias("contracts"),
        F.sum("contract").cast(MONEY_SUM).alias("contract_amount"))


def mart_yoy_comparison(fact: DataFrame | None, base_year: int = BASE_YEAR,
                        summary: DataFrame | None = None) -> DataFrame:
    """Four monthly measures beside the same month one year earlier.

    Months of ``base_year + 1`` on are emitted. Without a prior month the
    prior counts are NULL and the prior amounts 0; percentages are NULL unless
    the prior value is positive. Pass a stored ``summary`` (``monthly_summary``)
    to scan the fact once: the two sides of the prior-period join otherwise
    plan as two aggregations of the fact.
    """
    s = summary if summary is not None else monthly_summary(fact, base_year)
    cur = s.where(F.col("year") >= base_year + 1)
    prev = s.select((F.col("year") + 1).alias("year"), "month",
                    F.col("deals").alias("deals_py"),
                    F.col("expected_amount").alias("expected_amount_py"),
                    F.col("contracts").alias("contracts_py"),
                    F.col("contract_amount").alias("contract_amount_py"))
    j = cur.join(prev, ["year", "month"], "left")
    zero = F.lit(0).cast(MONEY_SUM)
    j = j.select(
        F.format_string("%04d-%02d", "year", "month").alias("year_month"),
        F.col("year").cast("int").alias("cur_year"), (F.col("year") - 1).cast("int").alias("prev_year"),
        F.col("deals").alias("deals_cy"), "deals_py",
        F.col("expected_amount").alias("expected_amount_cy"),
        F.coalesce("expected_amount_py", zero).alias("expected_amount_py"),
        F.col("contracts").alias("contracts_cy"), "contracts_py",
        F.col("contract_amount").alias("contract_amount_cy"),
        F.coalesce("contract_amount_py", zero).alias("contract_amount_py"))
    return j.select(
        "year_month", "cur_year", "prev_year",
        "deals_cy", "deals_py", pct_change("deals_cy", "deals_py").alias("deals_yoy_pct"),
        "expected_amount_cy", "expected_amount_py",
        pct_change("expected_amount_cy", "expected_amount_py").alias("expected_amount_yoy_pct"),
        "contracts_cy", "contracts_py",
        pct_change("contracts_cy", "contracts_py").alias("contracts_yoy_pct"),
        "contract_amount_cy", "contract_amount_py",
        pct_change("contract_amount_cy", "contract_amount_py").alias("contract_amount_yoy_pct"),
        ratio("contract_amount_cy", "contracts_cy").alias("revenue_per_contract_cy"),
        ratio("contract_amount_py", "contracts_py").alias("revenue_per_contract_py"))


# --- one build ----------------------------------------------------------------

class WarehouseBuild:
    """One build of the warehouse: stages sources lazily and stores each model once.

    ``events`` replaces the staged event source (for a build over part of
    the events) and ``masters`` other staged sources by name; ``strict`` makes unreadable product codes fail the fact;
    ``threads`` bounds how many independent models build at once;
    ``salt_buckets`` salts the fact's joins to growing dimensions.
    """

    def __init__(self, spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None,
                 events: DataFrame | None = None, strict: bool = False,
                 base_year: int = BASE_YEAR, threads: int = 4, salt_buckets: int = 0,
                 masters: dict[str, DataFrame] | None = None):
        self.spark = spark
        self.sources = Sources(spark, data_dir)
        self.wh = warehouse or Warehouse.for_run(spark, "warehouse")
        self._replaced = dict(masters or {})
        if events is not None:
            self._replaced["opportunity_events"] = events
        self.strict = strict
        self.base_year = base_year
        self._stored: dict[str, DataFrame] = {}
        self.threads = threads
        self.salt_buckets = salt_buckets
        self._lock = threading.Lock()
        self._locks: dict[str, threading.Lock] = {}

    def staged(self, name: str) -> DataFrame:
        if name in self._replaced:
            return self._replaced[name]
        return stage(self.sources[name], name)

    def _store(self, name: str, build: Callable[[], DataFrame]) -> DataFrame:
        with self._lock:
            lock = self._locks.setdefault(name, threading.Lock())
        with lock:
            if name not in self._stored:
                self._stored[name] = self.wh.write(build(), name)
        return self._stored[name]

    def _parallel(self, steps: list[Callable[[], DataFrame]]) -> None:
        """Run independent model builds as concurrent Spark jobs.

        Small models are dominated by fixed per-job cost, which overlaps when
        their jobs run side by side; large ones share the cluster's slots.
        """
        if self.threads <= 1 or len(steps) == 1:
            for step in steps:
                step()
            return
        with ThreadPoolExecutor(max_workers=min(self.threads, len(steps))) as pool:
            for f in [pool.submit(step) for step in steps]:
                f.result()

    def dimensions(self) -> None:
        """Build the five dimensions of the fact, concurrently."""
        self._parallel([self.dim_sales_person, self.dim_customer, self.dim_product,
                        self.dim_branch, self.dim_stage])

    def dim_sales_person(self) -> DataFrame:
        return self._store("dim_sales_person",
                           lambda: dim_sales_person(self.staged("sales_persons")))

    def dim_customer(self) -> DataFrame:
        return self._store("dim_customer", lambda: dim_customer(
            self.staged("customers"), self.staged("channels")))

    def dim_branch(self) -> DataFrame:
        return self._store("dim_branch", lambda: dim_branch(
            self.staged("branches"), self.staged("regions")))

    def dim_product(self) -> DataFrame:
        return self._store("dim_product", lambda: dim_product(
            self.staged("products"), self.staged("categories"), self.staged("services")))

    def dim_stage(self) -> DataFrame:
        return self._store("dim_stage", lambda: dim_stage(self.staged("stages")))

    def dim_date(self) -> DataFrame:
        return self._store("dim_date", lambda: _dim_date(date_spine(self.spark)))

    def fact_frame(self) -> DataFrame:
        """The fact as a plan over the stored dimensions, not yet stored."""
        self.dimensions()
        return fact_opportunity_events(
            self.staged("opportunity_events"), self.dim_sales_person(), self.dim_customer(),
            self.dim_product(), self.dim_branch(), self.dim_stage(), strict=self.strict,
            salt_buckets=self.salt_buckets)

    def fact(self) -> DataFrame:
        return self._store("fact_opportunity_events", self.fact_frame)

    def mart_funnel_long(self) -> DataFrame:
        return self._store("mart_funnel_long", lambda: mart_funnel_long(
            self.fact(), self.dim_stage(), self.base_year))

    def monthly_summary(self) -> DataFrame:
        return self._store("monthly_summary", lambda: monthly_summary(self.fact(), self.base_year))

    def mart_yoy_comparison(self) -> DataFrame:
        return self._store("mart_yoy_comparison", lambda: mart_yoy_comparison(
            None, self.base_year, summary=self.monthly_summary()))

    def build_all(self) -> dict[str, DataFrame]:
        """Every model, in dependency order; independent models build concurrently."""
        self._parallel([self.dimensions, self.dim_date])
        self.fact()
        self._parallel([self.mart_funnel_long, self.mart_yoy_comparison])
        order = ("dim_sales_person", "dim_customer", "dim_branch", "dim_product", "dim_stage",
                 "dim_date", "fact_opportunity_events", "mart_funnel_long", "monthly_summary",
                 "mart_yoy_comparison")
        return {name: self._stored[name] for name in order}


# --- jobs over a source folder ----------------------------------------------------

def run_stg_opportunity_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged opportunity events: six ids trimmed, missing amounts zero, every row kept."""
    return stage(Sources(spark, data_dir).opportunity_events, "opportunity_events")


def run_stg_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged customers: every column trimmed, email lowercased, every row kept."""
    return stage(Sources(spark, data_dir).customers, "customers")


def run_stg_sales_persons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged sales persons: every column trimmed, email lowercased, every row kept."""
    return stage(Sources(spark, data_dir).sales_persons, "sales_persons")


def run_stg_stages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged stages: id and name trimmed, order as an integer."""
    return stage(Sources(spark, data_dir).stages, "stages")


def run_stg_branches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged branches; the staged regions are published beside them as a view."""
    src = Sources(spark, data_dir)
    stage(src.regions, "regions").createOrReplaceTempView("stg_regions")
    return stage(src.branches, "branches")


def run_dim_sales_person(spark: SparkSession, data_dir: str) -> DataFrame:
    return WarehouseBuild(spark, data_dir).dim_sales_person()


def run_dim_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    return WarehouseBuild(spark, data_dir).dim_customer()


def run_dim_branch(spark: SparkSession, data_dir: str) -> DataFrame:
    return WarehouseBuild(spark, data_dir).dim_branch()


def run_dim_product(spark: SparkSession, data_dir: str) -> DataFrame:
    return WarehouseBuild(spark, data_dir).dim_product()


def run_dim_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    return WarehouseBuild(spark, data_dir).dim_stage()


def run_dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    return WarehouseBuild(spark, data_dir).dim_date()


def run_fact_opportunity_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return WarehouseBuild(spark, data_dir).fact()


def run_mart_funnel_long(spark: SparkSession, data_dir: str) -> DataFrame:
    return WarehouseBuild(spark, data_dir).mart_funnel_long()


def run_mart_yoy_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    return WarehouseBuild(spark, data_dir).mart_yoy_comparison()


STAGED_VIEWS = ("sales_persons", "customers", "channels", "regions", "branches", "stages",
                "opportunity_events", "products", "categories", "services")


def run_warehouse_full_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the staged sources as views, rebuild and replace every model, and return the stored fact.

    Later jobs find the models under their names in the releases called ``full_build``.
    """
    build = WarehouseBuild(spark, data_dir)
    for name in STAGED_VIEWS:
        publish_view(build.staged(name), f"stg_{name}")
    releases = Releases.named(spark, "full_build")
    releases.publish({name: build.wh.path(name) for name in build.build_all()})
    return releases.table("fact_opportunity_events")
