"""Which shop customers are about to leave: learned from past orders, scored for the retention team.

At any moment a customer is described by a few counts: days since the last
order, orders so far and lately, days since the first order. What the customer
did in the 180 days after that moment is known for the past, so a logistic
regression learns from one such period, is measured on the one before it, and
scores all customers for the period to come.

Customers alike in these counts are folded into one weighted row, so that the
training table stays small at any size of the shop and gives the same model in
every run.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import PipelineModel, Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dimsmith.functions import ts_literal
from dimsmith.sources.tables import Sources
from dimsmith.workspace import Warehouse

PERIOD = dt.timedelta(days=180)
SCORING_TIME = dt.datetime(2025, 1, 1)
FEATURES = ("silence", "orders", "recent_orders", "tenure", "overdue")


def _step(value: Column) -> Column:
    """Counts and days in halves of powers of two, so that few different values remain."""
    return F.round(2 * F.log2(value + 1)) / 2


def customer_features(sheets: DataFrame, moment: dt.datetime) -> DataFrame:
    """One row per customer with orders before ``moment``, from the rows known by then."""
    now = F.lit(moment).cast("timestamp_ntz")
    known = sheets.where((F.col("updated_at") < ts_literal(str(moment))) & (F.col("order_date") < ts_literal(str(moment))))
    orders = known.where("customer_id is not null").groupBy("customer_id", "order_id").agg(F.min("order_date").alias("ordered_at"))
    days = F.datediff(now, "ordered_at")
    seen = orders.groupBy("customer_id").agg(F.min(days).alias("silence"), F.max(days).alias("tenure"), F.count("*").alias("orders"),
                                             F.count_if(days <= PERIOD.days).alias("recent_orders"))
    # the silence measured in the customer's usual time between orders
    overdue = F.col("silence") * F.col("orders") / (F.col("tenure") + 30)
    return seen.select("customer_id", *[_step(F.col(c)).alias(c) for c in FEATURES[:-1]], _step(overdue).alias("overdue"))


def outcomes(sheets: DataFrame, moment: dt.datetime, known_by: dt.datetime) -> DataFrame:
    """The customers of ``moment`` with ``left`` = 1 if no order followed within the period, as known by ``known_by``."""
    after = sheets.where((F.col("order_date") >= ts_literal(str(moment))) & (F.col("order_date") < ts_literal(str(moment + PERIOD)))
                         & (F.col("updated_at") < ts_literal(str(known_by))))
    back = after.select("customer_id", F.lit(0.0).alias("back")).distinct()
    return customer_features(sheets, moment).join(back, "customer_id", "left").withColumn("left", F.coalesce("back", F.lit(1.0)))


def _folded(customers: DataFrame) -> DataFrame:
    """Customers with equal features and outcome as one row with their number, in a fixed order."""
    return customers.groupBy(*FEATURES, "left").agg(F.count("*").cast("double").alias("customers")).coalesce(1).sortWithinPartitions(*FEATURES, "left")


def train_churn_model(sheets: DataFrame, moment: dt.datetime, store: Warehouse) -> tuple[PipelineModel | None, float | None]:
    """The model learned from the period before ``moment``, and its area under the ROC curve in the one before that.

    Without customers of both kinds there is nothing to learn and no model.
    """
    # training sends its session to the tasks, which fails once a session has observed a write, so it gets a new one
    own = sheets.sparkSession.newSession()
    tables = {"churn_learned": 1, "churn_measured": 2}
    for name, periods in tables.items():
        store.write(_folded(outcomes(sheets, moment - periods * PERIOD, moment)), name)
    learned, measured = (own.read.parquet(store.path(name)) for name in tables)
    if learned.select("left").distinct().count() < 2:
        return None, None
    steps = [VectorAssembler(inputCols=list(FEATURES), outputCol="features"),
             LogisticRegression(labelCol="left", weightCol="customers", regParam=0.01, maxIter=50)]
    model = Pipeline(stages=steps).fit(learned)
    judge = BinaryClassificationEvaluator(labelCol="left", weightCol="customers")
    return model, judge.evaluate(model.transform(measured)) if measured.select("left").distinct().count() == 2 else None


def churn_scores(sheets: DataFrame, store: Warehouse, moment: dt.datetime = SCORING_TIME) -> DataFrame:
    """``customer_id`` and ``churn_probability`` of every customer known at ``moment``.

    The model is stored beside the scores, with its measured quality. Rows that
    became known later change nothing. Without a model every score is one half.
    """
    columns = ("customer_id", "order_id", "order_date", "updated_at")
    sheets = sheets.select(*columns).where(F.col("updated_at") < ts_literal(str(moment)))
    model, quality = train_churn_model(sheets, moment, store)
    customers = customer_features(sheets, moment)
    if model is None:
        return store.write(customers.select("customer_id", F.lit(0.5).alias("churn_probability")), "churn_scores")
    model.save(store.path("churn_model"))
    store.write(sheets.sparkSession.createDataFrame([(moment, quality)], "scored_for timestamp, area_under_roc double"), "churn_model_quality")
    chance = F.round(vector_to_array("probability")[1], 9)
    return store.write(model.transform(customers).select("customer_id", chance.alias("churn_probability")), "churn_scores")


def run_customer_churn_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The chance that a customer places no order in the first 180 days of 2025."""
    return churn_scores(Sources(spark, data_dir).order_sheets, Warehouse.for_run(spark, "churn"))
