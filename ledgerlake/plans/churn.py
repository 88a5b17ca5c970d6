"""Churn forecast: the probability that a customer stays away for the next month, learned from earlier months."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import new_run_dir
from .silver import load_silver

SCORE_DATE = dt.date(2026, 5, 31)
HORIZON_DAYS = 30
#: Earlier months whose outcomes are learned from.
MONTHS_LEARNED = 3
FEATURES = ["log_count", "log_last_30", "log_last_90", "log_days_since", "log_rate"]


def customer_days(silver: DataFrame) -> DataFrame:
    """Transactions per customer and date, all that the forecast looks at."""
    return (silver.where(F.col("customer_id").isNotNull() & F.col("transaction_date").isNotNull())
            .groupBy("customer_id", "transaction_date").agg(F.count("*").alias("n")))


def behaviour(days: DataFrame, date: dt.date) -> DataFrame:
    """Each customer's transactions up to ``date``: txn_count and the features of the forecast."""
    age = F.datediff(F.lit(date), "transaction_date")
    counted = days.where(F.col("transaction_date") <= F.lit(date)).groupBy("customer_id").agg(
        F.sum("n").alias("txn_count"), F.min(age).alias("since"), F.max(age).alias("known"),
        *[F.coalesce(F.sum(F.when(age < span, F.col("n"))), F.lit(0)).alias(f"last_{span}") for span in (30, 90)])
    return counted.select("customer_id", "txn_count", F.log1p("txn_count").alias("log_count"), F.log1p("last_30").alias("log_last_30"),
                          F.log1p("last_90").alias("log_last_90"), F.log1p("since").alias("log_days_since"),
                          F.log(F.col("txn_count") / (F.col("known") + HORIZON_DAYS)).alias("log_rate"))


def _learned(days: DataFrame, date: dt.date) -> DataFrame:
    """Behaviour up to ``date``, and whether the customer stayed away for the days after it."""
    came = (days.where((F.col("transaction_date") > F.lit(date)) & (F.col("transaction_date") <= F.lit(date + dt.timedelta(HORIZON_DAYS))))
            .select("customer_id", F.lit(0.0).alias("label")).distinct())
    return behaviour(days, date).join(came, "customer_id", "left").fillna(1.0, ["label"])


def churn_forecast(silver: DataFrame, score_date: dt.date = SCORE_DATE) -> DataFrame:
    """One row per customer seen up to ``score_date``: transactions so far and the probability of none in the next 30 days.

    Nothing after ``score_date`` is used: the model learns from months that had ended by then. If there was no
    earlier month to learn from, the probability is one half.
    """
    days = customer_days(silver.where(F.col("transaction_date") <= F.lit(score_date)))
    examples = reduce(DataFrame.unionByName, [_learned(days, score_date - dt.timedelta(HORIZON_DAYS * k)) for k in range(1, MONTHS_LEARNED + 1)])
    scored = behaviour(days, score_date)
    if examples.isEmpty():
        return scored.select("customer_id", "txn_count", F.lit(0.5).alias("churn_probability"))
    vectors = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(examples)
    model = LogisticRegression(regParam=0.001).fit(vectors.select("features", "label"))
    # The weights are applied as columns: model.transform sends the model's training summary to the tasks, and with it the
    # session, which can't be sent once any rows have been observed in it.
    weighted = reduce(Column.__add__, [F.col(name) * float(weight) for name, weight in zip(FEATURES, model.coefficients)])
    return scored.select("customer_id", "txn_count", (1 / (1 + F.exp(-(weighted + model.intercept)))).alias("churn_probability"))


def build_churn_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Store the forecast for all customers as a gold table and return it."""
    path = new_run_dir(spark, "gold_churn_risk")
    forecast = churn_forecast(load_silver(spark, root))
    forecast.write.parquet(path)
    return spark.read.schema(forecast.schema).parquet(path)
