"""Which customers will order again: a calibrated probability from order history."""

from __future__ import annotations

import datetime as dt

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FEATURES = ("rest", "days_ordered", "known_for", "overdue", "recent")


def order_days(sales: DataFrame) -> DataFrame:
    """Each ``customer_id`` and ``day`` with an order, once."""
    known = sales.where("sls_cust_id IS NOT NULL AND sls_order_dt IS NOT NULL")
    return known.select(F.col("sls_cust_id").alias("customer_id"), F.col("sls_order_dt").alias("day")).distinct()


def describe_customers(days: DataFrame, start: dt.date, window_days: int) -> DataFrame:
    """Customers known before ``start``: features from before it, and ``ordered_again`` in the window from it on.

    The features are logarithms of the days since the last order, of the number of days
    with orders, and of the days since the first order; how the present pause compares with
    the customer's usual one; and of the days with orders in the last window.
    """
    first_day = F.lit(start)
    before = F.col("day") < first_day
    recent = before & (F.col("day") >= F.date_sub(first_day, window_days))
    after = (F.col("day") >= first_day) & (F.col("day") < F.date_add(first_day, window_days))
    seen = days.groupBy("customer_id").agg(
        F.max(F.when(before, F.col("day"))).alias("last_order_date"),
        F.min(F.when(before, F.col("day"))).alias("first"),
        F.count_if(before).alias("n"),
        F.count_if(recent).alias("n_recent"),
        (F.count_if(after) > 0).alias("ordered_again"),
    )
    pause = F.datediff(first_day, "last_order_date")
    usual = (F.datediff("last_order_date", "first") + window_days) / F.col("n")
    return seen.where("n > 0").select(
        "customer_id",
        "last_order_date",
        "ordered_again",
        F.log1p(pause).alias("rest"),
        F.log1p("n").alias("days_ordered"),
        F.log1p(F.datediff(first_day, "first")).alias("known_for"),
        F.log1p(pause / usual).alias("overdue"),
        F.log1p("n_recent").alias("recent"),
    )


def predict_repeat_customers(sales: DataFrame, cutoff: dt.date, window_days: int = 180) -> DataFrame:
    """Probability of each customer to order within ``window_days`` from ``cutoff`` on.

    Takes cleansed sales lines.  A logistic regression learns from how the window
    right before the cutoff went for customers known by then, so nothing from the cutoff on
    reaches a probability.  If that window shows only one outcome, all customers get
    its smoothed share.  Returns ``customer_id``, ``last_order_date``, ``ordered_again`` and ``probability``.
    """
    days = order_days(sales)
    past = describe_customers(days.where(F.col("day") < F.lit(cutoff)), cutoff - dt.timedelta(days=window_days), window_days)
    vectors = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
    training = vectors.transform(past).select("features", F.col("ordered_again").cast("double").alias("label"))
    n, again = training.agg(F.count("*"), F.coalesce(F.sum("label"), F.lit(0.0))).first()
    present = vectors.transform(describe_customers(days, cutoff, window_days))
    if 0 < again < n:
        model = LogisticRegression(regParam=0.001, maxIter=50).fit(training)
        probability = vector_to_array("probability")[1]
        present = model.transform(present)
    else:
        probability = F.lit((again + 1) / (n + 2))
    return present.select("customer_id", "last_order_date", "ordered_again", probability.alias("probability"))
