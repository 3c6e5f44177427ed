"""Probabilities of repeat orders: quality on later data, and no look ahead."""

import datetime as dt

from pyspark.sql import functions as F

from larkspur import jobs
from larkspur.plans import predictions, silver
from larkspur.sources.tables import read_source

CUTOFF = dt.date(2024, 1, 1)


def share_in_order(again, others):
    """Share of pairs in which the first value is higher; ties count half."""
    return sum((a > b) + (a == b) / 2 for a in again for b in others) / (len(again) * len(others))


def test_ranks_and_calibrates_on_what_came_later(spark, data_root):
    rows = jobs.predict_repeat_customers(spark, f"{data_root}/sf0.01").collect()
    again, others = ([r for r in rows if r.ordered_again == outcome] for outcome in (True, False))
    ranked = share_in_order([r.probability for r in again], [r.probability for r in others])
    by_date = share_in_order([r.last_order_date for r in again], [r.last_order_date for r in others])
    assert ranked >= by_date - 0.03
    p = len(again) / len(rows)
    assert sum((r.probability - r.ordered_again) ** 2 for r in rows) / len(rows) <= p * (1 - p) + 0.02


def test_later_orders_change_no_probability(spark, data_root):
    sales = silver.clean_sales(read_source(spark, f"{data_root}/sf0.001", "crm_sales_details"))
    moved = sales.withColumn("sls_order_dt", F.when(F.col("sls_order_dt") >= F.lit(CUTOFF), F.lit(dt.date(2024, 2, 2))).otherwise(F.col("sls_order_dt")))
    moved = moved.where("sls_order_dt < '2024-01-01' OR sls_cust_id % 2 = 0")
    one, other = ({r.customer_id: round(r.probability, 9) for r in predictions.predict_repeat_customers(s, CUTOFF).collect()} for s in (sales, moved))
    assert one == other and len(one) > 50


def test_without_past_outcomes(spark):
    columns = "sls_cust_id long, sls_order_dt date"
    rows = [(1, dt.date(2023, 12, 1)), (1, dt.date(2024, 1, 1)), (2, dt.date(2023, 12, 1)), (2, dt.date(2024, 6, 29)), (3, CUTOFF), (None, CUTOFF), (4, None)]
    got = predictions.predict_repeat_customers(spark.createDataFrame(rows, columns), CUTOFF).collect()
    assert {r.customer_id: (r.ordered_again, r.probability) for r in got} == {1: (True, 0.5), 2: (False, 0.5)}
    assert predictions.predict_repeat_customers(spark.createDataFrame([], columns), CUTOFF).count() == 0
