"""Daily sales of each delivery channel, to watch late and re-sent files."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larkspur.plans.silver import clean_sales
from larkspur.sources.extracts import parse_lines, typed_rows

SALES = "crm_sales_details"


def channel_of(file_name: Column) -> Column:
    """Last path segment without ``.csv`` and a suffix of ``_`` and digits."""
    return F.regexp_replace(F.substring_index(file_name, "/", -1), r"(_[0-9]+)?(\.csv)?\z", "")


def sales_by_channel_day(lines: DataFrame, max_days: int = 30) -> DataFrame:
    """Sales per channel and order date from the latest delivery of each file.

    ``lines`` holds the physical lines of sales files of all channels.
    ``late_lines`` were ordered more than ``max_days`` days before their file
    arrived; ``resent_lines`` belong to files that were delivered more than
    once.  Rejected lines count nowhere.  Lines are summed per delivery and day
    first, so only these sums meet the list of deliveries.
    """
    deliveries = lines.groupBy("file_name").agg(
        F.max("received_at").alias("received_at"), (F.min("received_at") < F.max("received_at")).alias("resent")
    )
    parsed = parse_lines(lines.withColumn("target_table", F.lit(SALES)))
    sales = clean_sales(typed_rows(parsed, SALES, keep=["file_name", "received_at"]), keep=["file_name", "received_at"])
    late = F.datediff(F.to_date("received_at"), F.col("sls_order_dt")) > max_days
    daily = sales.groupBy("file_name", "received_at", F.col("sls_order_dt").alias("order_date")).agg(
        F.sum("sls_sales").alias("sales"),
        F.sum("sls_quantity").alias("quantity"),
        F.count("*").alias("lines"),
        F.count_if(late).alias("late"),
    )
    return (
        daily.join(deliveries, ["file_name", "received_at"])
        .groupBy(channel_of(F.col("file_name")).alias("channel"), "order_date")
        .agg(
            F.sum("sales").alias("total_sales"),
            F.sum("quantity").alias("total_quantity"),
            F.sum("lines").alias("order_lines"),
            F.sum("late").alias("late_lines"),
            F.sum(F.when(F.col("resent"), F.col("lines")).otherwise(0)).alias("resent_lines"),
        )
    )
