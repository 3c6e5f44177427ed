"""Monthly sales as they were known at the end of each month."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from larkspur.plans.channels import SALES
from larkspur.plans.silver import clean_sales
from larkspur.sources.extracts import parse_lines, typed_rows


def _by_order_month(sales: DataFrame, *keys: str) -> DataFrame:
    month = F.trunc("sls_order_dt", "month").alias("order_month")
    return sales.where("sls_order_dt IS NOT NULL").groupBy(*keys, month).agg(
        F.coalesce(F.sum("sls_sales"), F.lit(0)).alias("sales"), F.count(F.lit(1)).alias("lines")
    )


def sales_as_known(sales: DataFrame, lines: DataFrame) -> DataFrame:
    """Sales per order month as known at the end of each month in which files came in.

    ``sales`` holds the cleansed lines known from the start, ``lines`` the physical lines of
    sales files.  A delivery counts until the next one of its file arrives, so its sums
    are added in the month of its arrival and taken off in that of the next.
    ``sales_change`` is what a month's deliveries changed.
    """
    by_arrival = Window.partitionBy("file_name").orderBy("received_at")
    deliveries = lines.select("file_name", "received_at").distinct().select(
        "file_name",
        "received_at",
        F.trunc("received_at", "month").alias("since"),
        F.trunc(F.lead("received_at").over(by_arrival), "month").alias("until"),
    )
    known = deliveries.agg(F.min("since").alias("first"), F.max("since").alias("last")).where("first IS NOT NULL")

    delivery = ["file_name", "received_at"]
    parsed = parse_lines(lines.withColumn("target_table", F.lit(SALES)))
    sums = _by_order_month(clean_sales(typed_rows(parsed, SALES, keep=delivery), keep=delivery), *delivery)
    added = F.struct(F.col("since").alias("at"), F.col("sales"), F.col("lines"))
    removed = F.struct(F.col("until").alias("at"), (-F.col("sales")).alias("sales"), (-F.col("lines")).alias("lines"))
    changes = sums.join(deliveries, delivery).select("order_month", F.explode(F.array(added, removed)).alias("change"))
    changes = changes.select("order_month", "change.*").where("at IS NOT NULL").withColumn("change", F.col("sales"))
    start = _by_order_month(sales).join(F.broadcast(known), how="cross")  # one row
    start = start.select("order_month", F.col("first").alias("at"), "sales", "lines", F.lit(0).cast("long").alias("change"))
    changes = changes.unionByName(start).groupBy("order_month", F.col("at").alias("known_month")).agg(
        F.sum("sales").alias("sales"), F.sum("lines").alias("lines"), F.sum("change").alias("change")
    )

    # From here on there is at most one row per pair of calendar months.
    months = changes.groupBy("order_month").agg(F.min("known_month").alias("from")).join(F.broadcast(known), how="cross")
    months = months.select("order_month", F.explode(F.expr("sequence(from, last, interval 1 month)")).alias("known_month"))
    so_far = Window.partitionBy("order_month").orderBy("known_month").rowsBetween(Window.unboundedPreceding, 0)
    return months.join(changes, ["order_month", "known_month"], "left").select(
        "known_month",
        "order_month",
        F.sum("sales").over(so_far).cast("long").alias("total_sales"),
        F.sum("lines").over(so_far).cast("long").alias("order_lines"),
        F.coalesce("change", F.lit(0)).cast("long").alias("sales_change"),
    )
