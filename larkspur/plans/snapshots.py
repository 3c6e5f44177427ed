"""Each customer's activity at the end of every month."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Calendar months that a snapshot looks back on, its own included.
MONTHS_BACK = 12


def _steps(lines: DataFrame, item: str, name: str) -> DataFrame:
    """By how much the number of different ``item`` values in a customer's window changes each month.

    A value comes in when it appears and goes out once its window has passed, unless it
    appears again before.
    """
    again = F.lead("month").over(Window.partitionBy("customer_id", item).orderBy("month"))
    seen = lines.where(F.col(item).isNotNull()).select("customer_id", item, "month").distinct()
    seen = seen.withColumn("out", F.least(F.col("month") + MONTHS_BACK, again))
    steps = F.array(F.struct(F.col("month").alias("at"), F.lit(1).alias("by")), F.struct(F.col("out").alias("at"), F.lit(-1).alias("by")))
    return seen.select("customer_id", F.explode(steps).alias("step")).groupBy("customer_id", F.col("step.at").alias("month")).agg(
        F.sum("step.by").alias(name)
    )


def customer_monthly_snapshot(sales: DataFrame, as_of: dt.date) -> DataFrame:
    """Orders, products and sales of the last twelve months per customer and month.

    Takes cleansed sales lines; those without a customer or an order date before ``as_of``
    are left out.  A customer has a row for every month from its first order to the latest
    order of all customers.  Lines are summed by month first and never repeated for the
    months whose window they are in: each only adds to one month and is taken off in a later one.
    """
    lines = sales.where(F.col("sls_cust_id").isNotNull() & (F.col("sls_order_dt") < F.lit(as_of))).select(
        F.col("sls_cust_id").alias("customer_id"),
        (F.year("sls_order_dt") * 12 + F.month("sls_order_dt") - 1).alias("month"),
        "sls_order_dt", "sls_ord_num", "sls_prd_key", "sls_sales",
    )
    monthly = lines.groupBy("customer_id", "month").agg(
        F.coalesce(F.sum("sls_sales"), F.lit(0)).alias("sales"), F.max("sls_order_dt").alias("last_date")
    )
    passed = F.struct((F.col("month") + MONTHS_BACK).alias("month"), (-F.col("sales")).alias("sales"), F.lit(None).cast("date").alias("last_date"))
    sums = monthly.select("customer_id", F.inline(F.array(F.struct("month", "sales", "last_date"), passed)))
    changes = sums
    for part in (_steps(lines, "sls_ord_num", "orders"), _steps(lines, "sls_prd_key", "products")):
        changes = changes.unionByName(part, allowMissingColumns=True)
    newest = lines.select(F.max("month")).scalar()
    changes = changes.where(F.col("month") <= newest).groupBy("customer_id", "month").agg(
        F.sum("sales").alias("sales"), F.sum("orders").alias("orders"), F.sum("products").alias("products"),
        F.max("last_date").alias("last_date"),
    )

    # A customer has no more rows here than the calendar has months.
    by_month = Window.partitionBy("customer_id").orderBy("month")
    so_far = by_month.rowsBetween(Window.unboundedPreceding, 0)
    changed = changes.select(
        "customer_id", F.col("month").alias("since"), "last_date",
        F.min("month").over(so_far).alias("first_month"),
        F.max("last_date").over(by_month.rowsBetween(Window.unboundedPreceding, -1)).alias("before"),
        *[F.coalesce(F.sum(c).over(so_far), F.lit(0)).cast("long").alias(f"{c}_12m") for c in ("orders", "products", "sales")],
        F.max("last_date").over(so_far).alias("latest"),
        F.lead("month").over(by_month).alias("next"),
    )
    # Nothing changes until the next of these rows, so each stands for the months up to it.
    until = F.coalesce(F.col("next") - 1, newest)
    rows = changed.select("*", F.explode(F.sequence("since", until)).alias("month"))
    month_start = F.make_date(F.floor(F.col("month") / 12).cast("int"), F.col("month") % 12 + 1, F.lit(1))
    rows = rows.withColumn("snapshot_month", month_start)
    ordered = F.col("last_date").isNotNull() & (F.col("month") == F.col("since"))

    def months_since(date):
        return F.col("month") - (F.year(date) * 12 + F.month(date) - 1)

    status = (
        F.when(F.col("month") == F.col("first_month"), "new")
        .when(ordered & (months_since("before") > MONTHS_BACK), "returned")
        .when(months_since("latest") < MONTHS_BACK, "active")
        .otherwise("inactive")
    )
    rest = F.datediff(F.last_day("snapshot_month"), "latest")
    return rows.select(
        "customer_id", "snapshot_month", "orders_12m", "products_12m", "sales_12m", rest.alias("days_since_order"), status.alias("status")
    )
