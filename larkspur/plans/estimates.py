"""Approximate dashboards and a linear sales forecast.

Approximations use Spark's sketches: HyperLogLog++ for distinct customers and
the Greenwald-Khanna quantile summary for amounts; both merge partial
sketches across tasks, so no group is ever gathered whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larkspur.operators.joins import star_join

# Relative standard deviation of the distinct-count sketch (about 16k registers).
DISTINCT_RSD = 0.01
# Quantile summary accuracy: rank error at most 1 / accuracy of the group size.
QUANTILE_ACCURACY = 10_000
QUANTILES = (0.25, 0.5, 0.75, 0.95)


def approx_monthly_customers(fact: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Monthly exact sales and approximate distinct customers."""
    return (
        fact.where(F.col("order_date").isNotNull())
        .groupBy(F.trunc("order_date", "month").alias("order_month"))
        .agg(
            F.sum("sales_amount").cast("long").alias("total_sales"),
            F.approx_count_distinct("customer_key", rsd).alias("approx_customers"),
        )
    )


def approx_sales_amount_quantiles(
    fact: DataFrame, products: DataFrame, accuracy: int = QUANTILE_ACCURACY
) -> DataFrame:
    """Per category: line count and approximate quartiles and 95th percentile
    of the line sales amount."""
    rows = star_join(
        fact.where(F.col("sales_amount").isNotNull()).select("product_key", "sales_amount"),
        products.select("product_key", "category"),
        "product_key",
    )
    qs = F.percentile_approx("sales_amount", list(QUANTILES), accuracy)
    agg = rows.groupBy("category").agg(F.count(F.lit(1)).alias("order_lines"), qs.alias("__q"))
    names = ["p25", "p50", "p75", "p95"]
    return agg.select(
        "category", "order_lines", *[F.get("__q", i).cast("int").alias(n) for i, n in enumerate(names)]
    )


def monthly_sales_forecast(fact: DataFrame, horizon: int = 12) -> DataFrame:
    """Least-squares linear trend of monthly sales, projected ``horizon`` months.

    Months run from the first to the last month with dated sales, indexed
    t = 0 .. n-1; months without sales count as 0.  Those months add nothing
    to the sums of y and t*y, and the sums of t and t*t over 0 .. n-1 have
    closed forms, so the fit is one aggregate over the months with sales.
    """
    monthly = (
        fact.where(F.col("order_date").isNotNull())
        .groupBy(F.trunc("order_date", "month").alias("order_month"))
        .agg(F.sum("sales_amount").cast("double").alias("y"))
    )
    first = monthly.select(F.min("order_month")).scalar()
    t = F.months_between("order_month", first).cast("double")
    sums = monthly.agg(
        F.max("order_month").alias("last"),
        (F.max(t) + 1).alias("n"),
        F.sum("y").alias("sy"),
        F.sum(t * F.col("y")).alias("sty"),
    )
    n = F.col("n")
    st = n * (n - 1) / 2
    stt = (n - 1) * n * (2 * n - 1) / 6
    den = n * stt - st * st
    slope = F.when(den != 0, (n * F.col("sty") - st * F.col("sy")) / den).otherwise(F.lit(0.0))
    fit = sums.where("last IS NOT NULL").select("last", "n", slope.alias("b"), ((F.col("sy") - slope * st) / n).alias("a"))
    ahead = fit.select("last", "n", "a", "b", F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("step"))
    return ahead.select(
        F.add_months("last", F.col("step")).alias("order_month"),
        (F.col("a") + F.col("b") * (F.col("n") - 1 + F.col("step"))).alias("forecast_sales"),
    )
