"""Market baskets: which products customers order together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def products_bought_together(sales: DataFrame) -> DataFrame:
    """Each pair of products that share an order, for cross-selling.

    Takes ``sls_ord_num`` and ``sls_prd_key`` from ``sales``; lines without
    either are left out, and a product counts once per order.  ``lift`` tells how much
    more often than by chance the two meet.  The pairs of an order are joined
    from its distinct products and counted in each task before they are shuffled.
    """
    items = sales.selectExpr("sls_ord_num AS order_number", "sls_prd_key AS product").dropna().distinct()
    orders = items.agg(F.count_distinct("order_number").alias("n"))
    counts = items.groupBy("product").agg(F.count("*").alias("orders"))
    pairs = (
        items.withColumnRenamed("product", "product_a")
        .join(items.withColumnRenamed("product", "product_b"), "order_number")
        .where("product_a < product_b")
        .groupBy("product_a", "product_b")
        .agg(F.count("*").alias("orders_together"))
    )
    counted = pairs.join(counts.selectExpr("product AS product_a", "orders AS orders_a"), "product_a").join(
        counts.selectExpr("product AS product_b", "orders AS orders_b"), "product_b"
    )
    together = F.col("orders_together").cast("double")
    return counted.select(
        "product_a",
        "product_b",
        "orders_together",
        "orders_a",
        "orders_b",
        (together / F.col("orders_a")).alias("confidence_a_b"),
        (together / F.col("orders_b")).alias("confidence_b_a"),
        (together * orders.scalar() / (F.col("orders_a").cast("double") * F.col("orders_b"))).alias("lift"),
    )
