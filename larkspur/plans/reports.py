"""Reports over the gold star schema.

A report takes the sales fact or totals of it (see ``totals``).  Where a report
counts lines or looks at last dates, a parameter names the column of the totals.
Every report aggregates first (partial aggregation before the shuffle) and
applies windows only to the aggregated rows, whose count is bounded by the
calendar, the category master or the number of products per name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from larkspur.functions.labels import band, label_by_sign, month_span, percent_text, segment_customer
from larkspur.operators.aggregates import integer_avg, integer_ratio, top_k_with_ties
from larkspur.operators.joins import keyed_join, star_join
from larkspur.operators.keys import known_rows
from larkspur.operators.rows import filter_not_null, sort_rows
from larkspur.operators.windows import (
    compare_to_group_avg,
    compare_to_previous,
    cumulative_avg,
    running_total,
    share_of_total,
)


def _dated(fact: DataFrame) -> DataFrame:
    return filter_not_null(fact, "order_date")


def _measures() -> list:
    return [
        F.sum("sales_amount").cast("long").alias("total_sales"),
        F.count_distinct("customer_key").alias("total_customers"),
        F.sum("quantity").cast("long").alias("total_quantity"),
    ]


def sales_by_year_month(fact: DataFrame) -> DataFrame:
    """Sales, distinct customers and quantity per calendar year and month."""
    return (
        _dated(fact)
        .groupBy(
            F.year("order_date").cast("int").alias("order_year"),
            F.month("order_date").cast("int").alias("order_month"),
        )
        .agg(*_measures())
        .transform(lambda df: sort_rows(df, ["order_year", "order_month"]))
    )


def sales_by_period(fact: DataFrame, grain: str = "month") -> DataFrame:
    """The same measures per period, keyed by the period's first day."""
    return (
        _dated(fact)
        .groupBy(F.trunc("order_date", grain).alias("order_date"))
        .agg(*_measures())
        .transform(lambda df: sort_rows(df, ["order_date"]))
    )


def sales_by_period_label(fact: DataFrame, pattern: str = "yyyy-MMM") -> DataFrame:
    """The same measures per formatted label (such as '2022-Jan'), sorted as text."""
    return (
        _dated(fact)
        .groupBy(F.date_format("order_date", pattern).alias("order_date"))
        .agg(*_measures())
        .transform(lambda df: sort_rows(df, ["order_date"]))
    )


def cumulative_sales(fact: DataFrame, grain: str = "year", priced_lines: str | None = None) -> DataFrame:
    """Sales per period with a running total and a running integer mean of the
    period's integer-mean price (an unweighted mean of means)."""
    mean_price = integer_avg("price") if priced_lines is None else integer_ratio(F.sum("price"), F.sum(priced_lines))
    periods = (
        _dated(fact)
        .groupBy(F.trunc("order_date", grain).alias("order_date"))
        .agg(
            F.sum("sales_amount").cast("long").alias("total_sales"),
            mean_price.alias("__avg_price"),
        )
    )
    periods = running_total(periods, "total_sales", ["order_date"], "running_total_sales")
    periods = cumulative_avg(periods, "__avg_price", ["order_date"], "moving_average_price")
    return periods.select(
        "order_date",
        "total_sales",
        F.col("running_total_sales").cast("long"),
        F.col("moving_average_price").cast("long"),
    )


def running_sales_within_year(fact: DataFrame) -> DataFrame:
    """Monthly sales with a running total that restarts each calendar year."""
    months = (
        _dated(fact)
        .groupBy(F.trunc("order_date", "month").alias("order_date"))
        .agg(F.sum("sales_amount").cast("long").alias("total_sales"))
        .withColumn("__year", F.year("order_date"))
    )
    months = running_total(months, "total_sales", ["order_date"], "running_total_sales", ["__year"])
    return months.select("order_date", "total_sales", F.col("running_total_sales").cast("long"))


def _with_products(fact: DataFrame, products: DataFrame, columns: list[str]) -> DataFrame:
    dim = products.select("product_key", *columns)
    return star_join(fact, dim, "product_key", small_rows=known_rows(products))


def product_performance(fact: DataFrame, products: DataFrame) -> DataFrame:
    """Yearly sales per product name against the name's integer-mean year and
    its previous year with sales."""
    yearly = (
        _with_products(_dated(fact), products, ["product_name"])
        .groupBy(F.year("order_date").cast("int").alias("order_year"), "product_name")
        .agg(F.sum("sales_amount").cast("long").alias("current_sales"))
    )
    yearly = compare_to_group_avg(yearly, "current_sales", ["product_name"], "avg_sales", "diff_avg")
    yearly = compare_to_previous(
        yearly, "current_sales", ["product_name"], ["order_year"], "py_sales", "diff_py"
    )
    return yearly.select(
        "order_year",
        "product_name",
        "current_sales",
        "avg_sales",
        "diff_avg",
        label_by_sign("diff_avg", "Above Average", "Below Average", "Avg").alias("avg_change"),
        F.col("py_sales").cast("long"),
        F.col("diff_py").cast("long"),
        label_by_sign("diff_py", "Increase", "Decrease", "No Change").alias("py_change"),
    ).transform(lambda df: sort_rows(df, ["product_name", "order_year"]))


def category_contribution(fact: DataFrame, products: DataFrame) -> DataFrame:
    """Each category's sales (undated ones included) and its share of all sales."""
    per_cat = (
        _with_products(fact, products, ["category"])
        .groupBy("category")
        .agg(F.sum("sales_amount").cast("long").alias("total_sales"))
    )
    per_cat = share_of_total(per_cat, "total_sales", "overall_sales")
    return per_cat.select(
        "category",
        "total_sales",
        F.col("overall_sales").cast("long"),
        percent_text("total_sales", "overall_sales").alias("percentage_of_total"),
    ).transform(lambda df: sort_rows(df, [F.col("total_sales").desc_nulls_last()]))


def product_cost_segments(products: DataFrame) -> DataFrame:
    """Number of current products per cost band; empty bands are absent."""
    return (
        products.groupBy(band("cost").alias("cost_range"))
        .agg(F.count("product_key").alias("total_products"))
        .transform(lambda df: sort_rows(df, [F.col("total_products").desc()]))
    )


def customer_spending(fact: DataFrame, last_date: str = "order_date") -> DataFrame:
    """Per customer key (NULL is one row): spending, first and last dated
    order, lifespan in months and segment."""
    per_customer = fact.groupBy("customer_key").agg(
        F.sum("sales_amount").cast("long").alias("total_spending"),
        F.min("order_date").alias("first_order"),
        F.max(last_date).alias("last_order"),
    )
    return per_customer.select(
        "customer_key",
        "total_spending",
        "first_order",
        "last_order",
        month_span("first_order", "last_order").alias("lifespan"),
    ).withColumn("customer_segment", segment_customer("lifespan", "total_spending"))


def customer_segments(fact: DataFrame, last_date: str = "order_date") -> DataFrame:
    """Customers per segment; the NULL customer group counts 0."""
    return (
        customer_spending(fact, last_date)
        .groupBy("customer_segment")
        .agg(F.count("customer_key").alias("total_customer"))
        .transform(lambda df: sort_rows(df, [F.col("total_customer").desc()]))
    )


def top_customers(fact: DataFrame, customers: DataFrame, k: int = 100) -> DataFrame:
    """Customers with the largest total sales; ties at the cut are kept."""
    totals = (
        fact.where(F.col("customer_key").isNotNull())
        .groupBy("customer_key")
        .agg(F.sum("sales_amount").cast("long").alias("total_sales"))
    )
    top = top_k_with_ties(totals, "total_sales", k, "sales_rank")
    names = customers.select("customer_key", "customer_number")
    return star_join(top, names, "customer_key", small_rows=known_rows(customers)).select(
        "customer_key", "customer_number", "total_sales", F.col("sales_rank").cast("int")
    )


def top_products_by_category(fact: DataFrame, products: DataFrame, k: int = 5) -> DataFrame:
    """Best-selling products within each category; ties at the cut are kept."""
    totals = (
        fact.where(F.col("product_key").isNotNull())
        .groupBy("product_key")
        .agg(F.sum("sales_amount").cast("long").alias("total_sales"))
    )
    named = star_join(
        totals, products.select("product_key", "category", "product_name"), "product_key",
        small_rows=known_rows(products),
    )
    top = top_k_with_ties(named, "total_sales", k, "sales_rank", partition=["category"])
    return top.select(
        "category", "product_key", "product_name", "total_sales", F.col("sales_rank").cast("int")
    )


def sales_by_country_year(fact: DataFrame, customers: DataFrame) -> DataFrame:
    """Sales, distinct customers and quantity per customer country and year."""
    with_country = star_join(
        _dated(fact), customers.select("customer_key", "country"), "customer_key", small_rows=known_rows(customers)
    )
    return with_country.groupBy(
        "country", F.year("order_date").cast("int").alias("order_year")
    ).agg(*_measures()).select(
        "country", "order_year", "total_sales", "total_customers", "total_quantity"
    )


def sales_by_category_month(fact: DataFrame, products: DataFrame, order_lines: str | None = None) -> DataFrame:
    """Sales, quantity and line count per category, subcategory and month."""
    lines = F.count(F.lit(1)) if order_lines is None else F.sum(order_lines).cast("long")
    rows = _with_products(_dated(fact), products, ["category", "subcategory"])
    return rows.groupBy(
        "category", "subcategory", F.trunc("order_date", "month").alias("order_month")
    ).agg(
        F.sum("sales_amount").cast("long").alias("total_sales"),
        F.sum("quantity").cast("long").alias("total_quantity"),
        lines.alias("order_lines"),
    )


def category_yoy_growth(fact: DataFrame, products: DataFrame) -> DataFrame:
    """Yearly sales per category against the category's previous year with sales."""
    yearly = (
        _with_products(_dated(fact), products, ["category"])
        .groupBy("category", F.year("order_date").cast("int").alias("order_year"))
        .agg(F.sum("sales_amount").cast("long").alias("current_sales"))
    )
    yearly = compare_to_previous(yearly, "current_sales", ["category"], ["order_year"], "py_sales", "diff_py")
    return yearly.select(
        "category",
        "order_year",
        "current_sales",
        F.col("py_sales").cast("long"),
        F.col("diff_py").cast("long"),
        label_by_sign("diff_py", "Increase", "Decrease", "No Change").alias("py_change"),
    )


def customer_cohorts(fact: DataFrame) -> DataFrame:
    """Active customers and sales per first-order cohort month and order month.

    Lines are first reduced to one row per customer and month; the cohort is
    the minimum month of each customer over those rows (a window over at most
    one row per month of the customer's history).
    """
    monthly = (
        fact.where(F.col("customer_key").isNotNull() & F.col("order_date").isNotNull())
        .groupBy("customer_key", F.trunc("order_date", "month").alias("order_month"))
        .agg(F.sum("sales_amount").cast("long").alias("sales"))
    )
    w = Window.partitionBy("customer_key")
    with_cohort = monthly.withColumn("cohort_month", F.min("order_month").over(w))
    return with_cohort.groupBy("cohort_month", "order_month").agg(
        F.count(F.lit(1)).alias("active_customers"),
        F.sum("sales").cast("long").alias("total_sales"),
    ).select(
        "cohort_month",
        "order_month",
        month_span("cohort_month", "order_month").alias("months_since"),
        "active_customers",
        "total_sales",
    )


def shipping_delay_by_month(sales: DataFrame) -> DataFrame:
    """Days from order to shipment per order month: mean, maximum and the
    number of lines shipped before they were ordered."""
    rows = sales.where(F.col("sls_order_dt").isNotNull() & F.col("sls_ship_dt").isNotNull())
    days = F.datediff("sls_ship_dt", "sls_order_dt")
    return rows.groupBy(F.trunc("sls_order_dt", "month").alias("order_month")).agg(
        F.count(F.lit(1)).alias("order_lines"),
        F.avg(days).cast("double").alias("avg_ship_days"),
        F.max(days).cast("int").alias("max_ship_days"),
        F.count_if(F.col("sls_ship_dt") < F.col("sls_order_dt")).alias("early_ship_lines"),
    )


def customers_by_country_gender(customers: DataFrame) -> DataFrame:
    """Customer dimension rows per country and gender, as stored."""
    return customers.groupBy("country", "gender").agg(F.count(F.lit(1)).alias("customers"))


def sales_by_product_line_year(fact: DataFrame, products: DataFrame) -> DataFrame:
    """Sales, quantity and distinct products sold per product line and year."""
    rows = _with_products(_dated(fact), products, ["product_line"])
    return rows.groupBy("product_line", F.year("order_date").cast("int").alias("order_year")).agg(
        F.sum("sales_amount").cast("long").alias("total_sales"),
        F.sum("quantity").cast("long").alias("total_quantity"),
        F.count_distinct("product_key").alias("total_products"),
    )


def order_summary(sales: DataFrame) -> DataFrame:
    """One row per order number (compared exactly): lines, quantity, amount,
    first order date and distinct customers."""
    return sales.groupBy(F.col("sls_ord_num").alias("order_number")).agg(
        F.count(F.lit(1)).alias("line_count"),
        F.sum("sls_quantity").cast("long").alias("total_quantity"),
        F.sum("sls_sales").cast("long").alias("total_sales"),
        F.min("sls_order_dt").alias("first_order_date"),
        F.count_distinct("sls_cust_id").alias("customer_count"),
    )


def inactive_customers(customers: DataFrame, sales: DataFrame) -> DataFrame:
    """Customer dimension rows that no sales line refers to.

    A dimension row appears in the fact exactly when some sales line carries
    its customer id, so the check runs against the distinct sales customer
    ids without building the fact.
    """
    ids = sales.select(F.col("sls_cust_id").alias("__id"))
    return keyed_join(customers, ids, "customer_id", "__id", "left_anti").select(
        "customer_key", "customer_id", "customer_number", "create_date"
    )


def unsold_products(products: DataFrame, sales: DataFrame) -> DataFrame:
    """Current products whose number no sales line carries."""
    keys = sales.select(F.col("sls_prd_key").alias("__pk"))
    return keyed_join(products, keys, "product_number", "__pk", "left_anti").select(
        "product_key", "product_number", "product_name", "category"
    )
