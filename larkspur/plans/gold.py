"""Gold layer: the customer and product dimensions and the sales fact.

Dimensions are numbered with surrogate keys after their joins, so a natural
key repeated by join fan-out gets one key per row.  The fact replaces natural
keys by the surrogate keys of the dimensions built in the same run.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larkspur.functions.cleanse import prefer_source
from larkspur.operators.joins import keyed_join
from larkspur.operators.keys import assign_surrogate_key, known_rows
from larkspur.operators.rows import current_rows, project_rename

#: Columns of the gold tables and what they are called in silver.
CUSTOMERS = {
    "customer_id": "cst_id",
    "customer_number": "cst_key",
    "first_name": "cst_firstname",
    "last_name": "cst_lastname",
    "country": "cntry",
    "marital_status": "cst_material_status",
    "gender": "gender",
    "birthdate": "bdate",
    "create_date": "cst_create_date",
}
PRODUCTS = {
    "product_id": "prd_id",
    "product_number": "prd_key",
    "product_name": "prd_nm",
    "category_id": "cat_id",
    "category": "cat",
    "subcategory": "subcat",
    "maintenance": "maintenance",
    "cost": "prd_cost",
    "product_line": "prd_line",
    "start_date": "prd_start_dt",
}
SALES = {
    "order_number": "sls_ord_num",
    "product_key": "product_key",
    "customer_key": "customer_key",
    "order_date": "sls_order_dt",
    "shipping_date": "sls_ship_dt",
    "due_date": "sls_due_dt",
    "sales_amount": "sls_sales",
    "quantity": "sls_quantity",
    "price": "sls_price",
}


class Gold(NamedTuple):
    dim_customers: DataFrame
    dim_products: DataFrame
    fact_sales: DataFrame


def customer_rows(customers: DataFrame, demographics: DataFrame, locations: DataFrame) -> DataFrame:
    """CRM customers enriched with ERP birth date, gender and country, not numbered yet.

    Every matching ERP row multiplies the customer's rows.  CRM gender wins
    unless it is 'n/a'; then ERP gender; then 'n/a'.  Country stays NULL
    without a location row.
    """
    demo = demographics.select(F.col("cid").alias("__d_cid"), F.col("bdate"), F.col("gen"))
    loc = locations.select(F.col("cid").alias("__l_cid"), F.col("cntry"))
    joined = keyed_join(customers, demo, "cst_key", "__d_cid", "left")
    joined = keyed_join(joined, loc, "cst_key", "__l_cid", "left")
    return project_rename(joined.withColumn("gender", prefer_source("cst_gndr", "gen")), CUSTOMERS)


def customer_row_counts(customers: DataFrame, demographics: DataFrame, locations: DataFrame) -> DataFrame:
    """``n_rows``, how many rows ``customer_rows`` has for each ``customer_id``, from the keys alone."""
    sides = demographics.select("cid", F.lit(1).alias("side")).unionAll(locations.select("cid", F.lit(2).alias("side")))
    repeated = sides.groupBy("cid", "side").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    times = repeated.groupBy("cid").agg(F.product("n").cast("long").alias("times"))
    joined = customers.select("cst_id", "cst_key").join(times, F.col("cst_key") == F.col("cid"), "left")
    return joined.where("cst_id IS NOT NULL").groupBy(F.col("cst_id").alias("customer_id")).agg(
        F.sum(F.coalesce("times", F.lit(1))).alias("n_rows")
    )


def dim_customers(customers: DataFrame, demographics: DataFrame, locations: DataFrame) -> DataFrame:
    """The customer dimension: ``customer_rows`` numbered by customer id."""
    return assign_surrogate_key(customer_rows(customers, demographics, locations), ["customer_id"], "customer_key")


def product_rows(products: DataFrame, categories: DataFrame) -> DataFrame:
    """Current product versions (no end date) with category attributes, not numbered yet."""
    current = current_rows(products, "prd_end_dt")
    cats = categories.select(
        F.col("id").alias("__cat_id"), F.col("cat"), F.col("subcat"), F.col("maintenance")
    )
    joined = keyed_join(current, cats, "cat_id", "__cat_id", "left")
    return project_rename(joined, PRODUCTS)


def product_row_counts(products: DataFrame, categories: DataFrame) -> DataFrame:
    """``n_rows``, how many rows ``product_rows`` has for each ``product_number``."""
    return product_rows(products, categories).groupBy("product_number").agg(F.count(F.lit(1)).alias("n_rows"))


def dim_products(products: DataFrame, categories: DataFrame) -> DataFrame:
    """The product dimension: ``product_rows`` numbered by start date and product number."""
    return assign_surrogate_key(product_rows(products, categories), ["start_date", "product_number"], "product_key")


def fact_sales(sales: DataFrame, products_dim: DataFrame, customers_dim: DataFrame) -> DataFrame:
    """Each cleansed sales line with product and customer surrogate keys.

    Lines match current product versions whatever their date; several matches
    multiply a line and no match leaves the key NULL.
    """
    prod = products_dim.select(F.col("product_number").alias("__pn"), F.col("product_key"))
    cust = customers_dim.select(F.col("customer_id").alias("__cid"), F.col("customer_key"))
    joined = keyed_join(sales, prod, "sls_prd_key", "__pn", "left", small_rows=known_rows(products_dim))
    joined = keyed_join(joined, cust, "sls_cust_id", "__cid", "left", small_rows=known_rows(customers_dim))
    return project_rename(joined, SALES)


def build_star(
    customers: DataFrame,
    demographics: DataFrame,
    locations: DataFrame,
    products: DataFrame,
    categories: DataFrame,
    sales: DataFrame,
) -> Gold:
    """Both dimensions and the fact, keys consistent within the run."""
    dc = dim_customers(customers, demographics, locations)
    dp = dim_products(products, categories)
    return Gold(dc, dp, fact_sales(sales, dp, dc))


def fact_sales_point_in_time(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Each sales line with the product version valid on its order date.

    One left join whose condition holds the key match and the validity range:
    lines with a NULL order date or no valid version appear once with NULL
    version columns, and several valid versions give one row each.
    """
    versions = products.select(
        F.col("prd_key").alias("__pk"),
        F.col("prd_start_dt").alias("__start"),
        F.col("prd_end_dt").alias("__end"),
        "prd_id",
        "cat_id",
        F.col("prd_cost").alias("cost"),
    )
    lines = sales.select(
        F.col("sls_ord_num").alias("order_number"),
        F.col("sls_prd_key").alias("product_number"),
        F.col("sls_order_dt").alias("order_date"),
        F.col("sls_sales").alias("sales_amount"),
        F.col("sls_quantity").alias("quantity"),
    )
    valid = (F.col("__start") <= F.col("order_date")) & (
        F.col("__end").isNull() | (F.col("order_date") <= F.col("__end"))
    )
    joined = keyed_join(lines, versions, "product_number", "__pk", "left", extra=valid)
    return joined.select(
        "order_number", "product_number", "order_date", "sales_amount", "quantity",
        "prd_id", "cat_id", "cost",
    )
