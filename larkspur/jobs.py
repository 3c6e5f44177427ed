"""Named jobs of the warehouse, one function per job.

Each job takes ``(spark, source_dir)``: it reads the raw extract tables it
needs from ``source_dir`` (``<table>.parquet``), builds the layers it depends
on with Spark and returns a DataFrame.  Jobs that store tables write them
under the shared checkpoint folder the session names, in a folder of their
own per run.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larkspur.operators.keys import known_rows, remember_rows
from larkspur.plans import checks, gold, reports, silver, totals
from larkspur.plans.pipeline import run_all
from larkspur.sources.tables import read_source

AS_OF = silver.DEFAULT_AS_OF


def _raw(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return read_source(spark, source_dir, name)


def _silver(spark: SparkSession, source_dir: str, name: str, as_of: dt.datetime = AS_OF) -> DataFrame:
    return silver.SILVER_TRANSFORMS[name](_raw(spark, source_dir, name), as_of)


def _silver_tables(spark: SparkSession, source_dir: str, *names: str) -> list[DataFrame]:
    return [_silver(spark, source_dir, name) for name in names]


def _customer_row_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    names = ("crm_cust_info", "erp_cust_az12", "erp_loc_a101")
    return gold.customer_row_counts(*_silver_tables(spark, source_dir, *names))


def _dim_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    return gold.dim_customers(*_silver_tables(spark, source_dir, "crm_cust_info", "erp_cust_az12", "erp_loc_a101"))


def _dim_products(spark: SparkSession, source_dir: str) -> DataFrame:
    return gold.dim_products(*_silver_tables(spark, source_dir, "crm_prd_info", "erp_px_cat_g1v2"))


def _star(spark: SparkSession, source_dir: str) -> gold.Gold:
    # The dimensions are independent; building them side by side overlaps
    # their numbering jobs.
    dc, dp = run_all([lambda: _dim_customers(spark, source_dir), lambda: _dim_products(spark, source_dir)])
    fact = gold.fact_sales(_silver(spark, source_dir, "crm_sales_details"), dp, dc)
    return gold.Gold(dc, dp, fact)


def _repeated_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    return totals.repeated_members(_customer_row_counts(spark, source_dir))


def _repeated_products(spark: SparkSession, source_dir: str) -> DataFrame:
    tables = _silver_tables(spark, source_dir, "crm_prd_info", "erp_px_cat_g1v2")
    return totals.repeated_members(gold.product_row_counts(*tables))


def _period_totals(spark: SparkSession, source_dir: str, period: str) -> DataFrame:
    repeated = run_all([lambda: _repeated_customers(spark, source_dir), lambda: _repeated_products(spark, source_dir)])
    return totals.sales_totals(_silver(spark, source_dir, "crm_sales_details"), repeated, period=period)


def _customer_totals(
    spark: SparkSession, source_dir: str, customers: DataFrame | None = None, period: str | None = None, per_order: bool = False
) -> DataFrame:
    """Totals per row of the customer dimension; without ``customers`` its rows get keys only to be counted."""

    def members() -> DataFrame:
        if customers is None:
            return totals.row_keys(_customer_row_counts(spark, source_dir), "customer_key")
        return remember_rows(customers.select("customer_id", "customer_key"), known_rows(customers))

    keyed, repeated = run_all([members, lambda: _repeated_products(spark, source_dir)])
    return totals.sales_totals(_silver(spark, source_dir, "crm_sales_details"), [repeated], keyed, period, per_order)


def _product_totals(spark: SparkSession, source_dir: str, period: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Totals per row of the product dimension, and the dimension."""
    products, repeated = run_all(
        [lambda: _dim_products(spark, source_dir), lambda: _repeated_customers(spark, source_dir)]
    )
    members = remember_rows(products.select("product_number", "product_key"), known_rows(products))
    return totals.sales_totals(_silver(spark, source_dir, "crm_sales_details"), [repeated], members, period), products


# Silver -----------------------------------------------------------------


def clean_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Latest revision per customer id, names trimmed, codes decoded."""
    return _silver(spark, source_dir, "crm_cust_info")


def clean_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Product versions with split keys, standard cost and line, derived end."""
    return _silver(spark, source_dir, "crm_prd_info")


def clean_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales lines with parsed dates and repaired amount and price."""
    return _silver(spark, source_dir, "crm_sales_details")


def clean_demographics(spark: SparkSession, source_dir: str) -> DataFrame:
    """ERP demographics with prefixes stripped, future births nulled."""
    return _silver(spark, source_dir, "erp_cust_az12")


def clean_locations(spark: SparkSession, source_dir: str) -> DataFrame:
    """ERP locations with hyphen-free ids and expanded countries."""
    return _silver(spark, source_dir, "erp_loc_a101")


def clean_categories(spark: SparkSession, source_dir: str) -> DataFrame:
    """The category master, unchanged."""
    return _silver(spark, source_dir, "erp_px_cat_g1v2")


# Gold -------------------------------------------------------------------


def dim_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Gold customer dimension with surrogate keys."""
    return _dim_customers(spark, source_dir)


def dim_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Gold product dimension (current versions) with surrogate keys."""
    return _dim_products(spark, source_dir)


def fact_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Gold sales fact with surrogate keys of the same run's dimensions."""
    return _star(spark, source_dir).fact_sales


def fact_sales_point_in_time(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales lines with the product version valid on their order date."""
    return gold.fact_sales_point_in_time(
        _silver(spark, source_dir, "crm_sales_details"), _silver(spark, source_dir, "crm_prd_info")
    )


# Reports ----------------------------------------------------------------


def sales_by_year_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales, customers and quantity per year and month."""
    return reports.sales_by_year_month(_customer_totals(spark, source_dir, period="month"))


def sales_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales, customers and quantity per month's first day."""
    return reports.sales_by_period(_customer_totals(spark, source_dir, period="month"), "month")


def sales_by_month_label(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales, customers and quantity per 'yyyy-MMM' label, sorted as text."""
    return reports.sales_by_period_label(_customer_totals(spark, source_dir, period="month"))


def cumulative_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Yearly sales with running total and running mean price."""
    return reports.cumulative_sales(_period_totals(spark, source_dir, "year"), "year", "priced_lines")


def cumulative_sales_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly sales with running total and running mean price."""
    return reports.cumulative_sales(_period_totals(spark, source_dir, "month"), "month", "priced_lines")


def running_sales_within_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly sales with a running total restarting each year."""
    return reports.running_sales_within_year(_period_totals(spark, source_dir, "month"))


def product_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Yearly sales per product name against its mean and previous year."""
    sold, products = _product_totals(spark, source_dir, "year")
    return reports.product_performance(sold, products)


def category_contribution(spark: SparkSession, source_dir: str) -> DataFrame:
    """Category sales and their share of all sales."""
    sold, products = _product_totals(spark, source_dir)
    return reports.category_contribution(sold, products)


def product_cost_segments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current products per cost band."""
    return reports.product_cost_segments(_dim_products(spark, source_dir))


def customer_segments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers per VIP / Regular / New segment."""
    return reports.customer_segments(_customer_totals(spark, source_dir), "last_order_date")


def customer_spending(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per customer: spending, first and last order, lifespan, segment."""
    return reports.customer_spending(_customer_totals(spark, source_dir, _dim_customers(spark, source_dir)), "last_order_date")


def top_customers(spark: SparkSession, source_dir: str, k: int = 100) -> DataFrame:
    """The k customers with the largest sales, ties kept."""
    customers = _dim_customers(spark, source_dir)
    return reports.top_customers(_customer_totals(spark, source_dir, customers), customers, k)


def top_products_by_category(spark: SparkSession, source_dir: str, k: int = 5) -> DataFrame:
    """The k best-selling products per category, ties kept."""
    sold, products = _product_totals(spark, source_dir)
    return reports.top_products_by_category(sold, products, k)


def order_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per sales order."""
    return reports.order_summary(_silver(spark, source_dir, "crm_sales_details"))


def sales_by_country_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales per customer country and year."""
    customers = _dim_customers(spark, source_dir)
    return reports.sales_by_country_year(_customer_totals(spark, source_dir, customers, "year"), customers)


def sales_by_category_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales per category, subcategory and month."""
    sold, products = _product_totals(spark, source_dir, "month")
    return reports.sales_by_category_month(sold, products, "order_lines")


def category_yoy_growth(spark: SparkSession, source_dir: str) -> DataFrame:
    """Yearly category sales against the previous year with sales."""
    sold, products = _product_totals(spark, source_dir, "year")
    return reports.category_yoy_growth(sold, products)


def customer_cohorts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Active customers and sales per cohort month and order month."""
    return reports.customer_cohorts(_customer_totals(spark, source_dir, period="month"))


def shipping_delay_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order-to-shipment days per order month."""
    return reports.shipping_delay_by_month(_silver(spark, source_dir, "crm_sales_details"))


def customers_by_country_gender(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer dimension rows per country and gender."""
    return reports.customers_by_country_gender(_dim_customers(spark, source_dir))


def sales_by_product_line_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales per product line and year."""
    sold, products = _product_totals(spark, source_dir, "year")
    return reports.sales_by_product_line_year(sold, products)


def inactive_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers of the dimension without any sales line."""
    return reports.inactive_customers(
        _dim_customers(spark, source_dir), _silver(spark, source_dir, "crm_sales_details")
    )


def unsold_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current products without any sales line."""
    return reports.unsold_products(
        _dim_products(spark, source_dir), _silver(spark, source_dir, "crm_sales_details")
    )


# Data-quality checks ----------------------------------------------------


def _raw_tables(spark: SparkSession, source_dir: str, names=None) -> dict[str, DataFrame]:
    from larkspur.schemas import BRONZE_TABLES

    return {n: _raw(spark, source_dir, n) for n in (names or BRONZE_TABLES)}


def duplicate_dimension_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Natural keys repeated in a gold dimension."""
    return checks.duplicate_dimension_keys(_dim_customers(spark, source_dir), _dim_products(spark, source_dir))


def fact_fanout_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales line groups repeated by the fact's dimension joins."""
    return checks.fact_fanout_lines(
        _silver(spark, source_dir, "crm_sales_details"),
        _dim_products(spark, source_dir),
        _dim_customers(spark, source_dir),
    )


def orphan_sales_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales lines whose customer is unknown to CRM."""
    return checks.orphan_sales_customers(
        _silver(spark, source_dir, "crm_sales_details"), _silver(spark, source_dir, "crm_cust_info")
    )


def orphan_sales_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales lines whose product key matches no product version."""
    return checks.orphan_sales_products(
        _silver(spark, source_dir, "crm_sales_details"), _silver(spark, source_dir, "crm_prd_info")
    )


def orphan_product_categories(spark: SparkSession, source_dir: str) -> DataFrame:
    """Product versions whose category is missing from the master."""
    return checks.orphan_product_categories(
        _silver(spark, source_dir, "crm_prd_info"), _silver(spark, source_dir, "erp_px_cat_g1v2")
    )


def orphan_locations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Location rows whose customer is unknown to CRM."""
    return checks.orphan_locations(
        _silver(spark, source_dir, "erp_loc_a101"), _silver(spark, source_dir, "crm_cust_info")
    )


def sold_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Product versions referenced by at least one sales line."""
    return checks.sold_products(
        _silver(spark, source_dir, "crm_prd_info"), _silver(spark, source_dir, "crm_sales_details")
    )


def untrimmed_values(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw text values with outer spaces, per table and column."""
    return checks.untrimmed_values_report(_raw_tables(spark, source_dir))


def column_value_domains(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct raw values of the coded columns with their counts."""
    return checks.column_value_domains(_raw_tables(spark, source_dir, list(checks.CODED_COLUMNS)))


def customer_revisions(spark: SparkSession, source_dir: str, customer_id: int | None = 11037) -> DataFrame:
    """All raw revisions of one customer id."""
    return checks.customer_revisions(_raw(spark, source_dir, "crm_cust_info"), customer_id)


def column_null_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Row and NULL counts of every raw column."""
    return checks.column_null_counts(_raw_tables(spark, source_dir))


def repaired_sales_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw sales lines whose amount or price cleansing changes."""
    return checks.repaired_sales_lines(_raw(spark, source_dir, "crm_sales_details"))


def invalid_sales_dates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw sales lines with unreadable date integers."""
    return checks.invalid_sales_dates(_raw(spark, source_dir, "crm_sales_details"))


def sales_date_order_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cleansed sales lines with out-of-sequence dates."""
    return checks.sales_date_order_violations(_silver(spark, source_dir, "crm_sales_details"))


def customer_source_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer numbers across CRM and ERP with their coverage."""
    return checks.customer_source_coverage(
        _silver(spark, source_dir, "crm_cust_info"),
        _silver(spark, source_dir, "erp_cust_az12"),
        _silver(spark, source_dir, "erp_loc_a101"),
    )


# Loads ------------------------------------------------------------------


def _warehouse(spark: SparkSession, purpose: str):
    from larkspur.plans.pipeline import Warehouse
    from larkspur.session import scratch_path

    return Warehouse(spark, scratch_path(spark, purpose))


def _bronze_frames(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    from larkspur.schemas import BRONZE_TABLES

    return {n: _raw(spark, source_dir, n) for n in BRONZE_TABLES}


def load_bronze(spark: SparkSession, source_dir: str) -> DataFrame:
    """Full bronze load from the delivered extract lines; per-table counts."""
    from larkspur.plans import pipeline

    wh = _warehouse(spark, "load-bronze")
    return pipeline.load_bronze(spark, _raw(spark, source_dir, "extract_files"), wh.bronze)


def bronze_rejects(spark: SparkSession, source_dir: str) -> DataFrame:
    """The quarantine of delivered lines the bronze load rejects."""
    from larkspur.plans import pipeline

    wh = _warehouse(spark, "bronze-rejects")
    return pipeline.bronze_rejects(spark, _raw(spark, source_dir, "extract_files"), wh.bronze)


def load_silver(spark: SparkSession, source_dir: str, as_of: dt.datetime = AS_OF) -> DataFrame:
    """Full silver load from the given bronze tables; rows written per table."""
    from larkspur.plans import pipeline

    wh = _warehouse(spark, "load-silver")
    return pipeline.load_silver(spark, _bronze_frames(spark, source_dir), wh.silver, as_of)


def load_silver_append(spark: SparkSession, source_dir: str, as_of: dt.datetime = AS_OF) -> DataFrame:
    """Two appending silver loads into empty tables; rows in each table after."""
    from larkspur.plans import pipeline

    from larkspur.sources.tables import recreate_table

    wh = _warehouse(spark, "load-silver-append")
    bronze = _bronze_frames(spark, source_dir)
    for name, schema in pipeline.SILVER_STORED.items():
        recreate_table(wh.silver, name, schema)
    pipeline.load_silver(spark, bronze, wh.silver, as_of, mode="append")
    out = pipeline.load_silver(spark, bronze, wh.silver, as_of, mode="append")
    return out.withColumnRenamed("rows_written", "rows_in_table")


def build_gold(spark: SparkSession, source_dir: str) -> DataFrame:
    """Silver from the given bronze tables, then the stored gold star schema."""
    from larkspur.plans import pipeline
    from larkspur.schemas import SILVER

    wh = _warehouse(spark, "build-gold")
    pipeline.load_silver(spark, _bronze_frames(spark, source_dir), wh.silver)
    return pipeline.build_gold(spark, pipeline.read_layer(wh.silver, SILVER), wh.gold)


def incremental_gold_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """The stored sales fact after delivered files came in, with the keys that members had before."""
    from larkspur.plans import gold_refresh, pipeline
    from larkspur.schemas import SILVER

    wh = _warehouse(spark, "gold-refresh")
    bronze = _bronze_frames(spark, source_dir)
    pipeline.load_silver(spark, bronze, wh.silver)
    pipeline.build_gold(spark, pipeline.read_layer(wh.silver, SILVER), wh.gold)
    return gold_refresh.incremental_gold_refresh(spark, bronze, _raw(spark, source_dir, "extract_files"), wh)


def erase_customers(spark: SparkSession, source_dir: str, customer_ids: tuple[int, ...] = (11037,)) -> DataFrame:
    """Rows of every stored table before and after the customers' data is erased."""
    from larkspur.plans import erasure, pipeline
    from larkspur.schemas import BRONZE, SILVER
    from larkspur.sources.tables import full_refresh

    wh = _warehouse(spark, "erase-customers")
    for name, table in _bronze_frames(spark, source_dir).items():
        full_refresh(table, wh.bronze, name, BRONZE[name])
    pipeline.load_silver(spark, pipeline.read_layer(wh.bronze, BRONZE), wh.silver)
    pipeline.build_gold(spark, pipeline.read_layer(wh.silver, SILVER), wh.gold)
    return erasure.erase_customers(spark, wh, customer_ids)


def publish_gold_views(spark: SparkSession, source_dir: str) -> DataFrame:
    """Gold as lasting views over silver: their size before and after silver is
    reloaded from delivered lines, read by another session than the one that defined them."""
    from larkspur.plans import live_gold, pipeline
    from larkspur.schemas import BRONZE

    wh = _warehouse(spark, "publish-gold-views")
    live_gold.load_published_silver(spark, _bronze_frames(spark, source_dir), wh.silver)
    live_gold.define_gold_views(spark)
    reader = spark.newSession()
    before = live_gold.measure_views(reader).withColumnsRenamed({"n_rows": "rows_before", "sales": "sales_before"})
    pipeline.load_bronze(spark, _raw(spark, source_dir, "extract_files"), wh.bronze)
    live_gold.load_published_silver(spark, pipeline.read_layer(wh.bronze, BRONZE), wh.silver)
    after = live_gold.measure_views(reader).withColumnsRenamed({"n_rows": "rows_after", "sales": "sales_after"})
    both = before.join(after, "view_name").select("view_name", "rows_before", "rows_after", "sales_before", "sales_after")
    return spark.createDataFrame(both.collect(), both.schema)  # three rows, which the caller's session can use


def refresh_warehouse(spark: SparkSession, source_dir: str, as_of: dt.datetime = AS_OF) -> DataFrame:
    """Bronze, silver, gold and the eight reports from the delivered lines."""
    from larkspur.plans import pipeline

    wh = _warehouse(spark, "refresh")
    return pipeline.refresh_warehouse(spark, _raw(spark, source_dir, "extract_files"), wh, as_of)


# Incremental loads ------------------------------------------------------


def upsert_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Silver customers from the full extract merged with delivered revisions."""
    from larkspur.plans import incremental
    from larkspur.session import scratch_path
    from larkspur.sources.tables import TableStore

    store = TableStore(spark, scratch_path(spark, "upsert-customers"))
    return incremental.upsert_customers(
        spark, _raw(spark, source_dir, "crm_cust_info"), _raw(spark, source_dir, "extract_files"), store
    )


def customer_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every version of each customer with the period in which it held."""
    from larkspur.plans import history, incremental

    delivered = incremental.accepted_customer_rows(_raw(spark, source_dir, "extract_files"))
    return history.customer_history(_raw(spark, source_dir, "crm_cust_info"), delivered)


def match_customers(spark: SparkSession, source_dir: str, max_edits: int = 2) -> DataFrame:
    """The person behind each customer id, found by birth date and similar names."""
    from larkspur.plans import people

    return people.match_customers(*_silver_tables(spark, source_dir, "crm_cust_info", "erp_cust_az12"), max_edits)


def incremental_sales_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Silver sales from the full extract plus every delivered sales file once."""
    from larkspur.plans import incremental
    from larkspur.session import scratch_path
    from larkspur.sources.tables import TableStore

    store = TableStore(spark, scratch_path(spark, "incremental-sales"))
    out = incremental.incremental_sales_load(
        spark, _raw(spark, source_dir, "crm_sales_details"), _raw(spark, source_dir, "extract_files"), store
    )
    return out.select(*silver.clean_sales(_raw(spark, source_dir, "crm_sales_details")).columns)


def late_sales_lines(spark: SparkSession, source_dir: str, max_days: int = 30) -> DataFrame:
    """Delivered sales lines ordered more than max_days before delivery."""
    from larkspur.plans import incremental

    return incremental.late_sales_lines(_raw(spark, source_dir, "extract_files"), max_days)


def sales_by_channel_day(spark: SparkSession, source_dir: str, max_days: int = 30) -> DataFrame:
    """Daily sales per delivery channel, with late and re-sent lines."""
    from larkspur.plans import channels
    from larkspur.sources.extracts import lines_of

    crm = lines_of(_raw(spark, source_dir, "extract_files"), channels.SALES).drop("target_table")
    return channels.sales_by_channel_day(crm.unionByName(_raw(spark, source_dir, "channel_files")), max_days)


def sales_as_known(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly sales as known at each month's end, with what late and corrected files changed."""
    from larkspur.plans import channels, restatements
    from larkspur.sources.extracts import lines_of

    crm = lines_of(_raw(spark, source_dir, "extract_files"), channels.SALES).drop("target_table")
    lines = crm.unionByName(_raw(spark, source_dir, "channel_files"))
    return restatements.sales_as_known(_silver(spark, source_dir, "crm_sales_details"), lines)


def customer_monthly_snapshot(spark: SparkSession, source_dir: str, as_of: dt.date = dt.date(2025, 1, 1)) -> DataFrame:
    """Each customer's orders, products and sales of the last twelve months, at every month's end."""
    from larkspur.plans import snapshots

    return snapshots.customer_monthly_snapshot(_silver(spark, source_dir, "crm_sales_details"), as_of)


def margin_bridge(spark: SparkSession, source_dir: str) -> DataFrame:
    """Yearly change of each category's margin by volume, prices, costs and assortment."""
    from larkspur.plans import margins

    return margins.margin_bridge(*_silver_tables(spark, source_dir, "crm_sales_details", "crm_prd_info"))


def products_bought_together(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pairs of products that share orders, with confidence and lift."""
    from larkspur.plans import baskets

    return baskets.products_bought_together(_silver(spark, source_dir, "crm_sales_details"))


# Estimates and learned segments -----------------------------------------


def approx_monthly_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly sales with an approximate distinct customer count."""
    from larkspur.plans import estimates

    return estimates.approx_monthly_customers(_customer_totals(spark, source_dir, period="month"))


def approx_sales_amount_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate line amount quantiles per category."""
    from larkspur.plans import estimates

    products = _dim_products(spark, source_dir)
    amounts = totals.product_amounts(
        _silver(spark, source_dir, "crm_sales_details"), [_repeated_customers(spark, source_dir)], products
    )
    return estimates.approx_sales_amount_quantiles(amounts, products)


def monthly_sales_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    """Twelve-month linear-trend forecast of monthly sales."""
    from larkspur.plans import estimates

    return estimates.monthly_sales_forecast(_period_totals(spark, source_dir, "month"))


def customer_spend_clusters(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers grouped by k-means on spending, orders and lifespan."""
    from larkspur.plans import clusters

    orders = _customer_totals(spark, source_dir, _dim_customers(spark, source_dir), per_order=True)
    return clusters.customer_spend_clusters(orders, last_date="last_order_date")


def predict_repeat_customers(
    spark: SparkSession, source_dir: str, cutoff: dt.date = dt.date(2024, 1, 1), window_days: int = 180
) -> DataFrame:
    """Probability that each customer orders again within the window after the cutoff."""
    from larkspur.plans import predictions

    return predictions.predict_repeat_customers(_silver(spark, source_dir, "crm_sales_details"), cutoff, window_days)


def product_cost_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cost change of each product version against the previous one."""
    return checks.product_cost_changes(_silver(spark, source_dir, "crm_prd_info"))


def layer_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows and sales amounts of customers, products and sales per layer."""
    star = _star(spark, source_dir)
    names = ["crm_cust_info", "crm_prd_info", "crm_sales_details"]
    bronze = {n: _raw(spark, source_dir, n) for n in names}
    silver_tables = {n: _silver(spark, source_dir, n) for n in names}
    gold_tables = {"dim_customers": star.dim_customers, "dim_products": star.dim_products, "fact_sales": star.fact_sales}
    return checks.layer_reconciliation(bronze, silver_tables, gold_tables)


def delivery_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per delivered file: deliveries, first and last arrival, accepted and
    rejected lines of the latest delivery."""
    return checks.delivery_audit(_raw(spark, source_dir, "extract_files"))
