"""Totals by natural key give the same reports as the sales fact itself."""

import pytest

from larkspur.plans import gold, reports, silver, totals
from tests.small_warehouse import RAW, parse_rows
from larkspur.schemas import BRONZE

# Made up so that customer 1 and product R100 each stand in two rows of their dimension.
REPEATED = RAW | {
    "erp_loc_a101": RAW["erp_loc_a101"] + "CU001,France\n",
    "erp_px_cat_g1v2": RAW["erp_px_cat_g1v2"] + "BI_RB,Bikes,Street,Yes\n",
}


@pytest.fixture(scope="module")
def tables(spark):
    raw = {name: spark.createDataFrame(parse_rows(name, text), BRONZE[name]) for name, text in REPEATED.items()}
    return {name: silver.SILVER_TRANSFORMS[name](table, silver.DEFAULT_AS_OF) for name, table in raw.items()}


@pytest.fixture(scope="module")
def star(tables):
    names = ("crm_cust_info", "erp_cust_az12", "erp_loc_a101", "crm_prd_info", "erp_px_cat_g1v2", "crm_sales_details")
    return gold.build_star(*(tables[name] for name in names))


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


@pytest.mark.parametrize("broadcast_rows", [500_000, 0])
def test_reports_over_totals_equal_reports_over_the_fact(tables, star, monkeypatch, broadcast_rows):
    monkeypatch.setattr(totals, "DEFAULT_MAX_BROADCAST_ROWS", broadcast_rows)
    sales, fact = tables["crm_sales_details"], star.fact_sales
    assert fact.count() > sales.count()
    per_customer = gold.customer_row_counts(*(tables[n] for n in ("crm_cust_info", "erp_cust_az12", "erp_loc_a101")))
    customers = totals.repeated_members(per_customer)
    products = totals.repeated_members(gold.product_row_counts(tables["crm_prd_info"], tables["erp_px_cat_g1v2"]))
    keyed = star.dim_customers.select("customer_id", "customer_key")
    counted = totals.row_keys(per_customer, "customer_key")

    monthly = totals.sales_totals(sales, [products], counted, "month")
    assert rows(reports.sales_by_year_month(monthly)) == rows(reports.sales_by_year_month(fact))
    assert rows(reports.customer_cohorts(monthly)) == rows(reports.customer_cohorts(fact))
    ever = totals.sales_totals(sales, [products], keyed)
    assert rows(reports.customer_spending(ever, "last_order_date")) == rows(reports.customer_spending(fact))
    yearly = totals.sales_totals(sales, [customers, products], period="year")
    assert rows(reports.cumulative_sales(yearly, "year", "priced_lines")) == rows(reports.cumulative_sales(fact))
    sold = totals.sales_totals(sales, [customers], star.dim_products.select("product_number", "product_key"), "month")
    want = reports.sales_by_category_month(fact, star.dim_products)
    assert rows(reports.sales_by_category_month(sold, star.dim_products, "order_lines")) == rows(want)
    amounts = totals.product_amounts(sales, [customers], star.dim_products)
    assert rows(amounts) == rows(fact.select("product_key", "sales_amount"))


def test_sales_lines_are_summed_before_any_shuffle(tables, star, monkeypatch):
    """With more customers than can be broadcast, only sums move between tasks."""
    monkeypatch.setattr(totals, "DEFAULT_MAX_BROADCAST_ROWS", 0)
    members = star.dim_customers.select("customer_id", "customer_key")
    monthly = totals.sales_totals(tables["crm_sales_details"], [], members, "month")
    plan = monthly._jdf.queryExecution().executedPlan().toString().splitlines()
    above_lines = plan[: next(i for i, line in enumerate(plan) if "sls_ord_num" in line and "Scan" in line)]
    moves = [i for i, line in enumerate(above_lines) if "Exchange" in line]
    assert moves and any("partial_sum" in line for line in above_lines[moves[-1] :])
