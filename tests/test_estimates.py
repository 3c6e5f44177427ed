"""Approximations within their error bounds; forecast and clusters against
brute-force computations."""

import datetime as dt
import math

import numpy as np
import pytest

from larkspur import jobs


@pytest.fixture(scope="module")
def folder(data_root):
    return f"{data_root}/sf0.01"


def test_approx_customers_within_bounds(spark, folder):
    exact = {r.order_date: r.total_customers for r in jobs.sales_by_month(spark, folder).collect()}
    sales = {r.order_date: r.total_sales for r in jobs.sales_by_month(spark, folder).collect()}
    approx = jobs.approx_monthly_customers(spark, folder).collect()
    assert {r.order_month for r in approx} == set(exact)
    for r in approx:
        n = exact[r.order_month]
        assert r.total_sales == sales[r.order_month]
        assert abs(r.approx_customers - n) <= (2 if n < 40 else 0.05 * n)


def test_quantiles_within_rank_bounds(spark, folder):
    star_fact = jobs.fact_sales(spark, folder)
    dim = jobs.dim_products(spark, folder)
    joined = star_fact.join(dim.select("product_key", "category"), "product_key", "left")
    amounts = {}
    for r in joined.where("sales_amount IS NOT NULL").select("category", "sales_amount").collect():
        amounts.setdefault(r.category, []).append(r.sales_amount)
    got = jobs.approx_sales_amount_quantiles(spark, folder).collect()
    assert {r.category for r in got} == set(amounts)
    for r in got:
        values = sorted(amounts[r.category])
        n = len(values)
        assert r.order_lines == n
        for q, v in ((0.25, r.p25), (0.5, r.p50), (0.75, r.p75), (0.95, r.p95)):
            lo = max(1, math.floor((q - 0.01) * n))
            hi = min(n, math.ceil((q + 0.01) * n))
            assert v in values[lo - 1 : hi]


def test_forecast_matches_least_squares(spark, folder):
    monthly = {r.order_date: r.total_sales for r in jobs.sales_by_month(spark, folder).collect()}
    first, last = min(monthly), max(monthly)
    months = []
    y, m = first.year, first.month
    while (y, m) <= (last.year, last.month):
        months.append((y, m))
        y, m = (y + 1, 1) if m == 12 else (y, m + 1)
    ys = np.array([float(next((v for k, v in monthly.items() if (k.year, k.month) == ym), 0)) for ym in months])
    t = np.arange(len(ys), dtype=float)
    b, a = np.polyfit(t, ys, 1)
    got = sorted(jobs.monthly_sales_forecast(spark, folder).collect(), key=lambda r: r.order_month)
    assert len(got) == 12
    assert got[0].order_month.day == 1
    for step, r in enumerate(got, start=1):
        assert r.forecast_sales == pytest.approx(a + b * (len(ys) - 1 + step), rel=1e-9, abs=1e-6)


def test_forecast_single_month_is_flat(spark):
    import datetime as dt

    fact = spark.createDataFrame(
        [(dt.date(2024, 3, 5), 10), (dt.date(2024, 3, 9), 30)], "order_date date, sales_amount int"
    )
    from larkspur.plans.estimates import monthly_sales_forecast

    rows = monthly_sales_forecast(fact).collect()
    assert [r.forecast_sales for r in rows] == [40.0] * 12
    assert str(min(r.order_month for r in rows)) == "2024-04-01"
