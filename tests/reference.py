"""Run the reference SQL of a job with DuckDB over the raw and cleansed tables of a folder."""

from __future__ import annotations

import datetime as dt
import decimal
from collections import Counter
from functools import lru_cache

import duckdb

from larkspur.plans.sql import with_layers
from tests.gold_rules import gold_tables
from tests.silver_rules import clean_sales, silver_tables

RAW_TABLES = (
    "crm_cust_info",
    "crm_prd_info",
    "crm_sales_details",
    "erp_cust_az12",
    "erp_loc_a101",
    "erp_px_cat_g1v2",
    "extract_files",
)


@lru_cache(maxsize=4)
def star_tables(folder: str) -> dict:
    return gold_tables(silver_tables(folder))


def duck_rows(folder: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    for t in RAW_TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    for name, rows in (silver_tables(folder) | star_tables(folder)).items():
        con.register(name, rows)
    if "s_delivered_sales" in sql:
        con.register("s_delivered_sales", clean_sales(con.sql(with_layers("SELECT * FROM e_sales_rows")).to_arrow_table()))
    return con.sql(sql).fetchall()


def _norm(v):
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    return v


def normalized(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in rows)


def diff(spark_rows, sql_rows, limit: int = 5) -> str:
    a, b = normalized(spark_rows), normalized(sql_rows)
    only_spark = list((a - b).items())[:limit]
    only_sql = list((b - a).items())[:limit]
    return f"only in Spark: {only_spark}\nonly in SQL: {only_sql}"
