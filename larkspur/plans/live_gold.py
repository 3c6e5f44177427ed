"""The gold star as views that compute it from silver whenever they are read.

Silver is published through one switch (see ``larkspur.sources.published``).  The
gold views are defined once and take their rows from the published names, so they
follow every later load of silver, for all sessions, and a query always sees
one load.  Use them where freshness counts more than speed; ``pipeline.build_gold``
stores the star for frequent reading.

A view cannot store an intermediate numbering, so surrogate keys are counted in
two steps: rows are numbered inside blocks of neighbouring sort values, and the
number of rows before each block is added.  No task sorts a whole dimension.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larkspur.plans import gold, silver
from larkspur.plans.pipeline import load_silver
from larkspur.schemas import BRONZE_TABLES, GOLD
from larkspur.sources.published import publish_tables
from larkspur.sources.tables import TableStore

#: Customer ids in one block of the numbering.
BLOCK_IDS = 100_000


def _select(columns: dict[str, str]) -> str:
    return ", ".join(f"{source} AS {name}" for name, source in columns.items())


#: As in ``larkspur.functions.cleanse.prefer_source``.
_GENDER = "COALESCE(NULLIF(cst_gndr, 'n/a'), gen, 'n/a')"
_CUSTOMERS = f"""
SELECT {_select(gold.CUSTOMERS | {"gender": _GENDER})} FROM silver_crm_cust_info
LEFT JOIN (SELECT cid AS born, bdate, gen FROM silver_erp_cust_az12) ON born = cst_key
LEFT JOIN (SELECT cid AS lives, cntry FROM silver_erp_loc_a101) ON lives = cst_key
"""
_PRODUCTS = f"""
SELECT {_select(gold.PRODUCTS)} FROM (SELECT * FROM silver_crm_prd_info WHERE prd_end_dt IS NULL)
LEFT JOIN silver_erp_px_cat_g1v2 ON id = cat_id
"""
_SALES = f"""
SELECT {_select(gold.SALES)} FROM silver_crm_sales_details
LEFT JOIN (SELECT product_key, product_number FROM dim_products) ON product_number = sls_prd_key
LEFT JOIN (SELECT customer_key, customer_id FROM dim_customers) ON customer_id = sls_cust_id
"""


def _numbered(rows: str, columns: Sequence[str], order: Sequence[str], block: str) -> str:
    """SQL that puts the row number in order of ``order``, then of all other columns, before ``rows``.

    ``block`` is an expression that never falls along that order.
    """
    key, *attributes = columns
    ranking = ", ".join(f"{c} ASC NULLS FIRST" for c in [*order, *[a for a in attributes if a not in order]])
    return f"""
WITH members AS (SELECT *, {block} AS block FROM ({rows})),
blocks AS (
    SELECT block AS at, SUM(n) OVER (ORDER BY block ASC NULLS FIRST) - n AS earlier
    FROM (SELECT block, COUNT(*) AS n FROM members GROUP BY block)
)
SELECT earlier + ROW_NUMBER() OVER (PARTITION BY block ORDER BY {ranking}) AS {key}, {', '.join(attributes)}
FROM members JOIN blocks ON block <=> at"""


def define_gold_views(spark: SparkSession) -> None:
    """Define ``dim_customers``, ``dim_products`` and ``fact_sales`` over published silver."""
    customers, products = GOLD["dim_customers"].names, GOLD["dim_products"].names
    views = {
        "dim_customers": _numbered(_CUSTOMERS, customers, ["customer_id"], f"FLOOR(customer_id / {BLOCK_IDS})"),
        "dim_products": _numbered(_PRODUCTS, products, ["start_date", "product_number"], "start_date"),
        "fact_sales": _SALES,
    }
    for name, text in views.items():
        spark.sql(f"CREATE OR REPLACE VIEW {name} AS {text}")


def load_published_silver(
    spark: SparkSession, bronze: dict[str, DataFrame], store: TableStore, as_of: dt.datetime = silver.DEFAULT_AS_OF
) -> None:
    """Replace silver from ``bronze`` and show all six tables to readers at once, as ``silver_<table>``."""
    load_silver(spark, bronze, store, as_of)
    paths = {name: [segment.path for segment in store.live_segments(name)] for name in BRONZE_TABLES}
    publish_tables(spark, "silver_release", paths, prefix="silver_")


def measure_views(spark: SparkSession) -> DataFrame:
    """``view_name``, ``n_rows`` and ``sales`` (null for dimensions) of the gold views, read by name."""
    sizes = [spark.table(n).agg(F.count("*").alias("n_rows"), F.lit(None).cast("long").alias("sales")) for n in ("dim_customers", "dim_products")]
    sizes.append(spark.table("fact_sales").agg(F.count("*").alias("n_rows"), F.sum("sales_amount").alias("sales")))
    rows = [(name, *size.first()) for name, size in zip(("dim_customers", "dim_products", "fact_sales"), sizes, strict=True)]
    return spark.createDataFrame(rows, "view_name string, n_rows bigint, sales bigint")
