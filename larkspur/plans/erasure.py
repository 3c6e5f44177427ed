"""Erase customers' personal data from every stored layer; their sales stay in the totals."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larkspur.functions.cleanse import remove_separator, strip_prefix
from larkspur.operators.joins import keyed_join
from larkspur.plans import silver
from larkspur.plans.pipeline import GOLD_TABLES, Warehouse, build_gold, load_silver, read_layer, run_all
from larkspur.schemas import BRONZE, BRONZE_TABLES, SILVER
from larkspur.sources.tables import full_refresh


def without_customers(bronze: dict[str, DataFrame], customer_ids: Sequence[int]) -> dict[str, DataFrame]:
    """The bronze tables that hold customer data, without that of ``customer_ids``.

    A customer's numbers are all that any of its revisions carries.  Sales lines only lose their customer id.
    """
    ids = [int(i) for i in customer_ids]
    customers, sales = bronze["crm_cust_info"], bronze["crm_sales_details"]
    erased = F.coalesce(F.col("cst_id").isin(ids), F.lit(False))
    numbers = customers.where(erased & F.col("cst_key").isNotNull()).select(F.col("cst_key").alias("number")).distinct()

    def unmatched(table: DataFrame, number) -> DataFrame:
        kept = keyed_join(table.withColumn("own_number", number), numbers, "own_number", "number", "left_anti")
        return kept.drop("own_number")

    return {
        "erp_cust_az12": unmatched(bronze["erp_cust_az12"], strip_prefix("cid")),
        "erp_loc_a101": unmatched(bronze["erp_loc_a101"], remove_separator("cid")),
        "crm_sales_details": sales.withColumn("sls_cust_id", F.when(~F.col("sls_cust_id").isin(ids), F.col("sls_cust_id"))),
        "crm_cust_info": customers.where(~erased),
    }


def erase_customers(
    spark: SparkSession, warehouse: Warehouse, customer_ids: Sequence[int], as_of: dt.datetime = silver.DEFAULT_AS_OF
) -> DataFrame:
    """Erase ``customer_ids`` in bronze, rebuild silver and gold, and delete all replaced copies.

    Unknown ids change nothing, and erasing again is the same as once; that also
    completes a run that stopped half way.  Returns ``layer``, ``table_name``, ``rows_before``
    and ``rows_after`` of every stored table.  Raises ``RuntimeError``, after all else is done,
    if copies that another run has written still hold the data, and names their folders.
    """
    stores = {"bronze": warehouse.bronze, "silver": warehouse.silver, "gold": warehouse.gold}
    tables = [(layer, name) for layer in stores for name in (GOLD_TABLES if layer == "gold" else BRONZE_TABLES)]

    def sizes() -> list[int]:
        return run_all([lambda s=stores[layer], n=name: s.count(n) for layer, name in tables])

    before = sizes()
    # Customers come last: a run that stops before has their numbers still to find the other rows by.
    for name, table in without_customers(read_layer(warehouse.bronze, BRONZE), customer_ids).items():
        full_refresh(table, warehouse.bronze, name, BRONZE[name])
    load_silver(spark, read_layer(warehouse.bronze, BRONZE), warehouse.silver, as_of)
    build_gold(spark, read_layer(warehouse.silver, SILVER), warehouse.gold)
    remaining = [path for layer, name in tables for path in stores[layer].drop_replaced(name)]
    if remaining:
        raise RuntimeError(f"older copies still hold erased data; delete these folders: {', '.join(remaining)}")
    rows = [(*table, *counts) for table, *counts in zip(tables, before, sizes(), strict=True)]
    return spark.createDataFrame(rows, "layer string, table_name string, rows_before bigint, rows_after bigint")
