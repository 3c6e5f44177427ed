"""Customers erased from all layers, stored copies included."""

import os

import pytest

from larkspur.plans import erasure, pipeline
from larkspur.schemas import BRONZE, SILVER
from larkspur.sources.tables import full_refresh
from tests.reference import normalized
from tests.small_warehouse import raw_tables


def warehouse(spark, root):
    wh = pipeline.Warehouse(spark, root)
    for name, table in raw_tables(spark).items():
        full_refresh(table, wh.bronze, name, BRONZE[name])
    pipeline.load_silver(spark, pipeline.read_layer(wh.bronze, BRONZE), wh.silver)
    pipeline.build_gold(spark, pipeline.read_layer(wh.silver, SILVER), wh.gold)
    return wh


def stored_text(spark, *roots):
    """All values in all files below ``roots``, as one text."""
    folders = {f for root in roots for f, _, files in os.walk(root) if any(n.endswith(".parquet") for n in files)}
    found = "\n".join(str(r.asDict()) for f in folders for r in spark.read.parquet(f).collect())
    raw = [os.path.join(f, n) for root in roots for f, _, files in os.walk(root) for n in files if n.startswith("part-") and not n.endswith(".parquet")]
    return found + "".join(open(path, "rb").read().decode("latin-1") for path in raw)


def test_no_stored_copy_is_left(spark, scratch):
    checkpoints = spark.sparkContext.getCheckpointDir().removeprefix("file:")
    before = set(os.listdir(checkpoints))
    wh = warehouse(spark, scratch)
    assert "CU001" in stored_text(spark, scratch)
    sizes = {(r.layer, r.table_name): (r.rows_before, r.rows_after) for r in erasure.erase_customers(spark, wh, [1, 12345]).collect()}
    made = [os.path.join(checkpoints, n) for n in set(os.listdir(checkpoints)) - before]
    left = stored_text(spark, scratch, *made)
    assert not [name for name in ("CU001", "CU-001", "Ada", "Lee") if name in left] and "CU002" in left
    # Customer 1 has two revisions, one birth date, one home and two sales.
    assert sizes["bronze", "crm_cust_info"] == (7, 5) and sizes["silver", "crm_cust_info"] == (5, 4)
    assert sizes["bronze", "erp_cust_az12"] == (3, 2) and sizes["bronze", "erp_loc_a101"] == (4, 3)
    assert sizes["gold", "fact_sales"] == (8, 8) and len(sizes) == 15
    orphans = {r.order_number for r in wh.gold.read("fact_sales").where("customer_key IS NULL").collect()}
    assert orphans == {"SO1", "SO2", "SO8"}
    total = spark.newSession().sql("SELECT sum(sales_amount) FROM fact_sales").first()[0]
    assert total == wh.silver.read("crm_sales_details").agg({"sls_sales": "sum"}).first()[0]

    tables = {n: normalized(wh.gold.read(n).collect()) for n in pipeline.GOLD_TABLES}
    again = erasure.erase_customers(spark, wh, [1, 12345]).collect()
    assert all(r.rows_before == r.rows_after for r in again)
    assert tables == {n: normalized(wh.gold.read(n).collect()) for n in pipeline.GOLD_TABLES}


def test_copies_of_other_runs_are_named(spark, scratch):
    warehouse(spark, scratch)
    later = pipeline.Warehouse(spark, scratch)  # as another run would open it
    with pytest.raises(RuntimeError, match="bronze/crm_cust_info/seg-000000001-base"):
        erasure.erase_customers(spark, later, [1])
    assert later.bronze.read("crm_cust_info").where("cst_id = 1").count() == 0
