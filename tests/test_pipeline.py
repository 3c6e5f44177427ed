"""Stored loads: reruns, failures, restarts and incremental deliveries."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from larkspur.plans import incremental, pipeline
from larkspur.schemas import BRONZE_TABLES
from larkspur.sources.tables import TableStore, read_source
from tests.reference import duck_rows, normalized


ALL_SALES = """
SELECT * FROM s_sales UNION ALL BY NAME
SELECT * EXCLUDE (file_name, received_at, line_no, is_latest, is_first) FROM s_delivered_sales WHERE is_latest
"""


def _rows(df):
    return normalized(df.collect())


def test_table_store_failed_refresh_keeps_previous(spark, scratch):
    store = TableStore(spark, scratch)
    store.write(spark.createDataFrame([(1,), (2,)], "x int"), "t")
    bad = spark.createDataFrame([(1,), (0,)], "x int").select((F.lit(10) / F.col("x")).cast("int").alias("x"))
    with pytest.raises(Exception):
        store.write(bad, "t")
    assert sorted(r.x for r in store.read("t").collect()) == [1, 2]
    store.write(spark.createDataFrame([(3,)], "x int"), "t", "append")
    assert sorted(r.x for r in store.read("t").collect()) == [1, 2, 3]
    store.write(spark.createDataFrame([(9,)], "x int"), "t")
    assert [r.x for r in store.read("t").collect()] == [9]


def test_bronze_load_rerun_gives_same_tables(spark, data_root, scratch):
    lines = read_source(spark, f"{data_root}/sf0.001", "extract_files")
    wh = pipeline.Warehouse(spark, scratch)
    first = _rows(pipeline.load_bronze(spark, lines, wh.bronze))
    tables = {t: _rows(wh.bronze.read(t)) for t in BRONZE_TABLES}
    second = _rows(pipeline.load_bronze(spark, lines, wh.bronze))
    assert first == second
    assert tables == {t: _rows(wh.bronze.read(t)) for t in BRONZE_TABLES}


def test_silver_append_doubles_and_refresh_replaces(spark, data_root, scratch):
    folder = f"{data_root}/sf0.001"
    bronze = {t: read_source(spark, folder, t) for t in BRONZE_TABLES}
    wh = pipeline.Warehouse(spark, scratch)
    once = {r.table_name: r.rows_written for r in pipeline.load_silver(spark, bronze, wh.silver).collect()}
    again = {r.table_name: r.rows_written for r in pipeline.load_silver(spark, bronze, wh.silver).collect()}
    assert once == again
    other = pipeline.Warehouse(spark, scratch + "/append")
    pipeline.load_silver(spark, bronze, other.silver, mode="append")
    twice = {r.table_name: r.rows_written for r in pipeline.load_silver(spark, bronze, other.silver, mode="append").collect()}
    assert twice == {k: 2 * v for k, v in once.items()}
    stamps = wh.silver.read("crm_cust_info").select("dwh_create_date").distinct().collect()
    assert [r[0] for r in stamps] == [dt.datetime(2025, 1, 1)]


def test_refresh_resumes_after_a_stop(spark, data_root, scratch, monkeypatch):
    lines = read_source(spark, f"{data_root}/sf0.001", "extract_files")
    full = pipeline.Warehouse(spark, scratch + "/full")
    expected = _rows(pipeline.refresh_warehouse(spark, lines, full))

    stopped = pipeline.Warehouse(spark, scratch + "/stopped")
    real_build = pipeline.build_gold

    def stop(*args, **kwargs):
        raise RuntimeError("stopped")

    monkeypatch.setattr(pipeline, "build_gold", stop)
    with pytest.raises(RuntimeError):
        pipeline.refresh_warehouse(spark, lines, stopped, run_id="r1")
    assert not stopped.gold.exists("fact_sales")
    monkeypatch.setattr(pipeline, "build_gold", real_build)
    resumed = _rows(pipeline.refresh_warehouse(spark, lines, stopped, run_id="r1"))
    assert resumed == expected
    for name in pipeline.REPORTS:
        assert _rows(stopped.report.read(name)) == _rows(full.report.read(name))


def test_incremental_sales_in_chunks_equals_one_run(spark, data_root, scratch):
    folder = f"{data_root}/sf0.001"
    raw = read_source(spark, folder, "crm_sales_details")
    lines = read_source(spark, folder, "extract_files")
    chunked = TableStore(spark, scratch + "/chunked")
    incremental.init_sales(raw, chunked)
    # Stop after two chunks, then resume until nothing is pending.
    incremental.load_sales_deliveries(lines, chunked, max_deliveries=7)
    incremental.load_sales_deliveries(lines, chunked, max_deliveries=7)
    got = _rows(incremental.incremental_sales_load(spark, raw, lines, chunked, max_deliveries=25))
    want = normalized(duck_rows(folder, ALL_SALES))
    assert got == want
    again = _rows(incremental.incremental_sales_load(spark, raw, lines, chunked))
    assert again == want


def test_bronze_load_without_lines_counts_zeros(spark, scratch):
    none = spark.createDataFrame([], "file_name string, received_at timestamp_ntz, line_no long, line string")
    counts = pipeline.load_bronze(spark, none, TableStore(spark, scratch + "/bronze")).collect()
    assert len(counts) == 6 and all(tuple(r)[1:] == (0, 0, 0) for r in counts)


def test_line_with_two_carriage_returns_is_rejected(spark):
    from larkspur.sources.extracts import parse_lines

    # A made-up sales line: one carriage return is an ending, the second is content.
    good = "SO1,P,7,20240701,20240702,20240703,10,1,10"
    lines = spark.createDataFrame(
        [("landing/sales_details_00.csv", 2, good + "\r"), ("landing/sales_details_00.csv", 3, good + "\r\r")],
        "file_name string, line_no long, line string",
    ).selectExpr("file_name", "timestamp_ntz'2024-07-03 00:00:00' AS received_at", "line_no", "line")
    got = {r.line_no: r.reason for r in parse_lines(lines).collect()}
    assert got[2] is None and got[3] is not None


def _gold_rows(spark):
    """Order lines with the customer number that the published star gives them."""
    sql = "SELECT order_number, customer_number, sales_amount FROM fact_sales JOIN dim_customers USING (customer_key)"
    return _rows(spark.newSession().sql(sql))


def test_gold_switches_at_once_and_is_read_by_name(spark, data_root, scratch, monkeypatch):
    silver = pipeline._silver_frames({t: read_source(spark, f"{data_root}/sf0.001", t) for t in BRONZE_TABLES}, dt.datetime(2025, 1, 1))
    store = TableStore(spark, scratch)
    pipeline.build_gold(spark, silver, store)
    before, customers = _gold_rows(spark), _rows(store.read("dim_customers"))
    assert before

    def stop(*args):
        raise RuntimeError("stopped")

    # Without half of the customers all keys change; the stop comes before the fact.
    fewer = silver | {"crm_cust_info": silver["crm_cust_info"].where("cst_id % 2 = 0")}
    with monkeypatch.context() as patch:
        patch.setattr(pipeline.gold, "fact_sales", stop)
        with pytest.raises(RuntimeError):
            pipeline.build_gold(spark, fewer, store)
    assert _rows(store.read("dim_customers")) == customers
    assert _gold_rows(spark) == before
    pipeline.build_gold(spark, fewer, store)
    assert _rows(store.read("dim_customers")) != customers
    after = _gold_rows(spark)
    assert after and set(map(str, after)) < set(map(str, before))


def test_repeated_load_records_rejects_once(spark, scratch):
    """The delivered lines are made up for the test."""
    from larkspur.schemas import EXTRACT_LINES

    header = "cst_id,cst_key,cst_firstname,cst_lastname,cst_material_status,cst_gndr,cst_create_date"
    name, received = "in/crm/d1/cust_info_00.csv", dt.datetime(2024, 7, 1)
    rows = [(name, received, 1, header), (name, received, 2, "x,CS1,Ann,Lee,M,F,2024-07-01")]
    lines, store = spark.createDataFrame(rows, EXTRACT_LINES), TableStore(spark, f"{scratch}/store")
    for _ in range(2):
        incremental.accepted_customer_rows(lines, store)
    assert [r.line_no for r in store.read(incremental.REJECTS).collect()] == [2]
