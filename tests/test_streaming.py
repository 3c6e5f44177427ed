"""Streaming ingestion over a landing folder of delivered files.

All delivery lines below are made up for the tests.
"""

import datetime as dt
import os

import pytest


from larkspur.schemas import EXTRACT_LINES
from larkspur.sources.tables import TableStore
from larkspur.streaming import sales

HEADER = "sls_ord_num,sls_prd_key,sls_cust_id,sls_order_dt,sls_ship_dt,sls_due_dt,sls_sales,sls_quantity,sls_price"

DELIVERIES = [
    ("in/crm/d1/sales_details_00.csv", dt.datetime(2024, 7, 1, 5), [
        "SO1,P1,7,20240629,20240706,20240711,20,2,10",
        "SO1,P2,7,20240630,20240707,20240712,,1,5\r",
        "SO2,P1,8,2024063,20240707,20240712,10,1,10",
        "SO3,P9,x,20240630,20240707,20240712,10,1,10",
    ]),
    ("in/crm/d2/sales_details_00.csv", dt.datetime(2024, 7, 2, 5), [
        "SO4,P1,7,20240701,20240708,20240713,30,3,10",
        "SO5,P3,,20240501,20240508,20240513,5,1,5",
        "SO5,P3,,20240501,20240508,20240513,5,1,5",
    ]),
    ("in/crm/d3/cust_info_00.csv", dt.datetime(2024, 7, 2, 6), ["1,CS1,A,B,M,F,2024-07-01"]),
    # The first file delivered again with the same content.
    ("in/crm/d1/sales_details_00.csv", dt.datetime(2024, 7, 3, 5), [
        "SO1,P1,7,20240629,20240706,20240711,20,2,10",
        "SO1,P2,7,20240630,20240707,20240712,,1,5\r",
        "SO2,P1,8,2024063,20240707,20240712,10,1,10",
        "SO3,P9,x,20240630,20240707,20240712,10,1,10",
    ]),
    ("in/crm/d4/sales_details_00.csv", dt.datetime(2024, 7, 4, 5), [
        "SO6,P2,9,20240703,20240710,20240715,7,1,7",
        "SO7,P2,9,20240601,20240608,20240613,7,1,7",
    ]),
]


def stage(spark, folder, deliveries, first_seq=0):
    for seq, (name, received, body) in enumerate(deliveries, start=first_seq):
        rows = [(name, received, 1, HEADER)] + [(name, received, i + 2, line) for i, line in enumerate(body)]
        path = f"{folder}/delivery={seq:04d}"
        spark.createDataFrame(rows, EXTRACT_LINES).coalesce(1).write.parquet(path)
        for f in os.listdir(path):
            os.utime(f"{path}/{f}", (1_700_000_000 + seq, 1_700_000_000 + seq))


def expected_ingest():
    """Accepted, cleansed sales lines, each (file, line number) once."""
    return {
        ("in/crm/d1/sales_details_00.csv", 2, "SO1", 7, dt.date(2024, 6, 29), 20, 10),
        ("in/crm/d1/sales_details_00.csv", 3, "SO1", 7, dt.date(2024, 6, 30), 5, 5),
        ("in/crm/d1/sales_details_00.csv", 4, "SO2", 8, None, 10, 10),
        ("in/crm/d2/sales_details_00.csv", 2, "SO4", 7, dt.date(2024, 7, 1), 30, 10),
        ("in/crm/d2/sales_details_00.csv", 3, "SO5", None, dt.date(2024, 5, 1), 5, 5),
        ("in/crm/d2/sales_details_00.csv", 4, "SO5", None, dt.date(2024, 5, 1), 5, 5),
        ("in/crm/d4/sales_details_00.csv", 2, "SO6", 9, dt.date(2024, 7, 3), 7, 7),
        ("in/crm/d4/sales_details_00.csv", 3, "SO7", 9, dt.date(2024, 6, 1), 7, 7),
    }


def ingested(store):
    return {
        (r.file_name, r.line_no, r.sls_ord_num, r.sls_cust_id, r.sls_order_dt, r.sls_sales, r.sls_price)
        for r in sales.ingested_sales(store).collect()
    }


def test_ingest_survives_restart_and_resends(spark, scratch):
    landing, store, ckpt = f"{scratch}/landing", TableStore(spark, f"{scratch}/store"), f"{scratch}/ckpt"
    stage(spark, landing, DELIVERIES[:2])
    sales.start_sales_ingest(spark, landing, store, ckpt, max_files_per_trigger=1).awaitTermination()
    # The query stops; more files arrive; it restarts from its checkpoint.
    stage(spark, landing, DELIVERIES[2:], first_seq=2)
    sales.start_sales_ingest(spark, landing, store, ckpt, max_files_per_trigger=1).awaitTermination()
    rows = sales.ingested_sales(store).collect()
    assert len(rows) == len(expected_ingest())
    assert ingested(store) == expected_ingest()
    rejects = store.read(sales.REJECTS).select("line_no", "reason").collect()
    assert sorted((r.line_no, r.reason) for r in rejects) == [(5, "bad_integer")]
    totals = {r.order_month: r for r in sales.stored_monthly_totals(store).collect()}
    assert set(totals) == {dt.date(2024, 5, 1), dt.date(2024, 6, 1), dt.date(2024, 7, 1)}
    june = totals[dt.date(2024, 6, 1)]
    assert (june.total_sales, june.total_quantity, june.total_customers, june.order_lines) == (32, 4, 2, 3)
    may = totals[dt.date(2024, 5, 1)]
    assert (may.total_sales, may.total_customers, may.order_lines) == (10, 0, 2)


def test_batches_rewrite_only_their_own_months(spark, scratch):
    store = TableStore(spark, f"{scratch}/store")
    sink = sales.SalesIngest(store)
    months = {}
    # Made-up orders, with ids on both sides of a bitmap's range and below zero.
    for batch_id, (month, ids) in enumerate([("05", [1, 32768, 32769]), ("06", [1, -7]), ("05", [1, 32769, 10**12, 0])]):
        lines = [f"SO{i},P1,{i},2024{month}03,20240706,20240711,10,1,10" for i in ids]
        rows = [(f"d{batch_id}/sales_details_00.csv", dt.datetime(2024, 7, 1), n, line) for n, line in enumerate([HEADER, *lines], 1)]
        sink(spark.createDataFrame(rows, EXTRACT_LINES), batch_id)
        written = store.read(sales.MONTHS).where(f"batch_id = {batch_id}").select("order_month").distinct().collect()
        assert [r.order_month.month for r in written] == [int(month)]
        months.setdefault(int(month), []).extend(ids)
    got = {r.order_month.month: (r.total_customers, r.order_lines, r.total_sales) for r in sales.stored_monthly_totals(store).collect()}
    assert got == {m: (len(set(ids)), len(ids), 10 * len(ids)) for m, ids in months.items()}


def test_replayed_batch_adds_nothing(spark, scratch):
    landing, store = f"{scratch}/landing", TableStore(spark, f"{scratch}/store")
    stage(spark, landing, DELIVERIES[:2])
    batch = spark.read.schema(EXTRACT_LINES).option("recursiveFileLookup", "true").parquet(landing)
    sink = sales.SalesIngest(store)
    sink(batch, 0)
    sink(batch, 0)
    sink(batch, 1)
    assert len(sales.ingested_sales(store).collect()) == 6


@pytest.mark.parametrize("files", [1, None])
def test_corrected_line_is_taken(spark, scratch, files):
    """A rejected line counts once it is delivered again in good order, in the same batch or a later one."""
    landing, store, ckpt = f"{scratch}/landing", TableStore(spark, f"{scratch}/store"), f"{scratch}/ckpt"
    name = "in/crm/d1/sales_details_00.csv"
    bad, good, changed = (f"SO1,P1,{customer},20240629,20240706,20240711,20,2,10" for customer in ("x", 7, 8))
    stage(spark, landing, [(name, dt.datetime(2024, 7, day), [line]) for day, line in enumerate((bad, bad, good, changed, bad), 1)])
    sales.start_sales_ingest(spark, landing, store, ckpt, max_files_per_trigger=files).awaitTermination()
    assert [(r.line_no, r.sls_cust_id) for r in sales.ingested_sales(store).collect()] == [(2, 7)]
    assert [r.line for r in store.read(sales.REJECTS).collect()] == [bad]


@pytest.mark.parametrize("files", [1, None])
def test_daily_sales_close_after_the_allowance(spark, scratch, files):
    landing, store, ckpt = f"{scratch}/landing", TableStore(spark, f"{scratch}/store"), f"{scratch}/ckpt"
    days = [f"SO{d},P1,1,202407{d:02d},202407{d:02d},202407{d:02d},{d},1,{d}" for d in (1, 2, 3, 4)]
    again = ["SOM,P1,1,20240702,20240702,20240702,100,1,100", "SOL,P1,1,20240701,20240701,20240701,1000,1,1000"]
    stage(spark, landing, [
        ("in/crm/a/sales_details_00.csv", dt.datetime(2024, 7, 5), days),
        ("in/crm/b/sales_details_00.csv", dt.datetime(2024, 7, 7, 23), again),
        ("in/crm/c/sales_details_00.csv", dt.datetime(2024, 7, 9), []),
    ])
    sales.start_daily_sales(spark, landing, store, ckpt, lateness_days=5, max_files_per_trigger=files).awaitTermination()
    # A day takes lines for five days after its end: 07-01 until 07-06 is over, 07-02 until 07-07 is.
    got = {r.order_date.day: r.total_sales for r in sales.closed_daily_sales(store, lateness_days=5).collect()}
    assert got == {1: 1, 2: 102, 3: 3}
    assert [r.sls_ord_num for r in sales.late_lines(store).collect()] == ["SOL"]


def test_customer_upserts_replay_and_quarantine(spark, scratch):
    from larkspur.plans.incremental import current_customers
    from larkspur.streaming import customers

    header = "cst_id,cst_key,cst_firstname,cst_lastname,cst_material_status,cst_gndr,cst_create_date"
    landing, store = f"{scratch}/landing", TableStore(spark, f"{scratch}/store")
    rows = [
        ("in/crm/d1/cust_info_00.csv", dt.datetime(2024, 7, 1), 1, header),
        ("in/crm/d1/cust_info_00.csv", dt.datetime(2024, 7, 1), 2, "1,CS1, Ann ,Lee,m,f,2024-07-01"),
        ("in/crm/d1/cust_info_00.csv", dt.datetime(2024, 7, 1), 3, "2,CS2,Bo,Kim,S,M,2024/07/01"),
    ]
    batch = spark.createDataFrame(rows, EXTRACT_LINES)
    seed = spark.createDataFrame([(1, "CS1", "Old", "Lee", "S", "F", dt.date(2020, 1, 1))],
                                 "cst_id bigint, cst_key string, cst_firstname string, cst_lastname string, "
                                 "cst_material_status string, cst_gndr string, cst_create_date date")
    from larkspur.plans.incremental import init_customers

    init_customers(seed, store)
    sink = customers.CustomerUpserts(store)
    sink(batch, 0)
    sink(batch, 0)
    got = [tuple(r) for r in current_customers(store).collect()]
    assert got == [(1, "CS1", "Ann", "Lee", "Married", "Female", dt.date(2024, 7, 1))]
    quarantined = customers.quarantined_customer_lines(store).collect()
    assert [(r.line_no, r.reason) for r in quarantined] == [(3, "bad_date")]


def test_taken_lines_are_stored_in_blocks(spark, scratch):
    """A delivery of many lines takes few rows, and none of its lines counts again later."""
    store = TableStore(spark, f"{scratch}/store")
    sink = sales.SalesIngest(store)
    lines = [f"SO{i},P1,{i},20240629,20240706,20240711,20,2,10" for i in range(200)]
    lines[62] = lines[62].replace(",62,", ",x,")  # line 64 of the file, corrected later
    for batch_id in range(3):
        rows = [("d/sales_details_00.csv", dt.datetime(2024, 7, 1 + batch_id), n, line) for n, line in enumerate([HEADER, *lines], 1)]
        sink(spark.createDataFrame(rows, EXTRACT_LINES), batch_id)
        assert sales.ingested_sales(store).count() == (200 if batch_id else 199)
        lines[62] = "SO62,P1,62,20240629,20240706,20240711,20,2,10"
    assert store.read(sales.TAKEN).count() <= 5


def test_small_batches_do_not_rewrite_customers(spark, scratch):
    from larkspur.plans import incremental
    from larkspur.streaming import customers

    store = TableStore(spark, f"{scratch}/store")
    shape = "cst_id bigint, cst_key string, cst_firstname string, cst_lastname string, cst_material_status string, cst_gndr string, cst_create_date date"
    incremental.init_customers(spark.createDataFrame([(i, f"CS{i}", "Old", "Lee", "S", "F", dt.date(2020, 1, 1)) for i in range(6)], shape), store)
    before = store.partition_folders(incremental.CUSTOMER_STATE)
    sink = customers.CustomerUpserts(store)

    def send(batch_id, ids):
        name, at = f"d{batch_id}/cust_info_00.csv", dt.datetime(2024, 7, 1)
        rows = [(name, at, n, f"{i},CS{i},New{batch_id},Lee,S,F,2024-07-0{batch_id + 1}") for n, i in enumerate(ids, 2)]
        sink(spark.createDataFrame(rows, EXTRACT_LINES), batch_id)
        return {r.cst_id: r.cst_firstname for r in incremental.current_customers(store).collect()}

    old = dict.fromkeys(range(6), "Old")
    assert send(0, [1, 7]) == old | {1: "New0", 7: "New0"}
    assert send(1, [1, 2]) == old | {1: "New1", 2: "New1", 7: "New0"}
    assert store.partition_folders(incremental.CUSTOMER_STATE) == before
    assert send(2, [3, 4]) == old | {1: "New1", 2: "New1", 3: "New2", 4: "New2", 7: "New0"}
    assert store.partition_folders(incremental.CUSTOMER_STATE) != before and store.count(incremental.CUSTOMER_CHANGES) == 0
