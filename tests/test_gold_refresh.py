"""Gold refreshes that keep surrogate keys."""

import datetime as dt
from collections import defaultdict

from larkspur.operators.keys import assign_surrogate_key
from larkspur.plans import gold_refresh, pipeline, silver
from larkspur.schemas import BRONZE_TABLES, GOLD, SILVER
from larkspur.sources.extracts import current_lines, parse_lines, typed_rows
from larkspur.sources.tables import read_source
from tests.reference import normalized
from tests.small_warehouse import raw_tables


def test_keys_by_hand(spark):
    columns = "member long, name string"
    former = spark.createDataFrame([(1, None, "z"), (2, 10, "a"), (5, 10, "b"), (3, 20, "c")], f"key long, {columns}")
    rows = [(None, "z"), (None, "y"), (10, "a"), (10, "b"), (10, "n"), (30, "new")]
    fresh = assign_surrogate_key(spark.createDataFrame(rows, columns), ["member"], "key")
    got = gold_refresh.keep_keys(fresh, former, "key", "member", 9).collect()
    # Member 20 is gone and its key 3 stays unused.
    assert sorted(map(tuple, got)) == [(1, None, "y"), (2, 10, "a"), (5, 10, "b"), (10, None, "z"), (11, 10, "n"), (12, 30, "new")]


def lines(spark, *deliveries):
    """Made-up files: (name, day of arrival, data lines)."""
    rows = [
        (name, dt.datetime(2024, 7, day), n, line)
        for name, day, data in deliveries
        for n, line in enumerate(["header", *data], 1)
    ]
    return spark.createDataFrame(rows, "file_name string, received_at timestamp_ntz, line_no long, line string")


def test_members_keep_keys_over_several_refreshes(spark, scratch):
    bronze = raw_tables(spark)
    wh = pipeline.Warehouse(spark, scratch)
    pipeline.load_silver(spark, bronze, wh.silver)
    pipeline.build_gold(spark, pipeline.read_layer(wh.silver, SILVER), wh.gold)

    def keys():
        return {r.customer_id: r.customer_key for r in wh.gold.read("dim_customers").collect()}

    first = keys()
    customers = ("a/cust_info.csv", 1, ["0,CU000,Al,Ace,S,M,2024-07-01", "9,CU009,Jo,Fox,S,M,2024-07-01"])
    sold = ("a/sales_details_00.csv", 1, ["SO9,R100,0,20240701,20240702,20240703,10,1,10"])
    fact = gold_refresh.incremental_gold_refresh(spark, bronze, lines(spark, customers, sold), wh)
    second = keys()
    assert second == first | {0: len(first) + 1, 9: len(first) + 2}
    assert [r.customer_key for r in fact.where("order_number = 'SO9'").collect()] == [second[0]]

    # Nothing new: nothing is written.
    segments = [wh.gold.live_segments(n) for n in GOLD]
    gold_refresh.incremental_gold_refresh(spark, bronze, lines(spark, customers, sold), wh)
    assert segments == [wh.gold.live_segments(n) for n in GOLD]

    # The file comes again without customer 9, whose key is never given to another one.
    again = ("a/cust_info.csv", 2, ["0,CU000,Al,Ace,S,M,2024-07-01", "5,CU005,Zed,Zoe,S,M,2024-07-02"])
    gold_refresh.incremental_gold_refresh(spark, bronze, lines(spark, customers, sold, again), wh)
    assert keys() == first | {0: len(first) + 1, 5: len(first) + 3}
    assert {r.customer_id: r.customer_key for r in spark.newSession().table("dim_customers").collect()} == keys()


def test_a_stopped_refresh_is_made_up_for(spark, scratch, monkeypatch):
    bronze = raw_tables(spark)
    wh = pipeline.Warehouse(spark, scratch)
    pipeline.load_silver(spark, bronze, wh.silver)
    pipeline.build_gold(spark, pipeline.read_layer(wh.silver, SILVER), wh.gold)
    delivered = lines(spark, ("a/cust_info.csv", 1, ["9,CU009,Jo,Fox,S,M,2024-07-01"]))
    with monkeypatch.context() as patched:
        patched.setattr(gold_refresh, "load_silver", lambda *a: 1 / 0)
        try:
            gold_refresh.incremental_gold_refresh(spark, bronze, delivered, wh)
        except ZeroDivisionError:
            pass
    gold_refresh.incremental_gold_refresh(spark, bronze, delivered, wh)
    assert wh.gold.read("dim_customers").where("customer_id = 9").count() == 1


def test_rows_are_those_of_a_star_built_anew(spark, data_root, scratch):
    folder = f"{data_root}/sf0.001"
    bronze = {t: read_source(spark, folder, t) for t in BRONZE_TABLES}
    landed = read_source(spark, folder, "extract_files")
    wh, other = pipeline.Warehouse(spark, f"{scratch}/a"), pipeline.Warehouse(spark, f"{scratch}/b")
    pipeline.load_silver(spark, bronze, wh.silver)
    pipeline.build_gold(spark, pipeline.read_layer(wh.silver, SILVER), wh.gold)
    former = defaultdict(list)
    for r in wh.gold.read("dim_customers").collect():
        former[r.customer_id].append(r.customer_key)
    fact = gold_refresh.incremental_gold_refresh(spark, bronze, landed, wh)

    parsed = parse_lines(current_lines(landed))
    new = {t: bronze[t].unionByName(typed_rows(parsed, t)) for t in BRONZE_TABLES}
    categories = typed_rows(parsed, "erp_px_cat_g1v2")
    new["erp_px_cat_g1v2"] = bronze["erp_px_cat_g1v2"] if categories.isEmpty() else categories
    pipeline.load_silver(spark, new, other.silver, silver.DEFAULT_AS_OF)
    pipeline.build_gold(spark, pipeline.read_layer(other.silver, SILVER), other.gold)
    for name, (key, _) in gold_refresh.KEYS.items():
        assert normalized(wh.gold.read(name).drop(key).collect()) == normalized(other.gold.read(name).drop(key).collect())
    keyless = ("product_key", "customer_key")
    assert normalized(fact.drop(*keyless).collect()) == normalized(other.gold.read("fact_sales").drop(*keyless).collect())
    now = defaultdict(list)
    for r in wh.gold.read("dim_customers").collect():
        now[r.customer_id].append(r.customer_key)
    highest = max(k for keys in former.values() for k in keys)
    for customer, keys in now.items():
        kept = sorted(former[customer])[: len(keys)]
        assert sorted(keys)[: len(kept)] == kept and all(k > highest for k in sorted(keys)[len(kept) :])
