"""Published tables: one switch for all, and gold views that follow silver."""

import threading

from larkspur.plans import gold, live_gold, pipeline
from larkspur.schemas import BRONZE, BRONZE_TABLES, SILVER
from larkspur.sources.published import publish_tables
from larkspur.sources.tables import read_source
from tests.reference import normalized


def test_a_join_never_mixes_two_releases(spark, scratch):
    def written(n):
        for table in ("left_part", "right_part"):
            spark.range(20).selectExpr("id", f"{n}L AS release_{table}").coalesce(1).write.parquet(f"{scratch}/{table}{n}")
        return {table: [f"{scratch}/{table}{n}"] for table in ("left_part", "right_part")}

    releases = [written(n) for n in range(3)]
    publish_tables(spark, "test_release", releases[0])
    stop = threading.Event()

    def switch():
        n = 0
        while not stop.is_set():
            n += 1
            publish_tables(spark, "test_release", releases[n % 3])

    switching = threading.Thread(target=switch)
    switching.start()
    try:
        reader = spark.newSession()
        query = "SELECT count(*) AS n, count_if(release_left_part <> release_right_part) AS mixed FROM left_part JOIN right_part USING (id)"
        for _ in range(12):
            assert tuple(reader.sql(query).first()) == (20, 0)
    finally:
        stop.set()
        switching.join()


def test_readers_of_a_published_table_scan_only_what_they_ask_for(spark, scratch):
    spark.range(5).selectExpr("id", "'x' AS text").write.parquet(f"{scratch}/a")
    spark.range(5).selectExpr("id AS other").write.parquet(f"{scratch}/b")
    publish_tables(spark, "test_release_two", {"part_a": [f"{scratch}/a", f"{scratch}/a"], "part_b": [f"{scratch}/b"]})
    read = spark.sql("SELECT id FROM part_a WHERE id > 2")
    assert read.count() == 4
    plan = read._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThan(id,2)" in plan and "text" not in plan and "other" not in plan


def test_gold_views_equal_the_built_star_and_follow_silver(spark, data_root, scratch, monkeypatch):
    monkeypatch.setattr(live_gold, "BLOCK_IDS", 40)
    folder = f"{data_root}/sf0.001"
    wh = pipeline.Warehouse(spark, scratch)
    live_gold.load_published_silver(spark, {t: read_source(spark, folder, t) for t in BRONZE_TABLES}, wh.silver)
    live_gold.define_gold_views(spark)
    reader = spark.newSession()

    def check():
        silver = pipeline.read_layer(wh.silver, SILVER)
        star = gold.build_star(*(silver[t] for t in ("crm_cust_info", "erp_cust_az12", "erp_loc_a101", "crm_prd_info", "erp_px_cat_g1v2", "crm_sales_details")))
        for name in ("dim_customers", "dim_products", "fact_sales"):
            view = reader.table(name)
            assert view.columns == getattr(star, name).columns
            assert normalized(view.collect()) == normalized(getattr(star, name).collect())
        return reader.table("fact_sales").count()

    first = check()
    pipeline.load_bronze(spark, read_source(spark, folder, "extract_files"), wh.bronze)
    live_gold.load_published_silver(spark, pipeline.read_layer(wh.bronze, BRONZE), wh.silver)
    assert check() != first
