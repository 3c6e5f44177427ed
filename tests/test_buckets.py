"""Merges into bucketed tables."""

from pyspark.sql import functions as F

from larkspur.schemas import columns_schema
from larkspur.sources.buckets import KeyBuckets
from larkspur.sources.tables import TableStore

SCHEMA = columns_schema("id bigint, value bigint")


def highest(rows):
    return rows.groupBy("id").agg(F.max("value").alias("value"))


def test_merge_rewrites_only_changed_buckets(spark, scratch):
    store = TableStore(spark, f"{scratch}/store")
    table = KeyBuckets(store, "scores", "id", SCHEMA, buckets=16)
    assert table.read().count() == 0
    table.replace(spark.createDataFrame([(i, i) for i in range(500)] + [(None, 1)], SCHEMA))
    before = store.partition_folders("scores")
    new = spark.createDataFrame([(3, 1000), (4, 0), (900, 5), (None, 7)], SCHEMA)
    changed = table.merge(new, highest)
    after = store.partition_folders("scores")
    assert 1 <= len(changed) <= 4 and len(before) == 16
    assert {part for part in after if after[part] != before.get(part)} == {f"bucket={b}" for b in changed}
    want = {i: i for i in range(500)} | {3: 1000, 900: 5, None: 7}
    for _ in range(2):  # merging the same rows again changes nothing
        assert sorted(map(str, table.read().collect())) == sorted(f"Row(id={i}, value={v})" for i, v in want.items())
        table.merge(new, highest)
    assert table.merge(new.limit(0), highest) == []


def test_unfinished_merge_is_ignored(spark, scratch):
    store = TableStore(spark, f"{scratch}/store")
    table = KeyBuckets(store, "scores", "id", SCHEMA, buckets=4)
    table.replace(spark.createDataFrame([(1, 1), (2, 2)], SCHEMA))
    # A folder without the marker that Spark writes last, as a stopped merge leaves it.
    broken = f"{store.table_path('scores')}/seg-000000002-delta"
    spark.createDataFrame([(1, 9)], SCHEMA).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(f"{broken}/bucket=1")
    assert sorted(map(tuple, table.read().collect())) == [(1, 1), (2, 2)]
