"""Operators: surrogate keys, skew-aware joins, latest row per key, top-k."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from larkspur.operators.aggregates import integer_avg, top_k_with_ties
from larkspur.operators.dedup import latest_per_key
from larkspur.operators.joins import hot_keys, keyed_join
from larkspur.operators.keys import assign_surrogate_key


def test_surrogate_key_matches_global_numbering(spark):
    rnd = random.Random(7)
    rows = [(rnd.choice([None, *range(300)]), rnd.choice(["a", "b", None]), i % 3) for i in range(3000)]
    df = spark.createDataFrame(rows, "k int, s string, n int")
    got = assign_surrogate_key(df, ["k"], "sk", num_partitions=13)
    w = Window.orderBy(*[F.col(c).asc_nulls_first() for c in ["k", "s", "n"]])
    want = df.select(F.row_number().over(w).cast("long").alias("sk"), "k", "s", "n")
    assert sorted(map(tuple, got.collect()), key=lambda r: r[0]) == sorted(map(tuple, want.collect()), key=lambda r: r[0])


def test_surrogate_key_is_dense_for_duplicates(spark):
    df = spark.createDataFrame([(1, "x")] * 50 + [(None, None)] * 5, "k int, v string")
    keys = sorted(r.sk for r in assign_surrogate_key(df, ["k"], "sk", num_partitions=4).collect())
    assert keys == list(range(1, 56))


def _join_rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_join_equals_plain_join(spark, how, monkeypatch):
    import larkspur.operators.joins as J

    monkeypatch.setattr(J, "MIN_HOT_ROWS", 10)
    # One hot key holds a third of the rows, NULL keys another sixth.
    big_rows = [(1, i) for i in range(600)] + [(None, i) for i in range(300)] + [(i % 50, i) for i in range(900)]
    big = spark.createDataFrame(big_rows, "k int, v int")
    small = spark.createDataFrame([(1, "one"), (1, "uno"), (2, "two"), (None, "nil"), (77, "x")], "k2 int, name string")
    salted = keyed_join(big, small, "k", "k2", how, max_broadcast_rows=0)
    plain = big.join(small, big.k == small.k2, how)
    if how in ("left", "inner"):
        plain = plain.drop("k2")
    assert _join_rows(salted) == _join_rows(plain)


def test_hot_keys_are_bounded(spark, monkeypatch):
    import larkspur.operators.joins as J

    monkeypatch.setattr(J, "MIN_HOT_ROWS", 1)
    big = spark.createDataFrame([(1,)] * 500 + [(i,) for i in range(500)], "k int")
    hot = hot_keys(big, "k", partitions=4)
    assert [k for k, _ in hot] == [1]
    assert all(1 <= fan <= 4 for _, fan in hot)


def test_broadcast_join_keeps_left_rows_and_multiplies(spark):
    big = spark.createDataFrame([(1,), (2,), (None,)], "k int")
    small = spark.createDataFrame([(1, "a"), (1, "b")], "k int, v string")
    rows = _join_rows(keyed_join(big, small, "k", "k", "left"))
    assert rows == sorted([(1, "a"), (1, "b"), (2, None), (None, None)], key=repr)


def test_latest_per_key_rules(spark):
    rows = [
        (1, "K2", "2021-01-01"),
        (1, "K1", "2021-01-01"),
        (1, "K0", None),
        (2, None, "2020-01-01"),
        (2, "A", "2020-01-01"),
        (None, "Z2", "2020-06-01"),
        (None, "Z1", "2020-05-01"),
        (3, "only", None),
    ]
    df = spark.createDataFrame(rows, "id int, key string, d string").withColumn("d", F.to_date("d"))
    got = {r.id: (r.key, str(r.d)) for r in latest_per_key(df, ["id"], "d").collect()}
    assert got == {1: ("K1", "2021-01-01"), 2: (None, "2020-01-01"), None: ("Z2", "2020-06-01"), 3: ("only", "None")}


def test_top_k_with_ties_matches_rank(spark):
    rnd = random.Random(3)
    rows = [(i, rnd.choice([10, 20, 20, 30, 40, 40, 40, None]), rnd.choice(["a", "b", None])) for i in range(200)]
    df = spark.createDataFrame(rows, "id int, v long, g string")
    for k in (1, 3, 5, 500):
        got = {(r.id, r.rank) for r in top_k_with_ties(df, "v", k, "rank").collect()}
        values = [v for _, v, _ in rows if v is not None]
        want = {(i, 1 + sum(1 for x in values if x > v)) for i, v, _ in rows if v is not None}
        want = {(i, r) for i, r in want if r <= k}
        assert got == want
    grouped = {(r.id, r.rank) for r in top_k_with_ties(df, "v", 2, "rank", partition=["g"]).collect()}
    want = set()
    for g in ("a", "b", None):
        vals = [v for _, v, gg in rows if gg == g and v is not None]
        for i, v, gg in rows:
            if gg == g and v is not None:
                r = 1 + sum(1 for x in vals if x > v)
                if r <= 2:
                    want.add((i, r))
    assert grouped == want


def test_integer_avg(spark):
    df = spark.createDataFrame([("a", 1), ("a", 2), ("b", -3), ("b", -4), ("c", None)], "g string, v int")
    got = {r.g: r.m for r in df.groupBy("g").agg(integer_avg("v").alias("m")).collect()}
    assert got == {"a": 1, "b": -3, "c": None}


def test_salted_join_really_salts(spark, monkeypatch):
    import larkspur.operators.joins as J

    monkeypatch.setattr(J, "MIN_HOT_ROWS", 10)
    big = spark.createDataFrame([(1, i) for i in range(400)] + [(i, i) for i in range(100)], "k int, v int")
    small = spark.createDataFrame([(1, "one"), (5, "five")], "k2 int, name string")
    plan = keyed_join(big, small, "k", "k2", "left", max_broadcast_rows=0)._jdf.queryExecution().optimizedPlan().toString()
    assert "__join_salt" in plan


def test_row_operators(spark):
    from larkspur.operators.rows import current_rows, filter_not_null, project_rename, sort_rows

    df = spark.createDataFrame([(1, None, "b"), (None, "2024-01-01", "a"), (2, None, None)], "k int, end string, s string")
    assert project_rename(df, {"name": "s", "key": "k"}).columns == ["name", "key"]
    assert sorted(r.k for r in filter_not_null(df, "k").collect()) == [1, 2]
    assert sorted(r.k for r in current_rows(df, "end").collect()) == [1, 2]
    assert [r.k for r in sort_rows(df, ["k"]).collect()] == [None, 1, 2]
    assert [r.s for r in sort_rows(df, [F.col("s").desc_nulls_last()]).collect()] == ["b", "a", None]


def test_table_store_conforming_loads(spark, scratch):
    from larkspur.sources.tables import TableStore, append_load, full_refresh, recreate_table
    from pyspark.sql import types as T

    schema = T.StructType([T.StructField("a", T.LongType()), T.StructField("b", T.StringType())])
    store = TableStore(spark, scratch)
    recreate_table(store, "t", schema)
    assert store.read("t").count() == 0 and store.read("t").schema == schema
    df = spark.createDataFrame([("x", 1, "extra")], "b string, a int, c string")
    append_load(df, store, "t", schema)
    append_load(df, store, "t", schema)
    assert [tuple(r) for r in store.read("t").collect()] == [(1, "x"), (1, "x")]
    full_refresh(df, store, "t", schema)
    assert [tuple(r) for r in store.read("t").collect()] == [(1, "x")]


def test_surrogate_key_spreads_identical_copies(spark):
    df = spark.createDataFrame([(7, "same")] * 4000 + [(i, "x") for i in range(100)], "k int, v string")
    keyed = assign_surrogate_key(df, ["k"], "sk", num_partitions=8)
    assert sorted(r.sk for r in keyed.collect()) == list(range(1, 4101))
    sizes = [n for n in keyed.rdd.glom().map(len).collect()]
    assert max(sizes) < 4000
