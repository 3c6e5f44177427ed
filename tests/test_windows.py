"""Ordered comparisons and validity periods, with one key that holds a third of all rows."""

import datetime as dt
import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from larkspur.operators.windows import derive_validity, neighbour_value


@pytest.fixture(scope="module")
def versions(spark):
    rng = random.Random(3)
    days = [None, *(dt.date(2020, 1, 1) + dt.timedelta(days=i) for i in range(0, 90, 3))]
    rows = [(rng.choice([None, "a", "b"]) if i % 3 else "hot", rng.choice(days), i, rng.choice([None, 1, 2])) for i in range(600)]
    return spark.createDataFrame(rows, "k string, day date, id long, cost int").repartition(5)


@pytest.mark.parametrize("ahead", [False, True])
def test_neighbours_equal_a_plain_window(versions, ahead):
    got = neighbour_value(versions, ["k"], ["day", "id"], "cost", "near", ahead)
    plain = Window.partitionBy("k").orderBy(F.col("day").asc_nulls_first(), "id")
    want = versions.withColumn("near", (F.lead if ahead else F.lag)("cost").over(plain))
    assert got.columns == want.columns
    assert sorted(map(str, got.collect())) == sorted(map(str, want.collect()))
    assert neighbour_value(versions.limit(0), ["k"], ["day", "id"], "cost", "near").count() == 0


def test_hot_key_is_spread_over_tasks(spark, versions):
    """Sorted rows of the hot key stand in several partitions."""
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        near = neighbour_value(versions, ["k"], ["day", "id"], "cost", "near")
        tasks = near.where("k = 'hot'").select(F.spark_partition_id().alias("task")).distinct().count()
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")
    assert tasks > 3


def test_periods_end_the_day_before_the_next_version(spark):
    d = dt.date
    rows = [("p", d(2020, 1, 5), 1), ("p", d(2020, 1, 5), 2), ("p", d(2020, 3, 1), 3), ("p", None, 4), ("p", d(2020, 3, 1), 3), (None, None, 5)]
    got = derive_validity(spark.createDataFrame(rows, "k string, day date, id long"), ["k"], "day", ["id"], "until").collect()
    assert sorted((r.id, str(r.until)) for r in got) == [
        (1, "2020-01-04"), (2, "2020-02-29"), (3, "2020-02-29"), (3, "None"), (4, "2020-01-04"), (5, "None"),
    ]
