"""Equi-joins that stay fast when one side is small or one key is hot.

``keyed_join`` picks the physical strategy from a measured size instead of
trusting statistics:

* When the smaller side has at most ``max_broadcast_rows`` rows it is
  broadcast, so the large side is never shuffled and hot keys cost nothing.
* Otherwise both sides are shuffled on the key, and keys of the large side
  that hold more than one partition's fair share of rows (NULL included) are
  salted: their rows are spread over several salt values and the matching
  rows of the small side are copied once per salt value.  The hot-key list is
  bounded by the partition count, so collecting it is safe.

NULL keys never match, as in SQL.  Salting only moves rows between tasks; the
result is the same as the plain join.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larkspur.session import shuffle_partitions

# Largest dimension broadcast to every task (rows).  At ~100 bytes per row this
# keeps a broadcast well under 100 MB.
DEFAULT_MAX_BROADCAST_ROWS = 500_000

# A key is hot when it holds more than this many rows and more than one
# partition's fair share.
MIN_HOT_ROWS = 100_000

_SALT = "__join_salt"
_SALT_R = "__join_salt_r"
_FANOUT = "__join_fanout"
_KEY = "__join_key"


def hot_keys(
    df: DataFrame, key: str, partitions: int | None = None, min_rows: int | None = None
) -> list[tuple[object, int]]:
    """Keys of ``df`` (NULL included) holding more than a partition's share of
    rows, with the number of salt values each should be spread over.

    One query: per-key counts (partially aggregated), the grand total as a
    scalar subquery over them, and a distributed top-``partitions`` by count.
    At most ``partitions`` keys can exceed the share, so the collected result
    is bounded.
    """
    parts = partitions or shuffle_partitions(df.sparkSession)
    floor = MIN_HOT_ROWS if min_rows is None else min_rows
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias("__n"))
    total = counts.select(F.sum("__n")).scalar()
    top = (
        counts.orderBy(F.col("__n").desc())
        .limit(parts)
        .select(key, "__n", total.alias("__total"))
        .collect()
    )
    hot = []
    for row in top:
        share = max(floor, math.ceil(row["__total"] / parts))
        if row["__n"] > share:
            hot.append((row[key], min(parts, math.ceil(row["__n"] / share))))
    return hot


def _fanout_column(key: Column, hot: list[tuple[object, int]]) -> Column:
    """Salt values per row: a constant map lookup for the hot keys (NULL
    handled apart, as maps hold no NULL key), 1 for every other key."""
    pairs = [(value, fan) for value, fan in hot if value is not None]
    null_fan = next((fan for value, fan in hot if value is None), 1)
    looked_up = F.lit(None).cast("int")
    if pairs:
        table = F.create_map(*[c for value, fan in pairs for c in (F.lit(value), F.lit(fan))])
        looked_up = F.try_element_at(table, key)
    return F.when(key.isNull(), F.lit(null_fan)).otherwise(F.coalesce(looked_up, F.lit(1)))


def keyed_join(
    big: DataFrame,
    small: DataFrame,
    big_key: str,
    small_key: str,
    how: str = "left",
    *,
    max_broadcast_rows: int = DEFAULT_MAX_BROADCAST_ROWS,
    small_rows: int | None = None,
    extra: Column | None = None,
) -> DataFrame:
    """Join ``big`` with ``small`` on ``big[big_key] == small[small_key]``.

    ``how`` is one of ``inner``, ``left``, ``left_semi``, ``left_anti``; the
    large side is always the left side.  For semi and anti joins without
    ``extra`` only the key of ``small`` matters.  ``extra`` is an additional
    join condition over column names that are unique across both sides.  The
    output has the columns of ``big`` followed, for inner and left joins, by
    those of ``small`` except its key.  Pass ``small_rows`` when the size is
    already known.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"unsupported join type {how!r}")
    if small_rows is None:
        small_rows = getattr(small, "_larkspur_rows", None)
    if how in ("left_semi", "left_anti") and extra is None:
        small = small.select(F.col(small_key)).where(F.col(small_key).isNotNull()).distinct()
    small = small.withColumnRenamed(small_key, _KEY)
    rows = small.count() if small_rows is None else small_rows
    cond = F.col(big_key) == F.col(_KEY)
    if extra is not None:
        cond = cond & extra
    if rows <= max_broadcast_rows:
        return big.join(F.broadcast(small), cond, how).drop(_KEY)

    hot = hot_keys(big, big_key)
    if not hot:
        return big.join(small, cond, how).drop(_KEY)

    big_salted = big.withColumn(_FANOUT, _fanout_column(F.col(big_key), hot)).withColumn(
        _SALT, F.pmod(F.xxhash64(*big.columns), F.col(_FANOUT)).cast("int")
    )
    small_salted = (
        small.withColumn(_SALT_R, F.explode(F.sequence(F.lit(0), _fanout_column(F.col(_KEY), hot) - F.lit(1))))
    )
    salted_cond = cond & (F.col(_SALT) == F.col(_SALT_R))
    joined = big_salted.join(small_salted, salted_cond, how)
    return joined.drop(_SALT, _FANOUT, _SALT_R, _KEY)


def enrich(master: DataFrame, lookups: list[tuple[DataFrame, str, str]], **kw) -> DataFrame:
    """Left-join each (lookup, master_key, lookup_key) in turn, keeping every
    master row; duplicate lookup keys multiply rows, NULL keys match nothing."""
    out = master
    for lookup, master_key, lookup_key in lookups:
        out = keyed_join(out, lookup, master_key, lookup_key, "left", **kw)
    return out


def lookup_surrogate_key(
    fact: DataFrame, dim: DataFrame, fact_key: str, natural_key: str, key: str, **kw
) -> DataFrame:
    """Replace ``fact_key`` by the dimension's surrogate ``key``; orphans get NULL."""
    slim = dim.select(F.col(natural_key).alias("__natural"), F.col(key))
    joined = keyed_join(fact, slim, fact_key, "__natural", "left", **kw)
    return joined.drop("__natural")


def star_join(fact: DataFrame, dim: DataFrame, key: str, **kw) -> DataFrame:
    """Bring dimension attributes to facts on a shared surrogate key; facts
    without a dimension row keep NULL attributes."""
    return keyed_join(fact, dim, key, key, "left", **kw)
