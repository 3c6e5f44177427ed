"""Aggregates shared by the reports: grouped sums, integer means, spans and
top-k with ties.

All of them aggregate partially before the shuffle, so a hot group is reduced
inside each map task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from larkspur.functions.labels import int_div, month_span


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def grouped_sum(df: DataFrame, keys: Sequence[Column | str], cols: Sequence[str]) -> DataFrame:
    """Sum ``cols`` (as bigint) per ``keys``; NULL keys form one group."""
    return df.groupBy(*keys).agg(*[F.sum(F.col(c)).cast("long").alias(c) for c in cols])


def distinct_count(c: Column | str) -> Column:
    """Exact number of distinct non-NULL values."""
    return F.count_distinct(_col(c))


def integer_ratio(total: Column, count: Column) -> Column:
    """``total / count`` truncated toward zero; NULL if the count is 0."""
    return int_div(total, F.nullif(count, F.lit(0))).cast("long")


def integer_avg(c: Column | str) -> Column:
    """Mean of the non-NULL values truncated toward zero; NULL if there are none."""
    return integer_ratio(F.sum(_col(c)), F.count(_col(c)))


def non_null_count(c: Column | str) -> Column:
    """Number of non-NULL values."""
    return F.count(_col(c))


def activity_span(date: Column | str) -> list[Column]:
    """First date, last date and the month boundaries between them."""
    d = _col(date)
    first, last = F.min(d), F.max(d)
    return [first.alias("first_order"), last.alias("last_order"), month_span(first, last).alias("lifespan")]


def top_k_with_ties(
    df: DataFrame,
    value: str,
    k: int,
    rank_name: str,
    partition: Sequence[str] = (),
) -> DataFrame:
    """Rows whose rank (1 + number of rows of the same partition with a strictly
    larger ``value``) is at most ``k``; rows with a NULL value are left out.

    Without a partition no window spans the data: the k-th largest value is
    found with a distributed top-k (each task keeps k rows), rows at or above it
    are kept, and ranks come from the distinct kept values, at most k of them.
    With a partition, ``rank() <= k`` lets Spark cut each group to k rows
    before the shuffle.
    """
    rows = df.where(F.col(value).isNotNull())
    if partition:
        w = Window.partitionBy(*partition).orderBy(F.col(value).desc())
        return rows.withColumn(rank_name, F.rank().over(w)).where(F.col(rank_name) <= k)
    if k <= 0:
        return rows.withColumn(rank_name, F.lit(0)).limit(0)
    cutoff = rows.select(value).orderBy(F.col(value).desc()).limit(k).select(F.min(value)).scalar()
    kept = rows.where(F.col(value) >= cutoff)
    values = kept.groupBy(value).agg(F.count(F.lit(1)).alias("__n"))
    above = Window.orderBy(F.col(value).desc()).rowsBetween(Window.unboundedPreceding, -1)
    ranks = values.select(
        value, (F.lit(1) + F.coalesce(F.sum("__n").over(above), F.lit(0))).cast("int").alias(rank_name)
    )
    return kept.join(F.broadcast(ranks), value, "inner")
