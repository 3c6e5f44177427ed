"""Ordered comparisons: validity ranges, running totals, group means, previous
values and shares of a total.

Windows partitioned by a business key keep each partition to one key's rows;
``neighbour_value`` spreads the rows of one key over several tasks.
The unpartitioned ones (running totals, shares) are applied to aggregated
results whose row count is bounded by the calendar or by the category master,
never to raw rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from larkspur.functions.labels import int_div


def neighbour_value(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], value: str, name: str, ahead: bool = False
) -> DataFrame:
    """Add ``value`` of the row before each one (after it, if ``ahead``) within ``keys`` as ``name``.

    Rows are ordered by ``order``, NULLs first.  Those of one key are dealt to tasks by
    the first column of ``order``, so a key with very many rows is spread.  Of each
    such part only the border row is passed on to the next part.
    """
    near, border = (F.lead, F.min_by) if ahead else (F.lag, F.max_by)
    held = F.struct(F.col(value).alias("value"))  # tells a NULL from a missing row
    part = [*keys, order[0]]
    inside = Window.partitionBy(*part).orderBy(*[F.col(c).asc_nulls_first() for c in order])
    renamed = {c: f"__part_{i}" for i, c in enumerate(part)}
    borders = df.groupBy(*part).agg(border(held, F.struct(*order)).alias("__border")).withColumnsRenamed(renamed)
    across = Window.partitionBy(*[renamed[c] for c in keys]).orderBy(F.col(renamed[order[0]]).asc_nulls_first())
    borders = borders.withColumn("__beyond", near("__border").over(across)).drop("__border")
    same_part = reduce(and_, [F.col(c).eqNullSafe(F.col(renamed[c])) for c in part])
    joined = df.withColumn("__inside", near(held).over(inside)).join(borders, same_part, "left")
    found = F.coalesce("__inside", "__beyond")["value"]
    return joined.withColumn(name, found).drop("__inside", "__beyond", *renamed.values())


def derive_validity(
    df: DataFrame,
    keys: Sequence[str],
    start: str,
    tiebreak: Sequence[str],
    end: str,
) -> DataFrame:
    """Set ``end`` to the next version's start minus one day within ``keys``,
    ordered by ``start`` (NULLs first) then ``tiebreak``; NULL for the last
    version or when the next start is NULL."""
    following = neighbour_value(df, keys, [start, *tiebreak], start, end, ahead=True)
    return following.withColumn(end, F.date_sub(end, 1))


def running_total(
    df: DataFrame, value: str, order: Sequence[str], name: str, partition: Sequence[str] = ()
) -> DataFrame:
    """Cumulative sum of ``value`` in ``order`` (rows tied on the order share it)."""
    w = (
        Window.partitionBy(*partition)
        .orderBy(*[F.col(c).asc_nulls_first() for c in order])
        .rangeBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return df.withColumn(name, F.sum(F.col(value)).over(w))


def cumulative_avg(df: DataFrame, value: str, order: Sequence[str], name: str) -> DataFrame:
    """Cumulative integer mean of the non-NULL ``value``s, truncated toward zero."""
    w = Window.orderBy(*[F.col(c).asc_nulls_first() for c in order]).rangeBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    total = F.sum(F.col(value)).over(w)
    count = F.count(F.col(value)).over(w)
    return df.withColumn(name, int_div(total, F.nullif(count, F.lit(0))).cast("long"))


def compare_to_group_avg(
    df: DataFrame, value: str, partition: Sequence[str], avg_name: str, diff_name: str
) -> DataFrame:
    """Integer mean of ``value`` over each partition and each row's difference."""
    w = Window.partitionBy(*partition)
    mean = int_div(F.sum(F.col(value)).over(w), F.nullif(F.count(F.col(value)).over(w), F.lit(0)))
    return df.withColumn(avg_name, mean.cast("long")).withColumn(
        diff_name, (F.col(value) - F.col(avg_name)).cast("long")
    )


def compare_to_previous(
    df: DataFrame,
    value: str,
    partition: Sequence[str],
    order: Sequence[str],
    prev_name: str,
    diff_name: str,
) -> DataFrame:
    """The previous row's ``value`` in ``order`` within ``partition`` and the
    difference from it; NULL for the first row."""
    w = Window.partitionBy(*partition).orderBy(*[F.col(c).asc_nulls_first() for c in order])
    return df.withColumn(prev_name, F.lag(F.col(value)).over(w)).withColumn(
        diff_name, F.col(value) - F.col(prev_name)
    )


def share_of_total(df: DataFrame, value: str, total_name: str) -> DataFrame:
    """Add the grand total of ``value`` as ``total_name``.

    The total is a scalar subquery over ``df``, so no row moves to a single
    partition and no cross join is planned.
    """
    total: Column = df.select(F.sum(F.col(value))).scalar()
    return df.withColumn(total_name, total)
