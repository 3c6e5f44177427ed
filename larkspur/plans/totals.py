"""Sales summed by natural key before any dimension is joined.

Reports over the sales fact need sums, not lines.  Joining every line with the
dimensions first would shuffle all lines once a dimension is too large to
broadcast.  Here each task sums its own lines by natural key, only the sums are
shuffled, and surrogate keys join the few rows that are left.  The result has
the columns of the fact that reports read, so the same reports run over both.

A natural key that stands in several rows of a dimension repeats its lines in
the fact.  Such keys are few, and their lines are weighted by the number of rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larkspur.operators.joins import DEFAULT_MAX_BROADCAST_ROWS, keyed_join
from larkspur.operators.keys import known_rows, remember_rows
from larkspur.session import checkpoint_root

#: Column of the sales lines that refers to each natural key.
LINE_KEYS = {"customer_id": "sls_cust_id", "product_number": "sls_prd_key"}


def _stored(rows: DataFrame) -> DataFrame:
    """``rows`` computed once, with their number known."""
    checkpoint_root(rows.sparkSession)
    stored = rows.checkpoint()
    return remember_rows(stored, stored.count())


def repeated_members(row_counts: DataFrame) -> DataFrame:
    """Of a natural key and ``n_rows``, its rows in a dimension, the keys with more than one row."""
    return _stored(row_counts.where("n_rows > 1"))


def row_keys(row_counts: DataFrame, key: str) -> DataFrame:
    """A ``key`` for each row of a dimension, for counting rows without numbering them all."""
    natural_key = row_counts.columns[0]
    copies = F.explode(F.sequence(F.lit(1), F.col("n_rows").cast("int"))).alias("copy")
    return _stored(row_counts.select(natural_key, copies).select(natural_key, F.struct(natural_key, "copy").alias(key)))


def _with_repeats(sales: DataFrame, repeated: Sequence[DataFrame]) -> DataFrame:
    """Sales lines with ``__times``, how often each stands in the fact."""
    times = F.lit(1).cast("long")
    for i, members in enumerate(repeated):
        natural_key = members.columns[0]
        named = members.select(F.col(natural_key).alias(f"__key{i}"), F.col("n_rows").alias(f"__rows{i}"))
        sales = keyed_join(sales, named, LINE_KEYS[natural_key], f"__key{i}", "left", small_rows=known_rows(members))
        times = times * F.coalesce(f"__rows{i}", F.lit(1))
    return sales.withColumn("__times", times)


def _join_members(rows: DataFrame, members: DataFrame) -> DataFrame:
    natural_key, key = members.columns
    size = known_rows(members)
    small = (members.count() if size is None else size) <= DEFAULT_MAX_BROADCAST_ROWS
    members = members.select(F.col(natural_key).alias("__natural"), key)
    same = F.col(LINE_KEYS[natural_key]) == F.col("__natural")
    return rows.join(F.broadcast(members) if small else members, same, "left").drop("__natural", LINE_KEYS[natural_key])


def sales_totals(
    sales: DataFrame,
    repeated: Sequence[DataFrame],
    members: DataFrame | None = None,
    period: str | None = None,
    per_order: bool = False,
) -> DataFrame:
    """Totals of the sales fact per member of one dimension and per ``period``.

    ``sales`` are cleansed sales lines and ``repeated`` the repeated members of
    every other dimension.  ``members`` holds a natural key and its surrogate key
    (None: totals per period only), ``period`` is ``month``, ``year`` or None for
    all time, and ``per_order`` splits the totals by ``order_number`` too.

    Returns the surrogate key, ``order_date`` (first day of the period, or the
    first order date), ``last_order_date``, ``sales_amount``, ``quantity``,
    ``price`` (a sum), ``priced_lines`` and ``order_lines``.
    """
    groups = []
    if members is not None:
        groups.append(F.col(LINE_KEYS[members.columns[0]]))
    if period is not None:
        groups.append(F.trunc("sls_order_dt", period).alias("__period"))
    if per_order:
        groups.append(F.col("sls_ord_num").alias("order_number"))

    def total(column: str):
        return F.sum(F.col(column) * F.col("__times")).alias(column)

    sums = _with_repeats(sales, repeated).groupBy(*groups).agg(
        F.min("sls_order_dt").alias("order_date"),
        F.max("sls_order_dt").alias("last_order_date"),
        total("sls_sales"),
        total("sls_quantity"),
        total("sls_price"),
        F.sum(F.when(F.col("sls_price").isNotNull(), F.col("__times"))).alias("priced_lines"),
        F.sum("__times").alias("order_lines"),
    )
    if period is not None:
        sums = sums.withColumn("order_date", F.col("__period")).drop("__period")
    sums = sums.withColumnsRenamed({"sls_sales": "sales_amount", "sls_quantity": "quantity", "sls_price": "price"})
    return sums if members is None else _join_members(sums, members)


def product_amounts(sales: DataFrame, repeated: Sequence[DataFrame], products: DataFrame) -> DataFrame:
    """``product_key`` and ``sales_amount`` of every line of the fact, for statistics that sums can't give."""
    lines = _with_repeats(sales.select("sls_cust_id", "sls_prd_key", "sls_sales"), repeated)
    once = lines.select("sls_prd_key", F.col("sls_sales").alias("sales_amount"), F.explode(F.sequence(F.lit(1), F.col("__times").cast("int"))))
    members = products.select("product_number", "product_key")
    return _join_members(once.drop("col"), members).select("product_key", "sales_amount")
