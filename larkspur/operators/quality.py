"""Data-quality checks.  Each returns the offending rows, not a boolean."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larkspur.operators.joins import keyed_join


def duplicate_keys(df: DataFrame, keys: Sequence[str], count_name: str = "row_count") -> DataFrame:
    """Keys occurring in more than one row, with their row count."""
    return (
        df.groupBy(*keys)
        .agg(F.count(F.lit(1)).alias(count_name))
        .where(F.col(count_name) > 1)
    )


def orphan_keys(child: DataFrame, parent: DataFrame, child_key: str, parent_key: str, **kw) -> DataFrame:
    """Child rows whose key matches no parent key; NULL child keys are orphans
    too, and a NULL parent key hides nothing."""
    return keyed_join(child, parent, child_key, parent_key, "left_anti", **kw)


def referenced_rows(df: DataFrame, other: DataFrame, key: str, other_key: str, **kw) -> DataFrame:
    """Rows of ``df`` whose key appears in ``other``, each once."""
    return keyed_join(df, other, key, other_key, "left_semi", **kw)


def untrimmed_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """(column_name, value, row_count) for values with outer spaces (U+0020)."""
    long = df.unpivot([], list(columns), "column_name", "value")
    return (
        long.where(F.col("value") != F.trim(F.col("value")))
        .groupBy("column_name", "value")
        .agg(F.count(F.lit(1)).alias("row_count"))
    )


def distinct_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """(column_name, value, row_count) for every distinct value, NULL included."""
    long = df.unpivot([], list(columns), "column_name", "value")
    return long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("row_count"))


def rows_for_key(df: DataFrame, col: str, value: object) -> DataFrame:
    """All rows whose ``col`` equals ``value``; a NULL value matches nothing."""
    if value is None:
        return df.where(F.lit(False))
    return df.where(F.col(col) == F.lit(value))


def null_counts(df: DataFrame) -> DataFrame:
    """(column_name, row_count, null_count) for every column, in one pass."""
    aggs: list[Column] = [F.count(F.lit(1)).alias("__rows")]
    for i, c in enumerate(df.columns):
        aggs.append(F.count_if(F.col(c).isNull()).alias(f"__n{i}"))
    wide = df.agg(*aggs)
    pairs = [F.struct(F.lit(c).alias("column_name"), F.col(f"__n{i}").alias("null_count")) for i, c in enumerate(df.columns)]
    return wide.select(F.col("__rows").alias("row_count"), F.explode(F.array(*pairs)).alias("p")).select(
        F.col("p.column_name").alias("column_name"),
        F.col("row_count").cast("long"),
        F.col("p.null_count").cast("long").alias("null_count"),
    )
