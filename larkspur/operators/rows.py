"""Row-level operators: renaming projections, filters and sorts."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def project_rename(df: DataFrame, mapping: Mapping[str, Column | str]) -> DataFrame:
    """Select and order columns under new names: {new name: column or source name}."""
    return df.select(*[(F.col(src) if isinstance(src, str) else src).alias(new) for new, src in mapping.items()])


def filter_not_null(df: DataFrame, col: str) -> DataFrame:
    """Keep rows whose ``col`` is not NULL (pushed down to the scan when it can be)."""
    return df.where(F.col(col).isNotNull())


def current_rows(df: DataFrame, end_col: str) -> DataFrame:
    """Keep the current versions: rows whose end date is NULL."""
    return df.where(F.col(end_col).isNull())


def sort_rows(df: DataFrame, keys: Sequence[Column | str]) -> DataFrame:
    """Sort by columns or expressions; plain names sort ascending with NULLs
    first, as NULL is the lowest value."""
    return df.orderBy(*[F.col(k).asc_nulls_first() if isinstance(k, str) else k for k in keys])
