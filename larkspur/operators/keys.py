"""Surrogate keys: number rows 1..N in a global order without a single-task sort.

A global ``row_number()`` window moves every row into one partition.  Instead
the rows are range-partitioned on the full ordering (Spark samples the keys to
pick balanced bounds), sorted inside each partition and tagged with their
partition and position.  The tagged rows are checkpointed to the shared
checkpoint folder so that the sizes and the numbering see the very same
partitioning.  Partition sizes (one row per partition, so bounded by the
partition count) are collected once; their running sums become a constant
array of offsets by partition, and their total is remembered as the exact
row count of the dimension.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larkspur.session import checkpoint_root, delete_folder, shuffle_partitions

_PART = "__sk_part"
_TIE = "__sk_tie"
_POS = "__sk_pos"


def _asc_nulls_first(c: Column | str) -> Column:
    return (F.col(c) if isinstance(c, str) else c).asc_nulls_first()


def assign_surrogate_key(
    df: DataFrame,
    order: Sequence[str],
    name: str,
    num_partitions: int | None = None,
) -> DataFrame:
    """Prepend a ``bigint`` column ``name`` numbering the rows 1..N.

    Rows are ordered by ``order`` ascending with NULLs first, remaining ties by
    every other column in schema order, the same way.  Rows equal in every
    column are interchangeable, so the numbering is deterministic as a set.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    columns = list(df.columns)
    ordering = list(order) + [c for c in columns if c not in order]
    # Rows equal in every column are interchangeable; a random last key lets
    # the range partitioner spread a large group of such copies over many
    # partitions instead of one.  The checkpoint below fixes one assignment.
    sort_cols = [_asc_nulls_first(c) for c in ordering] + [F.col(_TIE).asc()]
    parts = num_partitions or shuffle_partitions(spark)

    tagged = (
        df.withColumn(_TIE, F.rand(29))
        .repartitionByRange(parts, *sort_cols)
        .sortWithinPartitions(*sort_cols)
        .select(
            *columns,
            F.spark_partition_id().alias(_PART),
            # monotonically_increasing_id holds the partition index in its upper
            # 31 bits and the row's position inside the partition below them.
            (F.monotonically_increasing_id() - (F.spark_partition_id().cast("long") * (1 << 33))).alias(_POS),
        )
        .checkpoint(eager=True)
    )

    # One row per partition: bounded by the partition count, safe to collect.
    sizes = sorted(
        (r[_PART], r["n"]) for r in tagged.groupBy(_PART).agg(F.count(F.lit(1)).alias("n")).collect()
    )
    offsets, running = [], 0
    for part, n in sizes:
        offsets += [running] * (part + 1 - len(offsets))
        running += n
    offset = F.array(*[F.lit(n) for n in offsets])[F.col(_PART)] if offsets else F.lit(0)
    key = (offset.cast("long") + F.col(_POS) + F.lit(1)).cast("long").alias(name)
    numbered = remember_rows(tagged.select(key, *columns), running)
    numbered._larkspur_checkpoints = [tagged._jdf.queryExecution().logical().rdd().getCheckpointFile().get()]
    return numbered


def drop_checkpoints(df: DataFrame) -> None:
    """Delete the intermediate copy that numbering ``df`` left in the checkpoint folder.

    ``df`` can't be read afterwards, so store it first.
    """
    for path in getattr(df, "_larkspur_checkpoints", []):
        delete_folder(df.sparkSession, path)


def remember_rows(df: DataFrame, rows: int) -> DataFrame:
    """Record an exact row count of ``df`` for later size checks."""
    df._larkspur_rows = rows
    return df


def known_rows(df: DataFrame) -> int | None:
    """The exact row count recorded for ``df``, if any."""
    return getattr(df, "_larkspur_rows", None)
