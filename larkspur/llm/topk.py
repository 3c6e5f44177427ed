"""Exact nearest vectors: inner products of all queries with all vectors.

Queries form tiles of bounded size.  Each tile goes to every executor, where it
is multiplied with one shard of the vectors after the other; each product keeps
the best few per query at once, each task merges those of its shards, and the
lists of all tasks are merged per query in the end.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from larkspur.llm.storage import materialize

#: Queries in one tile, and vectors in one shard.
TILE_ROWS = 2048
SHARD_ROWS = 4096
#: Score of a pair that takes no part.
_LEAST = np.iinfo(np.int64).min


def _matrix(column: pa.ListArray) -> np.ndarray:
    """Integer vectors as rows; float64 while all inner products are exact in it."""
    values = column.flatten().to_numpy(zero_copy_only=False)
    return values.reshape(len(column), -1)


def _products(queries: np.ndarray, shard: np.ndarray) -> np.ndarray:
    largest = float(np.abs(queries).max(initial=0)) * float(np.abs(shard).max(initial=0)) * queries.shape[1]
    if largest < 2**53:
        return (queries.astype(np.float64) @ shard.astype(np.float64).T).astype(np.int64)
    return queries.astype(np.int64) @ shard.astype(np.int64).T


def _best(ids: np.ndarray, scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` highest scores of each row, ties to the smaller id."""
    size = scores.shape[1]
    if size > k:
        order = np.argpartition(scores, size - k, axis=1)[:, size - k :]
        cut = np.take_along_axis(scores, order, 1).min(axis=1, keepdims=True)
        for row in np.flatnonzero((scores >= cut).sum(axis=1) > k):  # ties at the cut
            tied = np.flatnonzero(scores[row] >= cut[row])
            order[row] = tied[np.lexsort((ids[tied], -scores[row, tied]))[:k]]
    else:
        order = np.broadcast_to(np.arange(size), scores.shape)
    return np.take_along_axis(np.broadcast_to(ids, scores.shape), order, 1), np.take_along_axis(scores, order, 1)


def top_inner_products(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` vectors with the highest inner product for each query.

    Both tables have ``vec_id`` (bigint) and ``vector`` (array of bigint); other
    columns are ignored.  Returns ``query_id``, ``rank`` from 1, ``vec_id`` and
    ``score``.  A query is not compared with vectors of its own id.  Ties go to
    the smaller id.  Null ids and vectors that are null, empty or hold a null take no part;
    only vectors as long as the query are compared with it.  Repeated queries
    count once, repeated vectors each time.  Inner products must fit 64 bits.
    """
    full = "vec_id IS NOT NULL AND size(vector) > 0 AND NOT exists(vector, x -> x IS NULL)"
    shards = vectors.where(full).select(F.col("vec_id").cast("long"), F.col("vector").cast("array<bigint>"))
    asked = queries.where(full).select(F.col("vec_id").cast("long"), F.col("vector").cast("array<bigint>")).distinct()
    spark, parts = vectors.sparkSession, []
    schema = "query_id long, vec_id long, score long"
    for width in sorted(r[0] for r in asked.select(F.size("vector")).distinct().collect()):
        same = asked.where(F.size("vector") == width)
        for ids, matrix in _tiles(same):
            tile = spark.sparkContext.broadcast((ids, matrix))

            def search(batches: Iterator[pa.RecordBatch], tile=tile) -> Iterator[pa.RecordBatch]:
                ids, matrix = tile.value
                found = np.empty((len(ids), 0), np.int64)
                scores = np.empty((len(ids), 0), np.int64)
                for batch in batches:
                    for at in range(0, batch.num_rows, SHARD_ROWS):
                        shard = batch.slice(at, SHARD_ROWS)
                        own = shard.column("vec_id").to_numpy()
                        product = _products(matrix, _matrix(shard.column("vector")))
                        product[ids[:, None] == own[None, :]] = _LEAST
                        new_ids, new_scores = _best(own, product, k)
                        both = np.concatenate([found, new_ids], 1), np.concatenate([scores, new_scores], 1)
                        order = np.lexsort((both[0], -both[1]), axis=1)[:, :k]
                        found, scores = (np.take_along_axis(x, order, 1) for x in both)
                real = scores != _LEAST
                yield pa.record_batch(
                    [pa.array(np.broadcast_to(ids[:, None], found.shape)[real]), pa.array(found[real]), pa.array(scores[real])],
                    ["query_id", "vec_id", "score"],
                )

            near = shards.where(F.size("vector") == width).mapInArrow(search, schema)
            parts.append(materialize(near, "nearest"))
    if not parts:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    merged = parts[0]
    for part in parts[1:]:
        merged = merged.unionByName(part)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = merged.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")


def _tiles(queries: DataFrame) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Ids and matrix of each tile; the driver holds one tile at a time."""
    ids: list[int] = []
    rows: list[list[int]] = []
    for row in queries.toLocalIterator():
        ids.append(row["vec_id"])
        rows.append(row["vector"])
        if len(ids) == TILE_ROWS:
            yield np.array(ids), np.array(rows, np.int64)
            ids, rows = [], []
    if ids:
        yield np.array(ids), np.array(rows, np.int64)
