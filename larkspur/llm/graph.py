"""Connected components of a large graph held as an edge table."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larkspur.llm.storage import discard, materialize

#: Nodes are sent to every executor while there are at most so many edges, and shuffled beyond it.
BROADCAST_EDGES = 1_000_000


class Forest:
    """Disjoint sets of numbers; the smallest of a set is its root."""

    def __init__(self) -> None:
        self.parents: dict[int, int] = {}

    def root(self, node: int) -> int:
        parents = self.parents
        top = node
        while (above := parents.get(top, top)) != top:
            top = above
        while node != top:
            parents[node], node = top, parents[node]
        return top

    def join(self, a: int, b: int) -> bool:
        """Unite the sets of ``a`` and ``b``; False if they were one already."""
        a, b = self.root(a), self.root(b)
        self.parents[max(a, b)] = self.parents[min(a, b)] = min(a, b)
        return a != b


def _contract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace the edges of one task by one edge from each node to its root."""
    forest = Forest()
    for batch in batches:
        for a, b in set(zip(batch.column("a").to_pylist(), batch.column("b").to_pylist(), strict=True)):
            forest.join(a, b)
    nodes = [n for n in forest.parents if forest.root(n) != n]
    yield pa.record_batch([pa.array(nodes, pa.int64()), pa.array([forest.root(n) for n in nodes], pa.int64())], ["a", "b"])


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each node of ``edges`` (``a``, ``b`` bigint) with its component.

    Returns ``node`` and ``component``, the smallest node that links reach.
    Each task first reduces its own edges to trees of depth one, and then once
    more with all edges of a node in one task, so that edges stay about as many as
    nodes.  Then two steps alternate until nothing changes: hang every larger neighbour of a node
    on the node's smallest neighbour, and do the same for the smaller ones.
    Both are a minimum per node, computed partially before the shuffle, and a
    join back, so no neighbourhood is gathered in one place; the number of
    passes grows with the logarithm of the graph's size.  Rows with a null end
    and loops are ignored.
    """
    edges = edges.select("a", "b").where("a <> b").mapInArrow(_contract, "a long, b long")
    # Written in between, or each task would run two Python workers.
    first = materialize(edges, "edges")
    edges = materialize(first.repartition("a").mapInArrow(_contract, "a long, b long"), "edges")
    discard(first)
    before = None
    # Two numbers a node: small enough to send, which also spares a star's centre its own task.
    sent = F.broadcast if edges.count() <= BROADCAST_EDGES else lambda least: least
    while True:
        both = edges.unionByName(edges.selectExpr("b AS a", "a AS b"))
        least = both.groupBy("a").agg(F.min("b").alias("low")).selectExpr("a", "least(a, low) AS low")
        hung = both.join(sent(least), "a").where("b > a").selectExpr("b AS a", "low AS b").where("a <> b")
        least = hung.groupBy("a").agg(F.min("b").alias("low"))
        rest = hung.join(sent(least), "a").where("b <> low").selectExpr("b AS a", "low AS b")
        former = edges
        edges = materialize(rest.unionByName(least.selectExpr("a", "low AS b")).distinct(), "edges")
        discard(former)
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    roots = edges.select(F.col("b").alias("node")).distinct()
    return edges.selectExpr("a AS node", "b AS component").unionByName(roots.selectExpr("node", "node AS component"))
