"""Exact comparison of texts inside clusters of candidates, with bounded memory.

A candidate search says which texts may be similar by edges between them.  The texts that
edges connect form a cluster, and each text is read and sent once for
its cluster, not once for each candidate.  Groups beyond a bounded size are
cut into blocks, and every pair of blocks is compared, so none is left out.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larkspur.llm.shingles import shingle_set, split_words
from larkspur.llm.storage import discard, materialize

#: Most shingles of a cluster in one block.
BLOCK_SHINGLES = 4_000_000
#: Rows of two or three numbers are sent to every executor up to this count, and shuffled beyond it.
BROADCAST_ROWS = 1_000_000

#: Given the marks and sizes of some sets, says for the i-th which of the later ones may be similar.
Near = Callable[[list[bytes], np.ndarray], Callable[[int], np.ndarray]]


def small(df: DataFrame) -> DataFrame:
    """``df``, to be sent to all executors if it has few rows."""
    return F.broadcast(df) if df.count() <= BROADCAST_ROWS else df


def identity(shingles: np.ndarray) -> int:
    """A number that equal sets share."""
    return xxhash.xxh3_64_intdigest(shingles.tobytes()) - (1 << 63)


def in_blocks(rows: DataFrame, key: str, load: str, most: int) -> DataFrame:
    """``rows``, once for every pair of blocks (``left``, ``right``) of their ``key`` that they belong to.

    A key whose ``load`` sums up to ``most`` at most is a single block.
    """
    large = rows.groupBy(key).agg(F.ceil(F.sum(load) / most).cast("int").alias("blocks")).where("blocks > 1")
    rows = rows.join(small(materialize(large, "large")), key, "left").withColumn("blocks", F.coalesce("blocks", F.lit(1)))
    own = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    rows = rows.withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    rows = rows.withColumns({"left": F.least("own", "other"), "right": F.greatest("own", "other")}).drop("blocks", "own", "other")
    unit = [key, "left", "right"]
    return rows.repartition(*unit).sortWithinPartitions(*unit)


def units(batches: Iterator[pa.RecordBatch], names: list[str]) -> Iterator[pa.Table]:
    """Rows that share ``names``, which follow each other; one such unit is held at a time."""
    last, held = None, []
    for batch in batches:
        keys = np.stack([batch.column(n).to_numpy() for n in names], axis=1)
        if not len(keys):
            continue
        starts = [0, *(np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1), len(keys)]
        for start, end in zip(starts[:-1], starts[1:], strict=True):
            key = tuple(keys[start])
            if key != last and held:
                yield pa.Table.from_batches(held)
                held = []
            last = key
            held.append(batch.slice(start, end - start))
    if held:
        yield pa.Table.from_batches(held)


def edge_batch(pairs: list[tuple[int, int]]) -> pa.RecordBatch:
    return pa.record_batch([pa.array([p[i] for p in pairs], pa.int64()) for i in (0, 1)], ["a", "b"])


def byte_rows(marks: list[bytes]) -> np.ndarray:
    """Marks of equal length as rows of bytes."""
    return np.frombuffer(b"".join(marks), np.uint8).reshape(len(marks), -1)


def confirmed_links(
    docs: DataFrame, members: DataFrame, clusters: DataFrame, shingle_words: int, threshold: Fraction, near: Near
) -> DataFrame:
    """Links (``a``, ``b``) between similar sets, as many as connect the nodes of each cluster.

    Takes ``doc_id``, ``text`` and ``digest`` (of the text) from ``docs``; ``doc_id``, ``digest``,
    ``n_shingles``, ``node`` and ``mark`` from ``members``; and ``node`` and ``component``
    from ``clusters``.
    """
    clusters = materialize(clusters, "clusters")
    text = F.min(F.struct("doc_id", "digest")).alias("text")
    chosen = members.join(small(clusters), "node").groupBy("node", "component").agg(
        text, F.first("n_shingles").alias("size"), F.first("mark").alias("mark")
    )
    chosen = materialize(chosen.select("node", "component", "size", "mark", F.col("text.doc_id").alias("id"), F.col("text.digest").alias("own")), "chosen")
    same = F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("digest") == F.col("own"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b.slice(at, 1024) for b in batches for at in range(0, b.num_rows, 1024)):
            sets = [shingle_set(split_words(t.as_py()), shingle_words).tobytes() for t in batch.column("text").cast(pa.binary())]
            yield pa.record_batch([batch.column("node"), pa.array(sets, pa.binary())], ["node", "shingles"])

    # Repeated rows bring the same text several times.
    texts = docs.join(small(chosen.select("node", "id", "own")), same).select("node", "text")
    sets = texts.mapInArrow(cut, "node long, shingles binary").dropDuplicates(["node"])
    rows = materialize(chosen.drop("id", "own").join(sets, "node"), "sets")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for unit in units(batches, ["component", "left", "right"]):
            sets = [np.frombuffer(s, np.uint64) for s in unit["shingles"].to_pylist()]
            nodes = unit["node"].to_pylist()
            if links := spanning_links(sets, near(unit["mark"].to_pylist(), unit["size"].to_numpy()), threshold):
                yield edge_batch([(nodes[a], nodes[b]) for a, b in links])

    links = materialize(in_blocks(rows, "component", "size", BLOCK_SHINGLES).mapInArrow(compare, "a long, b long"), "links")
    discard(clusters, chosen, rows)
    return links


def connect(count: int, near: Callable[[int], np.ndarray], similar: Callable[[int, np.ndarray], np.ndarray]) -> list[tuple[int, int]]:
    """Pairs that connect all of ``count`` items which any chain of similar pairs connects.

    ``near`` says which later items may be similar to an item, and ``similar`` keeps those that
    are.  It is only asked about items that no pair has connected yet.
    """
    pairs, group = [], np.arange(count)
    for i in range(count - 1):
        others = np.flatnonzero(near(i) & (group[i + 1 :] != group[i])) + i + 1
        if not len(others) or not len(others := similar(i, others)):
            continue
        groups, first = np.unique(group[others], return_index=True)
        pairs += [(i, int(j)) for j in others[first]]
        group[np.isin(group, groups)] = group[i]
    return pairs


def spanning_links(sets: list[np.ndarray], near: Callable[[int], np.ndarray], threshold: Fraction) -> list[tuple[int, int]]:
    """Pairs of similar sets that connect all sets which any chain of similar pairs connects."""
    sizes = np.array([len(s) for s in sets])
    starts = np.concatenate([[0], np.cumsum(sizes)[:-1]])
    values, places = np.unique(np.concatenate(sets), return_inverse=True)
    inside = np.zeros(len(values), bool)

    def similar(i: int, others: np.ndarray) -> np.ndarray:
        own = places[starts[i] : starts[i] + sizes[i]]
        inside[own] = True
        if len(others) * 8 > len(sets):
            common = np.add.reduceat(inside[places], starts, dtype=np.int64)[others]
        else:
            common = np.array([np.count_nonzero(inside[places[starts[j] : starts[j] + sizes[j]]]) for j in others])
        inside[own] = False
        union = sizes[i] + sizes[others] - common
        return others[common * threshold.denominator >= union * threshold.numerator]

    return connect(len(sets), near, similar)
