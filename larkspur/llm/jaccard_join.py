"""Groups of near-duplicate texts: an exact similarity join on word shingles.

Two texts link when the Jaccard similarity of their shingle sets reaches a
threshold.  Similar sets of bounded size differ in a bounded number of
elements.  So sets are put into bands by size, the space of shingle hashes is
cut into parts, and each set emits one signature for every choice of a few
parts within a group of parts: similar sets agree on at least one such choice,
whatever the texts are.

Some groups of parts are spare.  A text may ignore that many signatures, so it
ignores those that many texts have, which mostly come from a common passage;
only texts full of common passages, and members of large groups of copies,
need them.

Copies never multiply: equal sets become one node first.  Sets with a common
signature are then compared by their outlines, short summaries that similar sets
must nearly share: pair by pair where few nodes have the signature, and in
blocks of bounded size where many do.  Texts move once, for those that a close
outline connects, and are compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction
from functools import lru_cache
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from larkspur.llm.clusters import BROADCAST_ROWS, confirmed_links, connect, edge_batch, identity, units
from larkspur.llm.graph import connected_components
from larkspur.llm.shingles import mix, shingle_set, split_words
from larkspur.llm.storage import discard, free_name, materialize

#: Each size band's upper end is about this many times its lower end.
BAND_RATIO = Fraction(7, 5)
#: Up to this many differing elements, one group of parts covers them all.
SINGLE_GROUP_DIFFERENCES = 4
#: A signature of more nodes than this is common.
COMMON_NODES = 24
#: An outline has two to this power numbers at least, and more for longer texts.
OUTLINE_BITS = 7
#: The last bits of a signature name its band.
_BAND = np.uint64(63)


@lru_cache(maxsize=4096)
def band_of(size: int) -> tuple[int, int, int]:
    """Number, smallest and largest size of the band that holds ``size``."""
    number, low = 0, 1
    while True:
        high = int(low * BAND_RATIO)
        if size <= high:
            return number, low, high
        number, low = number + 1, high + 1


def tolerance(high: int, threshold: Fraction) -> tuple[int, int]:
    """Most differences of two similar sets, the smaller of at most ``high`` elements, and spare groups."""
    differences = int((1 - threshold) / (1 + threshold) * (high + int(high / threshold)))
    return differences, 0 if differences <= SINGLE_GROUP_DIFFERENCES else 3 + differences // 5


@lru_cache(maxsize=1024)
def partition_plan(high: int, threshold: Fraction) -> tuple[int, int, np.ndarray, np.ndarray]:
    """How sets are cut whose smaller partner has at most ``high`` elements.

    Returns the number of spare groups, the number of groups, the part bounds
    and the chosen parts of each signature.  Differences can spoil all groups
    but one and the spare ones.  Where there are spare groups, a group is a
    single part, so a set has few signatures.
    """
    differences, spare = tolerance(high, threshold)
    groups = differences + 1 + spare if spare else 1
    width = 1 if spare else differences + 2
    bounds = np.array([(i << 64) // (groups * width) for i in range(1, groups * width)], np.uint64)
    pairs = np.array([(0, 0)] if spare else list(combinations(range(width), 2)))
    chosen = (np.arange(groups)[:, None, None] * width + pairs).reshape(-1, 2)
    return spare, groups, bounds, chosen


def signatures(shingles: np.ndarray, threshold: Fraction) -> np.ndarray:
    """All signatures of a sorted shingle set.

    Any other set within ``threshold``, but not equal, has one of them too.
    """
    size = len(shingles)
    scrambled = np.concatenate([[np.uint64(0)], np.cumsum(mix(shingles), dtype=np.uint64)])
    found = []
    smallest = -int(-size * threshold // 1)
    number, low, high = band_of(size)
    while high >= smallest:
        spare, groups, bounds, chosen = partition_plan(high, threshold)
        ends = np.concatenate([[0], np.searchsorted(shingles, bounds), [size]])
        sums = scrambled[ends[1:]] - scrambled[ends[:-1]]
        counts = np.diff(ends)
        a, b = chosen[:, 0], chosen[:, 1]
        tag = mix(np.arange(len(chosen), dtype=np.uint64) + np.uint64(number << 32))
        values = mix(sums[a] + mix(sums[b] + tag))
        filled = counts[a] + counts[b] > 0
        if not filled.all():
            # Signatures of empty parts say nothing; half of the spare groups
            # may have some, and these are ignored.
            if int((~filled.reshape(groups, -1).all(axis=1)).sum()) <= spare // 2:
                values = values[filled]
        found.append(values & ~_BAND | np.uint64(number) & _BAND)
        if low == 1:
            break
        number, low, high = band_of(low - 1)
    return np.concatenate(found).astype(np.int64)


def outline(shingles: np.ndarray) -> bytes:
    """Number of shingles in each of equal slices of their space.

    Outlines of two sets differ by no more than the sets do.  A slice has four
    shingles or fewer on average: with more, all long texts would look alike.
    """
    bits = max(OUTLINE_BITS, (len(shingles) - 1).bit_length() - 2)
    counts = np.bincount((shingles >> np.uint64(64 - bits)).astype(np.int64), minlength=1 << bits)
    return np.minimum(counts, 255).astype(np.uint8).tobytes()


def folded(outlines: list[bytes], width: int) -> np.ndarray:
    """Outlines of at least ``width`` numbers as rows of ``width`` numbers."""
    lengths = np.array([len(o) for o in outlines])
    table = np.empty((len(outlines), width), np.uint8)
    for length in np.unique(lengths):
        rows = np.flatnonzero(lengths == length)
        counts = np.frombuffer(b"".join(outlines[i] for i in rows), np.uint8).reshape(len(rows), width, -1)
        table[rows] = counts[:, :, 0] if length == width else np.minimum(counts.sum(axis=2, dtype=np.uint32), 255)
    return table


def _apart(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """In how many elements sets with these outlines differ at least."""
    return (np.maximum(a, b) - np.minimum(a, b)).sum(axis=1, dtype=np.int64)


def _node(shingles: np.ndarray) -> int | None:
    """Identity of a set: equal sets share it; an empty set has none."""
    return identity(shingles) if len(shingles) else None


def _sets(batch: pa.RecordBatch, size: int) -> Iterator[np.ndarray]:
    for text in batch.column("text").cast(pa.binary()):
        yield shingle_set(split_words(text.as_py()), size)


def similarity_groups(docs: DataFrame, shingle_words: int = 5, threshold: float = 0.8) -> DataFrame:
    """Component of each document under links of similarity ``threshold`` or more.

    Takes ``doc_id`` (bigint) and ``text`` from ``docs`` and ignores other
    columns.  Returns one row per row of ``docs``: ``doc_id``, ``n_shingles``
    and ``component_id``, the smallest document id reachable by links.  Texts
    are lower-cased (A to Z) and split at ASCII white space.  A text that is
    null or has no words has no shingles, links with nothing and is its own
    component, as are fewer words than a shingle unless another text has the
    same.  Null ids count for nothing in ``component_id``; repeated rows are
    copies of each other.  An empty table gives an empty result.
    """
    named = _grouped_members(docs, shingle_words, threshold)
    smallest = named.where("node IS NOT NULL").groupBy("group").agg(F.min("doc_id").alias("component_id"))
    return named.join(smallest, "group", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")
    )


def keep_one_of_each_group(docs: DataFrame, shingle_words: int = 5, threshold: float = 0.8) -> DataFrame:
    """``docs`` with a single row of each group of similar texts.

    That is the row with the smallest id, null ids last; of rows that share the
    id, one text stays, and of repeated rows one row.  Texts without words are
    in no group and all stay.
    """
    named = _grouped_members(docs, shingle_words, threshold).where("node IS NOT NULL")
    rows = named.groupBy("group", "doc_id", "digest").agg(F.count("*").alias("rows"))
    rows = materialize(rows.withColumn("rank", F.struct(F.col("doc_id").isNull(), "doc_id", "digest")), "ranked")
    first = rows.groupBy("group").agg(F.min("rank").alias("first"))
    judged = rows.join(first, "group").withColumn("kept", F.col("rank") == F.col("first")).where("NOT kept OR rows > 1")
    own, digest, kept = (free_name(docs, name) for name in ("judged_id", "judged_digest", "judged_kept"))
    judged = judged.select(F.col("doc_id").alias(own), F.col("digest").alias(digest), F.col("kept").alias(kept))
    judged = materialize(judged, "judged")
    few = judged.count() <= BROADCAST_ROWS
    same = F.col("doc_id").cast("long").eqNullSafe(F.col(own)) & (_digest() == F.col(digest))
    others = docs.join(F.broadcast(judged) if few else judged, same, "left_anti")
    repeated = judged.where(F.col(kept))
    repeated = docs.join(F.broadcast(repeated) if few else repeated, same).dropDuplicates([own, digest])
    return others.unionByName(repeated.select(*docs.columns))


def _digest() -> Column:
    """Tells texts apart that share an id."""
    return F.xxhash64(F.col("text").cast("string"))


def _grouped_members(docs: DataFrame, shingle_words: int, threshold: float) -> DataFrame:
    """``doc_id``, ``digest``, ``n_shingles``, ``node`` and ``group`` of each row of ``docs``."""
    limit = Fraction(threshold).limit_denominator(10_000)
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"), _digest().alias("digest"))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, nodes, outlines = [], [], []
            for shingles in _sets(batch, shingle_words):
                sizes.append(len(shingles))
                nodes.append(_node(shingles))
                outlines.append(outline(shingles))
            columns = [pa.array(sizes, pa.int64()), pa.array(nodes, pa.int64()), pa.array(outlines, pa.binary())]
            ids = [batch.column("doc_id"), batch.column("digest")]
            yield pa.record_batch([*ids, *columns], ["doc_id", "digest", "n_shingles", "node", "mark"])

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()  # copies inside a task sign once
        for batch in (b.slice(at, 512) for b in batches for at in range(0, b.num_rows, 512)):
            rows, nodes, counts = [], [], []
            for shingles in _sets(batch, shingle_words):
                node = _node(shingles)
                if node is not None and node not in seen:
                    seen.add(node)
                    rows.append(signatures(shingles, limit))
                    nodes.append(node)
                    counts.append(len(rows[-1]))
            if rows:
                yield pa.record_batch(
                    [pa.array(np.concatenate(rows)), pa.array(np.repeat(np.array(nodes, np.int64), counts))], ["signature", "node"]
                )

    members = materialize(docs.mapInArrow(describe, "doc_id long, digest long, n_shingles long, node long, mark binary"), "members")
    signed = docs.mapInArrow(sign, "signature long, node long")
    shared = materialize(_shared(signed, limit), "shared")
    first = F.min("node").over(Window.partitionBy("signature"))
    # A node has edges for many signatures; dealt by node, they shrink to one at once.
    clusters = connected_components(shared.where("common").select(F.col("node").alias("a"), first.alias("b")).repartition("a"))
    nodes = members.groupBy("node").agg(F.first("n_shingles").alias("size"), F.first("mark").alias("mark"))
    # Written first, or tasks would run two Python workers, one for outlines and one for trees.
    rare = materialize(_close_pairs(nodes, shared.where("NOT common"), limit), "pairs")
    close = materialize(_close_in_clusters(nodes, clusters, limit), "close")
    discard(shared)
    links = confirmed_links(docs, members, connected_components(rare.unionByName(close)), shingle_words, limit, _near(limit))
    discard(rare, close)
    labels = connected_components(links)
    return members.join(labels, "node", "left").withColumn("group", F.coalesce("component", "node"))


def _shared(signed: DataFrame, threshold: Fraction) -> DataFrame:
    """Rows of ``signature``, ``node`` and ``common`` that two nodes share and need."""
    bucket = Window.partitionBy("signature")
    shared = (
        signed.withColumn("nodes", F.count("*").over(bucket))
        .withColumn("alone", F.min("node").over(bucket) == F.max("node").over(bucket))
        .where("NOT alone")
        .withColumn("common", F.col("nodes") > COMMON_NODES)
    )
    # Half of the spare groups make up for empty parts, the rest for these.
    ignorable, low = [0], 1
    for _ in range(1, int(_BAND) + 1):
        high = int(low * BAND_RATIO)
        _, spare = tolerance(high, threshold)
        ignorable.append(spare - spare // 2)
        low = high + 1
    band = F.col("signature").bitwiseAND(int(_BAND)).cast("int")
    needed = F.sum(F.col("common").cast("int")).over(Window.partitionBy("node", band))
    allowed = F.array(*[F.lit(n) for n in ignorable])[band]
    return (
        shared.select("signature", "node", "common", needed.alias("commons"), allowed.alias("allowed"))
        .where("NOT common OR commons > allowed")
        .select("signature", "node", "common")
    )


#: Nodes in one block when outlines are compared; fewer if their outlines are longer.
BLOCK_NODES = 4096


def _close_pairs(nodes: DataFrame, shared: DataFrame, threshold: Fraction) -> DataFrame:
    """Pairs with a signature that few nodes have and with close outlines."""
    few = shared.groupBy("signature").agg(F.collect_set("node").alias("nodes"))  # at most COMMON_NODES
    pairs = few.select("nodes", F.explode("nodes").alias("a")).select("a", F.explode("nodes").alias("b"))
    pairs = pairs.where("a < b").distinct()

    def close(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            a, b = (batch.column(c).to_pylist() for c in ("a_mark", "b_mark"))
            widths = np.array([min(len(x), len(y)) for x, y in zip(a, b, strict=True)])
            apart = np.zeros(batch.num_rows, np.int64)
            for width in np.unique(widths):
                rows = np.flatnonzero(widths == width)
                apart[rows] = _apart(folded([a[i] for i in rows], width), folded([b[i] for i in rows], width))
            yield batch.select(["a", "b"]).filter(pa.array(_may_link(apart, batch.column("sizes").to_numpy(), threshold)))

    outlined = (
        pairs.join(nodes.selectExpr("node AS a", "size AS a_size", "mark AS a_mark"), "a")
        .join(nodes.selectExpr("node AS b", "size AS b_size", "mark AS b_mark"), "b")
        .selectExpr("a", "b", "a_size + b_size AS sizes", "a_mark", "b_mark")
    )
    return outlined.mapInArrow(close, "a long, b long")


def _may_link(apart: np.ndarray, sizes: np.ndarray, threshold: Fraction) -> np.ndarray:
    """Whether sets that differ in at least ``apart`` elements can be similar, given the sum of their sizes."""
    return apart * (threshold.denominator + threshold.numerator) <= sizes * (threshold.denominator - threshold.numerator)


def _near(threshold: Fraction):
    """For sets with outlines: which later sets each may be similar to."""

    def near(outlines: list[bytes], sizes: np.ndarray):
        widths = np.array([len(o) for o in outlines])
        tables = {}
        for width in np.unique(widths):
            fine = np.flatnonzero(widths >= width)
            tables[width] = folded([outlines[i] for i in fine], width), np.cumsum(widths >= width) - 1

        def later(i: int) -> np.ndarray:
            after, both = sizes[i + 1 :], np.minimum(widths[i + 1 :], widths[i])
            close = _may_link(np.abs(after - sizes[i]), after + sizes[i], threshold)
            for width in np.unique(both[close]):
                at = np.flatnonzero(close & (both == width))
                table, places = tables[width]
                apart = _apart(table[places[at + i + 1]], table[places[i]])
                close[at] = _may_link(apart, after[at] + sizes[i], threshold)
            return close

        return later

    return near


def _close_in_clusters(nodes: DataFrame, clusters: DataFrame, threshold: Fraction) -> DataFrame:
    """Edges that connect all nodes of a cluster that have close outlines.

    Nodes are put into blocks by size, so blocks whose sizes are too far apart
    for any link need no comparison.
    """
    in_order = Window.partitionBy("component").orderBy("size", "node").rowsBetween(Window.unboundedPreceding, 0)
    filled = F.sum(F.length("mark")).over(in_order) - 1
    nodes = nodes.join(clusters, "node").withColumn("block", F.floor(filled / (BLOCK_NODES << OUTLINE_BITS)).cast("int"))
    nodes = materialize(nodes.select("component", "block", "node", "size", "mark"), "nodes")
    blocks = nodes.groupBy("component", "block").agg(F.min("size").alias("low"), F.max("size").alias("high"))
    later = blocks.selectExpr("component", "block AS right", "low AS right_low")
    pairs = blocks.withColumnRenamed("block", "left").join(later, "component").where(f"right >= left AND high >= {float(threshold)} * right_low - 1e-6")
    # Each node goes to the pairs that its block begins and to those it ends.
    both = pairs.selectExpr("component", "left", "right", "left AS block").unionByName(
        pairs.where("left <> right").selectExpr("component", "left", "right", "right AS block")
    )
    near = _near(threshold)

    def join_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for unit in units(batches, ["component", "left", "right"]):
            names = unit["node"].to_pylist()
            if pairs := connect(len(names), near(unit["mark"].to_pylist(), unit["size"].to_numpy()), lambda i, others: others):
                yield edge_batch([(names[a], names[b]) for a, b in pairs])

    unit = ["component", "left", "right"]
    rows = nodes.join(both, ["component", "block"]).select(*unit, "node", "size", "mark").repartition(*unit).sortWithinPartitions(*unit, "size")
    return rows.mapInArrow(join_blocks, "a long, b long")
