"""A trie of conversation prefixes, for sharing work on what conversations have in common.

Conversations that begin with the same turns need those turns encoded, cached or
stored once.  The trie tells for every shared beginning how many conversations
have it and what sharing it saves.

It is a burst trie.  Equal conversations become one path of turn ids first.  All paths
begin in one container below the root; a container with too many turns
bursts: what all its paths share becomes the head above it, and the paths are
dealt to new containers by their next turn id.  Containers that stay small are
sorted, each in one task, and swept into nodes.  Heads get their totals
from the containers below them, so no task ever sees all paths of a common prefix.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from larkspur.llm.storage import materialize

#: A container with more turns than this bursts.
CONTAINER_TURNS = 200_000
#: Letters in a turn id.
ID = 32
#: Conversation ids are joined to text in stretches of so many consecutive numbers.
STRETCH = 1 << 16
#: Heads are sent to every executor up to this count, and shuffled beyond it.
BROADCAST_HEADS = 100_000
WORD = r"[^\x20\x09-\x0D]+"
NO_ENDS = hashlib.sha256(b"").hexdigest()

_NODES = "conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, ends_sha256 string"
_TYPES = [pa.int64()] * 7 + [pa.string()]
_NAMES = [field.split()[0] for field in _NODES.split(", ")]


def prefix_trie(turns: DataFrame) -> DataFrame:
    """One row per node of the trie over all conversations.

    Takes ``conv_id`` (bigint), ``position``, ``role`` and ``text`` from ``turns``, one
    row per turn, and ignores other columns.  A null role or text counts as empty.  A
    row without a position adds no turn, which is how a conversation without turns is named.
    Turns of one position follow in the order of their ids.  Rows without ``conv_id`` are left out.
    The turn ids of one conversation (some 40 bytes each) must fit into a task's memory.

    A node of depth d stands for a distinct sequence of d turns that conversations
    begin with; the root has depth 0.  Returns ``conv_id`` (the smallest conversation that begins so),
    ``depth``, ``parent_conv_id`` (null for the root), ``n_convs``, ``n_children``, ``n_leaves``
    (nodes without children in the subtree), ``saved_tokens`` (words of all turns in the subtree that
    further conversations need not repeat) and ``ends_sha256`` (digest of the ids of
    conversations that end here, ascending and comma-joined).  An empty table has no node.
    """
    paths = materialize(_distinct_paths(turns), "paths")
    paths = paths.withColumns({"top": F.lit(0), "head": F.lit(None).cast("string"), "above": F.lit(None).cast("long")})
    small, levels = [], []
    while True:
        paths = paths.withColumn("box", F.md5(F.expr(f"substring(path, 1, top * {ID})").cast("binary")))
        heads = materialize(_burst(paths), "heads")
        few = heads.select("box", "shared", F.col("least").alias("head_least"))
        few = F.broadcast(few) if heads.count() <= BROADCAST_HEADS else few
        small.append(paths.join(few, "box", "left_anti"))
        if heads.isEmpty():
            break
        levels.append(heads)
        longer = paths.join(few, "box").where(F.length("path") > F.col("shared") * ID)
        moved = {"top": F.col("shared") + 1, "head": F.col("box"), "above": F.col("head_least")}
        paths = materialize(longer.withColumns(moved).select("path", "words", "n", "least", "ends", "top", "head", "above"), "containers")
    rows = reduce(DataFrame.unionByName, small)
    rows = rows.repartition("box").sortWithinPartitions("box", "path").select(*_ROW, "box")
    result = [materialize(rows.mapInArrow(_sweep, f"{_NODES}, head string"), "nodes")]
    for heads in reversed(levels):
        # Each head gets its totals from the nodes right below it, the lowest heads first.
        below = reduce(DataFrame.unionByName, result).where("head IS NOT NULL").groupBy(F.col("head").alias("box"))
        below = below.agg(F.count("*").alias("children"), F.sum("n_leaves").alias("leaves"), F.sum("saved_tokens").alias("saved"))
        chains = heads.join(below, "box", "left").mapInArrow(_chain, f"{_NODES}, head string")
        result.append(materialize(chains, "chains"))
    return reduce(DataFrame.unionByName, result).drop("head")


def _distinct_paths(turns: DataFrame) -> DataFrame:
    """Each distinct conversation once: turn ids and words of its turns, and who has it."""
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    turn = F.struct(
        F.col("position"),
        F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text).cast("binary")).alias("id"),
        F.regexp_count(text, F.lit(WORD)).alias("words"),
    )
    turns = turns.where("conv_id IS NOT NULL").select(F.col("conv_id").cast("long"), F.when(F.col("position").isNotNull(), turn).alias("turn"))
    listed = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list("turn")).alias("turns"))
    listed = listed.select("conv_id", F.array_join("turns.id", "").alias("path"), F.col("turns.words").alias("words"))
    listed = materialize(listed.withColumn("key", F.md5(F.col("path").cast("binary"))), "conversations")

    # A stretch has a bounded number of ids, however many conversations are equal.
    stretch = F.shiftright("conv_id", STRETCH.bit_length() - 1)
    ids = listed.groupBy("key", stretch.alias("stretch")).agg(F.sort_array(F.collect_list("conv_id")).alias("ids"))
    ids = ids.select("key", "stretch", F.element_at("ids", 1).alias("first"), F.size("ids").alias("n"), F.array_join("ids", ",").alias("text"))

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, types = ["least", "n", "ends"], [pa.int64(), pa.int64(), pa.string()]
        last, least, n, running = None, 0, 0, hashlib.sha256()
        for batch in batches:
            done = []
            for key, _, first, count, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if key != last:
                    if last is not None:
                        done.append((least, n, running.hexdigest()))
                    last, least, n, running = key, first, 0, hashlib.sha256()
                running.update(f"{',' if n else ''}{text}".encode())
                n += count
            if done:
                yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*done, strict=True), types, strict=True)], names)
        if last is not None:
            yield pa.record_batch([pa.array([v], t) for v, t in zip((least, n, running.hexdigest()), types, strict=True)], names)

    members = ids.repartition("key").sortWithinPartitions("key", "stretch").mapInArrow(digest, "least long, n long, ends string")
    return members.join(listed.select(F.col("conv_id").alias("least"), "path", "words"), "least")


def _common_turns(a, b):
    """Number of leading turns that two paths share."""
    return len(os.path.commonprefix([a or "", b or ""])) // ID


def _burst(paths: DataFrame) -> DataFrame:
    """Heads of all containers that are too large: how many turns their paths share, and their totals.

    The root is a head at any size, as all conversations share it.
    """
    large = paths.groupBy("box").agg(
        F.sum(F.size("words") + 1).alias("load"), F.sum("n").alias("n"), F.min("least").alias("least"),
        F.min("top").alias("top"), F.min("above").alias("above"),
    )
    large = materialize(large.where((F.col("load") > CONTAINER_TURNS) | (F.col("top") == 0)), "large")
    few = F.broadcast(large.select("box")) if large.count() <= BROADCAST_HEADS else large.select("box")
    # What the first and the last path share, all share.  The root shares no turn.
    ends = paths.where("top > 0 OR path = ''").join(few, "box").groupBy("box").agg(
        F.min(F.struct("path", "words", "ends")).alias("low"), F.max("path").alias("high"), F.min("head").alias("head")
    )
    shared = F.when(F.col("top") == 0, 0).otherwise(F.udf(_common_turns, T.IntegerType())("low.path", "high"))
    heads = large.join(ends, "box", "left").withColumn("shared", shared)
    ended = F.when(F.length("low.path") == F.col("shared") * ID, F.col("low.ends"))
    return heads.select("box", "head", "above", "top", "shared", "n", "least", F.col("low.words").alias("words"), ended.alias("ends"))


_ROW = ("path", "words", "n", "least", "ends", "top", "head", "above")


def _nodes(rows: list[tuple]) -> pa.RecordBatch:
    columns = [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), [*_TYPES, pa.string()], strict=True)]
    return pa.record_batch(columns, [*_NAMES, "head"])


def _sweep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Nodes of each container, whose paths follow each other in order."""
    last, held = None, []
    for batch in batches:
        made = []
        for *row, box in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if box != last:
                made += container_nodes(held)
                last, held = box, []
            held.append(row)
        if made:
            yield _nodes(made)
    if held:
        yield _nodes(container_nodes(held))


def container_nodes(rows: list[list]) -> list[tuple]:
    """Nodes of sorted paths that share their first ``top`` turns, the topmost with its ``head``."""
    depths, words, parents, ends, counts, least = [], [], [], [], [], []
    children, open_nodes, before = [], [], ""
    for path, path_words, n, smallest, ended, top, _, _ in rows:
        depth, same = len(path) // ID, top - 1
        while before and same < depth and path[same * ID : same * ID + ID] == before[same * ID : same * ID + ID]:
            same += 1
        del open_nodes[same - top + 1 :]
        for d in range(same + 1, depth + 1):
            parents.append(open_nodes[-1] if open_nodes else None)
            open_nodes.append(len(depths))
            depths.append(d), words.append(path_words[d - 1]), ends.append(NO_ENDS), counts.append(0), least.append(smallest), children.append(0)
        ends[open_nodes[-1]], counts[open_nodes[-1]], before = ended, n, path
        least[open_nodes[-1]] = min(least[open_nodes[-1]], smallest)
    leaves, saved = [0] * len(depths), [0] * len(depths)
    for i in range(len(depths) - 1, -1, -1):  # children come after their parents
        leaves[i] = leaves[i] or 1
        saved[i] += (counts[i] - 1) * words[i]
        if (up := parents[i]) is not None:
            counts[up] += counts[i]
            least[up] = min(least[up], least[i])
            leaves[up] += leaves[i]
            saved[up] += saved[i]
            children[up] += 1
    *_, head, above = rows[0] if rows else (None, None)
    return [
        (least[i], depths[i], above if up is None else least[up], counts[i], children[i], leaves[i], saved[i], ends[i], head if up is None else None)
        for i, up in enumerate(parents)
    ]


def _chain(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Nodes of each head: one for every turn that all its paths share."""
    for batch in batches:
        for head in batch.to_pylist():
            leaves, saved, rows = head["leaves"] or 1, head["saved"] or 0, []
            for depth in range(head["shared"], head["top"] - 1, -1):
                saved += (head["n"] - 1) * head["words"][depth - 1] if depth else 0
                lowest, topmost = depth == head["shared"], depth == head["top"]
                rows.append(
                    (
                        head["least"], depth, head["above"] if topmost else head["least"], head["n"],
                        (head["children"] or 0) if lowest else 1, leaves, saved,
                        (head["ends"] or NO_ENDS) if lowest else NO_ENDS, head["head"] if topmost else None,
                    )
                )
            yield _nodes(rows)
