"""Mix sources to target weights by balanced sampling with the cube method.

Each source gets a target number of words.  A document is taken as often as the
target holds its source whole, plus once more with the probability that is
left.  Which documents are taken once more is decided so that the number of
words and the number of documents of a source come out as planned: the vector
of probabilities moves through the null space of these two constraints until
almost all of its entries are 0 or 1.  Blocks of documents are decided side by
side; the few open documents of all blocks form new blocks, until at most two
of a source are left and are rounded to the nearest total.
"""

from __future__ import annotations

import random
from collections.abc import Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larkspur.llm.storage import free_name, materialize
from larkspur.operators.keys import assign_surrogate_key

#: Documents decided together in one block.
BLOCK_ROWS = 4096
#: Up to this many rows of a few numbers each are sent to every executor.
BROADCAST_ROWS = 1_000_000
_CLOSE = 1e-9


def _small(df: DataFrame) -> DataFrame:
    return F.broadcast(df) if df.count() <= BROADCAST_ROWS else df


def source_targets(sources: DataFrame, weights: Sequence[float], share: float, most: float) -> DataFrame:
    """Add ``target`` to one row per ``source`` with its ``source_size``.

    Sources by code point, null last, weigh ``weights``, repeating.  Together
    they get ``share`` times all sizes; none gets over ``most`` times its own,
    and what that leaves goes to the others by weight.
    """
    numbered = assign_surrogate_key(sources.withColumn("unnamed", F.col("source").isNull()), ["unnamed", "source"], "place")
    turn = F.pmod(F.col("place") - 1, F.lit(len(weights))).cast("int")
    weighed = numbered.withColumn("weight", F.array(*[F.lit(float(w)) for w in weights])[turn]).drop("place", "unnamed")
    weighed = materialize(weighed, "sources")
    limit = F.col("source_size") * F.lit(float(most))
    total, level, before = weighed.agg(F.sum("source_size")).first()[0] or 0, 0.0, -1.0
    while level != before:
        full = F.col("weight") * level >= limit
        held, free = weighed.agg(F.sum(F.when(full, limit)), F.sum(F.when(~full, F.col("weight")))).first()
        before, level = level, max(level, (share * total - (held or 0)) / free) if free else level
    return weighed.withColumn("target", F.least(limit, F.col("weight") * level)).drop("weight")


def fly(chances: list[float], sizes: list[int], rng: random.Random) -> None:
    """Move ``chances`` in place until at most two are neither 0 nor 1.

    The sum of the chances and the sum of chance times size do not change.
    """
    active: list[int] = []
    for i in range(len(chances)):
        active.append(i)
        while len(active) == 3:
            a, b, c = (sizes[k] for k in active)
            step = (float(b - c), float(c - a), float(a - b))
            if a == b == c:
                step = (1.0, -1.0, 0.0)
            up = down = float("inf")
            for k, s in zip(active, step, strict=True):
                if s:
                    room, fall = (1 - chances[k]) / abs(s), chances[k] / abs(s)
                    up, down = min(up, room if s > 0 else fall), min(down, fall if s > 0 else room)
            move = up if rng.random() * (up + down) < down else -down
            for k, s in zip(active, step, strict=True):
                value = chances[k] + move * s
                chances[k] = 0.0 if value < _CLOSE else 1.0 if value > 1 - _CLOSE else value
            active = [k for k in active if 0 < chances[k] < 1]


def land(chances: list[float], sizes: list[int]) -> None:
    """Round the open entries so that the total size stays nearest to its plan."""
    open_ = [i for i, p in enumerate(chances) if 0 < p < 1]
    plan = sum(chances[i] * sizes[i] for i in open_)
    choices = [[]]
    for i in open_:
        choices += [c + [i] for c in choices]
    taken = min(choices, key=lambda c: (abs(sum(sizes[i] for i in c) - plan), len(c)))
    for i in open_:
        chances[i] = float(i in taken)


def _decide(block: pd.DataFrame) -> pd.DataFrame:
    """Decide one block; the only block of a source is decided to the end."""
    block = block.sort_values(["size", "doc_id", "digest"], ascending=[False, True, True], ignore_index=True)
    chances, sizes = block["chance"].tolist(), block["size"].tolist()
    fly(chances, sizes, random.Random(f"{block['seed'].iloc[0]}"))
    if block["blocks"].iloc[0] == 1:
        land(chances, sizes)
    block["chance"] = chances
    return block


def mix_sources(
    docs: DataFrame, weights: Sequence[float] = (3, 1, 2), share: float = 1.5, most: float = 2.0
) -> DataFrame:
    """How often the mix takes each document.

    Takes ``doc_id``, ``text`` and ``source`` from ``docs``; other columns are
    ignored.  Returns one row per document: ``doc_id``, ``digest`` (hash of the
    text), ``size`` (words), ``source_size``, ``target`` (words of its source in
    the mix) and ``copies``.  Null and empty texts have size 0 and are taken or
    not without effect.  A null source is a source of its own.  Rows with the
    same id, source and text are taken equally often.  Reruns agree.
    """
    spaces = r"[^\x20\x09-\x0D]+"
    text = F.col("text").cast("string")
    sized = docs.select(
        F.col("doc_id").cast("long"),
        F.xxhash64(text).alias("digest"),
        F.col("source").cast("string"),
        F.coalesce(F.regexp_count(text, F.lit(spaces)), F.lit(0)).cast("long").alias("size"),
    )
    sized = materialize(sized, "sizes")
    units = sized.groupBy("doc_id", "digest", "source", "size").agg(F.count("*").alias("rows"))
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("documents"))
    targets = source_targets(sources, weights, share, most)
    targets = targets.withColumnRenamed("source", "name")
    planned = units.join(_small(targets), F.col("source").eqNullSafe(F.col("name")), "left").drop("name")
    times = F.when(F.col("source_size") > 0, F.least(F.lit(most), F.col("target") / F.col("source_size"))).otherwise(0.0)
    planned = (
        planned.withColumn("times", times)
        .withColumn("whole", F.floor("times"))
        .withColumn("chance", F.col("times") - F.col("whole"))
        .withColumn("blocks", F.ceil(F.col("documents") / BLOCK_ROWS))
        .withColumn("size", F.col("size") * F.col("rows"))
        .drop("documents", "times")
    )
    planned = materialize(planned.withColumn("seed", F.lit(0).cast("long")), "planned")
    undecided = (F.col("chance") > _CLOSE) & (F.col("chance") < 1 - _CLOSE)
    done, left = [planned.where(~undecided)], planned.where(undecided)
    blocks, level = planned.agg(F.max("blocks")).first()[0] or 0, 0
    while blocks:
        level += 1
        # A block is named by the source and a hash that is new on each level.
        place = F.pmod(F.xxhash64("doc_id", "digest", F.lit(level)), F.col("blocks"))
        seeded = left.withColumn("seed", F.xxhash64("source", place, F.lit(level)))
        decided = materialize(seeded.groupBy("source", "seed").applyInPandas(_decide, seeded.schema), "decided")
        done.append(decided.where(~undecided))
        left = decided.where(undecided).withColumn("blocks", F.ceil(2 * F.col("blocks") / BLOCK_ROWS))
        blocks = -(-2 * blocks // BLOCK_ROWS) if blocks > 1 else 0
    result = done[0]
    for part in done[1:]:
        result = result.unionByName(part)
    result = result.withColumn("copies", F.col("whole") + F.round("chance").cast("long"))
    return (
        result.withColumn("size", (F.col("size") / F.col("rows")).cast("long"))
        .withColumn("row", F.explode(F.sequence(F.lit(1).cast("long"), F.col("rows"))))
        .select("doc_id", "digest", "size", "source_size", "target", "copies")
    )


def take_mix(docs: DataFrame, weights: Sequence[float] = (3, 1, 2), share: float = 1.5, most: float = 2.0) -> DataFrame:
    """The documents of the mix, each once, with ``copies``, how often it counts.

    A column of ``docs`` named ``copies`` is replaced.
    """
    mix = mix_sources(docs, weights, share, most).where("copies > 0").groupBy("doc_id", "digest").agg(F.max("copies").alias("copies"))
    kept = docs.drop("copies")
    own, digest = free_name(kept, "mix_id"), free_name(kept, "mix_digest")
    mix = materialize(mix, "mix").withColumnsRenamed({"doc_id": own, "digest": digest})
    same = kept["doc_id"].cast("long").eqNullSafe(F.col(own)) & (F.xxhash64(kept["text"].cast("string")) == F.col(digest))
    return kept.join(_small(mix), same).drop(own, digest)
