"""Near-duplicate texts by MinHash, with odd sketches to tell candidates apart.

Each text's set of word shingles gets a number of MinHash samples.  Runs of a
few samples make bands, and texts that agree on a band are candidates.  All
samples together are folded into an odd sketch: a bitmap that holds the parity
of how many samples fell on each bit.  The bits in which two sketches differ count
the samples in which the texts differ, most precisely where texts are very similar.
So a sketch of 64 bytes decides which candidates are worth a look at their
texts, and only these are compared on full shingle sets.

Equal sets become one node first, so exact copies never multiply.  Inside a
band's bucket no pairs leave the task: it returns a few edges that connect all
nodes with close sketches.  What these edges connect is a cluster, whose texts
are compared exactly.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larkspur.llm.clusters import byte_rows, confirmed_links, edge_batch, identity, in_blocks, small, units
from larkspur.llm.graph import connected_components
from larkspur.llm.shingles import mix, shingle_set, split_words
from larkspur.llm.storage import materialize

#: Two texts of similarity 0.85 agree on none of the bands once in two million pairs.
BANDS, BAND_SAMPLES = 25, 5
#: Samples in a sketch; the first ones also make the bands.
SAMPLES = 250
SKETCH_BITS = 512
#: A pair is looked at unless its sketches differ by this many standard deviations more than a pair at the threshold.
DEVIATIONS = 6
#: Most nodes of a bucket in one block.
BLOCK_NODES = 100_000

_FACTORS = (np.random.default_rng(7).integers(0, 1 << 32, SAMPLES, dtype=np.uint64) | np.uint64(1)).astype(np.uint32)
_SAMPLE = np.arange(SAMPLES, dtype=np.uint64) << np.uint64(32)


def minhash(shingles: np.ndarray) -> np.ndarray:
    """The smallest value of a set of shingle hashes under each sample's order."""
    values = (shingles >> np.uint64(32)).astype(np.uint32)
    lowest = [(values[at : at + 4096] * _FACTORS[:, None]).min(axis=1) for at in range(0, len(values), 4096)]
    return np.min(lowest, axis=0).astype(np.uint64)


def band_keys(samples: np.ndarray) -> np.ndarray:
    """One 64-bit key for each band."""
    keys = np.arange(BANDS, dtype=np.uint64)
    for i in range(BAND_SAMPLES):
        keys = mix(keys + samples[i : BANDS * BAND_SAMPLES : BAND_SAMPLES] + np.uint64(1))
    return keys.astype(np.int64)


def odd_sketch(samples: np.ndarray) -> np.ndarray:
    """Parity of the number of samples on each bit, as 64-bit words."""
    bits = mix(samples + _SAMPLE) >> np.uint64(64 - int(math.log2(SKETCH_BITS)))
    return np.packbits(np.bincount(bits.astype(np.int64), minlength=SKETCH_BITS) & 1).view(np.uint64)


def estimate_similarity(a: np.ndarray, b: np.ndarray) -> float:
    """Jaccard similarity of two sets as their odd sketches tell it."""
    apart = int(np.bitwise_count(a ^ b).sum())
    return 1 + SKETCH_BITS / (4 * SAMPLES) * math.log(max(1 - 2 * apart / SKETCH_BITS, 1e-9))


def most_bits_apart(threshold: float) -> int:
    """Bits in which the sketches of two sets of similarity ``threshold`` may differ."""
    different = 1 - threshold
    samples = SAMPLES * different + DEVIATIONS * math.sqrt(SAMPLES * different * threshold)
    return math.ceil(SKETCH_BITS / 2 * (1 - math.exp(-4 * min(samples, SAMPLES) / SKETCH_BITS)))


def near_duplicates(docs: DataFrame, shingle_words: int = 5, threshold: float = 0.8) -> DataFrame:
    """Component of each text under links of similarity ``threshold`` or more.

    Takes ``doc_id`` (bigint) and ``text`` from ``docs`` and ignores other columns.
    Texts are lower-cased (A to Z) and split at ASCII white space; a text of fewer words
    than a shingle is one shingle.  Returns one row per row of ``docs``: ``doc_id``,
    ``n_shingles``, ``component_id`` (the smallest id that links reach) and ``kept``,
    whether it is its own.  A text that is null or has no words links with nothing.
    Repeated rows are copies of each other.  A null id never names a component
    unless all ids in it are null, and is never ``kept``.  An empty table gives an empty result.

    Links are confirmed on full sets, so none is wrong; at a threshold of 0.85 about
    one in a million is missed, and fewer for more similar texts.
    """
    limit = Fraction(threshold).limit_denominator(10_000)
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"), F.xxhash64(F.col("text").cast("string")).alias("digest"))
    members = materialize(docs.mapInArrow(_describe(shingle_words), _MEMBERS), "members")
    nodes = members.where("node IS NOT NULL").groupBy("node").agg(
        F.min("doc_id").alias("least_id"), F.count("*").alias("rows"), F.first("n_shingles").alias("size")
    )
    clusters = connected_components(materialize(_close_nodes(members, most_bits_apart(threshold)), "close"))

    def near(sketches: list[bytes], sizes: np.ndarray):
        words, most = byte_rows(sketches).view(np.uint64), most_bits_apart(threshold)
        return lambda i: np.bitwise_count(words[i + 1 :] ^ words[i]).sum(axis=1) <= most

    links = confirmed_links(docs, members, clusters, shingle_words, limit, near)
    groups = connected_components(links)
    # Only texts that have copies or links need more than their own row.
    named = nodes.join(groups, "node", "left").where("rows > 1 OR component IS NOT NULL").withColumn("component", F.coalesce("component", "node"))
    named = materialize(named.select("node", "component", "least_id"), "named")
    least = named.groupBy("component").agg(F.min("least_id").alias("component_id"))
    known = materialize(named.join(least, "component").select("node", "component_id"), "known")
    component = F.coalesce("component_id", "doc_id")
    return members.select("doc_id", "n_shingles", "node").join(small(known), "node", "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), F.coalesce(F.col("doc_id") == component, F.lit(False)).alias("kept")
    )


_MEMBERS = "doc_id long, digest long, n_shingles long, node long, bands array<long>, mark binary"


def _describe(shingle_words: int):
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b.slice(at, 1024) for b in batches for at in range(0, b.num_rows, 1024)):
            sizes, nodes, bands, sketches = [], [], [], []
            for text in batch.column("text").cast(pa.binary()):
                shingles = shingle_set(split_words(text.as_py()), shingle_words)
                sizes.append(len(shingles))
                if not len(shingles):
                    nodes.append(None), bands.append(None), sketches.append(None)
                    continue
                samples = minhash(shingles)
                nodes.append(identity(shingles))
                bands.append(band_keys(samples))
                sketches.append(odd_sketch(samples).tobytes())
            columns = [pa.array(sizes, pa.int64()), pa.array(nodes, pa.int64()), pa.array(bands, pa.list_(pa.int64())), pa.array(sketches, pa.binary())]
            yield pa.record_batch([batch.column("doc_id"), batch.column("digest"), *columns], ["doc_id", "digest", "n_shingles", "node", "bands", "mark"])

    return describe


def _close_nodes(members: DataFrame, most_apart: int) -> DataFrame:
    """Edges that connect all nodes which share a band and have close sketches."""
    rows = members.where("node IS NOT NULL").select(F.explode("bands").alias("band"), "node")
    shared = rows.groupBy("band").agg(F.min("node").alias("a"), F.max("node").alias("b")).where("a <> b").select("band")
    shared = rows.join(small(materialize(shared, "bands")), "band").distinct()
    sketches = members.where("node IS NOT NULL").select("node", "mark").dropDuplicates(["node"])
    rows = materialize(shared.join(sketches, "node"), "candidates")

    def connect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for unit in units(batches, ["band", "left", "right"]):
            nodes, sketches = unit["node"].to_numpy(), byte_rows(unit["mark"].to_pylist()).view(np.uint64)
            edges, waiting, apart = [], np.arange(1, len(nodes)), [0]
            while len(waiting):
                # Nodes close to the one at hand join it, and are asked for their own neighbours later.
                if not apart:
                    apart, waiting = [int(waiting[0])], waiting[1:]
                at = apart.pop()
                close = np.bitwise_count(sketches[waiting] ^ sketches[at]).sum(axis=1) <= most_apart
                found, waiting = waiting[close], waiting[~close]
                edges += [(int(nodes[at]), int(nodes[i])) for i in found]
                apart += found.tolist()
            if edges:
                yield edge_batch(edges)

    return in_blocks(rows.withColumn("one", F.lit(1)), "band", "one", BLOCK_NODES).mapInArrow(connect, "a long, b long")
