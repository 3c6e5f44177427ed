import random

import numpy as np
import pytest

from larkspur.llm import clusters, jobs, odd_sketch
from larkspur.llm.shingles import shingle_set, split_words


def shingles(text, size):
    words = (text or "").encode().lower().split()
    return {tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


def brute_force(rows, size, threshold):
    sets = [shingles(text, size) for _, text in rows]
    group = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and len(a & b) >= threshold * len(a | b) - 1e-9 and group[i] != group[j]:
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    least = {}
    for (doc_id, _), g in zip(rows, group, strict=True):
        if doc_id is not None:
            least[g] = min(doc_id, least.get(g, doc_id))
    return [(doc_id, len(s), least.get(g), doc_id is not None and doc_id == least.get(g)) for (doc_id, _), s, g in zip(rows, sets, group, strict=True)]


def made_up_texts(rng):
    """Random texts with chains of copies, each changed a little more, and odd rows."""
    texts = []
    for _ in range(25):
        words = [rng.choice("abcdefghijklmnop") * rng.randint(1, 9) for _ in range(rng.choice([1, 2, 3, 8, 60, 150]))]
        texts.append(" ".join(words))
        for _ in range(rng.choice([0, 1, 12])):
            words = list(words)
            for _ in range(rng.randint(0, 3)):
                words[rng.randrange(len(words))] = "changed%d" % rng.randrange(99)
            texts.append("\n".join(words) if rng.random() < 0.3 else " ".join(words).upper())
    return [*texts, None, None, "", " \t\n", "one", "ONE", "one two", "é", "É"]


@pytest.mark.parametrize(("seed", "size", "threshold", "blocks"), [(1, 3, 0.85, (100_000, 4_000_000)), (2, 5, 0.8, (4, 300))])
def test_equals_brute_force(spark, monkeypatch, seed, size, threshold, blocks):
    monkeypatch.setattr(odd_sketch, "BLOCK_NODES", blocks[0])
    monkeypatch.setattr(clusters, "BLOCK_SHINGLES", blocks[1])
    rng = random.Random(seed)
    texts = made_up_texts(rng)
    ids = rng.sample(range(1000), len(texts))
    rows = [*zip(ids, texts, strict=True), (2000, texts[0]), (2000, texts[0]), (2001, texts[5]), (2001, "another text of that id"), (None, texts[0])]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 AS node", "'x' AS component", "2 AS kept").repartition(4)
    got = odd_sketch.near_duplicates(docs, size, threshold).collect()
    key = lambda r: tuple((v is None, v) for v in r)
    assert sorted(map(tuple, got), key=key) == sorted(brute_force(rows, size, threshold), key=key)


def test_sketches_estimate_high_similarities(spark):
    rng = np.random.default_rng(3)
    errors = []
    for changed in range(0, 40, 2):
        a = np.unique(rng.integers(0, 1 << 63, 400, dtype=np.uint64))
        b = np.unique(np.concatenate([a[changed:], rng.integers(0, 1 << 63, changed, dtype=np.uint64)]))
        sketches = [odd_sketch.odd_sketch(odd_sketch.minhash(s)) for s in (a, b)]
        exact = (len(a) - changed) / (len(a) + changed)
        errors.append(odd_sketch.estimate_similarity(*sketches) - exact)
        assert np.bitwise_count(sketches[0] ^ sketches[1]).sum() <= odd_sketch.most_bits_apart(0.8)
    assert abs(np.mean(errors)) < 0.015 and np.std(errors) < 0.03


def test_large_group_of_changed_copies(spark):
    rng = random.Random(9)
    base = [f"w{i}" for i in range(200)]
    rows = []
    for i in range(600):
        words = list(base)
        for _ in range(i % 9):
            words[rng.randrange(200)] = f"new{rng.random()}"
        rows.append((i, " ".join(words)))
    rows += [(1000 + i, " ".join(f"x{rng.random()}" for _ in range(50))) for i in range(50)]
    got = {r.doc_id: r.component_id for r in odd_sketch.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), 3, 0.85).collect()}
    assert got == {doc_id: component for doc_id, _, component, _ in brute_force(rows, 3, 0.85)}


def test_empty_table_and_a_long_text(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert odd_sketch.near_duplicates(none).count() == 0
    long = " ".join(map(str, range(300_000)))
    got = odd_sketch.near_duplicates(spark.createDataFrame([(2, long), (1, long + " more")], "doc_id long, text string")).collect()
    assert sorted(r.component_id for r in got) == [1, 1]


def test_query_over_a_table(spark, scratch):
    text = " ".join(map(str, range(100)))
    spark.createDataFrame([(1, text), (2, text + " 5"), (3, None)], "doc_id long, text string").write.parquet(f"{scratch}/documents.parquet")
    got = sorted(map(tuple, jobs.minhash_duplicates(spark, scratch).collect()))
    assert got == [(1, 98, 1, True), (2, 99, 1, False), (3, 0, 3, True)]
    assert len(shingle_set(split_words(text.encode()), 3)) == 98
