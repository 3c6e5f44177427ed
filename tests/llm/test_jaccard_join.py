import itertools
import random
import re
from fractions import Fraction

import numpy as np
import pytest

from larkspur.llm import clusters, jaccard_join
from larkspur.llm.graph import connected_components
from larkspur.llm.jaccard_join import signatures, similarity_groups


def expected_groups(rows, size, percent):
    """Brute force over all pairs: (doc_id, n_shingles, component_id) per row."""
    sets = []
    for _, text in rows:
        lowered = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
        words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
        runs = max(1, len(words) - size + 1) if words else 0
        sets.append({tuple(words[i : i + size]) for i in range(runs)})
    group = list(range(len(rows)))
    for i, j in itertools.combinations(range(len(rows)), 2):
        common = len(sets[i] & sets[j])
        if sets[i] and sets[j] and 100 * common >= percent * len(sets[i] | sets[j]) and group[i] != group[j]:
            group = [group[i] if g == group[j] else g for g in group]
    low = {}
    for (doc_id, _), g in zip(rows, group, strict=True):
        if doc_id is not None:
            low[g] = min(doc_id, low.get(g, doc_id))
    return sorted(
        ((d, len(s), low.get(g)) for (d, _), s, g in zip(rows, sets, group, strict=True)), key=repr
    )


def made_up_texts(seed, copies, changed):
    """Random word texts, each with copies of which a few words are changed."""
    rng = random.Random(seed)
    vocabulary = [f"w{i}" for i in range(400)]
    texts = []
    for length in (1, 2, 4, 5, 9, 14, 25, 40, 80, 160, 300):
        base = rng.choices(vocabulary, k=length)
        for _ in range(copies):
            words = list(base)
            for _ in range(rng.randint(0, max(1, int(length * changed)))):
                words[rng.randrange(length)] = rng.choice(vocabulary)
            texts.append(" ".join(words))
    return texts


@pytest.mark.parametrize(("size", "threshold", "changed"), [(4, 0.85, 0.05), (5, 0.8, 0.04), (1, 0.8, 0.2)])
def test_groups_equal_brute_force(spark, size, threshold, changed):
    texts = made_up_texts(size, 12, changed)
    odd = [None, "", " \t\n", "One two", "one  TWO", "one two", "é É", "É É", texts[-1], texts[-1]]
    rows = list(enumerate(texts + odd)) + [(None, texts[-1]), (None, "alone"), (3, texts[3]), (3, texts[-2]), (0, texts[-1])]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 AS node", "2 AS component_id")
    got = similarity_groups(docs, size, threshold).collect()
    assert sorted(map(tuple, got), key=repr) == expected_groups(rows, size, round(threshold * 100))


@pytest.mark.parametrize("blocks", [(4096, 4_000_000), (40, 3000)])
def test_group_of_many_close_copies(spark, monkeypatch, blocks):
    """Copies that differ pairwise around the threshold: every link counts."""
    monkeypatch.setattr(jaccard_join, "BLOCK_NODES", blocks[0])
    monkeypatch.setattr(clusters, "BLOCK_SHINGLES", blocks[1])
    rng = random.Random(5)
    base = [f"w{rng.randrange(300)}" for _ in range(120)]
    texts = []
    for _ in range(150):
        words = list(base)
        for _ in range(4):
            words[rng.randrange(120)] = f"x{rng.randrange(10**6)}"
        texts.append(" ".join(words))
    rows = list(enumerate(texts))
    got = similarity_groups(spark.createDataFrame(rows, "doc_id long, text string"), 4, 0.85).collect()
    assert sorted(map(tuple, got), key=repr) == expected_groups(rows, 4, 85)


def test_empty_table(spark):
    assert similarity_groups(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_similar_sets_share_a_signature():
    rng = np.random.default_rng(3)
    limit = Fraction(85, 100)
    for _ in range(3000):
        size = int(rng.integers(5, 400))
        x = np.unique(rng.integers(0, 2**63, size).astype(np.uint64) * np.uint64(2))
        most = int(size * 0.15)
        dropped = int(rng.integers(0, most + 1))
        added = int((size - dropped) / 0.85 - size) if rng.random() < 0.7 else 0
        y = np.unique(np.concatenate([x[dropped:], rng.integers(0, 2**63, max(0, added)).astype(np.uint64)]))
        common = len(np.intersect1d(x, y))
        if common >= limit * (len(x) + len(y) - common) and len(x) + len(y) > 2 * common:
            assert np.intersect1d(signatures(x, limit), signatures(y, limit)).size


def test_outlines_part_long_sets_and_never_similar_ones():
    """Random sets of any size look different; similar ones never do, whatever the lengths of their outlines."""
    rng = np.random.default_rng(4)
    limit = Fraction(4, 5)
    for size in (60, 500, 1030, 6000, 40_000):
        x, other = (np.unique(rng.integers(0, 2**64, size, np.uint64)) for _ in range(2))
        sets = [x, np.sort(rng.choice(x, int(size * 0.81), replace=False)), other]
        sets.append(np.unique(np.concatenate([x, rng.integers(0, 2**64, int(size * 0.24), np.uint64)])))
        later = jaccard_join._near(limit)([jaccard_join.outline(s) for s in sets], np.array([len(s) for s in sets]))
        assert later(0).tolist() == [True, False, True]
        assert not later(2).any()


def test_a_set_has_fewer_signatures_than_elements():
    sets = [np.unique(np.random.default_rng(n).integers(0, 2**64, n, np.uint64)) for n in range(200, 2000, 50)]
    assert sum(len(signatures(s, Fraction(4, 5))) for s in sets) < 0.7 * sum(map(len, sets))


def test_long_texts_equal_brute_force(spark):
    """Texts around the lengths at which outlines grow."""
    rng = random.Random(8)
    rows = []
    for length in (500, 520, 1020, 1050):
        base = [f"w{rng.randrange(10**6)}" for _ in range(length)]
        for cut in (0, 15, 40, 75, 90):
            words = base[cut:]
            words[len(words) // 2] = f"x{cut}"
            rows.append((len(rows), " ".join(words)))
    got = similarity_groups(spark.createDataFrame(rows, "doc_id long, text string"), 5, 0.8).collect()
    assert sorted(map(tuple, got), key=repr) == expected_groups(rows, 5, 80)


def test_components_of_paths_and_stars(spark):
    path = [(i, i + 1) for i in range(100, 160)]
    star = [(500, i) for i in range(501, 540)]
    edges = [*path, *star, (7, 7), (None, 3), (900, 800), (800, 900)]
    random.Random(1).shuffle(edges)
    got = connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    want = {i: 100 for i in range(100, 161)} | {i: 500 for i in range(500, 540)} | {900: 800, 800: 800}
    assert {r.node: r.component for r in got} == want and len(got) == len(want)
