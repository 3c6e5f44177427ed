import random

import pytest

from larkspur.llm import mixing
from larkspur.llm.mixing import mix_sources, take_mix


def expected_targets(sizes, weights, share, most):
    """Hand out words by weight; reshare what a full source leaves, again and again."""
    order = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    left, target, open_ = share * sum(sizes.values()), {}, set(sizes)
    while open_:
        total = sum(weight[s] for s in open_)
        full = {s for s in open_ if left * weight[s] / total >= most * sizes[s]}
        if not full:
            return target | {s: left * weight[s] / total for s in open_}
        for s in full:
            target[s] = most * sizes[s]
        left -= sum(target[s] for s in full)
        open_ -= full
    return target


@pytest.mark.parametrize("block", [4096, 20])
def test_targets_and_totals(spark, monkeypatch, block):
    monkeypatch.setattr(mixing, "BLOCK_ROWS", block)
    rng = random.Random(3)
    sources = ["b", "é", "Z", "a", None, "c"]
    rows = [(i, " ".join("x" * rng.choice([1, 5, 40, 200])), rng.choice(sources[: 1 + i % 6])) for i in range(1500)]
    rows += [(2000, None, "a"), (2001, "", "only empty"), (3, *rows[3][1:]), (None, "q w", "a")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").selectExpr("*", "1 AS size", "2 AS target")
    got = mix_sources(docs).collect()
    assert len(got) == len(rows) and sorted(got, key=repr) == sorted(mix_sources(docs.repartition(3)).collect(), key=repr)
    source = {r[0]: r[2] for r in rows}
    sizes, taken, targets = {}, {}, {}
    for r in got:
        s = source[r.doc_id]
        sizes[s] = sizes.get(s, 0) + r.size
        taken[s] = taken.get(s, 0) + r.size * r.copies
        targets[s] = r.target
        assert 0 <= r.copies <= 2
    want = expected_targets(sizes, (3, 1, 2), 1.5, 2.0)
    assert targets == pytest.approx(want)
    for s in want:
        assert abs(taken[s] - want[s]) <= 201
    mixed = take_mix(docs).collect()
    assert sum(r.copies for r in mixed) == sum(r.copies for r in got)


def test_empty_table(spark):
    none = spark.createDataFrame([], "doc_id long, text string, source string")
    assert mix_sources(none).count() == 0 and take_mix(none).count() == 0
