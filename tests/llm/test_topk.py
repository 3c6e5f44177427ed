import random

import pytest

from larkspur.llm import topk
from larkspur.llm.topk import top_inner_products


@pytest.mark.parametrize(("tile", "largest"), [(2048, 3), (3, 50), (2048, 2**29)])
def test_equals_brute_force(spark, monkeypatch, tile, largest):
    monkeypatch.setattr(topk, "TILE_ROWS", tile)
    rng = random.Random(tile)
    rows = [(i, [rng.randint(-largest, largest) for _ in range(4)]) for i in range(300)]
    rows += [(900, None), (901, [1, None, 2, 3]), (None, [1, 2, 3, 4]), (902, [1, 2]), (903, [5, 6]), (904, [])]
    frame = spark.createDataFrame(rows, "vec_id long, vector array<long>").selectExpr("*", "1 AS score")
    got = top_inner_products(frame.repartition(5), frame.where("vec_id % 50 = 0 OR vec_id > 900"), 5).collect()
    usable = [(i, v) for i, v in rows if i is not None and v and None not in v]
    want = []
    for q, x in usable:
        if q % 50 == 0 or q > 900:
            scored = sorted((-sum(a * b for a, b in zip(x, y, strict=True)), i) for i, y in usable if i != q and len(y) == len(x))
            want += [(q, n, i, -s) for n, (s, i) in enumerate(scored[:5], 1)]
    assert sorted(map(tuple, got)) == sorted(want)


def test_empty_tables(spark):
    none = spark.createDataFrame([], "vec_id long, vector array<long>")
    assert top_inner_products(none, none).count() == 0
