import hashlib
import random
import re
from collections import defaultdict

import pytest

from larkspur.llm import prefix_trie


def by_hand(conversations):
    """All nodes of the trie, from every prefix of every conversation."""
    members = defaultdict(list)
    for conv_id, turns in conversations.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(conv_id)
    rows = []
    for node, ids in members.items():
        below = [n for n in members if n[: len(node)] == node]
        parents = {n[:-1] for n in members if n}
        saved = sum((len(members[n]) - 1) * len(re.findall(r"[^\x20\x09-\x0D]+", n[-1][1])) for n in below if n)
        ends = ",".join(str(i) for i in sorted(ids) if len(conversations[i]) == len(node))
        rows.append(
            (
                min(ids), len(node), min(members[node[:-1]]) if node else None, len(ids), sum(len(n) == len(node) + 1 for n in below),
                sum(n not in parents for n in below), saved, hashlib.sha256(ends.encode()).hexdigest(),
            )
        )
    return rows


@pytest.mark.parametrize(("container", "stretch"), [(200_000, 1 << 16), (12, 4), (1, 1)])
def test_equals_all_prefixes(spark, monkeypatch, container, stretch):
    monkeypatch.setattr(prefix_trie, "CONTAINER_TURNS", container)
    monkeypatch.setattr(prefix_trie, "STRETCH", stretch)
    rng = random.Random(container)
    # Made-up turns, among them empty ones and ones that differ only in where the role ends.
    choices = [("user", "a b"), ("user", ""), ("", "user"), ("use", "ra b"), ("assistant", "x\ty\n z"), ("user", "é  w")]
    conversations = {}
    for i in range(60):
        turns = [rng.choice(choices[:2] if d < 3 else choices) for d in range(rng.choice([0, 1, 2, 5, 9]))]
        conversations[i * 3 - 20] = turns
    for i in range(300, 340):  # a group of copies, and one of long common beginnings
        conversations[i] = [choices[4]] * (7 if i < 330 else i - 310)
    rows = [(i, d, role or None, text or None) for i, turns in conversations.items() for d, (role, text) in enumerate(turns)]
    rows += [(i, None, "x", "x") for i in conversations] + [(None, 1, "user", "a")]
    frame = spark.createDataFrame(rows, "conv_id long, position int, role string, text string").selectExpr("*", "1 AS depth", "2 AS box")
    got = [tuple(r) for r in prefix_trie.prefix_trie(frame.repartition(5)).collect()]
    key = lambda r: tuple((v is None, v) for v in r)
    assert sorted(got, key=key) == sorted(by_hand(conversations), key=key)


def test_empty_table_and_a_long_conversation(spark):
    frame = spark.range(30_000).selectExpr("7L AS conv_id", "id AS position", "'user' AS role", "concat('turn ', id) AS text")
    got = prefix_trie.prefix_trie(frame)
    assert got.count() == 30_001 and {r.n_leaves for r in got.select("n_leaves").distinct().collect()} == {1}
    assert prefix_trie.prefix_trie(frame.limit(0)).count() == 0
