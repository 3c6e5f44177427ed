import random
import re

from larkspur.llm import decontaminate
from larkspur.llm.decontaminate import find_contamination, remove_contamination


def plain_words(text):
    lowered = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def brute_force(text, items, window):
    """Number of words, positions inside a window, and items with a window."""
    words, hit, found = plain_words(text), set(), set()
    for name, item in items:
        own = plain_words(item)
        if name is None or not own:
            continue
        width = min(window, len(own))
        for i in range(len(own) - width + 1):
            for at in range(len(words) - width + 1):
                if words[at : at + width] == own[i : i + width]:
                    hit.update(range(at, at + width))
                    found.add(str(name))
    return len(words), len(hit), sorted(found)


def made_up(seed):
    rng = random.Random(seed)
    pick = lambda n: " ".join(rng.choices(["a", "B", "c", "dé", "x1"], k=n))
    items = [(i, pick(rng.choice([0, 2, 5, 6, 12, 30]))) for i in range(12)] + [(3, "zz yy"), (99, None), (None, "a b")]
    items = [(n, t if t is None or len(plain_words(t)) != 1 else None) for n, t in items]
    docs = [(i, pick(rng.choice([0, 1, 8, 60]))) for i in range(60)] + [(70, None), (None, "ZZ, yy!"), (5, "?!")]
    return docs, items


def test_matches_brute_force(spark, monkeypatch):
    for seed, block in ((1, 10**9), (2, 60)):
        monkeypatch.setattr(decontaminate, "BLOCK_BYTES", block)
        docs, items = made_up(seed)
        frame = spark.createDataFrame(docs, "doc_id long, text string").selectExpr("*", "'x' AS items", "1 AS n_words")
        got = find_contamination(frame, spark.createDataFrame(items, "item_id long, text string"), 6).collect()
        got = sorted((r.doc_id or -1, r.n_words, sum(s.past - s.first for s in r.spans), r["items"]) for r in got)
        assert got == sorted((d or -1, *brute_force(t, items, 6)) for d, t in docs)


def test_removal_leaves_no_window(spark):
    docs, items = made_up(4)
    items = [(n, t) for n, t in items if t and len(plain_words(t)) >= 6]
    clean = "Nothing of this is in any item."
    passage = "Intro here, " + clean + " " + items[0][1] + "! The end; " + clean
    docs += [(200, clean), (201, passage)]
    frame = spark.createDataFrame(docs, "doc_id long, text string").selectExpr("*", "doc_id AS extra")
    got = {r.doc_id: r for r in remove_contamination(frame, spark.createDataFrame(items, "item_id long, text string"), 6, 0.7).collect()}
    assert got[200].text == clean and got[200].extra == 200 and got[70].text is None
    assert clean in got[201].text and len(got[201].text) < len(passage)
    for r in got.values():
        assert brute_force(r.text, items, 6)[1] == 0


def test_removal_does_not_depend_on_the_size_of_blocks(spark, monkeypatch):
    run = lambda name, n: " ".join(f"{name}{i}" for i in range(n))
    a, b, c = run("a", 12), run("b", 12), run("c", 12)
    items = spark.createDataFrame([(1, a), (2, b), (3, c)], "item_id long, text string")
    texts = [f"{a} {run('x', 16)} {b}", f"{run('x', 60)} {run('a', 6)} {b} {' '.join(a.split()[6:])} {run('y', 60)}", run("z", 30), None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = []
    for block in (10**9, 10):
        monkeypatch.setattr(decontaminate, "BLOCK_BYTES", block)
        got.append(sorted((r.doc_id, r.text) for r in remove_contamination(docs, items).collect()))
    assert got[0] == got[1] and [i for i, _ in got[1]] == [1, 2, 3]
    assert plain_words(got[1][0][1]) == plain_words(f"{run('x', 60)} {run('y', 60)}")


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    items = spark.createDataFrame([], "item_id long, text string")
    assert find_contamination(none, items).count() == 0
    one = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    assert find_contamination(one, items).first()["spans"] == []
    assert remove_contamination(one, items).count() == 1
