import os
import random

import pytest
import tiktoken
from pyspark.sql import functions as F

from larkspur.llm.token_counts import PATTERN, CountTree, count_with_edits, load_ranks


@pytest.fixture(scope="module")
def ranks():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return load_ranks(f"{folder}/byte_bpe_50k.tiktoken")


def test_counts_after_edits_equal_a_fresh_count(ranks):
    coder = tiktoken.Encoding("test", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    count = lambda text: len(coder.encode_ordinary(text))
    rng = random.Random(2)
    pieces = ["word", " ", "  ", "\n", "it's", "'", "re", "é", "12", "!?", " the", " of", "\t", "ü ", "日本"]
    for _ in range(60):
        tree = CountTree("".join(rng.choices(pieces, k=rng.choice([0, 3, 400, 3000]))), count)
        assert tree.total == count(tree.text)
        for _ in range(8):
            start = rng.randint(0, len(tree.text) + 3)
            before = tree.encoded
            tree.replace(start, start + rng.choice([0, 1, 5, 700]), "".join(rng.choices(pieces, k=rng.choice([0, 1, 4, 90]))))
            assert tree.total == count(tree.text)
            assert tree.encoded - before <= len(tree.text)


def test_rows(spark, ranks):
    rows = [
        (1, "Hello there", [(0, 5, "Goodbye")]),
        (2, None, [(0, 0, "new")]),
        (3, "same", None),
        (4, "same", [(None, 1, "x"), None]),
        (None, "", []),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string, edits array<struct<start: int, end: int, new: string>>")
    got = {r.doc_id: (r.n_tokens, r.n_tokens_edited, r.n_chars_edited) for r in count_with_edits(docs, ranks).collect()}
    assert got == {1: (2, 3, 13), 2: (0, 1, 3), 3: (1, 1, 4), 4: (1, 1, 4), None: (0, 0, 0)}
    assert count_with_edits(docs.limit(0), ranks).count() == 0


def test_later_edits_encode_only_what_they_touch(spark, ranks):
    """Stored segments stand for the text, also where it has no spaces."""
    coder = tiktoken.Encoding("test", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    rows = [(1, "The river isn't deep here. " * 2000), (2, "河水很浅，没有人介意。" * 3000), (3, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    edits = lambda at: F.expr(f"array(struct({at} AS start, {at + 3} AS end, ' new words' AS new))")
    stored = docs.withColumn("edits", edits(5000))
    for at in (9000, 20, 5001):
        stored = spark.createDataFrame(count_with_edits(stored, ranks).toArrow()).withColumn("edits", edits(at))
    last = {r.doc_id: r for r in count_with_edits(stored, ranks).collect()}
    for doc_id, row in last.items():
        assert row.n_tokens_edited == len(coder.encode_ordinary(row.text))
        assert sum(s.tokens for s in row.segments) == row.n_tokens_edited
        assert row.n_chars_encoded < (2000 if doc_id < 3 else 100)
    wrong = stored.withColumn("segments", F.expr("array(struct(1 AS chars, 99 AS tokens))"))
    assert {r.doc_id: r.n_tokens_edited for r in count_with_edits(wrong, ranks).collect()} == {i: r.n_tokens_edited for i, r in last.items()}
