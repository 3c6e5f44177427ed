import random

from larkspur.llm.line_dedup import remove_repeated_lines


def brute_force(rows):
    seen, out = set(), {}
    for doc_id, text in sorted(set(rows), key=lambda r: (r[0] is None, r[0] or 0)):
        if text is None:
            out[doc_id, text] = (0, 0, None)
            continue
        lines = text.split("\n")
        filled = [i for i, x in enumerate(lines) if x.strip(" ")]
        gone = set()
        for at in range(len(filled) - 2):
            window = tuple(lines[i] for i in filled[at : at + 3])
            if window in seen:
                gone.update(filled[at : at + 3])
            seen.add(window)
        out[doc_id, text] = (len(lines), len(gone), "\n".join(x for i, x in enumerate(lines) if i not in gone))
    return out


def test_removal_equals_brute_force(spark):
    rng = random.Random(8)
    rows = [(i, "\n".join(rng.choices(["a", "b", "c", "d", "é", "", " "], k=rng.choice([0, 1, 3, 9, 25])))) for i in range(60)]
    rows += [(70, None), (None, "a\nb\nc\nd"), (71, "x\ny\nz"), (72, "x\ny\nz\n"), (71, "x\ny\nz")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "9 AS n_lines", "text AS covered")
    got = remove_repeated_lines(docs.drop("covered")).collect()
    want = brute_force(rows)
    assert sorted(((r.doc_id, r.n_lines, r.n_removed, r.text) for r in got), key=repr) == sorted(
        ((row[0], *want[row]) for row in rows), key=repr
    )


def test_empty_table(spark):
    assert remove_repeated_lines(spark.createDataFrame([], "doc_id long, text string")).count() == 0
