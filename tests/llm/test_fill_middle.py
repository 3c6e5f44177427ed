import hashlib
import re

import pytest

from larkspur.llm import fill_middle, jobs


def by_hand(doc_id, text, seed=7, percent=100, suffix_first=50):
    """The transformed text, built in one go."""
    text = text or ""
    units = re.findall(r"[^\n]*\n|[^\n]+", text)
    digest = hashlib.sha256(f"{seed}:{doc_id}".encode()).hexdigest()
    h = [int(digest[i : i + 8], 16) for i in range(0, 32, 8)]
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= percent:
        return len(units), "plain", None, None, text
    low, high = sorted((h[0] % (len(units) + 1), h[1] % (len(units) + 1)))
    p, m, s = "".join(units[:low]), "".join(units[low:high]), "".join(units[high:])
    if h[3] % 100 < suffix_first:
        return len(units), "spm", len(p), len(m), f"<S>{s}<P>{p}<M>{m}"
    return len(units), "psm", len(p), len(m), f"<P>{p}<S>{s}<M>{m}"


# Made-up texts: odd line ends, broken control strings, many bytes a letter.
TEXTS = [None, "", "\n", "\n\n\n", "one", "a\nb", "a\r\nb\r\n", "<P\n>S>\n<\nM>", "holds <M> itself\nx", "é\n漢字\n😀\n" * 9, "x" * 99 + "\n", " \n\t"]


@pytest.mark.parametrize("piece", [3, 1 << 14])
def test_equals_one_text_built_at_once(spark, monkeypatch, piece):
    monkeypatch.setattr(fill_middle, "PIECE_BYTES", piece)
    rows = [(i, TEXTS[i % len(TEXTS)]) for i in range(120)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 AS row", "2 AS place", "'x' AS form").repartition(3)
    pieces = fill_middle.fill_in_middle(docs)
    want = {i: by_hand(i, text) for i, text in rows}
    assert {r.doc_id: (r.form, r.text) for r in fill_middle.whole_texts(pieces).collect()} == {i: (w[1], w[4]) for i, w in want.items()}
    got = fill_middle.digest_round_trip(pieces).collect()
    assert len(got) == len(rows)
    for r in got:
        n, form, prefix, middle, output = want[r.doc_id]
        assert (r.n_units, r.form, r.prefix_chars, r.middle_chars) == (n, form, prefix, middle)
        assert r.output_sha256 == hashlib.sha256(output.encode()).hexdigest()
        assert r.restored_sha256 == hashlib.sha256((rows[r.doc_id][1] or "").encode()).hexdigest()


def test_repeated_rows_null_ids_and_a_long_text(spark):
    long = "a line of a very long text\n" * 200_000
    docs = spark.createDataFrame([(5, "a\nb\n"), (5, "a\nb\n"), (None, "c\nd"), (None, "c\nd"), (6, long)], "doc_id long, text string")
    got = fill_middle.digest_round_trip(fill_middle.fill_in_middle(docs)).collect()
    want = [hashlib.sha256(t.encode()).hexdigest() for t in ("a\nb\n", "a\nb\n", "c\nd", "c\nd", long)]
    assert sorted(r.restored_sha256 for r in got) == sorted(want)


def test_share_of_texts_and_empty_table(spark):
    docs = spark.range(2000).selectExpr("id AS doc_id", "'a\nb\nc' AS text")
    pieces = fill_middle.fill_in_middle(docs, seed=1, percent=40, suffix_first=0)
    forms = {r.form: r["count"] for r in fill_middle.whole_texts(pieces).groupBy("form").count().collect()}
    assert set(forms) == {"plain", "psm"} and 700 < forms["psm"] < 900
    assert fill_middle.digest_round_trip(fill_middle.fill_in_middle(docs.limit(0))).count() == 0


def test_query_over_a_table(spark, scratch):
    spark.createDataFrame([(1, "a\nb\nc"), (2, None)], "doc_id long, text string").write.parquet(f"{scratch}/documents.parquet")
    got = {r.doc_id: r for r in jobs.fill_in_middle_digests(spark, scratch).collect()}
    assert got[1].output_sha256 == hashlib.sha256(by_hand(1, "a\nb\nc")[4].encode()).hexdigest()
    assert got[2].form == "plain" and got[2].n == 0 and got[2].prefix_chars is None
