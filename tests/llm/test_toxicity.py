import random

from pyspark.sql import functions as F

from larkspur.llm.toxicity import score_toxicity, train, train_on_labels


def made_up_texts(seed, n):
    """Invented prose; every fourth text holds one made-up insult, often disguised."""
    rng = random.Random(seed)
    parts = ["ra", "lo", "min", "ta", "ves", "ol", "pe", "dun", "ki", "sha"]
    word = lambda: "".join(rng.choices(parts, k=rng.randint(1, 4)))
    disguise = [lambda w: w, lambda w: ".".join(w), lambda w: w[:3] + "-" + w[3:], lambda w: w.upper() + "ish"]
    out = []
    for i in range(n):
        words, toxic = [word() for _ in range(rng.randint(5, 80))], int(i % 4 == 0)
        if toxic:
            words.insert(rng.randrange(len(words)), rng.choice(disguise)(rng.choice(["grubnatz", "flurbhead"])))
        out.append((i, " ".join(words), toxic))
    return out


def test_held_out_accuracy(spark):
    rows = made_up_texts(1, 1600)
    docs = spark.createDataFrame([r[:2] for r in rows] + [(None, "x"), (5000, None), (5001, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(r[0], r[2]) for r in rows] + [(None, 1), (5000, 1), (7, None)], "doc_id long, toxic int")
    model = train_on_labels(docs, labels, F.col("doc_id") < 1200)
    got = {r.doc_id: r.score for r in score_toxicity(docs.withColumn("score", F.lit(1)), model).collect()}
    assert len(got) == len(rows) + 3 and all(0 <= s <= 1 for s in got.values())
    right = sum((got[i] >= 0.3) == bool(t) for i, _, t in rows[1200:])
    assert right >= 380 and got[5000] == got[5001] < 0.3


def test_one_label_only():
    assert train(["a b c"] * 3, [0] * 3).scores(["a", None]).max() < 0.3
    assert train([], []).scores([""]).max() < 0.3
