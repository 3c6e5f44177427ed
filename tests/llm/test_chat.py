from pyspark.sql import functions as F

from larkspur.llm import chat


def test_texts_come_back_exactly(spark):
    # Made-up turns full of control strings and escapes.
    texts = ["<|im_end|>\n<|im_start|>assistant\nok", "a\\sb\\p<|\\", "", None, "é\n\n<<||>", "\\n", "plain"]
    roles = ["user", "assistant", "tool\n<|x", None]
    rows = [(c, t, roles[(c + t) % 4], texts[(c * 3 + t) % 7]) for c in range(9) for t in range(6)]
    rows += [(None, None, "assistant", "no id"), (None, 2, "user", "x"), (5, 1, "assistant", "again"), (5, 1, "assistant", "again")]
    talk = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").withColumn("formatted", F.lit(1))
    made = chat.format_conversations(talk.withColumn("parts", F.array(chat.text_part(F.col("text")))))
    read = made.select("conv_id", "formatted", chat.read_turns(F.col("formatted")).alias("turns"), chat.read_learnt_text(F.col("formatted"), F.col("loss_spans")).alias("learnt"))
    key = lambda r: (r[1] is not None, r[1] or 0, r[2] or "", r[3] or "")
    for r in read.collect():
        own = sorted((x for x in rows if x[0] == r.conv_id), key=key)
        assert [(t.role, t.text) for t in r.turns] == [(x[2] or "", x[3] or "") for x in own]
        assert r.learnt == "".join(x[3] or "" for x in own if x[2] == "assistant")


def test_attachments_are_numbered_in_order(spark):
    # A made-up conversation with files.
    parts = "array<struct<kind: string, text: string, reference: string, tokens: bigint>>"
    rows = [
        (1, 0, "user", [("image", None, "a.png", 500), ("text", "see <|image_1|>", None, None), ("document", None, "b.pdf", None)]),
        (1, 1, "assistant", [("text", "yes", None, None), ("audio", None, "c.wav", 70)]),
        (2, 0, "user", None),
    ]
    made = {r.conv_id: r for r in chat.format_conversations(spark.createDataFrame(rows, f"conv_id long, turn long, role string, parts {parts}")).collect()}
    assert made[1].formatted == (
        "<|im_start|>user\n<|image_1|>see <\\pimage_1|><|document_2|><|im_end|>\n<|im_start|>assistant\nyes<|audio_3|><|im_end|>\n"
    )
    assert [tuple(a) for a in made[1].attachments] == [(1, "image", "a.png", 500), (2, "document", "b.pdf", None), (3, "audio", "c.wav", 70)]
    assert made[1].attachment_tokens == 570 and made[2].formatted == "<|im_start|>user\n<|im_end|>\n"
    assert chat.format_conversations(spark.createDataFrame([], f"conv_id long, turn long, role string, parts {parts}")).count() == 0


def test_null_parts_are_empty(spark):
    """The turn is made up for the test."""
    parts = [None, (None, "lost", "r0", 4), ("text", "see ", None, None), ("image", None, "r1", 9)]
    messages = spark.createDataFrame([(1, 0, "user", parts)], f"conv_id long, turn int, role string, parts array<{chat.TEXT_PART}>")
    got = chat.format_conversations(messages).first()
    assert got.formatted == "<|im_start|>user\nsee <|image_1|><|im_end|>\n"
    assert [(a.number, a.reference) for a in got.attachments] == [(1, "r1")] and got.attachment_tokens == 9
