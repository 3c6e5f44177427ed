"""Format conversations of typed parts as training text with a loss mask.

Each turn becomes ``<|im_start|>role``, a line feed, its content and
``<|im_end|>`` with a line feed.  Text parts are escaped, so control strings in
a text can neither end a turn nor start one.  An image, audio or document part
becomes a numbered placeholder; its reference and the number of tokens it will
expand to are recorded in the same order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN_START, TURN_END = "<|im_start|>", "<|im_end|>\n"
#: What is escaped in texts, in this order; roles also escape line feeds.
ESCAPES = (("\\", "\\s"), ("<|", "<\\p"))
ROLE_ESCAPES = (*ESCAPES, ("\n", "\\n"))
TEXT_PART = "struct<kind: string, text: string, reference: string, tokens: bigint>"


def escape(text: Column, pairs: tuple[tuple[str, str], ...] = ESCAPES) -> Column:
    """Free ``text`` of control strings; ``unescape`` gives it back exactly."""
    for plain, coded in pairs:
        text = F.replace(text, F.lit(plain), F.lit(coded))
    return text


def unescape(text: Column, pairs: tuple[tuple[str, str], ...] = ESCAPES) -> Column:
    for plain, coded in reversed(pairs):
        text = F.replace(text, F.lit(coded), F.lit(plain))
    return text


def text_part(text: Column) -> Column:
    """A part that holds only text."""
    return F.struct(
        F.lit("text").alias("kind"),
        text.alias("text"),
        F.lit(None).cast("string").alias("reference"),
        F.lit(None).cast("bigint").alias("tokens"),
    )


def format_conversations(messages: DataFrame) -> DataFrame:
    """One training text per conversation.

    ``messages`` has ``conv_id``, ``turn``, ``role`` and ``parts``, an array of
    structs of ``kind`` (``text``, ``image``, ``audio``, ``document`` or any
    other), ``text``, ``reference`` and ``tokens``; other columns are ignored.
    Returns ``conv_id``, ``formatted``, ``loss_spans`` (``start``, from 0, and
    ``length`` in characters of each assistant content), ``attachments``
    (``number``, ``kind``, ``reference``, ``tokens``, in order) and
    ``attachment_tokens``.  Turns come by number, null first, ties by role and
    content; null roles, texts and parts, and parts of a null kind, are empty.  A null ``conv_id`` is one
    conversation.
    """
    parts = F.filter(F.coalesce("parts", F.array().cast(f"array<{TEXT_PART}>")), lambda p: p["kind"].isNotNull())
    turns = messages.select("conv_id", F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), parts.alias("parts")).alias("t"))
    talks = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list("t")).alias("turns"))

    everything = F.filter(F.flatten(F.col("turns.parts")), lambda p: p["kind"] != "text")
    numbered = F.transform(
        everything,
        lambda p, i: F.struct((i + 1).alias("number"), p["kind"].alias("kind"), p["reference"].alias("reference"), p["tokens"].alias("tokens")),
    )

    def others(parts: Column) -> Column:
        return F.size(F.filter(parts, lambda p: p["kind"] != "text"))

    def content(parts: Column, before: Column) -> Column:
        def visit(part: Column, i: Column) -> Column:
            number = before + others(F.slice(parts, 1, i + 1))
            place = F.concat(F.lit("<|"), escape(F.coalesce(part["kind"], F.lit("")), ROLE_ESCAPES), F.lit("_"), number.cast("string"), F.lit("|>"))
            return F.when(part["kind"] == "text", escape(F.coalesce(part["text"], F.lit("")))).otherwise(F.coalesce(place, F.lit("")))

        return F.array_join(F.transform(parts, visit), "")

    written = F.transform(
        "turns",
        lambda t, i: F.struct(
            F.concat(F.lit(TURN_START), escape(t["role"], ROLE_ESCAPES), F.lit("\n")).alias("head"),
            content(t["parts"], others(F.flatten(F.slice(F.col("turns"), 1, i)["parts"]))).alias("body"),
            (t["role"] == "assistant").alias("learnt"),
        ),
    )
    talks = talks.select("conv_id", written.alias("written"), numbered.alias("attachments"))
    whole = F.transform("written", lambda w: F.concat(w["head"], w["body"], F.lit(TURN_END)))
    sizes = F.transform("written", lambda w: F.length(w["head"]) + F.length(w["body"]) + len(TURN_END))
    talks = talks.select("conv_id", "attachments", "written", F.array_join(whole, "").alias("formatted"), sizes.alias("sizes"))
    spans = F.transform(
        "written",
        lambda w, i: F.struct(
            (F.aggregate(F.slice("sizes", 1, i), F.lit(0), lambda a, b: a + b) + F.length(w["head"])).alias("start"),
            F.length(w["body"]).alias("length"),
            w["learnt"].alias("learnt"),
        ),
    )
    learnt = F.transform(F.filter(spans, lambda s: s["learnt"]), lambda s: F.struct(s["start"].alias("start"), s["length"].alias("length")))
    total = F.aggregate("attachments", F.lit(0).cast("bigint"), lambda a, b: a + F.coalesce(b["tokens"], F.lit(0)))
    return talks.select("conv_id", "formatted", learnt.alias("loss_spans"), "attachments", total.alias("attachment_tokens"))


def read_turns(formatted: Column) -> Column:
    """Role and text of each turn, parsed from a formatted conversation."""
    chunks = F.split(formatted, r"<\|im_end\|>\n", -1)
    turns = F.slice(chunks, 1, F.size(chunks) - 1)

    def parse(chunk: Column) -> Column:
        rest = F.substring(chunk, len(TURN_START) + 1, 2**31 - 1)
        at = F.locate("\n", rest)
        return F.struct(
            unescape(F.substring(rest, F.lit(1), at - 1), ROLE_ESCAPES).alias("role"),
            unescape(F.substring(rest, at + 1, F.lit(2**31 - 1))).alias("text"),
        )

    return F.transform(turns, parse)


def read_learnt_text(formatted: Column, spans: Column) -> Column:
    """All text under the loss mask, unescaped, nothing between."""
    return F.array_join(F.transform(spans, lambda s: unescape(F.substring(formatted, s["start"] + 1, s["length"]))), "")
