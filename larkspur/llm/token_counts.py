"""Token counts that follow edits without encoding whole texts again.

A text is cut into short segments at places where any tokenizer step starts
anew: before a word, after a space or a punctuation mark.  The token counts
of the segments are the leaves of a tree whose inner nodes hold sums.  An edit
encodes only the segments that it touches, with the characters beside it that
decide where segments end, and updates the sums above them.  The leaves are
stored with the text, so that later edits start from them.
"""

from __future__ import annotations

import base64
from collections.abc import Callable, Iterator
from pathlib import Path

import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Pre-token pattern of the byte-level vocabularies this module counts for.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: A cut here parts no pre-token, whatever stands further left or right.
_CUT = regex.compile(r"(?<=\S) (?=\p{L})|(?<=[^\s\p{L}\p{N}'])(?=\p{L})")
#: Characters of a segment before the next cut is looked for.
SEGMENT_CHARS = 256


def load_ranks(path: str) -> dict[bytes, int]:
    """Ranks of a vocabulary file with one base64 token and its rank per line."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, Path(path).read_bytes().splitlines())}


def segments(text: str, start: int = 0) -> Iterator[str]:
    """Parts of ``text`` from ``start`` on that can be encoded by themselves."""
    while start < len(text):
        cut = _CUT.search(text, start + SEGMENT_CHARS)
        end = cut.start() if cut else len(text)
        yield text[start:end]
        start = end


class CountTree:
    """Characters and tokens of a text's segments, with sums over subtrees.

    Node 1 is the root; the children of node n are 2n and 2n + 1.  ``known`` holds
    the ``segments`` of an earlier tree of the same text, which spare encoding it.
    """

    def __init__(self, text: str, count: Callable[[str], int], known: list[tuple[int, int]] | None = None):
        self.text, self.count, self.encoded = text, count, 0
        leaves = self._count(text) if known is None or sum(n for n, _ in known) != len(text) else known
        self.width = 1
        while self.width < len(leaves):
            self.width *= 2
        self.chars, self.tokens = [0] * (2 * self.width), [0] * (2 * self.width)
        self.parts = {i: [leaf] for i, leaf in enumerate(leaves, self.width)}
        for i, leaf in enumerate(leaves, self.width):
            self.chars[i], self.tokens[i] = leaf
        for i in range(self.width - 1, 0, -1):
            self._sum(i)

    def _count(self, text: str) -> list[tuple[int, int]]:
        self.encoded += len(text)
        return [(len(part), self.count(part)) for part in segments(text)]

    @property
    def segments(self) -> list[tuple[int, int]]:
        """Characters and tokens of each segment, in order."""
        return [part for leaf in sorted(self.parts) for part in self.parts[leaf]]

    def _sum(self, node: int) -> None:
        self.chars[node] = self.chars[2 * node] + self.chars[2 * node + 1]
        self.tokens[node] = self.tokens[2 * node] + self.tokens[2 * node + 1]

    @property
    def total(self) -> int:
        return self.tokens[1]

    def _leaf(self, place: int) -> tuple[int, int]:
        """The segment that holds character ``place``, and where it starts."""
        node, start = 1, 0
        while node < self.width:
            node *= 2
            if place >= start + self.chars[node] and self.chars[node + 1]:
                start += self.chars[node]
                node += 1
        return node, start

    def _set(self, leaf: int, parts: list[tuple[int, int]]) -> None:
        self.parts[leaf] = parts
        self.chars[leaf], self.tokens[leaf] = sum(n for n, _ in parts), sum(n for _, n in parts)
        while leaf > 1:
            leaf //= 2
            self._sum(leaf)

    def replace(self, start: int, end: int, new: str) -> None:
        """Put ``new`` in place of the characters from ``start`` up to ``end``.

        Places beyond the text mean its end.
        """
        size = len(self.text)
        start = min(max(start, 0), size)
        end = min(max(end, start), size)
        # A cut depends on one character before it and two from it on.
        first, low = self._leaf(max(0, start - 2))
        last, last_start = self._leaf(min(end + 1, max(0, size - 1)))
        high = last_start + self.chars[last]
        self.text = self.text[:start] + new + self.text[end:]
        part = self.text[low : high + len(new) - (end - start)]
        for leaf in range(first + 1, last + 1):
            if self.chars[leaf]:
                self._set(leaf, [])
        self._set(first, self._count(part))


def count_with_edits(docs: DataFrame, ranks: dict[bytes, int], pattern: str = PATTERN) -> DataFrame:
    """Token counts of each text before and after its edits.

    ``docs`` has ``doc_id``, ``text`` and ``edits``, an array of ``start``,
    ``end`` (characters, from 0) and ``new``, made one after the other; other
    columns are ignored.  Returns ``doc_id``, ``n_tokens``, ``n_tokens_edited``,
    ``n_chars_edited``, ``n_chars_encoded``, the edited ``text`` and its ``segments``
    with their characters and tokens.  Store these two: if ``docs`` has ``segments``
    too, only what the edits touch is encoded, else each text is encoded once as a
    whole.  Segments that are null or don't fit their text are counted anew.  Null texts are
    empty; null edits, or edits with a null, change nothing.  ``ranks`` is a
    vocabulary of bounded size.
    """
    shared = docs.sparkSession.sparkContext.broadcast(ranks)
    segment_list = pa.list_(pa.struct([("chars", pa.int32()), ("tokens", pa.int32())]))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = tiktoken.Encoding("counts", pat_str=pattern, mergeable_ranks=shared.value, special_tokens={})

        def tokens(text: str) -> int:
            return len(coder.encode_ordinary(text))

        for batch in batches:
            rows, texts, leaves = [], [], []
            for text, edits, known in zip(*(batch.column(c) for c in ("text", "edits", "segments")), strict=True):
                known = [(s["chars"], s["tokens"]) for s in known.as_py()] if known.is_valid else None
                tree = CountTree(text.as_py() or "", tokens, known)
                before = tree.total
                for edit in edits.as_py() or ():
                    if edit and None not in edit.values():
                        tree.replace(edit["start"], edit["end"], edit["new"])
                rows.append((before, tree.total, len(tree.text), tree.encoded))
                texts.append(tree.text)
                leaves.append([{"chars": chars, "tokens": n} for chars, n in tree.segments])
            columns = [pa.array(c, pa.int64()) for c in (zip(*rows, strict=True) if rows else [[]] * 4)]
            yield pa.record_batch(
                [batch.column("doc_id"), *columns, pa.array(texts, pa.string()), pa.array(leaves, segment_list)],
                ["doc_id", "n_tokens", "n_tokens_edited", "n_chars_edited", "n_chars_encoded", "text", "segments"],
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    edits = F.col("edits").cast("array<struct<start: int, end: int, new: string>>")
    shape = "array<struct<chars: int, tokens: int>>"
    known = (F.col("segments") if "segments" in docs.columns else F.lit(None)).cast(shape)
    return docs.select("doc_id", F.col("text").cast("string"), edits.alias("edits"), known.alias("segments")).mapInArrow(
        count,
        f"doc_id {kind}, n_tokens long, n_tokens_edited long, n_chars_edited long, n_chars_encoded long, text string, segments {shape}",
    )
