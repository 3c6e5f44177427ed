"""Benchmark decontamination: find and remove test passages in training texts.

The word sequences of all test items form one suffix automaton, which knows
every run of words of every item.  A training text streams through it word by
word; after each word the automaton tells the longest run that ends there and
occurs in an item.  Runs of at least the window length, and whole items that
are shorter, are contamination.
"""

from __future__ import annotations

import uuid
from collections import defaultdict
from collections.abc import Iterator
from itertools import islice

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from larkspur.llm.storage import materialize

#: ASCII letters are lower-cased; digits and all bytes of other letters stay;
#: everything else parts words.
_WORD_BYTES = bytes(
    c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128 else 32 for c in range(256)
)

#: Test items are matched in blocks of about this many bytes, so that neither
#: the driver nor a task holds more of them at a time.
BLOCK_BYTES = 8_000_000
#: So many texts are cleaned before they are handed on, as a task holds each of them several times.
ROWS_AT_ONCE = 256


def item_words(text: bytes | None) -> list[bytes]:
    """Normalised words of a UTF-8 text."""
    return text.translate(_WORD_BYTES).split() if text else []


class SuffixAutomaton:
    """All runs of words of a set of items, and the items of each window."""

    def __init__(self, items: list[tuple[str, bytes]], window: int):
        self.window = window
        self.following: list[dict[bytes, int]] = [{}]
        self.link, self.length = [-1], [0]
        sequences = [(name, item_words(text)) for name, text in items]
        for _, words in sequences:
            state = 0
            for word in words:
                state = self._extend(state, word)
        self.windows: dict[int, set[str]] = defaultdict(set)
        self.whole: dict[int, set[tuple[int, str]]] = defaultdict(set)
        self.least = min([window, *(len(words) for _, words in sequences if words)])
        self._ends: dict[int, tuple[set[str], list[tuple[int, str]]]] = {}
        for name, words in sequences:
            if not words:
                continue
            state = 0
            for n, word in enumerate(words, 1):
                state = self._at_most(self.following[state][word], window)
                if n >= window:
                    self.windows[state].add(name)
            if len(words) < window:
                self.whole[state].add((len(words), name))

    def _new(self, length: int, following: dict[bytes, int], link: int) -> int:
        self.length.append(length)
        self.following.append(following)
        self.link.append(link)
        return len(self.length) - 1

    def _split(self, state: int, word: bytes, target: int) -> int:
        """The state for exactly ``state`` plus ``word``, parted from longer runs."""
        if self.length[target] == self.length[state] + 1:
            return target
        twin = self._new(self.length[state] + 1, dict(self.following[target]), self.link[target])
        self.link[target] = twin
        while state >= 0 and self.following[state].get(word) == target:
            self.following[state][word] = twin
            state = self.link[state]
        return twin

    def _extend(self, state: int, word: bytes) -> int:
        if word in self.following[state]:
            return self._split(state, word, self.following[state][word])
        new = self._new(self.length[state] + 1, {}, 0)
        while state >= 0 and word not in self.following[state]:
            self.following[state][word] = new
            state = self.link[state]
        if state >= 0:
            self.link[new] = self._split(state, word, self.following[state][word])
        return new

    def _at_most(self, state: int, length: int) -> int:
        """The state of the last ``length`` words of a run."""
        while self.length[self.link[state]] >= length:
            state = self.link[state]
        return state

    def _ending(self, state: int) -> tuple[set[str], list[tuple[int, str]]]:
        """Items with a window, and short whole items, at the end of a run."""
        if state not in self._ends:
            whole, above = [], state
            while above > 0:
                whole += self.whole.get(above, ())
                above = self.link[above]
            self._ends[state] = self.windows.get(self._at_most(state, self.window), set()), whole
        return self._ends[state]

    def match(self, words: list[bytes]) -> tuple[list[tuple[int, int]], set[str]]:
        """Covered spans of ``words``, merged and in order, and the items found."""
        following, link, length, least = self.following, self.link, self.length, self.least
        state = run = 0
        found: set[str] = set()
        hits: list[tuple[int, int]] = []
        for end, word in enumerate(words, 1):
            target = following[state].get(word)
            while target is None and state:
                state = link[state]
                run = length[state]
                target = following[state].get(word)
            if target is None:
                continue
            state = target
            run += 1
            if run >= least:
                items, whole = self._ending(state)
                widths = [n for n, name in whole if n <= run]
                found.update(name for n, name in whole if n <= run)
                if run >= self.window:
                    found |= items
                    widths.append(self.window)
                if widths:
                    hits.append((end - max(widths), end))
        spans: list[tuple[int, int]] = []
        for start, end in reversed(hits):
            if spans and end >= spans[-1][0]:
                spans[-1] = (min(start, spans[-1][0]), spans[-1][1])
            else:
                spans.append((start, end))
        return spans[::-1], found


class _SharedAutomaton:
    """The automaton of one block of items, built once per Python worker."""

    built: tuple[str, SuffixAutomaton] | None = None

    def __init__(self, spark: SparkSession, block: list[tuple[str, bytes]], window: int):
        self.key, self.window = uuid.uuid4().hex, window
        self.items = spark.sparkContext.broadcast(block)

    def get(self) -> SuffixAutomaton:
        if _SharedAutomaton.built is None or _SharedAutomaton.built[0] != self.key:
            _SharedAutomaton.built = self.key, SuffixAutomaton(self.items.value, self.window)
        return _SharedAutomaton.built[1]


def _blocks(items: DataFrame) -> Iterator[list[tuple[str, bytes]]]:
    """Test items in blocks; the driver holds one block at a time."""
    rows = items.selectExpr("CAST(item_id AS STRING) AS name", "CAST(CAST(text AS STRING) AS BINARY) AS text").where(
        "name IS NOT NULL AND text IS NOT NULL"
    )
    block, size = [], 0
    for row in rows.toLocalIterator():
        block.append((row["name"], bytes(row["text"])))
        size += len(row["text"])
        if size >= BLOCK_BYTES:
            yield block
            block, size = [], 0
    if block:
        yield block


def find_contamination(docs: DataFrame, items: DataFrame, window: int = 10) -> DataFrame:
    """Benchmark passages in each text.

    Takes ``doc_id`` and ``text`` from ``docs`` and ``item_id`` and ``text``
    from ``items``; other columns are ignored.  Returns one row per document:
    ``doc_id``, ``n_words``, ``spans`` (array of first and past-the-end word
    positions) and ``items`` (ids as sorted strings).  A null or empty text has
    no words and no spans.  Items with a null id or text are left out; items
    that share an id count as one.  Without items nothing is found.
    """
    spark = docs.sparkSession
    found = docs.select(
        "doc_id",
        F.col("text").cast("string").alias("text"),
        F.expr("CAST(0 AS BIGINT) AS n_words"),
        F.expr("CAST(array() AS ARRAY<STRUCT<first: INT, past: INT>>) AS spans"),
        F.expr("CAST(array() AS ARRAY<STRING>) AS items"),
    )
    schema = found.schema

    def scanner(shared: _SharedAutomaton):
        def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            automaton = shared.get()
            for batch in batches:
                n_words, spans, names = [], [], []
                earlier = zip(batch.column("spans").to_pylist(), batch.column("items").to_pylist(), strict=True)
                for text, (old_spans, old_names) in zip(batch.column("text").cast(pa.binary()), earlier, strict=True):
                    words = item_words(text.as_py())
                    new_spans, new_names = automaton.match(words)
                    n_words.append(len(words))
                    spans.append(_merge([(s["first"], s["past"]) for s in old_spans], new_spans))
                    names.append(sorted(new_names.union(old_names)))
                made = {"n_words": n_words, "spans": [[{"first": a, "past": b} for a, b in s] for s in spans], "items": names}
                columns = [pa.array(made[f.name], f.type) if f.name in made else batch.column(f.name) for f in batch.schema]
                yield pa.record_batch(columns, batch.schema)

        return scan

    passes = 0
    for block in _blocks(items):
        if passes:
            found = materialize(found, "contamination")
        found = found.mapInArrow(scanner(_SharedAutomaton(spark, block, window)), schema)
        passes += 1
    if not passes:
        found = found.mapInArrow(scanner(_SharedAutomaton(spark, [], window)), schema)
    return found.drop("text")


def _merge(a: list[tuple[int, int]], b: list[tuple[int, int]]) -> list[tuple[int, int]]:
    if not a or not b:
        return a or b
    merged: list[tuple[int, int]] = []
    for start, end in sorted(a + b):
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(end, merged[-1][1]))
        else:
            merged.append((start, end))
    return merged


def _without(text: bytes, words: list[bytes], spans: list[tuple[int, int]]) -> bytes:
    """``text`` without the given spans of its ``words``."""
    # Normalising keeps every byte in its place, so word positions in the
    # normalised text are positions in the text itself.
    plain, places, at = text.translate(_WORD_BYTES), [], 0
    for word in words:
        at = plain.index(word, at)
        places.append((at, at + len(word)))
        at += len(word)
    kept, at = [], 0
    for start, end in spans:
        kept.append(text[at : places[start][0]])
        at = places[end - 1][1]
    return b"".join([*kept, text[at:]])


def _cut(text: bytes, automaton: SuffixAutomaton, largest_share: float) -> bytes | None:
    """``text`` without contaminated spans; None if they cover too much of it."""
    words = item_words(text)
    total, removed = len(words), 0
    while True:
        spans, _ = automaton.match(words)
        if not spans:
            return text
        removed += sum(end - start for start, end in spans)
        if removed > largest_share * total:
            return None
        text = _without(text, words, spans)
        words = item_words(text)


def remove_contamination(docs: DataFrame, items: DataFrame, window: int = 10, largest_share: float = 0.5) -> DataFrame:
    """``docs`` without benchmark passages.

    Contaminated spans are cut out of ``text``; what is left is searched again,
    so that no passage remains or arises where two pieces meet.  A document of
    which spans cover more than ``largest_share`` is removed.  All other rows
    and columns stay as they are, null and empty texts included.  Items without
    an id count like all others.
    """
    spark = docs.sparkSession
    items = items.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item_id"), "text")
    first = list(islice(_blocks(items), 2))
    if len(first) > 1:
        return _remove_by_blocks(docs, items, window, largest_share)
    if not first:
        return docs
    shared = _SharedAutomaton(spark, first[0], window)

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = shared.get()
        for batch in batches:
            column = batch.schema.get_field_index("text")
            for at in range(0, batch.num_rows, ROWS_AT_ONCE):
                part = batch.slice(at, ROWS_AT_ONCE)
                texts = [
                    b"" if t is None else _cut(t, automaton, largest_share)
                    for t in part.column(column).cast(pa.binary()).to_pylist()
                ]
                yield _with_texts(part, column, texts)

    return docs.mapInArrow(clean, T.StructType(docs.schema.fields))


def _with_texts(batch: pa.RecordBatch, column: int, texts: list[bytes | None]) -> pa.RecordBatch:
    """Rows of ``batch`` with new texts, without those that have none; null texts stay null."""
    cleaned = pa.array(texts, pa.binary()).cast(batch.schema.field(column).type)
    columns = list(batch.columns)
    columns[column] = pc.if_else(batch.column(column).is_null(), batch.column(column), cleaned)
    return pa.record_batch(columns, batch.schema).filter(cleaned.is_valid())


def _remove_by_blocks(docs: DataFrame, items: DataFrame, window: int, largest_share: float) -> DataFrame:
    """Remove passages of more items than one task holds.

    Every round gathers the spans of all blocks before it cuts, so the result is
    the same as with all items at once.  Texts that were cut go through another
    round, until no block finds a span in any.
    """
    spark = docs.sparkSession
    names = docs.columns
    no_spans = F.expr("CAST(array() AS ARRAY<STRUCT<first: INT, past: INT>>)")
    searched = docs.select("*", F.expr("CAST(NULL AS BIGINT) AS __total"), F.expr("0L AS __removed"), no_spans.alias("__spans"))
    schema = T.StructType(searched.schema.fields)

    def scanner(shared: _SharedAutomaton):
        def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            automaton = shared.get()
            for batch in batches:
                spans = []
                for text, old in zip(batch.column("text").cast(pa.binary()), batch.column("__spans").to_pylist(), strict=True):
                    new, _ = automaton.match(item_words(text.as_py()))
                    spans.append([{"first": a, "past": b} for a, b in _merge([(s["first"], s["past"]) for s in old], new)])
                at = batch.schema.get_field_index("__spans")
                yield batch.set_column(at, batch.schema.field(at), pa.array(spans, batch.schema.field(at).type))

        return scan

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, totals, sums = [], [], []
            rows = zip(*(batch.column(c).to_pylist() for c in ("__total", "__removed", "__spans")), strict=True)
            for text, (total, removed, spans) in zip(batch.column("text").cast(pa.binary()).to_pylist(), rows, strict=True):
                words = item_words(text)
                total = len(words) if total is None else total
                removed += sum(s["past"] - s["first"] for s in spans)
                kept = removed <= largest_share * total
                texts.append(_without(text, words, [(s["first"], s["past"]) for s in spans]) if kept else None)
                totals.append(total)
                sums.append(removed)
            for name, values in (("__total", totals), ("__removed", sums)):
                at = batch.schema.get_field_index(name)
                batch = batch.set_column(at, batch.schema.field(at), pa.array(values, pa.int64()))
            yield _with_texts(batch, batch.schema.get_field_index("text"), texts)

    done: DataFrame | None = None
    while True:
        for block in _blocks(items):
            searched = materialize(searched.mapInArrow(scanner(_SharedAutomaton(spark, block, window)), schema), "contamination")
        clean = searched.where("size(__spans) = 0").select(*names)
        done = clean if done is None else done.unionByName(clean)
        found = searched.where("size(__spans) > 0").mapInArrow(cut, schema)
        searched = materialize(found.withColumn("__spans", no_spans), "cut")
        if searched.isEmpty():
            return done
