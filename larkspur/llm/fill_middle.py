"""Fill-in-the-middle training texts, assembled from sorted pieces.

A text is cut at two line ends into prefix, middle and suffix, and these are put
into another order behind control strings, so that a model learns to write a
middle that fits both sides.  No task ever builds a whole output: texts are cut
into small pieces, each with its place in the output, and the shuffle sorts the
pieces of a text into that order.  Whoever reads them (a writer, a digest)
needs one piece at a time.  To restore the text, the pieces are sorted once
more inside their partitions, without a second shuffle.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"
#: Most bytes in one piece.
PIECE_BYTES = 1 << 14
#: Rows handed on at a time.
ROWS = 2048

_PIECES = (
    "row long, place int, piece binary, doc_id long, n_units long, form string, prefix_chars long, middle_chars long"
)
_ABOUT = ("doc_id", "n_units", "form", "prefix_chars", "middle_chars")


def plan_cut(text: bytes, doc_id: int | None, seed: int, percent: int, suffix_first: int) -> tuple[int, str, int, int]:
    """Number of lines, form, and the byte positions where middle and suffix begin."""
    ends = np.flatnonzero(np.frombuffer(text, np.uint8) == 10) + 1
    n = len(ends) + (len(text) > 0 and not text.endswith(b"\n"))
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).digest()
    first, second, whether, order = (int.from_bytes(digest[i : i + 4]) for i in (0, 4, 8, 12))
    if not text or whether % 100 >= percent or any(mark in text for mark in (PREFIX, SUFFIX, MIDDLE)):
        return n, "plain", 0, 0
    start, end = (0 if k == 0 else int(ends[k - 1]) if k <= len(ends) else len(text) for k in sorted((first % (n + 1), second % (n + 1))))
    return n, "spm" if order % 100 < suffix_first else "psm", start, end


def _in_pieces(mark: bytes, part: bytes) -> Iterator[bytes]:
    yield mark + part[:PIECE_BYTES]
    for at in range(PIECE_BYTES, len(part), PIECE_BYTES):
        yield part[at : at + PIECE_BYTES]


def fill_in_middle(docs: DataFrame, seed: int = 7, percent: int = 100, suffix_first: int = 50) -> DataFrame:
    """Pieces of the transformed texts, sorted by text and place.

    Takes ``doc_id`` (bigint) and ``text`` from ``docs`` and ignores other
    columns.  ``percent`` of the texts are transformed, and ``suffix_first``
    percent of those begin with the suffix (form ``spm``: ``<S>`` suffix ``<P>`` prefix
    ``<M>`` middle), the others with the prefix (``psm``: ``<P>`` prefix ``<S>``
    suffix ``<M>`` middle).  The choice and both cuts follow from ``seed`` and
    ``doc_id`` alone, so reruns agree.  A text that is empty, null or holds a control
    string stays as it is (``plain``).

    Returns ``row`` (one number per row of ``docs``, so repeated rows and null ids stay
    apart), ``place`` and ``piece`` (UTF-8 bytes, at most ``PIECE_BYTES`` and a
    control string).  The first piece of a text also carries ``doc_id``,
    ``n_units`` (lines), ``form``, ``prefix_chars`` and ``middle_chars`` (null if plain).
    All pieces of a text lie in one partition, in order of ``place``.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows: list[tuple] = []
            for row, doc_id, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                text = text or b""
                n, form, start, end = plan_cut(text, doc_id, seed, percent, suffix_first)
                if form == "plain":
                    parts, sizes = [(b"", text)], (None, None)
                else:
                    prefix, middle, suffix = text[:start], text[start:end], text[end:]
                    parts = [(PREFIX, prefix), (SUFFIX, suffix)]
                    parts = [*(parts if form == "psm" else reversed(parts)), (MIDDLE, middle)]
                    sizes = len(prefix.decode()), len(middle.decode())
                pieces = [piece for part in parts for piece in _in_pieces(*part)]
                rows.append((row, 0, pieces[0], doc_id, n, form, *sizes))
                rows += [(row, place, piece, *[None] * 5) for place, piece in enumerate(pieces[1:], 1)]
                if len(rows) >= ROWS:
                    yield _batch(rows)
                    rows = []
            if rows:
                yield _batch(rows)

    numbered = docs.select(
        F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long"), F.col("text").cast("string").cast("binary")
    )
    return numbered.mapInArrow(cut, _PIECES).repartition("row").sortWithinPartitions("row", "place")


_TYPES = [pa.int64(), pa.int32(), pa.binary(), pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.int64()]


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    columns = [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), _TYPES, strict=True)]
    return pa.record_batch(columns, ["row", "place", "piece", *_ABOUT])


def restored_pieces(pieces: DataFrame) -> DataFrame:
    """Read transformed texts back: their original pieces, in their original order.

    Takes what ``fill_in_middle`` returns, and finds prefix, suffix and middle by
    the control strings in the text itself.  The first row of each text (``place``
    -1) has no piece but ``output_sha256``, the digest of the transformed text, and what
    is known about it; then its pieces follow.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, about, digest, form, part = None, None, None, None, 0
        for batch in batches:
            rows = []
            for row, place, piece, *known in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if row != last:
                    if last is not None:
                        rows.append((last, -1, None, *about, digest.hexdigest()))
                    last, about, digest, form, part = row, known, hashlib.sha256(), known[2], 0
                digest.update(piece)
                if form != "plain":
                    # Texts hold no control string, so one can only begin a part.
                    mark = piece[:3]
                    if mark in (PREFIX, MIDDLE, SUFFIX):
                        part, piece = (PREFIX, MIDDLE, SUFFIX).index(mark), piece[3:]
                rows.append((row, (part << 29) + place, piece, *[None] * 6))
            if rows:
                yield _restored(rows)
        if last is not None:
            yield _restored([(last, -1, None, *about, digest.hexdigest())])

    # All pieces of a text are in one partition already.
    return pieces.mapInArrow(read, f"{_PIECES}, output_sha256 string").sortWithinPartitions("row", "place")


def _restored(rows: list[tuple]) -> pa.RecordBatch:
    columns = [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), [*_TYPES, pa.string()], strict=True)]
    return pa.record_batch(columns, ["row", "place", "piece", *_ABOUT, "output_sha256"])


def digest_round_trip(pieces: DataFrame) -> DataFrame:
    """One row per text: what was done to it, and digests of output and restored text.

    Returns ``doc_id``, ``n_units``, ``form``, ``prefix_chars``, ``middle_chars``,
    ``output_sha256`` and ``restored_sha256``.
    """
    names = [*_ABOUT, "output_sha256", "restored_sha256"]
    types = [*_TYPES[3:], pa.string(), pa.string()]

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        about, running = None, None
        for batch in batches:
            done = []
            for _, place, piece, *known in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if place < 0:
                    if about:
                        done.append((*about, running.hexdigest()))
                    about, running = known, hashlib.sha256()
                else:
                    running.update(piece)
            if done:
                yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*done, strict=True), types, strict=True)], names)
        if about:
            yield pa.record_batch([pa.array([v], t) for v, t in zip((*about, running.hexdigest()), types, strict=True)], names)

    schema = "doc_id long, n_units long, form string, prefix_chars long, middle_chars long, output_sha256 string, restored_sha256 string"
    return restored_pieces(pieces).mapInArrow(digest, schema)


def whole_texts(pieces: DataFrame) -> DataFrame:
    """``doc_id``, ``form`` and ``text`` of each transformed text, for writing training files."""

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, types = ["doc_id", "form", "text"], [pa.int64(), pa.string(), pa.string()]
        last, about, held = None, None, []
        for batch in batches:
            done = []
            for row, _, piece, doc_id, _, form, *_ in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if row != last:
                    if held:
                        done.append((*about, b"".join(held).decode()))
                    last, about, held = row, (doc_id, form), []
                held.append(piece)
            if done:
                yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*done, strict=True), types, strict=True)], names)
        if held:
            yield pa.record_batch([pa.array([v], t) for v, t in zip((*about, b"".join(held).decode()), types, strict=True)], names)

    return pieces.mapInArrow(join, "doc_id long, form string, text string")
