"""Toxicity of texts: a support vector machine on a subsequence string kernel.

Two strings are alike if they share triples of letters in order, be they next
to each other or with a few characters between; wider triples count less.  So
an insult with letters inserted, spaced out or with a new ending still looks
like itself.  The machine is trained on short windows of labelled texts, by
their kernel with some landmark strings (the Nystroem method).  As the kernel is
a sum over triples, the trained machine folds into one weight per triple, and a
window of any text is scored by adding up weights.  A text is as toxic as its
worst window.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LETTERS = 32
#: Places of the second and third letter after the first.
STEPS = [(a, b) for b in range(2, 5) for a in range(1, b)]
DECAY = 0.7
#: First letters of triples in one window, and characters that they reach.
WINDOW = 8
REACH = WINDOW + 4
LANDMARKS = 256
#: Weight of a training error; less means a simpler machine.
SOFTNESS = 0.1
#: Letters in the runs by which telling windows are first found.
RUN = 5
#: At most about this many texts of each label are used for training.
SAMPLE_ROWS = 2500
_CHUNK = 1 << 20


def _letter_table() -> np.ndarray:
    """Class of each character: a letter without its accents, or 0 for a gap."""
    table = np.zeros(0x10000, np.uint8)
    for code in range(0x10000):
        if 0xD800 <= code < 0xE000:
            continue
        letter = unicodedata.normalize("NFKD", chr(code))[0].lower()
        if "a" <= letter <= "z":
            table[code] = ord(letter) - 96
        elif letter.isalpha():
            table[code] = 27 + code % 5
    for look, letter in zip("013457@$", "oieastas", strict=True):
        table[ord(look)] = ord(letter) - 96
    return table


_LETTER = _letter_table()


def letters(text: str) -> np.ndarray:
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    return _LETTER[np.minimum(codes, 0xFFFF)]


def _triples(row: np.ndarray) -> Iterator[tuple[np.ndarray, float]]:
    """Triple of letters that starts at each place, for each width."""
    row = row.astype(np.int32)
    size = row.shape[-1] - 4
    for a, b in STEPS:
        first, second, third = row[..., :size], row[..., a : a + size], row[..., b : b + size]
        code = (first * LETTERS + second) * LETTERS + third
        code[(first == 0) | (second == 0) | (third == 0)] = 0
        yield code, DECAY ** (b - 2)


def window_scores(row: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Summed weights of the triples that start in each window of ``row``."""
    padded = np.concatenate([row, np.zeros(REACH, np.uint8)])
    total = np.zeros(len(padded) - 4, np.float32)
    for code, decay in _triples(padded):
        total += weights[code] * np.float32(decay)
    sums = np.concatenate([[0.0], np.cumsum(total, dtype=np.float64)])
    return sums[WINDOW:] - sums[:-WINDOW]


def _features(windows: np.ndarray) -> np.ndarray:
    """Kernel features of windows (rows of ``REACH`` letters)."""
    out = np.zeros((len(windows), LETTERS**3), np.float32)
    rows = np.arange(len(windows))[:, None]
    for code, decay in _triples(windows):
        np.add.at(out, (rows, code), np.float32(decay))
    out[:, 0] = 0
    return out


def _kernel(windows: np.ndarray, marks: np.ndarray) -> np.ndarray:
    return np.concatenate([_features(windows[i : i + 512]) @ marks.T for i in range(0, len(windows), 512)])


def _newton(x: np.ndarray, y: np.ndarray, cost: np.ndarray, logistic: bool = False) -> np.ndarray:
    """Weights and bias with least squared hinge loss, or logistic loss."""
    x = np.concatenate([x, np.ones((len(x), 1))], axis=1)
    w, keep = np.zeros(x.shape[1]), np.eye(x.shape[1]) * np.r_[np.ones(x.shape[1] - 1), 1e-3]
    for _ in range(30):
        margin = y * (x @ w)
        if logistic:
            p = 1 / (1 + np.exp(np.clip(margin, -30, 30)))
            slope, bend = cost * p * y, cost * p * (1 - p)
        else:
            slope, bend = cost * np.maximum(0, 1 - margin) * y, cost * (margin < 1)
        change = np.linalg.solve(keep + (x * bend[:, None]).T @ x, x.T @ slope - keep @ w)
        w = w + change
        if np.abs(change).max() < 1e-6:
            break
    return w


@dataclass
class ToxicityModel:
    """Weight of each triple, and how a text's worst window becomes a score."""

    weights: np.ndarray
    slope: float
    offset: float

    def worst(self, texts: list[str | None]) -> np.ndarray:
        """Highest window score of each text; a text without letters has 0."""
        out, at = np.zeros(len(texts)), 0
        while at < len(texts):
            rows, ends, size, begin = [], [], 0, at
            while at < len(texts) and (at == begin or size < _CHUNK):
                row = letters(texts[at] or "")
                rows += [row, np.zeros(REACH, np.uint8)]
                size += len(row) + REACH
                ends.append(size)
                at += 1
            scores = window_scores(np.concatenate(rows), self.weights)
            out[begin:at] = np.maximum.reduceat(scores, [0, *ends[:-1]])
        return out

    def scores(self, texts: list[str | None]) -> np.ndarray:
        return 1 / (1 + np.exp(np.clip(-self.slope * self.worst(texts) - self.offset, -30, 30)))


def _telling_windows(rows: list[np.ndarray], toxic: np.ndarray) -> np.ndarray:
    """From each toxic text, the place of the run of letters that tells it best."""

    def runs(row: np.ndarray) -> np.ndarray:
        wide, size = row.astype(np.uint64), max(0, len(row) - RUN + 1)
        code = np.zeros(size, np.uint64)
        for i in range(RUN):
            code = code * np.uint64(LETTERS) + wide[i : i + size]
        return (code * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(42)).astype(np.int64)

    seen = np.zeros((2, 1 << 22), np.float32)
    for row, label in zip(rows, toxic, strict=True):
        seen[int(label), np.unique(runs(row))] += 1
    share = (seen + 0.5) / (np.bincount(toxic.astype(int), minlength=2)[:, None] + 1)
    tells = np.where(seen[1] >= 3, seen[1] * np.log(share[1] / share[0]), 0)
    return np.array([int(np.argmax(tells[runs(r)])) if len(r) >= RUN else 0 for r in rows])


def _cut(row: np.ndarray, place: int) -> np.ndarray:
    return np.concatenate([row, np.zeros(REACH, np.uint8)])[place : place + REACH]


def train(texts: list[str], toxic: list[int], rounds: int = 4) -> ToxicityModel:
    """Fit the machine on labelled texts.

    Only whole texts have labels, so the window that makes a text toxic is
    found first from runs of letters, then again with each trained machine,
    while the worst windows of other texts join as counter-examples.  Without
    texts of both labels every text scores alike.
    """
    labels = np.array(toxic, bool)
    if labels.all() or not labels.any():
        return ToxicityModel(np.zeros(LETTERS**3, np.float32), 0.0, 5.0 if labels.any() else -5.0)
    rng = np.random.default_rng(11)
    rows = [letters(t) for t in texts]
    places = _telling_windows(rows, labels)
    bad = np.array([_cut(r, p) for r, p, t in zip(rows, places, labels, strict=True) if t])
    clean = [r for r, t in zip(rows, labels, strict=True) if not t]
    good = np.array([_cut(r, int(rng.integers(0, len(r) + 1))) for r in clean for _ in range(2)])
    model = None
    for _ in range(rounds):
        half = LANDMARKS // 2
        marks = np.concatenate([rng.permutation(np.unique(bad, axis=0))[:half], rng.permutation(np.unique(good, axis=0))[-half:]])
        marks = _features(marks)
        marks /= np.maximum(np.linalg.norm(marks, axis=1, keepdims=True), 1e-6)
        values, vectors = np.linalg.eigh((marks @ marks.T).astype(np.float64))
        root = vectors / np.sqrt(np.maximum(values, 1e-3)) @ vectors.T
        x = np.concatenate([_kernel(bad, marks), _kernel(good, marks)]) @ root
        y = np.r_[np.ones(len(bad)), -np.ones(len(good))]
        w = _newton(x, y, SOFTNESS * np.where(y > 0, len(good) / len(bad), 1.0))
        weights = (marks.T @ (root @ w[:-1])).astype(np.float32)
        weights[0] = 0
        model = ToxicityModel(weights, 1.0, 0.0)
        worst = [int(np.argmax(window_scores(r, weights)[: len(r) + 1])) for r in rows]
        bad = np.array([_cut(r, p) for r, p, t in zip(rows, worst, labels, strict=True) if t])
        hard = np.array([_cut(r, p) for r, p, t in zip(rows, worst, labels, strict=True) if not t])
        good = np.unique(np.concatenate([good, hard]), axis=0)
    top = model.worst(texts)
    slope, offset = _newton(top[:, None], np.where(labels, 1.0, -1.0), np.ones(len(top)), logistic=True)
    return ToxicityModel(weights, float(slope), float(offset))


def train_on_labels(docs: DataFrame, labels: DataFrame, usable: Column) -> ToxicityModel:
    """Train on documents with a label, at most about ``SAMPLE_ROWS`` of each.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1; null rows are left out).
    ``usable`` says by ``doc_id`` which labels may be learnt from.
    """
    known = labels.where(usable & F.col("doc_id").isNotNull() & F.col("toxic").isin(0, 1)).select("doc_id", "toxic")
    counts = {r["toxic"]: r["count"] for r in known.groupBy("toxic").count().collect()}
    chance = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_003)) / 1_000_003.0
    share = F.when(F.col("toxic") == 1, SAMPLE_ROWS / counts.get(1, 1)).otherwise(SAMPLE_ROWS / counts.get(0, 1))
    picked = known.where(chance < share)  # at most two samples of two numbers a row
    sample = docs.join(F.broadcast(picked), "doc_id").where("text IS NOT NULL").select("text", "toxic").toArrow()
    order = sorted(zip(sample["text"].to_pylist(), sample["toxic"].to_pylist(), strict=True))
    return train([t for t, _ in order], [y for _, y in order])


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1) of each whole text.

    Null and empty texts score as texts without letters.  Other columns of
    ``docs`` are ignored; repeated rows give repeated rows.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                values = shared.value.scores(part.column("text").to_pylist())
                yield pa.record_batch([part.column("doc_id"), pa.array(values, pa.float64())], ["doc_id", "score"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", F.col("text").cast("string")).mapInArrow(score, f"doc_id {kind}, score double")
