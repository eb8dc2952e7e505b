"""Text quality by a linear support-vector model over n-gram indicators scaled by class log-count ratios.

The features of a text are which byte n-grams (one to three bytes) it holds, hashed to ``2 ** HASH_BITS`` slots, and
whether it holds word n-grams that repeat one word (two, three or five times in a row).  Each slot is scaled by the log ratio of its smoothed document frequency in the two classes, the vector is brought to length
one, and a hinge-loss model is fitted by dual coordinate descent.  A logistic curve fitted on labelled texts that the
model has not seen turns margins into scores from 0 to 1.

The fit reads a sample of labelled rows of a stated expected size; scoring reads every whole text.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from larder.llm.flat_text import blocks, word_hashes
from larder.runtime import ship_package

HASH_BITS = 18
REPEATS = (2, 3, 5)
SLOTS = (1 << HASH_BITS) + len(REPEATS)
TRAINING_ROWS = 8_000


@dataclass
class QualityModel:
    """Weight of each n-gram slot, and the logistic curve over the margin."""

    weights: np.ndarray
    norms: np.ndarray
    bias: float
    slope: float
    offset: float


def ngram_slots(data: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Slots of the n-grams of one text, each once, from its bytes and the hashes of its words."""
    b = data.astype(np.uint32)
    codes = [b + np.uint32(1 << 24)]
    if len(b) > 1:
        codes.append((b[:-1] << np.uint32(8) | b[1:]) + np.uint32(2 << 24))
    if len(b) > 2:
        codes.append(b[:-2] << np.uint32(16) | b[1:-1] << np.uint32(8) | b[2:])
    slots = np.concatenate(codes) * np.uint32(2654435761) >> np.uint32(32 - HASH_BITS)
    seen = np.zeros(SLOTS, bool)
    seen[slots] = True
    for k, times in enumerate(REPEATS):
        same = words[1:] == words[:-1]
        seen[(1 << HASH_BITS) + k] = len(words) >= times and np.logical_and.reduce([same[j:len(words) - times + 1 + j] for j in range(times - 1)]).any()
    return np.flatnonzero(seen)


def text_slots(texts: pa.Array) -> Iterator[np.ndarray]:
    """``ngram_slots`` of every whole text, in order."""
    for _, data, starts in blocks(texts):
        hashes, before = word_hashes(data, starts)
        for k in range(len(starts) - 1):
            yield ngram_slots(data[starts[k]:starts[k + 1]], hashes[before[k]:before[k + 1]])


def _descend(rows: list[np.ndarray], values: list[np.ndarray], y: np.ndarray, size: int, epochs: int = 12):
    """Weights and bias of the hinge-loss model; both classes weigh the same in total."""
    w, bias = np.zeros(size), 0.0
    cost = np.where(y > 0, len(y) / (2 * max(1, (y > 0).sum())), len(y) / (2 * max(1, (y < 0).sum())))
    alpha, rng = np.zeros(len(y)), np.random.default_rng(7)
    for _ in range(epochs):
        for i in rng.permutation(len(y)):
            gradient = y[i] * (w[rows[i]] @ values[i] + bias) - 1
            new = min(max(alpha[i] - gradient / 2, 0.0), cost[i])  # the row and its bias feature have squared length 2
            if new != alpha[i]:
                step = (new - alpha[i]) * y[i]
                w[rows[i]] += step * values[i]
                bias += step
                alpha[i] = new
    return w, bias


def _logistic(margin: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Slope and offset of the logistic curve through margins, by Newton steps with a weak pull to slope 1."""
    p, x = np.array([1.0, 0.0]), np.stack([margin, np.ones_like(margin)], axis=1)
    for _ in range(50):
        q = 1 / (1 + np.exp(-np.clip(x @ p, -30, 30)))
        gradient = x.T @ (q - (y > 0)) + 0.1 * (p - [1.0, 0.0])
        p = p - np.linalg.solve((x * (q * (1 - q))[:, None]).T @ x + 0.1 * np.eye(2), gradient)
    return float(p[0]), float(p[1])


def fit_rows(slots: list[np.ndarray], labels: np.ndarray) -> QualityModel:
    """The model of these texts; with only one class, or none, every score is the smoothed share of label 1."""
    size, y = SLOTS, np.where(labels > 0, 1, -1)
    if len(set(y.tolist())) < 2:
        share = ((y > 0).sum() + 1) / (len(y) + 2)
        return QualityModel(np.zeros(size, np.float32), np.ones(size, np.float32), 0.0, 0.0, float(np.log(share / (1 - share))))
    good, bad = np.ones(size), np.ones(size)
    for s, label in zip(slots, y):
        (good if label > 0 else bad)[s] += 1
    ratio = np.log(good / ((y > 0).sum() + 2)) - np.log(bad / ((y < 0).sum() + 2))
    values = [ratio[s] / max(1e-9, float(np.linalg.norm(ratio[s]))) for s in slots]
    back = np.arange(len(y)) % 4 == 3
    if len(set(y[back].tolist())) < 2 or len(set(y[~back].tolist())) < 2:
        back[:] = True
    fit = ~back if not back.all() else back
    pick = np.flatnonzero(fit)
    w, bias = _descend([slots[i] for i in pick], [values[i] for i in pick], y[pick], size)
    margin = np.array([w[slots[i]] @ values[i] + bias for i in np.flatnonzero(back)])
    slope, offset = _logistic(margin, y[back])
    return QualityModel((w * ratio).astype(np.float32), (ratio**2).astype(np.float32), bias, slope, offset)


def fit_quality(docs: DataFrame, labels: DataFrame, *, id_col: str = "doc_id", text_col: str = "text",
                label_col: str = "quality", rows: int = TRAINING_ROWS) -> QualityModel:
    """Fit on about ``rows`` labelled documents, chosen by a hash of their id.

    Rows without an id or a label are not learned from; a null text counts as empty.  Labels of both classes should
    be among ``labels``, else all scores are equal.
    """
    ship_package(docs.sparkSession)
    known = labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label")).dropna()
    share = min(1.0, rows / max(1, known.count()))
    chosen = known.where(F.pmod(F.xxhash64("id"), F.lit(1_000_000)) < share * 1_000_000)
    sample = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text")).join(F.broadcast(chosen), "id")

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = []
        for batch in batches:
            slots = (s.astype(np.int32) for s in text_slots(batch.column(1)))
            found += zip(batch.column(0).to_pylist(), batch.column(2).to_pylist(), slots)
        found.sort(key=lambda x: (x[0], x[1], len(x[2])))
        model = fit_rows([x[2] for x in found], np.array([x[1] for x in found], int))
        yield pa.RecordBatch.from_pydict({"model": [pickle.dumps(model)]})

    fitted = sample.repartition(1).mapInArrow(fit, "model binary").first()  # none without any row
    return pickle.loads(fitted[0]) if fitted else fit_rows([], np.zeros(0, int))


def score_quality(docs: DataFrame, model: QualityModel, *, text_col: str = "text", score_col: str = "score") -> DataFrame:
    """``docs`` with the score of every whole text added (a column of that name is replaced); null texts count as empty."""
    ship_package(docs.sparkSession)
    kept = docs.drop(score_col)
    schema = T.StructType([*kept.schema.fields, T.StructField(score_col, T.DoubleType())])
    names, position = [*kept.columns, score_col], kept.columns.index(text_col)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            margins = np.array([model.weights[s].sum(dtype=float) / max(1e-9, model.norms[s].sum(dtype=float) ** 0.5)
                                for s in text_slots(batch.column(position))])
            scores = 1 / (1 + np.exp(-np.clip(model.slope * (margins + model.bias) + model.offset, -500, 500)))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores)], names=names)

    return kept.mapInArrow(score, schema)
