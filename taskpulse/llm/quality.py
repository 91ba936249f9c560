"""Document quality from a conditional random field over lines.

Every line is good or bad.  Its features, and those of the lines before and
after it, speak for one or the other, and neighbours tend to agree.  The
probability of each line given the whole text comes from the forward-backward
recursion; weighted by length, these probabilities make the quality of the text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taskpulse.llm.shingles import slices, text_bytes, word_hashes
from taskpulse.llm.tables import releasing

#: The most labelled texts to learn from, and the most characters that each may have.
SAMPLE_DOCS = 4000
SAMPLE_CHARS = 1 << 16
STEPS = 150
TRAINING_RUN = 64


def _classes() -> np.ndarray:
    """Byte classes, a row each: upper-case, lower-case, digits, marks within sentences, other marks, beyond ASCII, white space."""
    rows = np.zeros((7, 256), np.float32)
    for row, letters in enumerate((b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz", b"0123456789", b".,;:'\"()-?")):
        rows[row, list(letters)] = 1
    rows[6, [9, 10, 11, 12, 13, 32]] = 1
    rows[5, 128:] = 1
    rows[4] = rows.sum(axis=0) == 0
    return rows


_CLASSES = _classes()


def line_features(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features and lengths of all lines, and where each text's lines begin; every text has a line."""
    line_ends = np.flatnonzero(data == 10) + 1
    starts = np.sort(np.concatenate((bounds[:-1], line_ends[~np.isin(line_ends, bounds)])))
    # An empty text begins where the next one does; its line is the first of the two.
    sizes = np.diff(np.append(starts, len(data)))
    at = np.append(np.searchsorted(starts, bounds[:-1], "left"), len(starts))
    same = np.flatnonzero(np.diff(bounds[:-1]) == 0) + 1
    for k in same.tolist():
        at[k] = at[k - 1] + 1
    sums = np.zeros((len(starts), len(_CLASSES)), np.float32)
    full = np.flatnonzero(sizes)
    for k, row in enumerate(_CLASSES):
        if len(full):
            sums[full, k] = np.add.reduceat(row[data], starts[full])
    words, word_at = word_hashes(data, np.append(starts, len(data)))
    counts = np.diff(word_at)
    owner = np.repeat(np.arange(len(starts)), counts)
    again = np.zeros(len(words), np.bool_)
    for back in (1, 2, 3):
        again[back:] |= (words[back:] == words[:-back]) & (owner[back:] == owner[:-back])
    repeated = np.bincount(owner[again], minlength=len(starts))
    length = np.maximum(sizes, 1)[:, None]
    rates = np.column_stack([
        sums / length,
        repeated / np.maximum(counts, 1),
        (sums[:, 3] + sums[:, 4]) / np.maximum(counts, 1),
        np.log1p(sizes) / 8,
        np.minimum(sizes / np.maximum(counts, 1), 40) / 10,
        counts == 0,
    ])
    return rates.astype(np.float32), sizes, at


def with_neighbours(features: np.ndarray, at: np.ndarray) -> np.ndarray:
    """A line's features beside those of the lines around it in its text, and a constant."""
    before, after = np.zeros_like(features), np.zeros_like(features)
    before[1:], after[:-1] = features[:-1], features[1:]
    before[at[:-1]] = 0
    after[at[1:] - 1] = 0
    return np.concatenate((features, before, after, np.ones((len(features), 1), np.float32)), axis=1)


def line_marginals(scores: np.ndarray, agree: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Probability that each line is good, and the expected kinds of neighbouring lines.

    ``scores`` speak for good; ``agree`` holds the scores of the four steps from
    bad or good to bad or good.  Texts advance together, line by line.
    """
    lengths = np.diff(at)
    order = np.argsort(-lengths, kind="stable")
    begins, lengths = at[:-1][order], lengths[order]
    steps = np.exp(agree)
    own = np.stack((1 / (1 + np.exp(np.clip(scores, -30, 30))), 1 / (1 + np.exp(-np.clip(scores, -30, 30)))), axis=1)
    ahead, behind = own.astype(np.float64), np.ones((len(scores), 2))
    active = np.searchsorted(-lengths, -np.arange(1, lengths[0] + 1 if len(lengths) else 1), "right")
    for t in range(1, len(active)):
        rows = begins[: active[t]] + t
        value = (ahead[rows - 1] @ steps) * own[rows]
        ahead[rows] = value / value.sum(axis=1, keepdims=True)
    for t in range(len(active) - 2, -1, -1):
        rows = begins[: active[t + 1]] + t
        value = (behind[rows + 1] * own[rows + 1]) @ steps.T
        behind[rows] = value / value.sum(axis=1, keepdims=True)
    both = ahead * behind
    inner = np.ones(len(scores), np.bool_)
    inner[at[:-1]] = False
    later = np.flatnonzero(inner)
    pairs = ahead[later - 1][:, :, None] * steps * (own[later] * behind[later])[:, None, :]
    return both[:, 1] / both.sum(axis=1), (pairs / pairs.sum(axis=(1, 2), keepdims=True)).sum(axis=0)


@dataclass
class QualityModel:
    """Weights of the field, and the two numbers that turn a text's share of good lines into a score."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    agree: np.ndarray
    slope: float = 1.0
    offset: float = 0.0

    def good_share(self, features: np.ndarray, sizes: np.ndarray, at: np.ndarray) -> np.ndarray:
        inputs = (with_neighbours(features, at) - self.mean) / self.scale
        good, _ = line_marginals(inputs @ self.weights, self.agree, at)
        weight = sizes + 1.0
        return np.add.reduceat(good * weight, at[:-1]) / np.add.reduceat(weight, at[:-1])

    def score(self, share: np.ndarray) -> np.ndarray:
        share = np.clip(share, 1e-4, 1 - 1e-4)
        return 1 / (1 + np.exp(-(self.slope * np.log(share / (1 - share)) + self.offset)))


def fit(features: np.ndarray, sizes: np.ndarray, at: np.ndarray, labels: np.ndarray) -> QualityModel:
    """Raise the likelihood of texts whose lines are all as good as their label says."""
    inputs = with_neighbours(features, at)
    mean, scale = inputs.mean(axis=0), inputs.std(axis=0) + 1e-3
    mean[-1], scale[-1] = 0, 1
    inputs = (inputs - mean) / scale
    runs = np.unique(np.concatenate([np.arange(a, b, TRAINING_RUN) for a, b in zip(at, at[1:])] + [at[-1:]]))
    truth = np.repeat(labels, np.diff(at)).astype(np.float64)
    inner = np.ones(len(truth), np.bool_)
    inner[runs[:-1]] = False
    later = np.flatnonzero(inner)
    seen = np.zeros((2, 2))
    np.add.at(seen, (truth[later - 1].astype(int), truth[later].astype(int)), 1)
    weights, agree = np.zeros(inputs.shape[1]), np.zeros((2, 2))
    moments = [np.zeros(len(weights) + 4), np.zeros(len(weights) + 4)]
    for step in range(1, STEPS + 1):
        good, pairs = line_marginals(inputs @ weights, agree, runs)
        slope = np.concatenate(((truth - good) @ inputs, (seen - pairs).ravel())) / len(truth)
        slope -= 1e-3 * np.concatenate((weights, agree.ravel()))
        moments = [0.9 * moments[0] + 0.1 * slope, 0.99 * moments[1] + 0.01 * slope**2]
        move = 0.1 * (moments[0] / (1 - 0.9**step)) / (np.sqrt(moments[1] / (1 - 0.99**step)) + 1e-8)
        weights, agree = weights + move[:-4], agree + move[-4:].reshape(2, 2)
    model = QualityModel(mean, scale, weights, agree)
    share = np.clip(model.good_share(features, sizes, at), 1e-4, 1 - 1e-4)
    odds = np.column_stack((np.log(share / (1 - share)), np.ones(len(share))))
    found = np.array([1.0, 0.0])
    for _ in range(25):
        p = 1 / (1 + np.exp(-odds @ found))
        curve = (odds * (p * (1 - p))[:, None]).T @ odds + 1e-2 * np.eye(2)
        found += np.linalg.solve(curve, odds.T @ (labels - p) - 1e-2 * (found - [1.0, 0.0]))
    model.slope, model.offset = max(0.05, float(found[0])), float(found[1])
    return model


def _sampled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        data, bounds = text_bytes(batch.column("text"))
        rows = []
        for k in range(batch.num_rows):
            features, sizes, _ = line_features(data[bounds[k] : bounds[k + 1]], np.array([0, bounds[k + 1] - bounds[k]]))
            rows.append((features.tobytes(), sizes.astype(np.int64).tobytes()))
        made = [pa.array([r[i] for r in rows], pa.binary()) for i in (0, 1)]
        yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("label"), *made], ["id", "label", "features", "sizes"])


def train_quality_model(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality",
    sample_docs: int = SAMPLE_DOCS, sample_chars: int = SAMPLE_CHARS,
) -> QualityModel | None:
    """Fit the field on at most ``sample_docs`` labelled documents, chosen by a hash of their ids, but for texts
    longer than ``sample_chars``.

    Labels are 1 for good and 0 for bad; others count for nothing.  Without both
    kinds there is no model.
    """
    known = labels.where(F.col(label_col).isin(0, 1) & F.col(id_col).isNotNull())
    known = known.groupBy(F.col(id_col).alias("id")).agg(F.min(label_col).cast("long").alias("label"))
    chosen = known.orderBy(F.xxhash64("id"), "id").limit(sample_docs)
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text")).join(F.broadcast(chosen), "id")
    texts = texts.where(F.coalesce(F.length("text"), F.lit(0)) <= sample_chars)
    rows = texts.select(F.col("id").cast("long").alias("id"), "label", "text").mapInArrow(
        releasing(_sampled), "id long, label long, features binary, sizes binary"
    ).collect()
    rows.sort(key=lambda r: r["id"])
    truth = np.array([r["label"] for r in rows], np.float64)
    if len(set(truth.tolist())) < 2:
        return None
    sizes = [np.frombuffer(r["sizes"], np.int64) for r in rows]
    width = len(np.frombuffer(rows[0]["features"], np.float32)) // len(sizes[0])
    features = np.concatenate([np.frombuffer(r["features"], np.float32).reshape(-1, width) for r in rows])
    return fit(features, np.concatenate(sizes), np.concatenate(([0], np.cumsum([len(s) for s in sizes]))), truth)


def score_quality(docs: DataFrame, model: QualityModel | None, text_col: str = "text", score_col: str = "score") -> DataFrame:
    """Add ``score``, from 0 to 1 and higher for better texts; it is 1 throughout without a model.

    A null text scores as an empty one.  A column of that name is replaced.
    """
    rest = docs.drop(score_col)
    if model is None:
        return rest.withColumn(score_col, F.lit(1.0))

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, bounds = text_bytes(batch.column(batch.schema.get_field_index(text_col)))
            scores = [np.empty(0)]
            for first, last in slices(bounds):
                own = bounds[first : last + 1]
                scores.append(model.score(model.good_share(*line_features(data[own[0] : own[-1]], own - own[0]))))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(np.concatenate(scores))], [*batch.schema.names, score_col]
            )

    return rest.mapInArrow(releasing(work), rest.withColumn(score_col, F.lit(0.5)).schema)
