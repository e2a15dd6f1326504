"""Hashed byte n-grams of texts, their average profile per class, and probabilities from scores."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.llm.frames import map_partitions

BINS = 1 << 14
SIZES = (1, 2, 3, 4)


def hashed_ngrams(text: str) -> np.ndarray:
    """The bins of all byte n-grams of a text; a longer text has more of them."""
    data = np.frombuffer(text.encode(), np.uint8).astype(np.uint32)
    grams = []
    codes = np.zeros(len(data), np.uint32)
    for size in SIZES:
        codes = codes[: max(0, len(data) - size + 1)] * np.uint32(0x01000193) + data[size - 1 :] + np.uint32(size)
        grams.append((codes * np.uint32(0x9E3779B1)) >> np.uint32(18))
    return np.concatenate(grams)


def class_profiles(examples: DataFrame, classes: int) -> tuple[np.ndarray, np.ndarray]:
    """Mean n-gram frequencies and summed weights per class, from ``text`` and ``weights``, an array with one per class.

    Every text counts alike, whatever its length. The examples must be a
    bounded sample: each of their partitions returns its sums to the driver.
    """

    def add(slices: Iterator[dict[str, list]]) -> Iterator[dict[str, list]]:
        sums, totals = np.zeros((classes, BINS)), np.zeros(classes)
        for rows in slices:
            for text, weights in zip(rows["text"], rows["weights"]):
                if text:
                    grams = hashed_ngrams(text)
                    frequencies = np.bincount(grams, minlength=BINS) / len(grams)
                    for k in np.flatnonzero(weights):
                        sums[k] += weights[k] * frequencies
                        totals[k] += weights[k]
        met = np.flatnonzero(totals)
        yield {"k": met.tolist(), "sums": sums[met].tolist(), "total": totals[met].tolist()}

    profiles, totals = np.zeros((classes, BINS)), np.zeros(classes)
    found = map_partitions(examples.select("text", "weights"), add, "k int, sums array<double>, total double")
    for row in found.toLocalIterator():
        profiles[row.k] += row.sums
        totals[row.k] += row.total
    return profiles / np.maximum(totals, 1e-9)[:, None], totals


def sample_rows(frame: DataFrame, rows: int, key: str = "doc_id") -> DataFrame:
    """About ``rows`` rows of a frame, chosen by a hash of their key; all of them if there are fewer."""
    share = min(1.0, rows / max(1, frame.count()))
    return frame.where(F.pmod(F.xxhash64(F.lit("sample"), key), F.lit(1_000_000)) < share * 1_000_000)


def fit_probability(scores: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Slope and offset of the logistic curve that turns scores into the chance of label 1 (labels may be fractions)."""
    scores, labels = np.asarray(scores, float), np.asarray(labels, float)
    if not len(scores):
        return 0.0, 0.0
    middle, spread = scores.mean(), scores.std() or 1.0
    x = np.column_stack([(scores - middle) / spread, np.ones(len(scores))])
    weights = np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (labels - p) - 0.01 * weights  # a little shrinkage keeps separable labels finite
        curve = (x * (p * (1 - p))[:, None]).T @ x + 0.01 * np.eye(2)
        step = np.linalg.solve(curve, slope)
        weights += np.clip(step, -2, 2)
        if abs(step).max() < 1e-8:
            break
    return float(weights[0] / spread), float(weights[1] - weights[0] * middle / spread)


def probability(score: float, fitted: tuple[float, float]) -> float:
    return float(1 / (1 + np.exp(-np.clip(fitted[0] * score + fitted[1], -30, 30))))


def order_quality(scores: np.ndarray, labels: np.ndarray) -> float:
    """The chance that a row labelled 1 scores above one labelled 0, ties counted half; 0.5 if a label is missing."""
    _, place, count = np.unique(scores, return_inverse=True, return_counts=True)
    ranks = (np.cumsum(count) - (count - 1) / 2)[place]
    ones = int((labels == 1).sum())
    zeros = len(labels) - ones
    return float((ranks[labels == 1].sum() - ones * (ones + 1) / 2) / (ones * zeros)) if ones and zeros else 0.5
