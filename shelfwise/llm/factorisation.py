"""Text quality by a factorisation machine.

Features are a text's hashed words, statistics of its structure and its
length. Besides a weight, each feature has a short vector, and two features
together count as much as the product of their vectors. The sum over all pairs
follows from sums over single features, (sum)^2 - sum of squares, so scoring
takes time in proportion to the text.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from shelfwise.llm import words as w
from shelfwise.llm.columns import append_struct, labelled_texts
from shelfwise.llm.statistics import text_statistics

BUCKETS, FACTORS = 1 << 15, 8
#: Labelled texts to learn from.
SAMPLE = 8_000
STRUCTURE = 9
FIELDS = "score double, predicted int"


def _structure(texts: pa.Array) -> np.ndarray:
    """Shares and logarithms between about 0 and 2, one row per text, from counts over the whole text."""
    n, chars, symbols, dup_lines, repeats, stutters, capitals, lines = (x.astype(float) for x in text_statistics(texts))
    words, some = np.maximum(n, 1), np.maximum(chars, 1)
    return np.stack((np.minimum(symbols / words, 2), dup_lines / np.maximum(lines, 1), repeats / words, stutters / words,
                     capitals / some, np.minimum(chars / words / 8, 2), np.log1p(n) / 8, np.log1p(lines) / 8,
                     (n == 0).astype(float)), axis=1)


def features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text, feature and value of everything that is not zero; a text's words have length one together."""
    text_of, feature, value = [], [], []
    before = 0
    for data, cuts in w.slices(texts):
        words = w.split(data, cuts, w.NOT_ALPHANUMERIC, w.LOWER)
        pairs, count = np.unique(words.text_of * BUCKETS + (words.hashes >> np.uint64(49)).astype(np.int64), return_counts=True)
        text, weight = pairs // BUCKETS, np.log1p(count)
        norm = np.sqrt(np.bincount(text, weight * weight, len(cuts) - 1))
        text_of.append(text + before)
        feature.append(pairs % BUCKETS)
        value.append(weight / norm[text])
        before += len(cuts) - 1
    dense = _structure(texts)
    text, column = np.nonzero(dense)
    return (np.concatenate([*text_of, text]), np.concatenate([*feature, column + BUCKETS]),
            np.concatenate([*value, dense[text, column]]))


@dataclass
class Machine:
    bias: float
    weights: np.ndarray
    vectors: np.ndarray

    def sums(self, text_of: np.ndarray, feature: np.ndarray, value: np.ndarray, texts: int) -> tuple[np.ndarray, np.ndarray]:
        """Margin of each text, and the sum of its features' vectors."""
        scaled = self.vectors[feature] * value[:, None]
        total = np.stack([np.bincount(text_of, scaled[:, k], texts) for k in range(FACTORS)], axis=1)
        squares = np.bincount(text_of, (scaled * scaled).sum(1), texts)
        linear = np.bincount(text_of, self.weights[feature] * value, texts)
        return self.bias + linear + 0.5 * ((total * total).sum(1) - squares), total

    def __call__(self, texts: pa.Array) -> list:
        scores = np.zeros(len(texts))
        for first in range(0, len(texts), 256):
            part = texts.slice(first, 256)
            scores[first:first + 256] = 1 / (1 + np.exp(-self.sums(*features(part), len(part))[0].clip(-30, 30)))
        return [scores, (scores >= 0.5).astype(np.int32)]


def train(rows: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, epochs: int = 15, batch: int = 128, rate: float = 0.1,
          decay: float = 1e-5) -> Machine:
    """Logistic loss by stochastic gradients with a step size for each weight. Without labels of both kinds, the bias says it all."""
    mean = (labels.sum() + 1) / (len(labels) + 2)
    random = np.random.default_rng(7)
    machine = Machine(float(np.log(mean / (1 - mean))), np.zeros(BUCKETS + STRUCTURE),
                      random.normal(0, 0.05, (BUCKETS + STRUCTURE, FACTORS)))
    if len(set(labels.tolist())) < 2:
        return machine
    seen_w, seen_v, seen_b = np.full(len(machine.weights), 1e-3), np.full(machine.vectors.shape, 1e-3), 1e-3
    for _ in range(epochs):
        order = random.permutation(len(rows))
        for at in range(0, len(order), batch):
            chosen = order[at:at + batch]
            text_of = np.repeat(np.arange(len(chosen)), [len(rows[i][0]) for i in chosen])
            feature, value = (np.concatenate([rows[i][k] for i in chosen]) for k in (0, 1))
            margin, total = machine.sums(text_of, feature, value, len(chosen))
            error = (1 / (1 + np.exp(-margin.clip(-30, 30))) - labels[chosen]) / len(chosen)
            push = error[text_of] * value
            own, back = np.unique(feature, return_inverse=True)
            by_vector = push[:, None] * (total[text_of] - machine.vectors[feature] * value[:, None])
            slope_w = np.bincount(back, push, len(own)) + decay * machine.weights[own]
            slope_v = np.stack([np.bincount(back, by_vector[:, k], len(own)) for k in range(FACTORS)], axis=1) + decay * machine.vectors[own]
            seen_w[own] += slope_w ** 2
            seen_v[own] += slope_v ** 2
            seen_b += error.sum() ** 2
            machine.weights[own] -= rate * slope_w / np.sqrt(seen_w[own])
            machine.vectors[own] -= rate * slope_v / np.sqrt(seen_v[own])
            machine.bias -= rate * error.sum() / np.sqrt(seen_b)
    return machine


def fit(documents: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> Machine:
    """A machine from at most ``sample`` labelled documents (label quality, 1 = good)."""
    def sparse(texts: pa.Array) -> list:
        text_of, feature, value = features(texts)
        order = np.argsort(text_of, kind="stable")
        ends = pa.array(np.searchsorted(text_of[order], np.arange(len(texts) + 1)).astype(np.int32))
        return [pa.ListArray.from_arrays(ends, pa.array(feature[order].astype(np.int32))),
                pa.ListArray.from_arrays(ends, pa.array(value[order].astype(np.float32)))]

    rows = (append_struct(labelled_texts(documents, labels, "quality", sample), "text", "row", "features array<int>, weights array<float>", sparse)
            .select("doc_id", "label", "row.*").toArrow().sort_by("doc_id"))
    pairs = [(np.asarray(f.values), np.asarray(v.values, dtype=float)) for f, v in zip(rows["features"], rows["weights"], strict=True)]
    return train(pairs, rows["label"].to_numpy().astype(float))


def score_quality(documents: DataFrame, machine: Machine, name: str = "quality") -> DataFrame:
    """The documents with a struct column: score (0 to 1, higher is better) and predicted (1 from 0.5 on).

    Whole texts are scored one by one; an empty or null text has the score of
    its structure alone, and repeated rows get equal scores.
    """
    return append_struct(documents, "text", name, FIELDS, machine)
