"""Toxicity from the nearest labelled examples.

Texts become TF-IDF vectors over words, and beginnings of words, that labelled
toxic texts use far more often than others. The exact nearest examples by
cosine come from an inverted index whose postings lie in blocks, each with its
largest weight: a block that cannot reach the current result is not read.
Their votes count by similarity and are calibrated on the examples themselves.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from shelfwise.llm import words as w
from shelfwise.llm.columns import append_struct, free_name, labelled_texts

#: Labelled texts to learn from, and terms that the vectors may have.
SAMPLE, TERMS = 12_000, 4096
NEIGHBOURS, BLOCK = 15, 64
#: Beginnings of words that are terms of their own, in bytes.
PREFIXES = (4, 5, 6, 7, 8)
#: Weight of a dimension that all texts share, so that one weak hit stays near ordinary texts.
BACKGROUND = 8.0
FIELDS = "score double, predicted int, similarity double, evidence array<bigint>"


def _terms(data: np.ndarray, cuts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words and longer words' beginnings, and the text of each."""
    words = w.split(data, cuts, w.NOT_ALPHANUMERIC, w.LOWER)
    hashes, length, text_of = w.prefix_hashes(words, PREFIXES, w.LOWER), words.ends - words.starts, words.text_of
    keys, texts = [hashes[0]], [text_of]
    for size, prefix in zip(PREFIXES, hashes[1:], strict=True):
        longer = length > size
        keys.append(prefix[longer] ^ np.uint64(size))
        texts.append(text_of[longer])
    return np.concatenate(keys), np.concatenate(texts)


class Vocabulary:
    """Sorted term hashes, with a bit table that rules out most other words at once."""

    def __init__(self, terms: np.ndarray):
        self.terms = np.sort(terms.astype(np.uint64))
        self.table = np.zeros(1 << 18, bool)
        self.table[self.terms >> np.uint64(46)] = True

    def count(self, data: np.ndarray, cuts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Text, term number and count of each term in each text, ordered by text and term."""
        keys, text_of = _terms(data, cuts)
        maybe = self.table[keys >> np.uint64(46)]
        keys, text_of = keys[maybe], text_of[maybe]
        at = np.minimum(np.searchsorted(self.terms, keys), max(len(self.terms) - 1, 0))
        found = self.terms[at] == keys if len(self.terms) else np.zeros(len(keys), bool)
        pairs, counts = np.unique(text_of[found] * (len(self.terms) + 1) + at[found], return_counts=True)
        return pairs // (len(self.terms) + 1), pairs % (len(self.terms) + 1), counts


def learn_vocabulary(examples: DataFrame, most: int = TERMS) -> Vocabulary:
    """Terms that toxic examples have at least ten times as often as the others, the most frequent first.

    Near copies teach once: of texts with the same smallest word pair, one counts.
    """
    def key(texts: pa.Array) -> list:
        out = []
        for data, cuts in w.slices(texts):
            keys, bounds = w.shingles(w.split(data, cuts, w.NOT_ALPHANUMERIC, w.LOWER), 2)
            low = np.full(len(bounds) - 1, np.iinfo(np.uint64).max, np.uint64)
            np.minimum.at(low, np.repeat(np.arange(len(low)), np.diff(bounds)), keys)
            out.append(low.view(np.int64))
        return [np.concatenate(out) if out else np.zeros(0, np.int64)]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            toxic = batch.column(1).to_numpy(zero_copy_only=False) == 1
            before = 0
            for data, cuts in w.slices(batch.column(0)):
                keys, text_of = _terms(data, cuts)
                order = np.lexsort((text_of, keys))
                keys, text_of = keys[order], text_of[order]
                new = np.ones(len(keys), bool)
                new[1:] = (keys[1:] != keys[:-1]) | (text_of[1:] != text_of[:-1])
                terms, at = np.unique(keys[new], return_inverse=True)
                bad = np.bincount(at, toxic[text_of[new] + before], len(terms)).astype(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(terms.view(np.int64)), pa.array(bad), pa.array(np.bincount(at, minlength=len(terms)) - bad)],
                    ["term", "toxic", "other"])
                before += len(cuts) - 1

    once = (append_struct(examples, "text", "mark", "near bigint", key)
            .groupBy("mark.near").agg(F.min(F.struct("doc_id", "text", "label")).alias("row")).select("row.text", "row.label"))
    totals = once.groupBy("label").count().collect()
    toxic, other = (sum(r["count"] for r in totals if r["label"] == x) for x in (1, 0))
    found = (once.mapInArrow(count, "term bigint, toxic bigint, other bigint")
             .groupBy("term").agg(F.sum("toxic").alias("toxic"), F.sum("other").alias("other"))
             .where(F.col("toxic") >= max(3, toxic // 200))
             .where(F.col("toxic") * max(other, 1) >= 10 * (F.col("other") + 1) * max(toxic, 1))
             .orderBy(F.desc("toxic"), "other", "term").limit(most).select("term").toPandas())
    return Vocabulary(found["term"].to_numpy(np.int64).view(np.uint64))


def document_frequencies(documents: DataFrame, vocabulary: Vocabulary) -> tuple[np.ndarray, int]:
    """In how many of all documents each term occurs, and the number of documents."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(vocabulary.terms) + 1, np.int64)
        for batch in batches:
            total[-1] += batch.num_rows
            for data, cuts in w.slices(batch.column(0)):
                np.add.at(total, vocabulary.count(data, cuts)[1], 1)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], ["term", "texts"])

    rows = (documents.select("text").mapInArrow(count, "term bigint, texts bigint")
            .groupBy("term").agg(F.sum("texts").alias("texts")).toPandas())
    total = np.zeros(len(vocabulary.terms) + 1, np.int64)
    total[rows["term"].to_numpy(np.int64)] = rows["texts"].to_numpy(np.int64)
    return total[:-1], int(total[-1])


@dataclass
class Index:
    """Examples with equal vectors are one entry with its votes; entries lie in blocks of BLOCK."""

    weights: np.ndarray          # of the postings
    entries: np.ndarray          # that the postings belong to
    bounds: np.ndarray           # postings of dimension d and block b: bounds[d * blocks + b] up to the next
    largest: np.ndarray          # dimensions x blocks
    toxic: np.ndarray
    votes: np.ndarray
    ids: np.ndarray

    def nearest(self, dims: np.ndarray, values: np.ndarray, k: int = NEIGHBOURS, skip: int = -1) -> tuple[np.ndarray, np.ndarray]:
        """Entries with the k highest cosines, exactly, best first; ties go to the lower entry."""
        blocks = self.largest.shape[1]
        bound = values @ self.largest[dims]
        best, scores = np.zeros(0, np.int64), np.zeros(0)
        for block in np.argsort(-bound, kind="stable"):
            if len(scores) >= k and bound[block] < scores[-1] - 1e-12:
                break
            here = np.zeros(min(BLOCK, len(self.votes) - block * BLOCK))
            for d, value in zip(dims, values, strict=True):
                part = slice(self.bounds[d * blocks + block], self.bounds[d * blocks + block + 1])
                here[self.entries[part] - block * BLOCK] += value * self.weights[part]
            ids = np.arange(len(here)) + block * BLOCK
            if skip >= 0:
                ids, here = ids[ids != skip], here[ids != skip]
            best, scores = np.concatenate((best, ids)), np.concatenate((scores, here))
            order = np.lexsort((best, -scores))[:k]
            best, scores = best[order], scores[order]
        return best, scores


def build_index(vectors: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, ids: np.ndarray, dimensions: int) -> Index:
    merged: dict[bytes, list[int]] = {}
    for i, (dims, values) in enumerate(vectors):
        merged.setdefault(dims.tobytes() + values.tobytes(), []).append(i)
    groups = sorted(merged.values(), key=lambda g: (vectors[g[0]][0].tolist(), vectors[g[0]][1].tolist()))
    blocks = -(-len(groups) // BLOCK)
    entry = np.concatenate([np.full(len(vectors[g[0]][0]), i) for i, g in enumerate(groups)])
    dims = np.concatenate([vectors[g[0]][0] for g in groups])
    weights = np.concatenate([vectors[g[0]][1] for g in groups])
    place = dims * blocks + entry // BLOCK
    order = np.lexsort((entry, place))
    largest = np.zeros(dimensions * blocks)
    np.maximum.at(largest, place, weights)
    return Index(weights[order], entry[order], np.searchsorted(place[order], np.arange(dimensions * blocks + 1)),
                 largest.reshape(dimensions, blocks), np.array([labels[g].sum() for g in groups]),
                 np.array([len(g) for g in groups]), np.array([ids[g].min() for g in groups]))


class Model:
    """Scores texts; small enough for every task: at most SAMPLE examples over TERMS terms."""

    def __init__(self, vocabulary: Vocabulary, frequencies: np.ndarray, documents: int, examples: list, labels: np.ndarray,
                 ids: np.ndarray):
        self.vocabulary = vocabulary
        self.idf = np.log((documents + 1) / (frequencies + 1)) + 1
        self.prior = float(labels.mean()) if len(labels) else 0.0
        self.index = build_index([self.vector(*x) for x in examples], labels, ids, len(self.idf) + 1) if len(labels) else None
        self.known: dict[bytes, tuple] = {}
        self.steps, self.levels = np.zeros(1), np.full(1, self.prior)
        if self.index is not None:
            self._calibrate([self.vector(*x) for x in examples], labels)

    def vector(self, terms: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Dimensions and weights of unit length; the last dimension is the shared one."""
        values = np.append((1 + np.log(counts)) * self.idf[terms], BACKGROUND)
        return np.append(terms, len(self.idf)), values / np.sqrt((values * values).sum())

    def _vote(self, vector: tuple[np.ndarray, np.ndarray], label: int | None = None) -> tuple[float, np.ndarray, np.ndarray]:
        """Share of toxic votes by similarity; with a label, without one vote of that label on the same spot."""
        best, scores = self.index.nearest(*vector)
        toxic, votes = self.index.toxic[best].astype(float), self.index.votes[best].astype(float)
        if label is not None and scores[0] > 1 - 1e-9:
            toxic[0] -= label
            votes[0] -= 1
        weight = 1 / (1.02 - np.minimum(scores, 1)) ** 2 / votes.clip(1) ** 0.5
        total = (weight * votes).sum()
        return ((weight * toxic).sum() / total if total else self.prior), best, scores

    def _calibrate(self, vectors: list, labels: np.ndarray) -> None:
        """Non-decreasing steps from votes to probabilities, from examples judged by the others."""
        votes = np.array([self._vote(v, int(y))[0] for v, y in zip(vectors, labels, strict=True)])
        pools: list[list[float]] = []
        for vote, y in sorted(zip(votes.tolist(), labels.tolist(), strict=True)):
            pools.append([y, 1, vote])
            while len(pools) > 1 and pools[-2][0] * pools[-1][1] >= pools[-1][0] * pools[-2][1]:
                y1, n1, top = pools.pop()
                pools[-1] = [pools[-1][0] + y1, pools[-1][1] + n1, top]
        self.steps = np.array([p[2] for p in pools])
        self.levels = np.array([(p[0] + self.prior) / (p[1] + 1) for p in pools])

    def score(self, terms: np.ndarray, counts: np.ndarray) -> tuple[float, float, list[int]]:
        """Probability, similarity of the nearest example, and ids of the nearest toxic examples."""
        if self.index is None:
            return 0.0, 0.0, []
        key = terms.tobytes() + counts.tobytes()
        if key not in self.known:
            if len(self.known) > 50_000:
                self.known.clear()
            vote, best, scores = self._vote(self.vector(terms, counts))
            level = self.levels[min(np.searchsorted(self.steps, vote), len(self.levels) - 1)]
            alike = self.index.ids[best[self.index.toxic[best] > 0]][:3].tolist()
            # Texts without a term have only the shared dimension in common.
            self.known[key] = (float(level), float(scores[0]), alike) if len(terms) else (float(level), 0.0, [])
        return self.known[key]

    def __call__(self, texts: pa.Array) -> list:
        rows = []
        for data, cuts in w.slices(texts):
            text_of, terms, counts = self.vocabulary.count(data, cuts)
            at = np.searchsorted(text_of, np.arange(len(cuts)))
            rows += [self.score(terms[a:b], counts[a:b]) for a, b in zip(at[:-1], at[1:], strict=True)]
        scores = np.array([r[0] for r in rows], float)
        return [scores, (scores >= 0.5).astype(np.int32), np.array([r[1] for r in rows], float),
                pa.array([r[2] for r in rows], pa.list_(pa.int64()))]


def fit(documents: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> Model:
    """A model from at most ``sample`` labelled documents; term frequencies come from all documents."""
    examples = labelled_texts(documents, labels, "toxic", sample)
    vocabulary = learn_vocabulary(examples)
    frequencies, total = document_frequencies(documents, vocabulary)

    def sparse(texts: pa.Array) -> list:
        rows = []
        for data, cuts in w.slices(texts):
            text_of, terms, counts = vocabulary.count(data, cuts)
            at = np.searchsorted(text_of, np.arange(len(cuts)))
            rows += [(terms[a:b], counts[a:b]) for a, b in zip(at[:-1], at[1:], strict=True)]
        return [pa.array([r[k] for r in rows], pa.list_(pa.int64())) for k in (0, 1)]

    rows = (append_struct(examples, "text", "vector", "terms array<bigint>, counts array<bigint>", sparse)
            .select("doc_id", "label", "vector.*").toPandas().sort_values("doc_id"))
    vectors = [(np.asarray(t, np.int64), np.asarray(c, np.int64)) for t, c in zip(rows["terms"], rows["counts"], strict=True)]
    return Model(vocabulary, frequencies, total, vectors, rows["label"].to_numpy(np.int64), rows["doc_id"].to_numpy(np.int64))


def with_toxicity(documents: DataFrame, model: Model, name: str) -> DataFrame:
    """The documents with a struct column: score, predicted (score of 0.5 or more), similarity, evidence.

    ``evidence`` names the most similar toxic examples. Rows are scored one by
    one, whole texts: repeated rows get equal scores, and empty or null texts
    that of a text without any term, which resembles no example: similarity 0
    and no evidence. Without usable labels every score is 0.
    """
    return append_struct(documents, "text", name, FIELDS, model)


def drop_toxic(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that are not predicted toxic, with their own columns."""
    name = free_name(documents, "toxicity")
    return with_toxicity(documents, fit(documents, labels), name).where(F.col(f"{name}.predicted") == 0).select(*documents.columns)
