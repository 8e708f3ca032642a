"""Toxicity and quality scores: accuracy on documents that taught nothing, and odd rows."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfwise.llm import factorisation, queries, toxicity


def area_under_curve(score: np.ndarray, label: np.ndarray) -> float:
    """Chance that a text of label 1 scores above one of label 0; ties count half."""
    above = np.sign(score[label == 1][:, None] - score[label == 0][None, :])
    return float((above.mean() + 1) / 2)


@pytest.mark.parametrize(("query", "label", "least"), [(queries.toxicity_scores, "toxic", 0.95), (queries.quality_scores, "quality", 0.95)])
def test_held_out_documents(spark, small_dir, query, label, least):
    folder = small_dir.replace("sf0.001", "sf0.1")
    scores = query(spark, folder)
    truth = spark.read.parquet(f"{folder}/labels.parquet").where(F.col(label).isNotNull())
    rows = scores.where("held_out").join(truth, "doc_id").toPandas()
    assert scores.count() == spark.read.parquet(f"{folder}/documents.parquet").count()
    assert scores.where("score between 0 and 1 and predicted = int(score >= 0.5)").count() == scores.count()
    assert area_under_curve(rows["score"].to_numpy(), rows[label].to_numpy()) >= least


def test_nearest_examples_are_exact():
    random = np.random.default_rng(0)
    vectors = []
    for _ in range(700):
        dims = np.sort(random.choice(40, random.integers(1, 8), replace=False))
        values = random.random(len(dims)) + 0.1
        vectors.append((dims, values / np.sqrt((values ** 2).sum())))
    index = toxicity.build_index(vectors, random.integers(0, 2, 700), np.arange(700), 40)
    dense = np.zeros((700, 40))
    for row, (dims, values) in zip(dense, vectors, strict=True):
        row[dims] = values
    for i in range(0, 700, 20):
        found = index.nearest(*vectors[i])[1]
        assert np.allclose(found, np.sort(np.unique(dense, axis=0) @ dense[i])[::-1][:len(found)])


def test_pair_sums_equal_all_pairs():
    random = np.random.default_rng(0)
    size = factorisation.BUCKETS + factorisation.STRUCTURE
    machine = factorisation.Machine(0.3, random.normal(size=size), random.normal(size=(size, factorisation.FACTORS)))
    feature, value = np.array([3, 70, 900, 12_000]), np.array([0.5, 1.0, -2.0, 0.1])
    pairs = sum(machine.vectors[feature[i]] @ machine.vectors[feature[j]] * value[i] * value[j] for i in range(4) for j in range(i))
    margin, _ = machine.sums(np.zeros(4, int), feature, value, 1)
    assert np.isclose(margin[0], 0.3 + machine.weights[feature] @ value + pairs)


def test_odd_rows_are_scored(odd_texts, documents, labels):
    machine = factorisation.fit(documents, labels)
    model = toxicity.fit(documents, labels)
    clashing = odd_texts.selectExpr("*", "1 as score", "'x' as Predicted")
    for scored in (factorisation.score_quality(clashing, machine, "made"), toxicity.with_toxicity(clashing, model, "made")):
        rows = scored.collect()
        assert len(rows) == odd_texts.count() and all(0 <= r["made"]["score"] <= 1 for r in rows)
        empty = {r["made"]["score"] for r in rows if r["doc_id"] in (4, 5)}
        assert len(empty) == 1
    none = [r["made"] for r in toxicity.with_toxicity(odd_texts, model, "made").where("doc_id in (4, 5, 17)").collect()]
    assert [(r["similarity"], r["evidence"]) for r in none] == [(0.0, [])] * 3
    kept = toxicity.drop_toxic(clashing, labels)
    assert kept.columns == clashing.columns


def test_without_labels_nothing_is_toxic(documents, labels):
    assert toxicity.drop_toxic(documents, labels.limit(0)).count() == documents.count()
    assert factorisation.score_quality(documents, factorisation.fit(documents, labels.limit(0))).count() == documents.count()
