"""Clusters compared with plain rounds that compare every vector with every centroid."""

from __future__ import annotations

import hashlib
import math

import numpy as np
from pyspark.sql import functions as F

from shelfwise.llm import clustering, queries


def plain(rows, k, rounds, order):
    kept = [(i, [math.floor(256 * x) for x in v]) for i, v in rows
            if v is not None and len(v) == 64 and all(x is not None and math.isfinite(x) for x in v)]
    cells = [v for _, v in sorted(kept, key=lambda r: (order(r[0]), r[1]))[:k]]
    vectors = np.array([v for _, v in kept], object)
    for step in range(rounds + 1):
        squared = np.array([[((v - np.array(c, object)) ** 2).sum() for c in cells] for v in vectors])
        nearest = squared.argmin(1)
        if step < rounds:
            cells = [[int(x) // int((nearest == c).sum()) for x in vectors[nearest == c].sum(0)] if (nearest == c).any() else cells[c]
                     for c in range(len(cells))]
    distance = squared.min(1)
    name = lambda c: hashlib.sha256(",".join(map(str, cells[c])).encode()).hexdigest()
    return sorted((i, c, d, distance[nearest == c].sum(), distance.sum(), name(c)) for (i, _), c, d in zip(kept, nearest, distance, strict=True))


def digest(i):
    return hashlib.sha256(f"2:{i}".encode()).hexdigest()


def odd_vectors():
    """Made-up vectors: neighbours, exact copies, ties, large values, and rows that are no vector of this width."""
    random = np.random.default_rng(3)
    centres = random.normal(size=(6, 64))
    rows = [(i, (centres[i % 6] + random.normal(size=64) * 0.6).tolist()) for i in range(300)]
    rows += [(300 + i, [0.5] * 64) for i in range(80)] + [(390, [400_000.0] + [0.0] * 63), (391, [-0.001] * 64)]
    return rows + [(400, None), (401, []), (402, [1.0] * 63), (403, [None] + [1.0] * 63), (404, [math.nan] * 64), (405, [math.inf] + [0.0] * 63)]


def test_equals_plain_rounds(spark):
    rows = odd_vectors()
    frame = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>").withColumn("cluster", F.lit("x")).repartition(3)
    for k in (1, 7, 25):
        got = clustering.cluster_vectors(frame, k, 4, seed_order=queries.by_digest)
        assert sorted(tuple(r) for r in got.collect()) == plain(rows, k, 4, digest)


def test_few_or_no_vectors(spark):
    frame = spark.createDataFrame(odd_vectors()[:3] + [(None, [0.25] * 64)] * 2, "vec_id bigint, embedding array<float>")
    assert clustering.cluster_vectors(frame).agg(F.count("*"), F.sum("inertia")).first()[:] == (5, 0)
    assert clustering.cluster_vectors(frame.limit(0)).count() == 0


def test_given_vectors(spark, small_dir):
    rows = [tuple(r) for r in spark.read.parquet(f"{small_dir}/embeddings.parquet").select("vec_id", "embedding").collect()]
    assert sorted(tuple(r) for r in queries.vector_clusters(spark, small_dir).collect()) == plain(rows, 40, 5, digest)


def test_later_rounds_compare_few_vectors_again():
    random = np.random.default_rng(5)
    vectors = np.concatenate([random.normal(1000 * c, 20, (500, 64)) for c in range(4)]).astype(np.int64)
    centroids = clustering.Centroids(vectors[::500], np.zeros(4))
    heaps, sums = [[] for _ in range(4)], np.zeros((4, 65), np.int64)
    cluster, compared = clustering.assign_block(vectors, centroids, None, heaps, sums)
    assert compared == len(vectors)
    centroids = centroids.moved_to(sums[:, :-1] // sums[:, -1:])
    again, compared = clustering.assign_block(vectors, centroids, cluster, heaps, sums)
    assert compared == 0 and (again == cluster).all() and sums[:, -1].tolist() == [500] * 4
