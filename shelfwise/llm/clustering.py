"""Centroid clustering with exact integer results, rescanning only vectors whose bounds expire.

A vector's nearest centroid can only change once the centroids have moved by
more than the gap between its distances to the nearest and to the second
nearest one. So each cluster keeps a heap of these gaps, offset by how far the
centroids had moved when the vector was last compared: in later rounds, only
vectors at the top of the heap are compared with all centroids again.

Vectors lie in blocks of one Arrow batch, and each block keeps its own heaps
and sums. Only the centroids and their sums, a fixed number of values, pass
through the driver.
"""

from __future__ import annotations

import hashlib
import heapq
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from shelfwise.llm.columns import written

#: Components beyond this magnitude would take squared distances out of 64 bits.
LARGEST = 1 << 27
#: Gaps are compared with a margin far above the rounding of square roots.
_MARGIN = 1e-4
_BLOCK = "ids array<bigint>, cells array<int>, cluster array<int>, member array<int>, expires array<double>, sums array<bigint>"


@dataclass
class Centroids:
    """Places of the centroids, and how far each cluster's gaps have shrunk since the first round."""

    cells: np.ndarray
    drift: np.ndarray

    def moved_to(self, cells: np.ndarray) -> Centroids:
        steps = np.sqrt(((cells - self.cells).astype(float) ** 2).sum(1))
        others = [np.delete(steps, c).max(initial=0) for c in range(len(steps))]
        return Centroids(cells, self.drift + steps + others)


def _squared(vectors: np.ndarray, cells: np.ndarray) -> np.ndarray:
    """Exact squared distances of every vector to every centroid; floating point products while they are exact."""
    small = max(np.abs(vectors).max(initial=0), np.abs(cells).max(initial=0)) < 1 << 22
    kind = np.float64 if small else np.int64
    a, b = vectors.astype(kind), cells.astype(kind)
    return ((a * a).sum(1)[:, None] - 2 * (a @ b.T) + (b * b).sum(1)[None, :]).astype(np.int64)


def _nearest(vectors: np.ndarray, centroids: Centroids) -> tuple[np.ndarray, np.ndarray]:
    """Each vector's nearest centroid (of equal ones the first), and the drift at which this can change."""
    squared = _squared(vectors, centroids.cells)
    best, row = squared.argmin(1), np.arange(len(vectors))
    own = np.sqrt(squared[row, best].astype(float))
    rest = squared.astype(float)
    rest[row, best] = np.inf
    return best, np.sqrt(rest.min(1)) - own + centroids.drift[best]


def assign_block(vectors: np.ndarray, centroids: Centroids, cluster: np.ndarray | None, heaps: list[list[tuple[float, int]]],
                 sums: np.ndarray) -> tuple[np.ndarray, int]:
    """Brings a block up to date: its vectors' clusters, their heaps and their sums (last column: number of vectors).

    Returns the clusters and how many vectors were compared with all centroids.
    """
    if cluster is None:
        stale, cluster = np.arange(len(vectors)), np.full(len(vectors), -1)
    else:
        popped = []
        for heap, drift in zip(heaps, centroids.drift, strict=True):
            while heap and heap[0][0] <= drift + _MARGIN:
                popped.append(heapq.heappop(heap)[1])
        stale, cluster = np.array(popped, np.int64), cluster.copy()
    best, expires = _nearest(vectors[stale], centroids)
    for to, key, i in zip(best.tolist(), expires.tolist(), stale.tolist(), strict=True):
        heapq.heappush(heaps[to], (key, i))
    moved = best != cluster[stale]
    changed = np.column_stack((vectors[stale[moved]], np.ones(moved.sum(), np.int64)))
    before = cluster[stale[moved]]
    np.add.at(sums, best[moved], changed)
    np.subtract.at(sums, before[before >= 0], changed[before >= 0])
    cluster[stale] = best
    return cluster, len(stale)


def _lists(values: np.ndarray, kind: pa.DataType) -> pa.Array:
    """The values as the only row of a list column."""
    return pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), pa.array(values, kind))


def _assigned(blocks: DataFrame, centroids: Centroids, width: int) -> DataFrame:
    """All blocks after one more assignment, written to the shared folder."""
    k = len(centroids.cells)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                ids, cells, cluster, member, expires, sums = (c[row].values for c in batch.columns)
                vectors = cells.to_numpy().astype(np.int64).reshape(-1, width)
                heaps: list[list[tuple[float, int]]] = [[] for _ in range(k)]
                if cluster is None:
                    total = np.zeros((k, width + 1), np.int64)
                else:
                    cluster, total = cluster.to_numpy(), sums.to_numpy().reshape(k, -1).copy()
                    ends = np.cumsum(total[:, -1])
                    entries = list(zip(expires.to_pylist(), member.to_pylist(), strict=True))
                    heaps = [entries[end - n:end] for end, n in zip(ends.tolist(), total[:, -1].tolist(), strict=True)]
                cluster, _ = assign_block(vectors, centroids, cluster, heaps, total)
                entries = [entry for heap in heaps for entry in heap]
                yield pa.RecordBatch.from_arrays(
                    [_lists(ids, pa.int64()), _lists(cells, pa.int32()), _lists(cluster, pa.int32()), _lists([i for _, i in entries], pa.int32()),
                     _lists([key for key, _ in entries], pa.float64()), _lists(total.ravel(), pa.int64())], batch.schema.names)

    return written(blocks.mapInArrow(run, _BLOCK), "clusters")


def _means(blocks: DataFrame, centroids: Centroids) -> np.ndarray:
    """Componentwise mean of every cluster, rounded down; empty clusters keep their centroid."""
    rows = (blocks.select(F.posexplode("sums").alias("at", "part")).groupBy("at").agg(F.sum(F.col("part").cast("decimal(20,0)")).alias("total"))
            .collect())
    k, width = centroids.cells.shape
    total = np.zeros(k * (width + 1), object)
    for at, value in rows:
        total[at] = int(value)
    total = total.reshape(k, width + 1)
    return np.array([[x // row[-1] for x in row[:-1]] if row[-1] else old.tolist() for row, old in zip(total, centroids.cells, strict=True)], np.int64)


def whole_numbers(vectors: DataFrame, column: str, width: int, scale: int = 256) -> DataFrame:
    """Column cells: each component times ``scale``, rounded down.

    Left out are vectors of another width, those with a null, infinite or NaN
    component, and those with a component of ``LARGEST`` or more after scaling.
    """
    cells = F.transform(column, lambda x: x.cast("double") * scale)
    usable = F.forall("cells", lambda x: F.coalesce(F.abs(x) < LARGEST, F.lit(False)))
    return (vectors.where(F.size(column) == width).withColumn("cells", cells).where(usable)
            .withColumn("cells", F.transform("cells", lambda x: F.floor(x).cast("int"))))


def cluster_vectors(vectors: DataFrame, k: int = 40, rounds: int = 5, width: int = 64,
                    seed_order: Callable[[str], F.Column] = F.xxhash64) -> DataFrame:
    """Clusters of the vectors (columns vec_id, embedding): vec_id, cluster, distance,
    cluster_inertia, inertia, centroid_sha256.

    The first centroids are the k vectors that come first by ``seed_order`` of
    vec_id; rows without vec_id come last. Each round assigns every vector to
    its nearest centroid (of equal ones the first) and moves the centroids to
    the means of their vectors, rounded down. Distances are squared. Which
    vectors are left out, ``whole_numbers`` says; with fewer than k vectors
    there are as many clusters as vectors, without any the result is empty.
    Repeated rows count as often as they occur.
    """
    kept = whole_numbers(vectors.select("vec_id", "embedding"), "embedding", width).select("vec_id", "cells")
    first = kept.orderBy(seed_order("vec_id").asc_nulls_last(), "cells").limit(k).collect()
    seeds = np.array([row["cells"] for row in first], np.int64).reshape(-1, width)
    centroids = Centroids(seeds, np.zeros(len(seeds)))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                nothing = [pa.nulls(1, pa.list_(kind)) for kind in (pa.int32(), pa.int32(), pa.float64(), pa.int64())]
                yield pa.RecordBatch.from_arrays([_lists(batch.column(0), pa.int64()), _lists(batch.column(1).flatten(), pa.int32()), *nothing],
                                                 ["ids", "cells", "cluster", "member", "expires", "sums"])

    blocks = kept.select(F.col("vec_id").cast("bigint"), "cells").mapInArrow(pack, _BLOCK)
    if len(seeds):
        for _ in range(rounds):
            blocks = _assigned(blocks, centroids, width)
            centroids = centroids.moved_to(_means(blocks, centroids))
        blocks = _assigned(blocks, centroids, width)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                ids, cells, cluster = (batch.column(c)[row].values for c in range(3))
                own = centroids.cells[cluster.to_numpy()]
                distance = ((cells.to_numpy().astype(np.int64).reshape(-1, width) - own) ** 2).sum(1)
                yield pa.RecordBatch.from_arrays([ids, cluster, pa.array(distance)], ["vec_id", "cluster", "distance"])

    members = written(blocks.select("ids", "cells", "cluster").mapInArrow(measure, "vec_id bigint, cluster int, distance bigint"), "members")
    names = [(c, hashlib.sha256(",".join(map(str, cells)).encode()).hexdigest()) for c, cells in enumerate(centroids.cells.tolist())]
    inertia = members.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia"))
    summary = (vectors.sparkSession.createDataFrame(names, "cluster int, centroid_sha256 string").join(inertia, "cluster")
               .withColumn("inertia", members.agg(F.sum("distance")).scalar()))
    return (members.join(F.broadcast(summary), "cluster")  # one row for each cluster
            .select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"))
