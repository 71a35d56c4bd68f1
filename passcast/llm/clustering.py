"""Clustering vectors around centroids by equal-average equal-variance search.

The nearest centroid of a vector is exact, but few distances are computed.
Centroids are sorted by the mean of their components.  Each vector looks
outward from its own mean and passes over every centroid whose mean and
deviation alone put it farther away than the nearest one found so far.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from passcast.llm.rows import checkpointed, packed, stored

#: Components of a vector, and the factor that turns them into integers.
WIDTH, SCALE = 64, 64

#: Clusters, and how often the centroids move to the middle of their vectors.
CLUSTERS, ROUNDS = 16, 3

#: Integers beyond this size could give distances that a long doesn't hold.
LARGEST = 1 << 27


def _scaled(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Mean and deviation of each vector, both times the root of its width.

    Differences of these two numbers, squared and added, never exceed the
    squared distance of two vectors.
    """
    mean = vectors.mean(axis=1)
    return mean * vectors.shape[1] ** 0.5, np.sqrt(((vectors - mean[:, None]) ** 2).sum(axis=1))


def nearest(vectors: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number and squared distance of each vector's nearest centroid; of equally near ones the first."""
    means, deviations = _scaled(centroids)
    number = np.argsort(means, kind="stable")
    # An endless gap on both sides ends the search.
    means = np.concatenate([[-np.inf], means[number], [np.inf]])
    deviations, number = (np.pad(a, 1) for a in (deviations[number], number))
    own_mean, own_deviation = _scaled(vectors)
    above = np.searchsorted(means, own_mean)
    below = above - 1
    found = np.zeros(len(vectors), np.int64)
    best = np.full(len(vectors), np.iinfo(np.int64).max)
    rows = np.arange(len(vectors))
    while len(rows):
        up, down = means[above[rows]] - own_mean[rows], own_mean[rows] - means[below[rows]]
        upward = up <= down
        place = np.where(upward, above[rows], below[rows])
        # The bounds are rounded numbers, so a centroid must lie clearly beyond the best one to be passed over.
        limit = best[rows] * (1 + 1e-9) + 0.5
        gap = np.minimum(up, down) ** 2
        going = gap <= limit
        near = gap + (own_deviation[rows] - deviations[place]) ** 2 <= limit
        above[rows[going & upward]] += 1
        below[rows[going & ~upward]] -= 1
        chosen, candidate = rows[going & near], number[place[going & near]]
        distance = ((vectors[chosen] - centroids[candidate]) ** 2).sum(axis=1)
        better = (distance < best[chosen]) | ((distance == best[chosen]) & (candidate < found[chosen]))
        best[chosen[better]], found[chosen[better]] = distance[better], candidate[better]
        rows = rows[going]
    return found, best


def _components(batch: pa.RecordBatch, width: int) -> np.ndarray:
    return batch.column("components").flatten().to_numpy().astype(np.int64).reshape(-1, width)


def _moved(rows: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """The middle of each centroid's vectors, rounded down; a centroid without vectors stays."""
    count, width = centroids.shape

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = _components(batch, width)
            cluster, _ = nearest(vectors, centroids)
            for c in np.unique(cluster):
                held = vectors[cluster == c]
                sums = [*held.sum(axis=0), len(held)]
                yield pa.RecordBatch.from_pydict({"cluster": np.full(len(sums), c), "place": np.arange(len(sums)), "total": sums})

    sums = rows.select("components").mapInArrow(summed, "cluster long, place long, total long")
    totals = np.zeros((count, width + 1), np.int64)
    for r in sums.groupBy("cluster", "place").agg(F.sum("total").alias("total")).collect():
        totals[r.cluster, r.place] = r.total
    size = totals[:, width:]
    return np.where(size > 0, totals[:, :width] // np.maximum(size, 1), centroids)


def clusters(docs: DataFrame, vector: str = "embedding", vec_id: str = "vec_id", count: int = CLUSTERS,
             rounds: int = ROUNDS, width: int = WIDTH, scale: int = SCALE) -> tuple[DataFrame, np.ndarray]:
    """Assign each vector to its nearest centroid, after ``rounds`` moves of the centroids.

    Components are multiplied by ``scale`` and rounded down, so all distances
    are exact.  The first centroids are the vectors whose ids have the smallest
    digests.  Returns the centroids and a table of ``document``, ``cluster``
    and ``distance`` (squared).  Rows are left out whose vector is missing, has
    another width, or holds a component that is missing, not finite or, once
    multiplied, beyond ``LARGEST``.  Repeated rows count each time.  With fewer
    vectors than ``count`` there are fewer clusters; an empty table has none.
    """
    value = F.col(f"document.{vector}")
    whole = F.transform(value, lambda x: F.floor(x.cast("double") * scale))
    usable = (F.size(value) == width) & F.forall(value, lambda x: F.coalesce(F.abs(x.cast("double") * scale) < LARGEST, F.lit(False)))
    rows = stored(packed(docs).where(usable).select("document", whole.cast("array<int>").alias("components")), "vectors")
    digest = F.sha2(F.concat(F.lit("1:"), F.col(f"document.{vec_id}").cast("string")), 256)
    first = rows.select(digest.alias("digest"), "components").orderBy(F.asc_nulls_last("digest"), "components").limit(count).collect()
    centroids = np.array([r.components for r in first], np.int64).reshape(-1, width)
    if not first:
        return rows.select("document", F.lit(0).alias("cluster"), F.lit(0).cast("long").alias("distance")), centroids
    for _ in range(rounds):
        centroids = _moved(rows, centroids)

    def assigned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cluster, distance = nearest(_components(batch, width), centroids)
            yield pa.RecordBatch.from_arrays([batch.column("document"), pa.array(cluster, pa.int32()), pa.array(distance)],
                                             ["document", "cluster", "distance"])

    schema = rows.select("document").schema.add("cluster", "integer").add("distance", "long")
    return rows.mapInArrow(assigned, schema), centroids


def vector_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """For every embedding: its cluster and how far it lies from the centroid, with the totals of cluster and table."""
    found, centroids = clusters(spark.read.parquet(f"{folder}/embeddings.parquet").select("vec_id", "embedding"))
    found = checkpointed(found.select("document.vec_id", "cluster", "distance"))
    inertia = found.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia"))
    digests = [(c, hashlib.sha256(",".join(map(str, row)).encode()).hexdigest()) for c, row in enumerate(centroids.tolist())]
    named = spark.createDataFrame(digests, "cluster int, centroid_sha256 string")
    total = found.agg(F.sum("distance")).first()[0]
    return found.join(inertia.join(named, "cluster"), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", F.lit(total).cast("long").alias("inertia"), "centroid_sha256")
