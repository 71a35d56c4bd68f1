import hashlib
import math

import numpy as np

from passcast.llm import clustering


def plain_clusters(rows, count=16, rounds=3, width=64, scale=64):
    """Every vector compared with every centroid, in whole numbers."""
    kept = [(i, [math.floor(x * scale) for x in v]) for i, v in rows
            if v is not None and len(v) == width and all(x is not None and math.isfinite(x) for x in v)]
    order = sorted(kept, key=lambda r: (hashlib.sha256(f"1:{r[0]}".encode()).hexdigest(), r[1]))
    centroids = [v for _, v in order[:count]]
    far = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b, strict=True))
    pick = lambda v: min((far(v, c), n) for n, c in enumerate(centroids))
    for _ in range(rounds):
        groups = {}
        for _, v in kept:
            groups.setdefault(pick(v)[1], []).append(v)
        centroids = [[sum(x) // len(groups[n]) for x in zip(*groups[n], strict=True)] if n in groups else c for n, c in enumerate(centroids)]
    return [(i, *pick(v)) for i, v in kept], centroids


def test_clusters_match_a_plain_version(spark, data_root):
    folder = f"{data_root}/sf0.001"
    rows = [tuple(r) for r in spark.read.parquet(f"{folder}/embeddings.parquet").select("vec_id", "embedding").collect()]
    expected, centroids = plain_clusters(rows)
    found = clustering.vector_clusters(spark, folder).collect()
    assert sorted((r.vec_id, r.distance, r.cluster) for r in found) == sorted(expected)
    total = sum(d for _, d, _ in expected)
    for r in found:
        assert r.inertia == total
        assert r.cluster_inertia == sum(d for _, d, c in expected if c == r.cluster)
        assert r.centroid_sha256 == hashlib.sha256(",".join(map(str, centroids[r.cluster])).encode()).hexdigest()


def test_search_finds_the_first_of_equally_near_centroids():
    random = np.random.default_rng(3)
    for size in (1, 5, 1000, 1 << 26):
        centroids = random.integers(-size, size + 1, (20, 4))
        centroids[7] = centroids[3]
        vectors = np.concatenate([random.integers(-size, size + 1, (500, 4)), centroids])
        all_distances = ((vectors[:, None] - centroids) ** 2).sum(axis=2)
        found, distance = clustering.nearest(vectors, centroids)
        assert (found == all_distances.argmin(axis=1)).all()
        assert (distance == all_distances.min(axis=1)).all()


def test_odd_vectors(spark):
    good = [(i, [float(i % 3), -0.3 * i]) for i in range(9)]
    odd = [(20, None), (21, []), (22, [1.0]), (23, [1.0, None]), (24, [math.nan, 1.0]), (25, [math.inf, 1.0]), (26, [1e300, 1.0])]
    rows = [*good, good[2], good[2], (None, [1.0, 1.0]), *odd]
    docs = spark.createDataFrame([(*r, "x", 1) for r in rows], "vec_id long, embedding array<double>, document string, cluster int")
    found, centroids = clustering.clusters(docs, count=4, width=2)
    usable = [r for r in rows[:12] if r[0] is not None]
    assert sorted(str(r.document.vec_id) for r in found.collect()) == sorted(str(i) for i, _ in rows[:12])
    assert len(centroids) == 4
    few, centroids = clustering.clusters(docs.where("vec_id < 2"), count=4, width=2)
    assert len(centroids) == 2 and [r.distance for r in few.collect()] == [0, 0]
    expected, _ = plain_clusters(usable, count=4, width=2)
    found, _ = clustering.clusters(docs.where("vec_id is not null"), count=4, width=2)
    assert sorted((r.document.vec_id, r.distance, r.cluster) for r in found.collect()) == sorted(expected)
    assert clustering.clusters(docs.limit(0), width=2)[0].count() == 0
