"""Clusters on approximated vectors, against k-means that computes every distance."""

from __future__ import annotations

from hashlib import sha256

import numpy as np

from feedkit.llm import clustering


def test_clusters_equal_plain_k_means(spark):
    rng = np.random.default_rng(2)
    vectors = np.round(rng.normal(rng.integers(0, 3, (400, 1)), 0.4, (400, 6)), 2)
    vectors[50:90] = vectors[50]  # a group of copies
    vectors[7, 0] = 1e9
    rows = [(i, v.tolist(), "x") for i, v in enumerate(vectors)]
    odd = [(900, None, "x"), (901, [], "x"), (902, [1.0] * 5, "x"), (903, [1.0] * 5 + [None], "x"), (904, [float("nan")] * 6, "x"), (905, [float("-inf")] * 6, "x")]
    df = spark.createDataFrame([*rows, rows[3], (None, rows[4][1], "x"), *odd], "vec_id long, embedding array<double>, cluster string")
    points = np.clip(np.floor(16 * vectors[[*range(400), 3, 4]]), -(1 << 27), 1 << 27).astype(np.int64)
    centroids = points[sorted(range(400), key=lambda i: sha256(f"3:{i}".encode()).hexdigest())[:5]]
    nearest = lambda: ((points[:, None] - centroids) ** 2).sum(axis=2)
    for _ in range(4):
        own = nearest().argmin(axis=1)
        centroids = np.stack([points[own == c].sum(axis=0) // max(1, (own == c).sum()) if (own == c).any() else centroids[c] for c in range(5)])
    away, own = nearest().min(axis=1), nearest().argmin(axis=1)
    ids = [*range(400), 3, -1]
    want = sorted((ids[i], int(own[i]), int(away[i]), int(away[own == own[i]].sum()), int(away.sum()), centroids[own[i]].tolist()) for i in range(len(ids)))
    found = clustering.k_means(df, size=6, clusters=5, rounds=4, scale=16).na.fill(-1, ["vec_id"]).collect()
    assert sorted(tuple(r) for r in found) == want
    assert clustering.k_means(df.limit(0), size=6).count() == 0


def test_cells_settle_most_vectors_and_never_wrongly():
    rng = np.random.default_rng(4)
    points = rng.integers(-500, 500, (3000, 16))
    cells, centroids = clustering.Cells(points[:500]), points[:6]
    found = cells.judge(centroids)(cells.of(points))
    settled = found >= 0
    assert settled.mean() > 0.5
    assert (found[settled] == clustering.squared_distances(points, centroids).argmin(axis=1)[settled]).all()
