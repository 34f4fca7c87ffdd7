import hashlib
import math

import numpy as np

from vulnlake.llm.centroids import cluster_vectors

SCHEMA = "vec_id long, embedding array<float>, cluster string"


def by_hand(rows, clusters, rounds, dims):
    """Plain clustering in Python integers."""
    kept = [(i, [math.floor(256 * x) for x in v]) for i, v in rows
            if v is not None and len(v) == dims and all(x is not None and math.isfinite(x) for x in v)]
    first = sorted(kept, key=lambda r: hashlib.sha256(f"2:{r[0]}".encode()).hexdigest())
    centres = [v for _, v in first[:clusters]]

    def place(v):
        return min((sum((a - b)**2 for a, b in zip(v, c)), n) for n, c in enumerate(centres))

    for _ in range(rounds):
        groups = {}
        for _, v in kept:
            groups.setdefault(place(v)[1], []).append(v)
        for n, members in groups.items():
            centres[n] = [sum(c) // len(members) for c in zip(*members)]
    placed = [(i, *place(v)[::-1]) for i, v in kept]
    whole = sum(d for _, _, d in placed)
    digest = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centres]
    return sorted((i, n, d, sum(e for _, m, e in placed if m == n), whole, digest[n]) for i, n, d in placed)


def test_clusters_equal_plain_clustering(spark):
    wave = [[math.sin(i * j) + (i % 3) for j in range(1, 5)] for i in range(300)]
    same = [[0.5, 0.25, -0.125, 1.0]] * 50
    odd = [None, [1.0], [1.0, None, 1.0, 1.0], [float("nan"), 0.0, 0.0, 0.0], [float("inf"), 0.0, 0.0, 0.0], []]
    rows = list(enumerate(wave + same + odd))
    rows = [(i, v and [x if x is None else float(np.float32(x)) for x in v]) for i, v in rows]
    table = spark.createDataFrame([(*r, "taken") for r in rows], SCHEMA).repartition(3)
    found = cluster_vectors(table, clusters=7, rounds=3, dims=4)
    assert sorted(tuple(r) for r in found.collect()) == by_hand(rows, 7, 3, 4)


def test_few_and_no_vectors(spark):
    table = spark.createDataFrame([(1, [1.0, 2.0], ""), (None, [3.0, 4.0], ""), (None, [3.0, 4.0], "")], SCHEMA)
    found = cluster_vectors(table, dims=2).collect()
    assert len(found) == 3 and all(r.distance == 0 for r in found)
    assert cluster_vectors(table.limit(0), dims=2).count() == 0
    assert cluster_vectors(table, dims=5).count() == 0
