"""Clusters of embedding vectors around integer centroids.

Vectors are turned into integers, so that assignments, ties and means are exact and the
same on every cluster. Most centroids are ruled out without looking at all components:
vectors and centroids are rotated onto their principal axes once, and the leading
rotated coordinates are stored with the length of what remains. The distance between the
leading parts plus the squared difference of the remaining lengths is never above the
true squared distance. Only centroids whose bound does not exceed the best distance found
are compared in full, in integers.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vulnlake.llm.columns import scan, totals
from vulnlake.session import Scratch

SCALE, LEADING = 256, 12
LIMIT = 2**27
FAR = np.iinfo(np.int64).max


def integer_vectors(column: pa.Array, dims: int) -> tuple[np.ndarray, np.ndarray]:
    """Which rows hold ``dims`` finite numbers, and those rows as integers floor(256 x)."""
    whole = pa.compute.equal(pa.compute.list_value_length(column), dims).fill_null(False)
    values = column.filter(whole).flatten().cast(pa.float64()).to_numpy(zero_copy_only=False).reshape(-1, dims)
    finite = np.isfinite(values).all(axis=1)
    kept = whole.to_numpy(zero_copy_only=False).copy()
    kept[kept] = finite
    return kept, np.clip(np.floor(SCALE * values[finite]), -LIMIT, LIMIT).astype(np.int64)


class Rotation:
    """Principal axes, from the sums of all components and of their products."""

    def __init__(self, moments: np.ndarray):
        count = max(moments[-1, -1], 1.0)
        self.mean = moments[-1, :-1] / count
        self.axes = np.linalg.eigh(moments[:-1, :-1] / count - np.outer(self.mean, self.mean))[1][:, ::-1]

    def __call__(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Leading coordinates of each vector and the length of the rest."""
        turned = (vectors - self.mean) @ self.axes
        return turned[:, :LEADING], np.linalg.norm(turned[:, LEADING:], axis=1)


def nearest(vectors: np.ndarray, lead: np.ndarray, rest: np.ndarray, centres: np.ndarray, rotation: Rotation) -> tuple[np.ndarray, np.ndarray]:
    """Number of the nearest centroid of each vector (ties: the smaller number) and the squared distance."""
    own_lead, own_rest = rotation(centres)
    size, own_size = (lead**2).sum(1) + rest**2, (own_lead**2).sum(1) + own_rest**2
    bound = (lead**2).sum(1)[:, None] + (own_lead**2).sum(1) - 2 * lead @ own_lead.T + (rest[:, None] - own_rest)**2
    bound -= 1e-9 * (size[:, None] + own_size) + 1e-6
    likely = bound.argmin(1)
    best = ((vectors - centres[likely])**2).sum(1)
    row, number = np.nonzero(bound <= best[:, None])
    distance = np.full(bound.shape, FAR)
    distance[row, number] = ((vectors[row] - centres[number])**2).sum(1)
    chosen = distance.argmin(1)
    return chosen, distance[np.arange(len(chosen)), chosen]


def cluster_vectors(vectors: DataFrame, clusters: int = 40, rounds: int = 5, dims: int = 64, seed: int = 2) -> DataFrame:
    """Cluster the rows of ``vectors`` (vec_id, embedding) that hold ``dims`` finite components.

    Other rows give no row: a null embedding, another length, a null or non-finite component.
    The first centroids are the vectors whose ids have the smallest hashes; with fewer vectors
    there are fewer centroids. A centroid without vectors stays where it is. A null vec_id counts
    as an empty text, and repeated rows count each time. Components beyond 2**27 in integers count
    as 2**27. Returns vec_id, cluster, distance (squared), cluster_inertia, inertia and
    centroid_sha256, a digest of the cluster's final centroid.
    """
    spark, scratch = vectors.sparkSession, Scratch(vectors.sparkSession, "clusters")
    source = vectors.select("vec_id", "embedding")

    def moments(batch):
        ints = integer_vectors(batch.column("embedding"), dims)[1].astype(float)
        ints = np.hstack([ints, np.ones((len(ints), 1))])
        return ints.T @ ints

    sums = totals(source, moments, "double")
    rotation = Rotation(np.array([sums.get(i, 0.0) for i in range((dims + 1)**2)]).reshape(dims + 1, dims + 1))

    def prepare(batches):
        for batch in batches:
            kept, ints = integer_vectors(batch.column("embedding"), dims)
            lead, rest = rotation(ints)
            lists = [pa.FixedSizeListArray.from_arrays(pa.array(x.ravel()), x.shape[1]).cast(pa.list_(t)) for x, t in ((ints.astype(np.int32), pa.int32()), (lead, pa.float64()))]
            yield pa.RecordBatch.from_arrays([batch.column("vec_id").filter(pa.array(kept)).cast(pa.int64()), *lists, pa.array(rest)], names=["vec_id", "vector", "lead", "rest"])

    points = scratch.save("points", source.mapInArrow(prepare, "vec_id long, vector array<int>, lead array<double>, rest double"))
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))).cast("binary"), 256)
    centres = np.array([r[0] for r in points.orderBy(order, "vector").select("vector").limit(clusters).collect()], np.int64).reshape(-1, dims)

    def assign(batch, centres):
        flat = lambda name: batch.column(name).flatten().to_numpy().reshape(len(batch), -1)
        ints = flat("vector").astype(np.int64)
        return ints, *nearest(ints, flat("lead"), batch.column("rest").to_numpy(), centres, rotation)

    for _ in range(rounds if len(centres) else 0):
        def gather(batch, centres=centres):
            total = np.zeros((len(centres), dims + 1), np.int64)
            if len(batch):
                ints, chosen, _ = assign(batch, centres)
                np.add.at(total, chosen, np.hstack([ints, np.ones((len(ints), 1), np.int64)]))
            return total
        sums = totals(points, gather, "long")
        sums = np.array([sums.get(i, 0) for i in range(centres.size + len(centres))], np.int64).reshape(len(centres), dims + 1)
        filled = sums[:, -1] > 0
        centres = centres.copy()
        centres[filled] = sums[filled, :-1] // sums[filled, -1:]

    def place(batches):
        for batch in batches:
            if len(batch):
                _, chosen, distance = assign(batch, centres)
                yield pa.RecordBatch.from_arrays([batch.column("vec_id"), pa.array(chosen.astype(np.int32)), pa.array(distance)], names=["vec_id", "cluster", "distance"])

    placed = scratch.save("placed", points.mapInArrow(place, "vec_id long, cluster int, distance long"))
    scratch.drop("points")
    inertia = {r[0]: int(r[1]) for r in placed.groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(38,0)"))).collect()}
    digest = lambda number: hashlib.sha256(",".join(map(str, centres[number])).encode()).hexdigest()
    facts = spark.createDataFrame([(c, total, sum(inertia.values()), digest(c)) for c, total in inertia.items()],
                                  "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return placed.join(F.broadcast(facts), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster of every stored embedding."""
    return cluster_vectors(scan(spark, data_dir, "embeddings"))
