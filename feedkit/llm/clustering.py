"""Exact k-means on a VA-file: vectors approximated by one byte per component.

Two tables hold the vectors: the full ones, bucketed by row, and a small one of
approximations, where each component is only known to lie in one of 256 cells.
A round reads the approximations.  Lookup tables give an interval for how much
farther every centroid is than the likeliest one; where no interval reaches
zero, the vector is settled.  Full vectors are fetched only where intervals
overlap, or where a vector changes its cluster and so the clusters' sums.  The
result is the same as if every distance had been computed.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedkit.llm.frames import saved
from feedkit.session import ship_package

#: Vectors that the cells' borders are fitted on at most; the borders change what is fetched, never the result.
SAMPLE_ROWS = 4096
CELLS = 256
#: Scaled components are held to this size, so that squared distances fit into 64 bits.
LARGEST = 1 << 27
#: Bytes of full vectors in a bucket.
BUCKET_BYTES = 64 << 20
ROWS = 2048


def matrix(column: pa.Array, size: int, dtype: str) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), dtype).reshape(len(column), size)


def by_rows(compute: Callable[[np.ndarray], np.ndarray], points: np.ndarray) -> np.ndarray:
    """Apply a function to blocks of rows, so that what it needs in between stays small."""
    return np.concatenate([compute(points[i : i + ROWS]) for i in range(0, len(points), ROWS)])


def squared_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return ((points.astype(np.int64)[:, None] - centroids) ** 2).sum(axis=2)


class Cells:
    """Borders of each component's cells; the outermost cells hold all that lies beyond the sample."""

    def __init__(self, sample: np.ndarray):
        inner = np.quantile(sample, np.linspace(0, 1, CELLS - 1), axis=0, method="lower").astype(np.int64)
        inner[-1] += 1
        outer = np.full((1, sample.shape[1]), LARGEST)
        #: Cell i of a component holds the values from border i to below border i + 1.
        self.borders = np.concatenate([-outer, inner, outer + 1])

    def of(self, points: np.ndarray) -> np.ndarray:
        columns = [np.searchsorted(self.borders[1:-1, j], points[:, j], side="right") for j in range(points.shape[1])]
        return np.stack(columns, axis=1).astype(np.uint8)

    def judge(self, centroids: np.ndarray) -> Callable[[np.ndarray], np.ndarray]:
        """A function from vectors' cells to their nearest centroid, or -1 where the cells leave it open."""
        low, high = self.borders[:-1], self.borders[1:] - 1
        place = np.arange(low.shape[1]) * CELLS
        flat = lambda table: np.ascontiguousarray(table.T).reshape(-1)
        middle = [flat(((low + high) / 2 - c) ** 2) for c in centroids]

        def lead(a: np.ndarray, b: np.ndarray) -> np.ndarray:
            """The most by which a vector in a cell can be farther from a than from b, which one of the cell's ends attains."""
            return flat(np.maximum(*((x - a) ** 2 - (x - b) ** 2 for x in (low, high))))

        leads = [[lead(a, b) for b in centroids] for a in centroids]

        def nearest(cells: np.ndarray) -> np.ndarray:
            at = cells + place
            likely = np.stack([m[at].sum(axis=1) for m in middle]).argmin(axis=0)
            for a in range(len(centroids)):
                own = np.flatnonzero(likely == a)
                open_ = np.zeros(len(own), bool)
                for b in range(len(centroids)):
                    if b != a and len(own):
                        # Equal distances go to the smaller number.
                        open_ |= leads[a][b][at[own]].sum(axis=1) >= (1 if a < b else 0)
                likely[own[open_]] = -1
            return likely

        return lambda cells: by_rows(nearest, cells)


def integer_vectors(vectors: DataFrame, size: int, scale: int) -> DataFrame:
    """Usable vectors with integer components, floor(scale * x): row, vec_id, vector (32-bit integers)."""
    value = F.col("embedding").cast("array<double>")
    finite = F.forall("value", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), value.alias("value")).where(F.size("value") == size).where(finite)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                values = batch.column("value").flatten().to_numpy(zero_copy_only=False).reshape(-1, size)
                whole = np.clip(np.floor(scale * values), -LARGEST, LARGEST).astype("<i4")
                yield pa.RecordBatch.from_arrays([batch.column("vec_id"), pa.array([w.tobytes() for w in whole], pa.binary())], names=["vec_id", "vector"])

    return usable.mapInArrow(run, "vec_id long, vector binary").withColumn("row", F.monotonically_increasing_id())


def cluster_sums(moved: DataFrame, size: int, clusters: int) -> tuple[np.ndarray, np.ndarray]:
    """How the clusters' sums and counts change by the vectors that moved."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((clusters, size + 1), np.int64)
        for batch in batches:
            if batch.num_rows:
                points = np.append(matrix(batch.column("vector"), size, "<i4").astype(np.int64), np.ones((batch.num_rows, 1), np.int64), axis=1)
                for name, sign in (("cluster", 1), ("before", -1)):
                    cluster = batch.column(name).to_numpy()
                    for c in np.unique(cluster[cluster >= 0]):
                        total[c] += sign * points[cluster == c].sum(axis=0)
        c, place = np.nonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(c), pa.array(place), pa.array(total[c, place])], names=["cluster", "place", "total"])

    out = np.zeros((clusters, size + 1), np.int64)
    for r in moved.mapInArrow(run, "cluster long, place long, total long").groupBy("cluster", "place").agg(F.sum("total").alias("total")).collect():
        out[r["cluster"], r["place"]] = r["total"]
    return out[:, :-1], out[:, -1]


def refined(vectors: DataFrame, centroids: np.ndarray, rounds: int) -> np.ndarray:
    """The centroids after some rounds: assign every vector to the nearest, then move each centroid to the floor of its vectors' mean."""
    k, size = centroids.shape
    sample = vectors.orderBy(F.xxhash64("row"), "row").limit(SAMPLE_ROWS).select("vector").toArrow().column("vector").combine_chunks()
    borders = Cells(matrix(sample, size, "<i4"))

    def approximate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                cells = borders.of(matrix(batch.column("vector"), size, "<i4"))
                yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array([c.tobytes() for c in cells], pa.binary())], names=["row", "cells"])

    state = vectors.select("row", "vector").mapInArrow(approximate, "row long, cells binary").withColumn("cluster", F.lit(-1))
    sums, counts = np.zeros((k, size), np.int64), np.zeros(k, np.int64)
    for _ in range(rounds):
        judge = borders.judge(centroids)

        def judged(batches: Iterator[pa.RecordBatch], judge=judge) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                if batch.num_rows:
                    found = pa.array(judge(matrix(batch.column("cells"), size, "u1")), pa.int32())
                    yield pa.RecordBatch.from_arrays([*batch.columns, found], names=["row", "cells", "before", "cluster"])

        def settled(batches: Iterator[pa.RecordBatch], centroids=centroids) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                if batch.num_rows:
                    points = matrix(batch.column("vector"), size, "<i4")
                    found = by_rows(lambda p: squared_distances(p, centroids).argmin(axis=1), points)
                    stayed = pa.array(found == batch.column("before").to_numpy())
                    vector = pc.if_else(stayed, pa.scalar(None, pa.binary()), batch.column("vector"))
                    yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(found, pa.int32()), vector], names=["row", "cells", "before", "cluster", "vector"])

        now = saved(state.mapInArrow(judged, "row long, cells binary, before int, cluster int"))
        fetched = now.where("cluster < 0 or cluster <> before").drop("cluster").join(vectors.select("row", "vector"), "row")
        fetched = saved(fetched.mapInArrow(settled, "row long, cells binary, before int, cluster int, vector binary"))
        more, members = cluster_sums(fetched.where("vector is not null").select("before", "cluster", "vector"), size, k)
        if not more.any() and not members.any() and fetched.where("vector is not null").isEmpty():
            break  # nothing moved, so nothing will
        sums, counts = sums + more, counts + members
        centroids = np.where(counts[:, None] > 0, sums // np.maximum(counts, 1)[:, None], centroids)
        state = now.where("cluster >= 0 and cluster = before").select("row", "cells", "cluster").unionByName(fetched.select("row", "cells", "cluster"))
    return centroids


def k_means(vectors: DataFrame, size: int = 64, clusters: int = 8, rounds: int = 10, scale: int = 1024, seed: int = 3) -> DataFrame:
    """Clusters of vectors in integer arithmetic: vec_id, cluster, distance, cluster_inertia, inertia, centroid (components).

    Components x become floor(scale * x).  The first centroids are the vectors
    whose ids have the smallest SHA-256 after the seed.  Only vectors of
    ``size`` components, none null or non-finite, take part; rows that repeat
    count each time.  Rows without an id take part, but start no cluster.
    Scaled components beyond 2^27 count as 2^27.  With fewer usable vectors
    than clusters there are fewer clusters, with none the result is empty.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    schema = "vec_id long, cluster int, distance long, cluster_inertia long, inertia long, centroid array<long>"
    stored = saved(integer_vectors(vectors, size, scale))
    place = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = stored.where("vec_id is not null").orderBy(place, "vec_id", "row").limit(clusters).collect()
    if not first:
        return spark.createDataFrame([], schema)
    centroids = np.stack([np.frombuffer(r["vector"], "<i4") for r in first]).astype(np.int64)

    # Bucketed by row, the full vectors stay where they are when a round fetches some of them.
    table = f"vectors_{uuid.uuid4().hex}"
    buckets = max(spark.sparkContext.defaultParallelism, -(-stored.count() * size * 4 // BUCKET_BYTES))
    stored.write.bucketBy(buckets, "row").sortBy("row").saveAsTable(table)
    try:
        centroids = refined(spark.table(table), centroids, rounds)
    finally:
        spark.sql(f"DROP TABLE {table}")

    def assigned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                away = by_rows(lambda p: squared_distances(p, centroids), matrix(batch.column("vector"), size, "<i4"))
                columns = [batch.column("vec_id"), pa.array(away.argmin(axis=1), pa.int32()), pa.array(away.min(axis=1))]
                yield pa.RecordBatch.from_arrays(columns, names=["vec_id", "cluster", "distance"])

    found = saved(stored.select("vec_id", "vector").mapInArrow(assigned, "vec_id long, cluster int, distance long"))
    inertia = {r["cluster"]: r["total"] for r in found.groupBy("cluster").agg(F.sum("distance").alias("total")).collect()}
    rows = [(c, total, sum(inertia.values()), centroids[c].tolist()) for c, total in inertia.items()]
    about = spark.createDataFrame(rows, "cluster int, cluster_inertia long, inertia long, centroid array<long>")
    return found.join(F.broadcast(about), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid")


def cluster_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eight clusters of the embeddings, each centroid given by its digest."""
    found = k_means(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
    digest = F.sha2(F.array_join(F.col("centroid").cast("array<string>"), ","), 256)
    return found.withColumn("centroid_sha256", digest).drop("centroid")
