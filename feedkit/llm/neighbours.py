"""Approximate nearest neighbours with balanced posting lists.

The largest cell of a sample is halved again and again at the median, along the
line between two cluster centres, which keeps the cells' sizes alike; their
means are the centroids.  Every vector is listed under its nearest centroid, and
a vector near a border also under others almost as near.  A query reads all
lists whose centroids are at most a given factor farther than the nearest,
however many these are; the factor is the least that finds enough of the sample's
own neighbours.  Both find centroids by a greedy search of a neighbourhood graph
that fits in memory.
Lists and the queries that read them meet in blocks of bounded size, however
many vectors are alike.
"""

from __future__ import annotations

import heapq
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import count

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window
from pyspark.sql import functions as F

from feedkit.llm.arrays import each_group, whole_groups
from feedkit.llm.frames import blocked, saved
from feedkit.session import ship_package

#: Vectors that the centroids are fitted on at most, and the least of them in a cell.  Their ratio limits the
#: number of lists; beyond a million vectors, lists grow longer instead, and are read in more blocks.
SAMPLE_ROWS, CELL_ROWS = 20_000, 8
#: Vectors that a list should hold.
LIST_ROWS = 400
#: Lists that hold a vector at most, and how much farther than the nearest their centroids may be.
COPIES, COPY_FACTOR = 4, 1.1
#: Breadth of the graph search for a vector's own lists.
BREADTH = 12
#: Share of neighbours within the sample that the lists read have to hold, and the queries it is measured with.
RECALL, TRIALS = 0.97, 200
BLOCK = 2048
#: Neighbours that a task holds at most before it passes the best on.
HELD = 1_000_000


def squares(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Squared distances of all rows of ``a`` to all rows of ``b``."""
    return np.maximum((a * a).sum(axis=1)[:, None] + (b * b).sum(axis=1) - 2 * a @ b.T, 0)


def balanced_cells(sample: np.ndarray, cells: int) -> np.ndarray:
    """Means of ``cells`` cells of like size, or of fewer if the sample is small."""
    # The running number settles ties, so that arrays are never compared.
    rng, number = np.random.default_rng(3), count()
    parts = [(-len(sample), next(number), sample)]
    while len(parts) < cells and -parts[0][0] >= 2 * CELL_ROWS:
        part = heapq.heappop(parts)[2]
        centres = part[rng.choice(len(part), 2, replace=False)]
        for _ in range(8):
            near = squares(part, centres).argmin(axis=1)
            if near.min() == near.max():
                break
            centres = np.stack([part[near == k].mean(axis=0) for k in (0, 1)])
        order = np.argsort(part @ (centres[1] - centres[0]), kind="stable")
        for half in (part[order[: len(part) // 2]], part[order[len(part) // 2 :]]):
            heapq.heappush(parts, (-len(half), next(number), half))
    return np.stack([p.mean(axis=0) for *_, p in parts])


@dataclass(frozen=True)
class Centroids:
    points: np.ndarray
    links: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, cells: int, near: int = 16, far: int = 8) -> Centroids:
        """Link each centroid to its nearest ones, and to some at random, so that the graph hangs together."""
        points = balanced_cells(sample, cells)
        nearest = np.concatenate([np.argsort(squares(points[i : i + 512], points), axis=1)[:, : near + 1] for i in range(0, len(points), 512)])
        return cls(points, np.concatenate([nearest, np.random.default_rng(5).integers(0, len(points), (len(points), far))], axis=1))

    def search(self, vectors: np.ndarray, breadth: int) -> tuple[np.ndarray, np.ndarray]:
        """Centroids near each vector and their distances, nearest first; -1 and infinity fill up.

        All vectors walk the graph side by side.  Each turn follows the links of
        the nearest centroid that it hasn't followed yet, and keeps the
        ``breadth`` nearest met so far, until all of these are followed.
        """
        n, breadth = len(vectors), min(breadth, len(self.points))
        row = np.arange(n)
        near = np.full((n, breadth), -1)
        distance = np.full((n, breadth), np.inf)
        near[:, 0] = 0
        distance[:, 0] = ((vectors - self.points[0]) ** 2).sum(axis=1)
        met, followed = np.zeros((n, len(self.points)), bool), np.zeros((n, len(self.points)), bool)
        met[:, 0] = True
        while len(row):
            open_ = np.where((near[row] >= 0) & ~followed[row[:, None], near[row]], distance[row], np.inf)
            best = open_.argmin(axis=1)
            going = np.isfinite(open_[np.arange(len(row)), best])
            row, best = row[going], best[going]
            at = near[row, best]
            followed[row, at] = True
            links = self.links[at]
            away = ((self.points[links] - vectors[row][:, None]) ** 2).sum(axis=2)
            order = np.argsort(links, axis=1)
            again = np.zeros(links.shape, bool)
            again[np.arange(len(row))[:, None], order[:, 1:]] = np.diff(np.take_along_axis(links, order, axis=1), axis=1) == 0
            away[again | met[row[:, None], links]] = np.inf
            met[row[:, None], links] = True
            ids, all_ = np.concatenate([near[row], links], axis=1), np.concatenate([distance[row], away], axis=1)
            order = np.argsort(all_, axis=1, kind="stable")[:, :breadth]
            distance[row] = np.take_along_axis(all_, order, axis=1)
            near[row] = np.where(np.isfinite(distance[row]), np.take_along_axis(ids, order, axis=1), -1)
        return near, np.sqrt(distance)

    def lists(self, vectors: np.ndarray, factor: float, most: int) -> tuple[np.ndarray, np.ndarray]:
        """Index of the vector and list, for up to ``most`` lists within ``factor`` of the nearest."""
        near, distance = self.search(vectors, BREADTH)
        listed = (near >= 0) & (distance <= factor * distance[:, :1] + 1e-12) & (np.arange(near.shape[1]) < most)
        which, place = np.nonzero(listed)
        return which, near[which, place]

    def within(self, vectors: np.ndarray, factor: float) -> tuple[np.ndarray, np.ndarray]:
        """Index of the vector and list, for all lists within ``factor`` of the nearest.

        The search grows broader until it has passed the factor.
        """
        found, open_, breadth = [], np.arange(len(vectors)), 4 * BREADTH
        while len(open_):
            near, distance = self.search(vectors[open_], breadth)
            limit = factor * distance[:, 0] + 1e-12
            passed = (distance[:, -1] > limit) | (breadth >= len(self.points))
            which, place = np.nonzero((distance <= limit[:, None]) & (near >= 0) & passed[:, None])
            found.append((open_[which], near[which, place]))
            open_, breadth = open_[~passed], 4 * breadth
        return tuple(map(np.concatenate, zip(*found, strict=True))) if found else (np.zeros(0, int), np.zeros(0, int))

    def read_factor(self, sample: np.ndarray, k: int, recall: float) -> float:
        """The least factor with which queries from the sample find a share ``recall`` of their neighbours in it.

        With more vectors than the sample holds, neighbours lie nearer and are easier to find.
        """
        asked = sample[:: max(1, len(sample) // TRIALS)]
        to_lists = np.sqrt(squares(asked, self.points))
        which, lists = self.lists(sample, COPY_FACTOR, COPIES)
        first = np.searchsorted(which, np.arange(len(sample)))
        needed = []
        for q, away in zip(asked, to_lists, strict=True):
            distance = squares(q[None], sample)[0]
            near = np.argsort(distance, kind="stable")[: k + 1]
            ratio = away[lists] / max(away.min(), 1e-12)
            needed.append(np.minimum.reduceat(ratio, first)[near[distance[near] > 0]])
        needed = np.concatenate(needed)
        return float(np.quantile(needed, recall, method="higher")) if len(needed) else 1.0


def nearest(group: pd.DataFrame, k: int) -> pd.DataFrame | None:
    """The k nearest listed vectors of each query of a block, by exact distance and then id."""
    left = group["left"].to_numpy(bool)
    if not left.any() or left.all():
        return None
    ids = group["id"].to_numpy()
    vectors = np.frombuffer(b"".join(group["vector"]), np.float64).reshape(len(group), -1)
    (a, b), (va, vb), found = (ids[left], ids[~left]), (vectors[left], vectors[~left]), []
    for i in range(0, len(a), 256):
        rough = squares(va[i : i + 256], vb)
        # Rounding of the fast formula must not drop a vector that belongs here.
        slack = 1e-9 * ((va[i : i + 256] ** 2).sum(axis=1) + (vb**2).sum(axis=1).max())
        rough[a[i : i + 256, None] == b] = np.inf
        last = np.partition(rough, min(k, len(b)) - 1, axis=1)[:, min(k, len(b)) - 1]
        for q in range(len(rough)):
            near = np.flatnonzero((rough[q] <= last[q] + slack[q]) & np.isfinite(rough[q]))
            score = np.sqrt(((vb[near] - va[i + q]) ** 2).sum(axis=1))
            order = np.lexsort((b[near], score))[:k]
            found.append(pd.DataFrame({"query_id": a[i + q], "vec_id": b[near][order], "score": score[order]}))
    return pd.concat(found)


def best(found: list[pd.DataFrame], k: int) -> pd.DataFrame:
    """The k nearest vectors of each query; a vector that several lists hold counts once."""
    every = pd.concat(found).drop_duplicates(["query_id", "vec_id"]).sort_values(["query_id", "score", "vec_id"])
    return every.groupby("query_id").head(k)


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 10, recall: float = RECALL) -> DataFrame:
    """The ``k`` nearest vectors found for each query: query_id, rank, vec_id, score (Euclidean distance).

    Both tables have the columns vec_id and embedding.  A query is not its own
    neighbour, and equal distances rank by vec_id.  Rows without an id, and
    vectors that are null, empty, zero or hold a null or non-finite component
    take no part; neither do those of another length than most.  Rows that
    repeat an id and vector count once.  Without vectors the result is empty.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    value = F.col("embedding").cast("array<double>")
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = lambda df: df.select(F.col("vec_id").cast("long").alias("id"), value.alias("vector")).where("id is not null and size(vector) > 0").where(finite & F.exists("vector", lambda x: x != 0))
    stored, asked = usable(vectors), usable(queries)
    sizes = stored.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").first()
    if sizes is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    size, n = sizes
    stored, asked = (df.where(F.size("vector") == size) for df in (stored, asked))
    sample = stored.orderBy(F.xxhash64("id"), "id").limit(SAMPLE_ROWS).select("vector").toArrow().column("vector").combine_chunks()
    sample = sample.flatten().to_numpy().reshape(-1, size)
    centroids = Centroids.fit(sample, -(-n // LIST_ROWS))
    factor = centroids.read_factor(sample, k, recall)

    def listed(df: DataFrame, choose: Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]]) -> DataFrame:
        def run(batches):
            for batch in batches:
                if len(batch):
                    points = np.stack(batch["vector"].to_numpy())
                    which, lists = choose(points)
                    yield pd.DataFrame({"list": lists, "id": batch["id"].to_numpy()[which], "vector": [points[i].tobytes() for i in which]})

        return saved(df.mapInPandas(run, "list long, id long, vector binary"))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: list[pd.DataFrame] = []
        for whole in whole_groups(batches, ["list", "left_block", "right_block"]):
            held += each_group(whole, ["list", "left_block", "right_block"], lambda g: nearest(g, k))
            if sum(map(len, held)) > HELD // 2:
                held = [best(held, k)]
                if len(held[0]) > HELD // 4:
                    yield held.pop()
        if held:
            yield best(held, k)

    met = blocked(listed(asked, lambda v: centroids.within(v, factor)), listed(stored, lambda v: centroids.lists(v, COPY_FACTOR, COPIES)), "list", BLOCK)
    found = met.mapInPandas(run, "query_id long, vec_id long, score double").groupBy("query_id", "vec_id").agg(F.min("score").alias("score"))
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def search_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 10 nearest vectors of every hundredth one."""
    vectors = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    return nearest_neighbours(vectors, vectors.where("vec_id % 100 = 0"))
