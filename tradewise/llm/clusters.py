"""k-means on integer vectors with Shallot search.

Every vector remembers its nearest and second-nearest centroid, an upper bound of its
distance to the first, and a lower bound of its distance to all others. Bounds move with
the centroids. While they stay apart, the vector keeps its cluster and nothing is computed.
Otherwise the search starts from the closer of the two remembered centroids and goes
through that one's neighbours by distance. It ends at the edge of a ball that shrinks
whenever a closer second centroid turns up. Survivors are compared by integer distances, so
rounding never decides.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradewise.llm.texts import read_table, stored
from tradewise.llm.vectors import as_integers, is_whole, matrix

# Bounds are floating-point numbers; they count only if they differ by more than rounding.
SLACK = 1 + 1e-9
# Larger components would overflow a squared distance.
LARGEST = 1 << 26
STATE = "cluster int, second int, upper double, lower double, distance long"


@dataclass
class Centroids:
    """Centroids, each one's neighbours by distance, and how far each moved since the last round."""

    points: np.ndarray
    moved: np.ndarray

    def __post_init__(self):
        apart = np.sqrt(((self.points[:, None] - self.points) ** 2).sum(axis=2))
        np.fill_diagonal(apart, -1)  # each centroid comes first in its own row, before equal ones
        self.order = np.argsort(apart, axis=1, kind="stable")
        self.apart = np.take_along_axis(apart, self.order, axis=1)
        rest = np.tile(self.moved, (len(self.moved), 1))
        np.fill_diagonal(rest, 0)
        self.others_moved = rest.max(axis=1)

    def distance(self, vectors: np.ndarray, number: np.ndarray) -> np.ndarray:
        return ((vectors - self.points[number]) ** 2).sum(axis=1)


def search(vectors: np.ndarray, start: np.ndarray, other: np.ndarray,
           centroids: Centroids) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The two nearest centroids of each vector and their squared distances; ties go to smaller numbers."""
    best, second = centroids.distance(vectors, start), centroids.distance(vectors, other)
    swap = (second < best) | ((second == best) & (other < start))
    first, other = np.where(swap, other, start), np.where(swap, start, other)
    best, second = np.where(swap, second, best), np.where(swap, best, second)
    center, remembered, radius = first, other, np.sqrt(best)
    first, other = first.copy(), other.copy()
    live = np.arange(len(vectors))
    for k in range(1, len(centroids.points)):
        live = live[centroids.apart[center[live], k] <= (radius[live] + np.sqrt(second[live])) * SLACK]
        number = centroids.order[center[live], k]
        new = number != remembered[live]
        at, number = live[new], number[new]
        found = centroids.distance(vectors[at], number)
        nearest = (found < best[at]) | ((found == best[at]) & (number < first[at]))
        closer = ~nearest & ((found < second[at]) | ((found == second[at]) & (number < other[at])))
        lead, runner = at[nearest], at[closer]
        other[lead], second[lead] = first[lead], best[lead]
        first[lead], best[lead] = number[nearest], found[nearest]
        other[runner], second[runner] = number[closer], found[closer]
    return first, other, best, second


def assigned(vectors: DataFrame, centroids: Centroids) -> DataFrame:
    """Move the bounds of all vectors and search again where they no longer decide."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = matrix(batch["vector"])
            if np.abs(points).max(initial=0) > LARGEST:
                raise ValueError(f"a vector component exceeds {LARGEST} after scaling")
            cluster, second, upper, lower = (batch[c].to_numpy().copy() for c in
                                             ("cluster", "second", "upper", "lower"))
            upper += centroids.moved[cluster]
            lower -= centroids.others_moved[cluster]
            gap = centroids.apart[cluster, min(1, len(centroids.points) - 1)] / 2
            open_ = np.flatnonzero(upper * SLACK >= np.maximum(lower, gap))
            upper[open_] = np.sqrt(centroids.distance(points[open_], cluster[open_]))
            open_ = open_[upper[open_] * SLACK >= np.maximum(lower, gap)[open_]]
            first, other, best, next_ = search(points[open_], cluster[open_], second[open_], centroids)
            cluster[open_], second[open_] = first, other
            upper[open_], lower[open_] = np.sqrt(best), np.sqrt(next_)
            state = [cluster, second, upper, lower, centroids.distance(points, cluster)]
            yield pa.RecordBatch.from_arrays([batch["id"], batch["vector"], *map(pa.array, state)],
                                             ["id", "vector", "cluster", "second", "upper", "lower", "distance"])

    return vectors.select("id", "vector", "cluster", "second", "upper", "lower").mapInArrow(
        run, f"id {vectors.schema['id'].dataType.simpleString()}, vector array<int>, {STATE}")


def clusters(rows: DataFrame, id_col: str, vector_col: str, k: int, rounds: int, width: int,
             seed: str) -> DataFrame:
    """Cluster all vectors of ``width`` finite components around ``k`` centroids.

    Components count as floor(256 * x). The first centroids are the vectors whose ids have
    the smallest SHA-256 of ``seed`` and the id (rows without an id come last). In every
    round each centroid moves to the floor of its vectors' mean; one without vectors stays.
    Returns per vector: its id, ``cluster``, ``distance`` (squared), ``cluster_inertia``,
    ``inertia`` and the cluster's ``centroid``. Repeated rows are vectors of their own. With
    fewer than ``k`` vectors, each starts a cluster; without any, nothing is returned.
    """
    whole = is_whole(F.col(vector_col)) & (F.size(vector_col) == width)
    state = stored(rows.where(whole).select(F.col(id_col).alias("id"), as_integers(F.col(vector_col)).alias("vector"))
                   .selectExpr("*", "0 as cluster", "0 as second", "double('inf') as upper", "0d as lower"), "vectors")
    first = state.orderBy(F.sha2(F.concat(F.lit(seed), F.col("id").cast("string")), 256).asc_nulls_last(),
                          "vector").limit(k).collect()
    if not first:
        return state.selectExpr("id", "cluster", "0L as distance", "0L as cluster_inertia", "0L as inertia",
                                "vector as centroid").withColumnRenamed("id", id_col)
    points = np.array([row.vector for row in first], dtype=np.int64)
    state = state.withColumn("second", F.lit(min(1, len(points) - 1)))
    moved = np.zeros(len(points))
    for _ in range(rounds):
        state = stored(assigned(state, Centroids(points, moved)), "assigned")
        sums = [F.sum(F.get("vector", F.lit(i)).cast("long")) for i in range(width)]
        means = points.copy()
        for row in state.groupBy("cluster").agg(F.count("*").alias("n"), F.array(*sums).alias("sums")).collect():
            means[row.cluster] = [total // row.n for total in row.sums]
        points, moved = means, np.sqrt(((means - points) ** 2).sum(axis=1))
    last = stored(assigned(state, Centroids(points, moved)).select("id", "cluster", "distance"), "clusters")
    spread = {row.cluster: row.total for row in
              last.groupBy("cluster").agg(F.sum("distance").alias("total")).collect()}
    about = rows.sparkSession.createDataFrame(
        [(c, total, sum(spread.values()), points[c].tolist()) for c, total in spread.items()],
        "cluster int, cluster_inertia long, inertia long, centroid array<long>")
    return last.join(F.broadcast(about), "cluster").select(
        F.col("id").alias(id_col), "cluster", "distance", "cluster_inertia", "inertia", "centroid")


def embedding_clusters(spark: SparkSession, base_dir: str) -> DataFrame:
    """Forty clusters of all embeddings with 64 components after five rounds."""
    found = clusters(read_table(spark, base_dir, "embeddings"), "vec_id", "embedding", k=40, rounds=5, width=64,
                     seed="2:")
    digest = F.sha2(F.array_join(F.transform("centroid", lambda x: x.cast("string")), ","), 256)
    return found.withColumn("centroid_sha256", digest).drop("centroid")
