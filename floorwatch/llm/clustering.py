"""Centroid clustering of integer vectors by an incremental distance matrix.

Every vector keeps its exact dot products with all centroids.  When the centroids move, only
the components that changed are multiplied again and added to the kept products, and the
nearest centroid follows from |c|^2 - 2 v.c, as |v|^2 is the same for all centroids.  Late
rounds change few components, so they cost little more than reading the kept products.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from floorwatch.session import pin

#: Rounds between two writes of the kept products.  Rounds in between are cached; a lost
#: executor's part of them is computed again from the last write.
ROUNDS_PER_WRITE = 5

_STATE = "vec_id long, vector array<long>, products array<long>"


def _matrix(rows: pd.Series) -> np.ndarray:
    return np.stack(rows.to_list()).astype(np.int64)


def _moved(state: DataFrame, before: np.ndarray, after: np.ndarray) -> DataFrame:
    """The products after the centroids moved, from those before."""
    changed = [np.flatnonzero(step) for step in after - before]
    steps = [(after - before)[i, parts] for i, parts in enumerate(changed)]

    def update(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                vectors, products = _matrix(batch["vector"]), _matrix(batch["products"])
                for i, parts in enumerate(changed):
                    if len(parts):
                        products[:, i] += vectors[:, parts] @ steps[i]
                yield batch.assign(products=list(products))

    return state.mapInPandas(update, _STATE)


def _nearest(products: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of each row's nearest centroid (the smaller one on ties), and |c|^2 - 2 v.c."""
    costs = (centroids ** 2).sum(axis=1) - 2 * products
    nearest = costs.argmin(axis=1)
    return nearest, costs[np.arange(len(costs)), nearest]


def _means(state: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """The floor of each cluster's mean, its old centroid where it has no vectors.

    Only one sum per cluster and component reaches the driver.
    """

    def partial(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts, sums = np.zeros(len(centroids), np.int64), np.zeros(centroids.shape, np.int64)
        for batch in batches:
            if len(batch):
                nearest, _ = _nearest(_matrix(batch["products"]), centroids)
                counts += np.bincount(nearest, minlength=len(counts))
                np.add.at(sums, nearest, _matrix(batch["vector"]))
        used = np.flatnonzero(counts)
        yield pd.DataFrame({"cluster": used, "n": counts[used], "sums": list(sums[used])})

    parts = state.mapInPandas(partial, "cluster int, n long, sums array<long>")
    means = centroids.copy()
    for cluster, place, n, total in parts.select("cluster", "n", F.posexplode("sums")).groupBy("cluster", "pos").agg(
            F.sum("n"), F.sum("col")).collect():
        means[cluster, place] = total // n
    return means


def _first_centroids(vectors: DataFrame, k: int, seed: int) -> np.ndarray:
    """The k vectors whose seeded hash of the id is smallest; rows without an id come last."""
    drawn = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    rows = vectors.orderBy(drawn.asc_nulls_last(), "vector").limit(k).collect()
    return np.array([r.vector for r in rows], np.int64)


def clustered(vectors: DataFrame, k: int = 8, rounds: int = 10, seed: int = 0) -> DataFrame:
    """vec_id, cluster, distance, centroid: every vector with its nearest of ``k`` centroids.

    ``vectors`` carries ``vec_id`` long and ``vector`` array<long>; other columns are ignored.
    The first centroids are ``k`` vectors drawn by a seeded hash of their ids.  Each round gives
    every vector to its nearest centroid by squared distance (ties: the smaller number) and moves
    each centroid to the floor of its vectors' mean; one without vectors stays.  Distances are
    exact while components stay below 2**26 in size.

    Rows with a null vector, or one whose length differs from the first centroid's, take no part.
    Repeated rows each count.  Fewer vectors than ``k`` make that many centroids; none give no rows.
    """
    held = vectors.where("vector is not null").select(F.col("vec_id").cast("long").alias("vec_id"), "vector")
    centroids = _first_centroids(held, k, seed)
    if not centroids.size:
        return vectors.sparkSession.createDataFrame([], "vec_id long, cluster int, distance long, centroid array<long>")
    state = held.where(F.size("vector") == centroids.shape[1]).withColumn(
        "products", F.array_repeat(F.lit(0).cast("long"), len(centroids)))
    before, cached = np.zeros_like(centroids), None
    for i in range(rounds + 1):
        state = _moved(state, before, centroids)
        if i and i % ROUNDS_PER_WRITE == 0:
            state = pin(state, "products")
        state = state.persist(StorageLevel.MEMORY_AND_DISK)
        if i < rounds:
            before, centroids = centroids, _means(state, centroids)
        else:
            found = pin(_assigned(state, centroids), "clusters")
        if cached is not None:
            cached.unpersist()
        cached = state
    cached.unpersist()
    return found


def _assigned(state: DataFrame, centroids: np.ndarray) -> DataFrame:
    def assign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                nearest, costs = _nearest(_matrix(batch["products"]), centroids)
                sizes = (_matrix(batch["vector"]) ** 2).sum(axis=1)
                yield pd.DataFrame({"vec_id": batch["vec_id"], "cluster": nearest, "distance": sizes + costs})

    places = state.sparkSession.createDataFrame([(i, c.tolist()) for i, c in enumerate(centroids)], "cluster int, centroid array<long>")
    return state.mapInPandas(assign, "vec_id long, cluster int, distance long").join(F.broadcast(places), "cluster").select(
        "vec_id", "cluster", "distance", "centroid")
