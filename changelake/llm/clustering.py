"""Centroid clustering of integer vectors, with distances filtered by simplex bounds.

The distances of a vector to a few pivots fix its place over the simplex that
the pivots span: coordinates within the simplex, and a height above it.  They
are computed once.  The distance of two such apexes is never more than that of
the vectors, and with one height turned round never less.  In each round these
bounds leave few centroids for a vector, often one, and only those are compared
exactly, in integers.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changelake.llm.common import map_batches, staged

PIVOTS = 16
# Components below this keep squared distances within 64 bits.
LARGEST = 1 << 27


class Simplex:
    """Apex coordinates of vectors over the simplex of some pivots."""

    def __init__(self, candidates: np.ndarray, pivots: int = PIVOTS):
        """Take up to ``pivots`` of the candidates; one that lies nearly within the simplex so far adds nothing."""
        points = candidates.astype(np.float64)
        self.pivots, axes = points[:1], np.zeros((0, points.shape[1]))
        scale = np.sqrt(((points - points[0]) ** 2).sum(axis=1).max())
        for p in points[1:]:
            off = p - points[0]
            off = off - (axes @ off) @ axes
            height = np.sqrt(off @ off)
            if len(self.pivots) < pivots and height > 0.01 * scale:
                axes = np.vstack([axes, off / height])
                self.pivots = np.vstack([self.pivots, p])
        self.base = (self.pivots - self.pivots[0]) @ axes.T
        self.solve = np.linalg.inv(self.base[1:]).T if len(axes) else np.zeros((0, 0))

    def apexes(self, vectors: np.ndarray) -> np.ndarray:
        """One row per vector: its coordinates within the simplex, then its height."""
        v = vectors.astype(np.float64)
        squared = np.stack([((v - p) ** 2).sum(axis=1) for p in self.pivots], axis=1)
        within = (squared[:, :1] - squared[:, 1:] + (self.base[1:] ** 2).sum(axis=1)) / 2 @ self.solve
        height = np.sqrt(np.maximum(squared[:, 0] - (within ** 2).sum(axis=1), 0))
        return np.column_stack([within, height])


def possible(apexes: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Which centroids (columns) may be the nearest one of each vector (rows)."""
    x, c = apexes[:, :-1], centres[:, :-1]
    sizes = (x ** 2).sum(axis=1)[:, None] + (c ** 2).sum(axis=1)
    within = sizes - 2 * x @ c.T
    lower = within + (apexes[:, -1:] - centres[:, -1]) ** 2
    upper = within + (apexes[:, -1:] + centres[:, -1]) ** 2
    # far more than rounding can add up to
    slack = 1e-7 * (sizes + apexes[:, -1:] ** 2 + centres[:, -1] ** 2 + 1)
    return lower - slack <= (upper + slack).min(axis=1, keepdims=True)


def nearest(vectors: np.ndarray, apexes: np.ndarray, centroids: np.ndarray, centres: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest centroid of each vector (the first of equally near ones) and its exact squared distance."""
    row, column = np.nonzero(possible(apexes, centres))
    squared = np.empty(len(row), np.int64)
    for k in range(0, len(row), 4096):
        off = vectors[row[k:k + 4096]] - centroids[column[k:k + 4096]]
        squared[k:k + 4096] = np.einsum("ij,ij->i", off, off)
    order = np.lexsort((column, squared, row))
    first = order[np.unique(row[order], return_index=True)[1]]
    return column[first], squared[first]


def whole_vectors(table: DataFrame, id_col: str, vector_col: str, dimensions: int) -> DataFrame:
    """``id`` and ``vector`` (doubles) of the rows with a whole vector of finite numbers."""
    v = F.col(f"`{vector_col}`").cast("array<double>")
    # no comparison with a null or NaN component holds
    whole = (F.size(v) == dimensions) & F.forall(v, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    return table.where(F.coalesce(whole, F.lit(False))).select(F.col(f"`{id_col}`").cast("long").alias("id"), v.alias("vector"))


def as_integers(values: np.ndarray, dimensions: int, factor: int) -> np.ndarray:
    x = np.floor(values.reshape(-1, dimensions) * factor)
    if np.abs(x).max() >= LARGEST:
        raise OverflowError(f"components of {LARGEST // factor} or more have no 64-bit distances")
    return x.astype(np.int32)


def unpack(column: pa.Array, kind: type, width: int) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), kind).reshape(-1, width)


def packed(rows: np.ndarray) -> pa.Array:
    return pa.array([r.tobytes() for r in rows], pa.binary())


def moved(placed: DataFrame, assign: Callable, centroids: np.ndarray) -> np.ndarray:
    """Each centroid replaced by the exact floor of its vectors' mean; one without vectors stays."""
    clusters, dimensions = centroids.shape

    def totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, n = np.zeros((clusters, dimensions), np.int64), np.zeros(clusters, np.int64)
        for batch in batches:
            vectors, cluster, _ = assign(batch)
            np.add.at(total, cluster, vectors)
            n += np.bincount(cluster, minlength=clusters)
        used = np.flatnonzero(n)
        yield pa.RecordBatch.from_pydict({
            "cluster": np.repeat(used, dimensions), "component": np.tile(np.arange(dimensions), len(used)),
            "total": total[used].ravel(), "n": np.repeat(n[used], dimensions)})

    # one row for each task, centroid and component; the driver gets one for each centroid and component
    sums = placed.mapInArrow(totals, "cluster long, component long, total long, n long").groupBy("cluster", "component") \
        .agg(F.sum(F.col("total").cast("decimal(38,0)")).alias("total"), F.sum("n").alias("n"))
    new = centroids.copy()
    for r in sums.collect():
        new[r.cluster, r.component] = int(r.total) // r.n
    return new


def cluster_vectors(table: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", clusters: int = 40,
                    rounds: int = 5, seed: int = 2, dimensions: int = 64, factor: int = 256,
                    pivots: int = PIVOTS) -> DataFrame:
    """Assign vectors to centroids after some rounds of moving these to the mean of their vectors.

    A component x counts as ``floor(factor * x)``.  The first centroids are the
    vectors whose ids, hashed with ``seed``, come first.  Equally near centroids
    go by number.  Returns ``id``, ``cluster``, ``distance`` (squared),
    ``cluster_inertia`` and ``inertia`` (distances summed over the cluster and
    over all), and ``centroid`` (its components as text, joined by commas).

    Rows whose vector is null, has another length, or holds a null or a number
    that isn't finite are left out.  Repeated rows count as often as they occur.
    Rows without an id are clustered, but start as centroids only after all
    others.  With fewer vectors than ``clusters`` each is a centroid; an empty
    table gives no rows.  Components whose distances would need more than 64
    bits raise an ``OverflowError``.  Other columns of any name are ignored.
    """
    kept = whole_vectors(table, id_col, vector_col, dimensions)
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256)
    first = kept.orderBy(order.asc_nulls_last(), "vector").limit(clusters).collect()
    if not first:
        return table.sparkSession.createDataFrame(
            [], "id long, cluster int, distance long, cluster_inertia long, inertia long, centroid string")
    centroids = as_integers(np.array([r.vector for r in first]), dimensions, factor).astype(np.int64)
    simplex = Simplex(centroids, pivots)

    def place(batch):
        vectors = as_integers(batch.column("vector").flatten().to_numpy(zero_copy_only=False), dimensions, factor)
        return {"id": batch.column("id"), "vector": packed(vectors), "apex": packed(simplex.apexes(vectors))}

    placed = staged(map_batches(kept, "id long, vector binary, apex binary", lambda: place), "apexes")

    def assignment(centroids: np.ndarray) -> Callable:
        centres, width = simplex.apexes(centroids), len(simplex.pivots)

        def assign(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
            vectors = unpack(batch.column("vector"), np.int32, dimensions).astype(np.int64)
            return vectors, *nearest(vectors, unpack(batch.column("apex"), np.float64, width), centroids, centres)
        return assign

    for _ in range(rounds):
        centroids = moved(placed, assignment(centroids), centroids)
    assign = assignment(centroids)

    def last(batch):
        _, cluster, distance = assign(batch)
        return {"id": batch.column("id"), "cluster": cluster.astype(np.int32), "distance": distance}

    assigned = staged(map_batches(placed, "id long, cluster int, distance long", lambda: last), "clusters")
    sums = {r.cluster: r.total for r in assigned.groupBy("cluster").agg(F.sum("distance").alias("total")).collect()}
    of_cluster = table.sparkSession.createDataFrame(
        [(c, total, sum(sums.values()), ",".join(map(str, centroids[c].tolist()))) for c, total in sums.items()],
        "cluster int, cluster_inertia long, inertia long, centroid string")
    # one row for each centroid
    return assigned.join(F.broadcast(of_cluster), "cluster").select("id", "cluster", "distance", "cluster_inertia", "inertia", "centroid")
