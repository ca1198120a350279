import hashlib
import random

import numpy as np
import pytest

from changelake.llm.clustering import Simplex, cluster_vectors, possible

SCHEMA = "vec_id long, embedding array<float>, id string, cluster string"


def brute(rows, clusters, rounds=5):
    """Plain k-means in Python integers."""
    kept = [(i, [int(np.floor(256 * float(np.float32(x)))) for x in v]) for i, v in rows
            if v and len(v) == 64 and all(x is not None and np.isfinite(x) for x in v)]
    order = lambda r: (r[0] is None, hashlib.sha256(f"2:{r[0]}".encode()).hexdigest(), r[1])
    centroids = [v for _, v in sorted(kept, key=order)[:clusters]]
    far = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b))
    nearest = lambda v: min((far(v, c), k) for k, c in enumerate(centroids))
    for _ in range(rounds):
        groups = {}
        for _, v in kept:
            groups.setdefault(nearest(v)[1], []).append(v)
        centroids = [[sum(c) // len(groups[k]) for c in zip(*groups[k])] if k in groups else old for k, old in enumerate(centroids)]
    found = [(i, *nearest(v)[::-1]) for i, v in kept]
    inertia = lambda of: sum(d for _, c, d in found if of in (c, None))
    return sorted(((i, c, d, inertia(c), inertia(None), ",".join(map(str, centroids[c]))) for i, c, d in found), key=str)


def check(spark, rows, clusters):
    table = spark.createDataFrame([(i, v, "x", "y") for i, v in rows], SCHEMA)
    assert sorted(map(tuple, cluster_vectors(table, clusters=clusters).collect()), key=str) == brute(rows, clusters)


def test_same_as_plain_clustering(spark):
    rng = np.random.default_rng(4)
    middles = rng.normal(0, 0.2, (6, 64))
    rows = [(k, (middles[k % 6] + rng.normal(0, 0.1, 64)).tolist()) for k in range(300)]
    check(spark, rows, 12)


def test_odd_vectors_and_ties(spark):
    unit = lambda k, x=1.0: [x if j == k else 0.0 for j in range(64)]
    rows = [(k, unit(k % 5)) for k in range(30)] + [(7, unit(7 % 5)), (None, unit(9)), (100, None), (101, []), (102, unit(1)[:63]),
            (103, unit(1, float("nan"))), (104, unit(2, float("inf"))), (105, [None] + unit(1)[1:]), (106, unit(3, -0.001)), (107, unit(4, 5000.0))]
    random.Random(3).shuffle(rows)
    check(spark, rows, 8)
    check(spark, rows[:5], 40)


def test_empty_and_too_large(spark):
    assert cluster_vectors(spark.createDataFrame([], SCHEMA)).count() == 0
    assert cluster_vectors(spark.createDataFrame([(1, None, "", "")], SCHEMA)).count() == 0
    with pytest.raises(Exception, match="64-bit distances"):
        cluster_vectors(spark.createDataFrame([(1, [1e30] * 64, "", "")], SCHEMA)).count()


def test_bounds_never_exclude_the_nearest():
    rng = np.random.default_rng(8)
    vectors, centroids = rng.integers(-99, 99, (500, 64)), rng.integers(-99, 99, (40, 64))
    vectors[:40] = centroids
    for pivots in (1, 4, 16):
        simplex = Simplex(centroids, pivots)
        left = possible(simplex.apexes(vectors), simplex.apexes(centroids))
        squared = ((vectors[:, None] - centroids) ** 2).sum(axis=2)
        assert left[squared == squared.min(axis=1, keepdims=True)].all()
    assert left[:40].sum() < 40 * 40
