"""Grouping vectors, against all distances worked out one by one."""

from __future__ import annotations

import hashlib
import math
import random

import numpy as np

from sentinela.llm.centroids import Bisectors, cluster_vectors

KIND = "vec_id long, embedding array<float>, cluster string, point int"  # the last two clash with working columns


def apart(a, b):
    return sum((x - y) ** 2 for x, y in zip(a, b, strict=True))


def by_hand(vectors, k, rounds):
    kept = [(i, [math.floor(1024 * float(np.float32(x))) for x in v]) for i, v in vectors]
    draw = lambda row: hashlib.sha256(f"3:{row[0]}".encode()).hexdigest()
    centroids = [v for _, v in sorted(kept, key=draw)[:k]]
    near = lambda v: min(range(len(centroids)), key=lambda c: (apart(v, centroids[c]), c))
    for _ in range(rounds):
        groups = {}
        for _, v in kept:
            groups.setdefault(near(v), []).append(v)
        centroids = [[sum(x) // len(groups[c]) for x in zip(*groups[c], strict=True)] if c in groups else m for c, m in enumerate(centroids)]
    return {i: (near(v), apart(v, centroids[near(v)])) for i, v in kept}, centroids


def test_clusters_equal_those_of_all_distances(spark):
    rng = random.Random(1)
    usable = [(i, [rng.gauss(i % 3, 0.4) for _ in range(4)]) for i in range(60)]
    usable += [(100 + i, [0.5, 0.5, -0.5, 0.0]) for i in range(12)]  # copies: ties between equal centroids
    odd = [(200, None), (201, []), (202, [1.0] * 3), (203, [1.0, None, 1.0, 1.0]), (204, [math.nan] * 4), (205, [math.inf, 0.0, 0.0, 0.0])]
    table = spark.createDataFrame([(i, v, "x", 7) for i, v in usable + odd], KIND).repartition(5)
    members, clusters = cluster_vectors(table, k=5, rounds=4, dimensions=4)
    expected, centroids = by_hand(usable, 5, 4)
    assert {r.vec_id: (r.cluster, r.distance) for r in members.collect()} == expected
    found = {r.cluster: r for r in clusters.collect()}
    assert [list(found[c].centroid) for c in range(5)] == centroids
    for c, row in found.items():
        assert row.cluster_inertia == sum(d for at, d in expected.values() if at == c)
        assert row.inertia == sum(d for _, d in expected.values())


def test_few_or_no_vectors(spark):
    two = spark.createDataFrame([(1, [1.0, 2.0], "x", 0), (None, [5.0, 5.0], "x", 0)], KIND)
    members, clusters = cluster_vectors(two, dimensions=2)
    assert sorted(r.distance for r in members.collect()) == [0, 0] and clusters.count() == 2
    members, clusters = cluster_vectors(two.where("vec_id = 9"), dimensions=2)
    assert members.columns == ["vec_id", "cluster", "distance"]
    assert members.count() == 0 and clusters.count() == 0


def test_tests_stay_exact_for_the_widest_components():
    wide = 2**27
    planes = Bisectors.between([[wide] * 64, [-wide] * 64, [wide - 1] * 64])
    assert planes.nearest(np.array([[wide] * 64, [-wide] * 64, [0] * 64, [wide - 1] * 64])).tolist() == [0, 1, 2, 2]
