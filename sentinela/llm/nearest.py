"""Approximate nearest neighbours by cosine, from a forest of random projections.

Every tree halves the vectors again and again by the direction between two of
them. A query descends all trees through one priority queue, so it opens the
leaves nearest to it wherever they are, and the vectors in them are ranked by
their exact cosine. The splits are fitted on a bounded sample; every vector
is put into its leaves.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F



@dataclass
class Forest:
    directions: np.ndarray  # tree, node, dimension; node i has the children 2i + 1 and 2i + 2
    middles: np.ndarray  # tree, node
    depth: int

    @staticmethod
    def fit(sample: np.ndarray, trees: int, depth: int, seed: int = 5) -> Forest:
        rng = np.random.default_rng(seed)
        inner = 2**depth - 1
        directions = np.zeros((trees, inner, sample.shape[1]))
        middles = np.zeros((trees, inner))
        for t in range(trees):
            members = {0: np.arange(len(sample))}
            for node in range(inner):
                mine = members.pop(node)
                if len(mine) >= 2:
                    one, two = sample[rng.choice(mine, 2, replace=False)]
                    directions[t, node] = one - two
                if not directions[t, node].any():
                    directions[t, node] = rng.normal(size=sample.shape[1])
                directions[t, node] /= np.linalg.norm(directions[t, node])
                along = sample[mine] @ directions[t, node]
                middles[t, node] = np.median(along) if len(mine) else 0.0
                members[2 * node + 1], members[2 * node + 2] = mine[along <= middles[t, node]], mine[along > middles[t, node]]
        return Forest(directions, middles, depth)

    def leaves(self, vectors: np.ndarray) -> np.ndarray:
        """The leaf of each vector in each tree, numbered over all trees."""
        out = np.zeros((len(vectors), len(self.directions)), np.int64)
        for t, (directions, middles) in enumerate(zip(self.directions, self.middles, strict=True)):
            node = np.zeros(len(vectors), np.int64)
            for _ in range(self.depth):
                node = 2 * node + 1 + (np.einsum("ij,ij->i", vectors, directions[node]) > middles[node])
            out[:, t] = node - len(middles) + t * 2**self.depth
        return out

    def search(self, vector: np.ndarray, count: int) -> list[int]:
        """The ``count`` leaves nearest to a vector: one queue over all trees,
        in the order of the widest gap on the way to a node."""
        gaps = self.directions @ vector - self.middles
        inner = self.middles.shape[1]
        queue = [(0.0, t, 0) for t in range(len(gaps))]
        found: list[int] = []
        while queue and len(found) < count:
            cost, t, node = heapq.heappop(queue)
            while node < inner:
                gap = gaps[t, node]
                near, far = (2 * node + 2, 2 * node + 1) if gap > 0 else (2 * node + 1, 2 * node + 2)
                heapq.heappush(queue, (max(cost, abs(gap)), t, far))
                node = near
            found.append(node - inner + t * (inner + 1))
        return found


LEAVES_TOGETHER = 16  # neighbouring leaves ranked in one task group
CLOSE = 1e-9  # scores of the quick ranking that may change places in the exact one


def usable(vector: Column) -> Column:
    """Not null, no null or non-finite component, not all zero."""
    bad = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
    return vector.isNotNull() & ~F.exists(vector, bad) & F.exists(vector, lambda x: x != 0)


def _rank(leaf_rows: pd.DataFrame, queries: pd.DataFrame, k: int) -> pd.DataFrame:
    """The k best vectors for each query among the leaves it opens."""
    out: dict[int, dict[int, float]] = {}
    if len(leaf_rows) and len(queries):
        ids, leaves = leaf_rows["vec_id"].to_numpy(), leaf_rows["leaf"].to_numpy()
        vectors = np.stack(leaf_rows["v"].to_list()).astype(float)
        lengths = np.sqrt(np.einsum("ij,ij->i", vectors, vectors))
        for q, v, opened in zip(queries["vec_id"], queries["v"], queries["leaves"], strict=True):
            v = np.asarray(v, float)
            mine = np.flatnonzero(np.isin(leaves, opened) & (ids != q))
            mine = mine[np.unique(ids[mine], return_index=True)[1]]  # leaves of several trees may meet here
            if len(mine):
                quick = vectors[mine] @ v / lengths[mine]
                if len(mine) > k:
                    mine = mine[quick >= np.partition(quick, -k)[-k] - CLOSE * np.linalg.norm(v)]
                score = np.einsum("ij,j->i", vectors[mine], v) / (lengths[mine] * np.sqrt(np.einsum("i,i->", v, v)))
                best = np.lexsort((ids[mine], -score))[:k]
                out[q] = dict(zip(ids[mine[best]].tolist(), score[best].tolist(), strict=True))
    rows = [(q, i, s) for q, found in out.items() for i, s in found.items()]
    return pd.DataFrame(rows, columns=["query_id", "vec_id", "score"]).astype({"query_id": "int64", "vec_id": "int64", "score": "float64"})


def nearest(
    vectors: DataFrame, is_query: Column, k: int = 5, trees: int = 6, leaf_rows: int = 256, open_share: float = 0.25, sample_rows: int = 20_000
) -> DataFrame:
    """For each vector (vec_id, embedding) that ``is_query`` picks, its ``k``
    nearest others: (query_id, rank from 1, vec_id, score), by cosine and then
    by the smaller id; all others, if there are fewer.

    The trees are fitted on about ``sample_rows`` vectors; a query opens
    ``open_share`` of all leaves. Vectors that are null, zero, of another
    length than most, or hold null or non-finite
    components take no part. Of equal vectors only the k + 1 with the smallest
    ids can be among the nearest, so only those are searched.
    """
    rows = vectors.select("vec_id", F.col("embedding").alias("v"), is_query.alias("asked")).where(usable(F.col("embedding")) & F.col("vec_id").isNotNull())
    sizes = rows.groupBy(F.size("v").alias("d")).agg(F.count("*").alias("n")).orderBy(F.desc("n"), "d").limit(1).collect()
    dimensions, total = (sizes[0]["d"], sizes[0]["n"]) if sizes else (0, 0)
    rows = rows.where(F.size("v") == dimensions)
    drawn = rows.where(F.pmod(F.xxhash64("vec_id"), F.lit(1_000_000)) < 1_000_000 * min(1.0, sample_rows / max(total, 1))).select("v").toPandas()
    sample = np.stack(drawn["v"].to_list()).astype(float) if len(drawn) else np.ones((1, dimensions))
    depth = max(0, int(np.ceil(np.log2(max(total, 1) / leaf_rows))))
    forest = Forest.fit(sample / np.linalg.norm(sample, axis=1)[:, None], trees, depth)
    opened = max(2 * trees, int(open_share * trees * 2**depth))

    def units(frame: pd.DataFrame) -> np.ndarray:
        v = np.stack(frame["v"].to_list()).astype(float)
        return v / np.linalg.norm(v, axis=1)[:, None]

    def place(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            if len(frame):
                leaves = forest.leaves(units(frame))
                yield frame[["vec_id", "v"]].loc[np.repeat(frame.index, trees)].assign(leaf=leaves.ravel(), part=leaves.ravel() // LEAVES_TOGETHER)

    def ask(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for q, v, unit in zip(frame["vec_id"], frame["v"], units(frame) if len(frame) else (), strict=True):
                leaves = np.sort(forest.search(unit, opened))
                cuts = np.flatnonzero(np.diff(leaves // LEAVES_TOGETHER)) + 1
                groups = np.split(leaves, cuts)
                yield pd.DataFrame({"vec_id": q, "v": [v] * len(groups), "leaves": groups, "part": [g[0] // LEAVES_TOGETHER for g in groups]})

    kind = rows.schema["v"].dataType.simpleString()
    copies = Window.partitionBy("v").orderBy("vec_id")
    first = rows.withColumn("copy", F.row_number().over(copies)).where(F.col("copy") <= k + 1).select("vec_id", "v")
    placed = first.mapInPandas(place, f"vec_id long, v {kind}, leaf long, part long")
    asked = rows.where("asked").select("vec_id", "v").mapInPandas(ask, f"vec_id long, v {kind}, leaves array<long>, part long")
    found = placed.groupBy("part").cogroup(asked.groupBy("part")).applyInPandas(lambda a, b: _rank(a, b, k), "query_id long, vec_id long, score double")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.distinct().withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")
