"""Connected components of a graph kept in a DataFrame.

Each round every vertex moves to the vertex with the smallest hash within two
steps, and edges follow their ends. A star becomes one vertex in one round;
hashes differ from round to round, so long chains shrink by a constant factor
and the number of rounds grows with the logarithm of the size. Only minima per
vertex and joins on vertices are needed, which Spark pre-aggregates and splits
when one vertex has very many edges.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sentinela.sources.tables import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """``edges`` (a, b) to (id, component): every vertex that has an edge to
    another one, with the smallest id it can reach. Directions, repeated edges,
    loops and nulls don't matter."""
    left = stored(edges.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(), "edges")
    moves = []
    while not left.isEmpty():
        key = lambda c, n=len(moves): F.struct(F.xxhash64(F.lit(n), c).alias("h"), F.col(c).alias("to"))
        both = left.select("a", "b").unionByName(left.select(F.col("b").alias("a"), F.col("a").alias("b")))
        near = stored(both.groupBy(F.col("a").alias("id")).agg(F.min(key("b")).alias("best")).select("id", F.least("best", key("id"))["to"].alias("to")), "moves")
        offers = both.join(near.select(F.col("id").alias("b"), "to"), "b").select(F.col("a").alias("id"), "to").unionByName(near)
        move = stored(offers.groupBy("id").agg(F.min(key("to"))["to"].alias("to")), "moves")
        moves.append(move)
        moved = (
            left.join(move.select(F.col("id").alias("a"), F.col("to").alias("_a")), "a")
            .join(move.select(F.col("id").alias("b"), F.col("to").alias("_b")), "b")
        )
        left = stored(moved.where("_a <> _b").select(F.least("_a", "_b").alias("a"), F.greatest("_a", "_b").alias("b")).distinct(), "edges")
    if not moves:
        return left.select(F.col("a").alias("id"), F.col("b").alias("component"))

    def follow(places: DataFrame, move: DataFrame) -> DataFrame:
        step = move.select(F.col("id").alias("to"), F.col("to").alias("_next"))
        return places.join(step, "to", "left").select("id", F.coalesce("_next", "to").alias("to"))

    places = stored(reduce(follow, moves[1:], moves[0]), "places")
    smallest = places.groupBy("to").agg(F.min("id").alias("component"))
    return places.join(smallest, "to").select("id", "component")
