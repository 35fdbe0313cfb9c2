"""Mixing the sources of a corpus to target weights.

Each source gets a target in words. Its documents are dealt into blocks by a
hash, and the mix takes whole passes over the blocks and a part of one more,
so no document is taken twice before all others were taken once. The blocks
are then divided among the output shards by a splitting tree: each node sends
a random half of its blocks to either side, so the counts per source follow
the multivariate hypergeometric distribution and add up exactly.

Everything random is a hash of ids, so a rerun gives the same mix.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sentinela.sources.tables import stored

BLOCKS = 256  # of each source; a block that is taken in part is cut into as many again
MOST = 3  # times that a document may be taken


def source_targets(sizes: DataFrame, weights: tuple[int, ...], most: int = MOST) -> DataFrame:
    """``sizes`` (source, source_size) with a number per source and its
    ``target``. Sources in the order of their names, null last, have the
    ``weights`` in turn and share the sum of all sizes. A target stops at
    ``most`` times the source's size, and what it leaves is shared by weight
    among the others until none is above."""
    everything = Window.partitionBy()
    number = F.row_number().over(Window.orderBy(F.asc_nulls_last("source")))
    rows = sizes.withColumn("number", number).withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (F.pmod(F.col("number") - 1, F.lit(len(weights))) + 1).cast("int")))
    rows = rows.withColumn("limit", most * F.col("source_size"))
    # With the tightest limits first, the share per weight is the highest level
    # that is left when the sources before have their limits.
    before = Window.orderBy(F.col("limit") / F.col("weight"), "number").rowsBetween(Window.unboundedPreceding, -1)
    used, heavy = F.coalesce(F.sum("limit").over(before), F.lit(0)), F.coalesce(F.sum("weight").over(before), F.lit(0))
    level = (F.sum("source_size").over(everything) - used) / (F.sum("weight").over(everything) - heavy)
    rows = rows.withColumn("level", level.cast("double"))
    target = F.least(F.col("limit").cast("double"), F.max("level").over(everything) * F.col("weight"))
    return rows.select("number", "source", "source_size", target.alias("target"))


def _hash() -> Column:
    """Rows of one id and text are taken together; all others stand alone."""
    return F.xxhash64("doc_id", "text")


def _order(h: Column) -> list[Column]:
    """The order in which a source's documents are taken: by block, by block
    within that, and by the whole hash."""
    return [F.pmod(h, F.lit(BLOCKS)), F.pmod(F.shiftright(h, 8), F.lit(BLOCKS)), h]


def _cuts(documents: DataFrame, passes: DataFrame) -> DataFrame:
    """How far a part of one more pass goes: (number, cut, fit). The documents
    (number, h, size) before ``cut`` in order come to less than the ``rest``
    (number, rest) by less than the next one, and ``fit`` is the hash of the one
    that fits this gap best, if any does better than none.

    Only the block in which the rest runs out is looked into, so nothing needs
    an order over a whole source.
    """
    rows = documents.select("number", "size", "h", *[c.alias(f"at{i}") for i, c in enumerate(_order(F.col("h")))])
    edge = passes.where("rest > 0").select("number", "rest")
    for at in ("at0", "at1", "at2"):
        known = [c for c in edge.columns if c != "rest"]
        sums = rows.join(edge, known).groupBy(*known, "rest", at).agg(F.sum("size").alias("n"))
        up_to = F.sum("n").over(Window.partitionBy("number").orderBy(at))
        over = sums.withColumn("up_to", up_to).where("up_to > rest")
        first = F.min(F.struct(at, (F.col("rest") - F.col("up_to") + F.col("n")).alias("rest")))
        edge = stored(over.groupBy(*known).agg(first.alias("first")).select(*known, f"first.{at}", "first.rest"), "cuts")
    cut = edge.select("number", F.struct("at0", "at1", "at2").alias("cut"), F.col("rest").alias("gap"))
    miss = F.abs(F.col("size") - F.col("gap"))
    free = rows.join(cut, "number").where((F.struct("at0", "at1", "at2") >= F.col("cut")) & (miss < F.col("gap")))
    fits = free.groupBy("number").agg(F.min(F.struct(miss, "h"))["h"].alias("fit"))
    return stored(cut.drop("gap").join(fits, "number", "left"), "cuts")


def split_blocks(quotas: DataFrame, levels: int) -> DataFrame:
    """(number, blocks) to (number, seat, shard): the splitting tree. Seats
    count a source's blocks from 1; there are 2 ** levels shards."""
    seats = quotas.where("blocks > 0").select("number", F.explode(F.sequence(F.lit(1), F.col("blocks").cast("int"))).alias("seat"), F.lit(0).alias("shard"))
    for level in range(levels):
        node = Window.partitionBy("shard")
        place = F.row_number().over(node.orderBy(F.xxhash64("number", "seat", F.lit(level)), "number", "seat"))
        half = F.count("*").over(node) / 2
        seats = seats.withColumn("right", (place > half).cast("int")).select("number", "seat", (2 * F.col("shard") + F.col("right")).alias("shard"))
    return seats


def _dealt(documents: DataFrame, weights: tuple[int, ...], levels: int) -> DataFrame:
    """``documents`` with a struct ``mix``: size, source_size, target, shards.

    What a source takes is a point in its order, and shards belong to blocks.
    Both are small tables, whatever the number of documents, so the documents
    themselves are only scanned.
    """
    size = F.coalesce(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")
    sized = stored(documents.select("source", _hash().alias("h"), size.alias("size")), "sizes")
    targets = source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")), weights)
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size") + 1e-12)).otherwise(0).cast("int")
    passes = stored(targets.withColumn("whole", whole).withColumn("rest", F.col("target") - F.col("whole") * F.col("source_size")), "targets")
    same_source = F.col("source").eqNullSafe(F.col("_source"))
    numbers = passes.select(F.col("source").alias("_source"), "number")
    numbered = sized.join(numbers, same_source).select("number", "h", "size")
    rules = stored(passes.join(_cuts(numbered, passes), "number", "left"), "rules")

    def times(h: Column) -> Column:
        taken = F.col("cut").isNull() | (F.struct(*[c.alias(f"at{i}") for i, c in enumerate(_order(h))]) < F.col("cut")) | F.coalesce(h == F.col("fit"), F.lit(False))
        return F.col("whole") + ((F.col("rest") > 0) & taken).cast("int")

    # Blocks taken in each pass get the source's seats in a random order.
    used = numbered.join(rules, "number").where("size > 0").select("number", _order(F.col("h"))[0].alias("block"), times(F.col("h")).alias("times"))
    draws = stored(used.where("times > 0").groupBy("number", "block").agg(F.max("times").alias("times")), "blocks")
    draws = draws.select("number", "block", F.explode(F.sequence(F.lit(1), "times")).alias("pass"))
    draws = draws.withColumn("seat", F.row_number().over(Window.partitionBy("number").orderBy("pass", F.xxhash64("block", "pass", "number"))))
    seats = split_blocks(draws.groupBy("number").agg(F.count("*").alias("blocks")), levels)
    dealt = stored(draws.join(seats, ["number", "seat"]).groupBy("number", "block").agg(F.array_sort(F.collect_list(F.struct("pass", "shard")))["shard"].alias("all")), "shards")

    rows = documents.select(F.struct(*documents.columns).alias("row"), "source", _hash().alias("h"), size.alias("size"))
    rules = rules.withColumnRenamed("source", "_source")
    ruled = rows.join(rules, same_source).withColumn("block", _order(F.col("h"))[0])
    shards = F.when(F.col("size") > 0, F.slice("all", F.lit(1), times(F.col("h"))))
    none = F.array().cast("array<int>")
    return ruled.join(dealt, ["number", "block"], "left").select("row", F.struct("size", "source_size", "target", F.coalesce(shards, none).alias("shards")).alias("mix"))


def plan_mix(documents: DataFrame, weights: tuple[int, ...] = (1, 2, 3), levels: int = 4) -> DataFrame:
    """One row per document (doc_id, text, source): ``doc_id``, ``size`` (words
    between white space; 0 for null), ``source_size``, the source's
    ``target``, and ``shards``, with one entry for every time that the mix
    takes the document. Sources without words have the target 0. Repeated and
    missing ids are allowed; rows equal in id and text are taken equally often."""
    return _dealt(documents.select("doc_id", "text", "source"), weights, levels).select("row.doc_id", "mix.*")


def mix_sources(documents: DataFrame, weights: tuple[int, ...] = (1, 2, 3), levels: int = 4, pieces: int = 64) -> DataFrame:
    """The mix itself, as ``plan_mix`` plans it: every column of ``documents``,
    with a row for each time a document is taken, its ``shard`` and its place in
    the shard's random order. A shard is written by up to ``pieces`` tasks, each
    shuffled."""
    names = [F.col(f"row.{c}").alias(c) for c in documents.columns if c not in ("shard", "place")]
    rows = _dealt(documents, weights, levels).select("row", F.posexplode("mix.shards").alias("_time", "shard"))
    rows = rows.withColumn("place", F.xxhash64("row.doc_id", "row.text", "_time"))
    piece = F.pmod("place", F.lit(pieces))
    return rows.repartition(F.col("shard"), piece).sortWithinPartitions("shard", piece, "place").select(*names, "shard", "place")
