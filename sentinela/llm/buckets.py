"""Groups of similar items found through shared buckets, without all pairs.

Items that may be similar share a bucket. Most items of a crowded bucket are
similar to its first one, so each is compared with that one only. What is left
to find are links between items that are still in different groups, and
exactly those pairs of a bucket are compared in a second step. No link that
joins two groups is lost, and a bucket of n mutually similar items costs n
comparisons.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sentinela.llm.bitmaps import bit_of, bitmap, is_set
from sentinela.operators.components import connected_components
from sentinela.sources.tables import stored


def group_similar(
    entries: DataFrame,
    similar: Callable[[DataFrame], DataFrame],
    may_link: Callable[[Column, Column], Column],
    finer: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """``entries`` (bucket, rank, size, id): the items of each bucket, the most
    typical with the lowest rank. ``may_link`` tells from two entries, as
    structs, whether the items can be similar at all; ``similar`` keeps the
    similar ones of distinct pairs (a, b). ``finer`` may give the ids left for
    the second step new entries in smaller buckets. Returns (id, component) of
    items with a link."""
    entry = F.struct("rank", "size", "id")
    rows = _shared(entries, entries.select("bucket", F.col("id").alias("key")))
    first = rows.groupBy("bucket").agg(F.min(entry).alias("first"))
    entries = rows.select("bucket", entry.alias("entry")).join(first, "bucket")

    def pairs(rows: DataFrame, a: str, b: str) -> DataFrame:
        rows = rows.where((F.col(a)["id"] != F.col(b)["id"]) & may_link(F.col(a), F.col(b)))
        return _distinct_pairs(rows, F.col(a)["id"], F.col(b)["id"])

    tried = stored(pairs(entries, "first", "entry"), "pairs")
    groups = connected_components(stored(similar(tried), "links"))

    placed = (
        entries.withColumn("id", F.col("entry.id")).join(groups, "id", "left")
        .select("bucket", "entry", F.coalesce("component", "id").alias("place"))
    )
    mixed = placed.groupBy("bucket").agg(F.min("place").alias("low"), F.max("place").alias("high"))
    open_ = stored(placed.join(mixed.where("low <> high").select("bucket"), "bucket"), "open")
    if finer is not None:
        place = open_.select(F.col("entry.id").alias("id"), "place").distinct()
        open_ = stored(finer(place.select("id")).join(place, "id").select("bucket", entry.alias("entry"), "place"), "open")
    other = open_.select("bucket", F.col("entry").alias("_entry"), F.col("place").alias("_place"))
    rest = pairs(open_.join(other, "bucket").where("place < _place"), "entry", "_entry").join(tried, ["a", "b"], "left_anti")
    return _with_links(groups, stored(similar(stored(rest, "pairs")), "links"))


def group_similar_members(
    entries: DataFrame,
    keys: DataFrame,
    members: DataFrame,
    outlines: DataFrame,
    similar: Callable[[DataFrame], DataFrame],
    may_link: Callable[[Column, Column], Column],
    may_overlap: Callable[[Column, Column], Column],
    finer: Callable[[DataFrame], DataFrame],
    crowded: int,
    least: Callable[[Column], Column],
) -> DataFrame:
    """The same for items that come in groups with equal entries.

    ``members`` (lead, id) names every item's group, leads included, and only
    leads have ``entries`` (bucket, rank, size, id). ``keys`` (bucket, key) tells
    the items of all buckets apart. Pairs of groups are filtered by ``may_link``;
    the items of those that remain are paired and verified. In the second step
    ``may_overlap`` rules out pairs by short summaries, ``outlines`` (id, outline),
    and the items of buckets with more than ``crowded`` of them get new
    entries of their own from ``finer``. ``least`` tells from its size how many
    buckets an item has in common with any similar one; who shares fewer with
    all others has no link."""
    entry = F.struct("rank", "size", "id")
    rows = _shared(entries, keys)
    able = rows.groupBy("id", "size").agg(F.count("*").alias("n")).where(F.col("n") >= least(F.col("size")))
    rows = stored(rows.join(able.select("id", "size"), ["id", "size"], "left_semi").select(rows.columns), "entries")
    first = rows.groupBy("bucket").agg(F.min(entry).alias("first"))
    met = rows.select("bucket", entry.alias("entry")).join(first, "bucket").where("first.id <> entry.id")
    met = met.where(may_link(F.col("first"), F.col("entry"))).select(F.col("first.id").alias("to"), F.col("entry.id").alias("lead")).distinct()
    ends = met.join(members, "lead").select("to", "id").unionByName(members.where("lead <> id").select(F.col("lead").alias("to"), "id"))
    tried = stored(_distinct_pairs(ends, F.col("to"), F.col("id")), "pairs")
    groups = connected_components(stored(similar(tried), "links"))

    placed = stored(members.join(groups, "id", "left").select("lead", "id", F.coalesce("component", "id").alias("place")), "places")
    spans = placed.groupBy(F.col("lead").alias("id")).agg(F.min("place").alias("low"), F.max("place").alias("high"), F.count("*").alias("items"))
    here = rows.join(spans, "id").select("bucket", entry.alias("entry"), "low", "high", "items")
    mixed = here.groupBy("bucket").agg(F.min("low").alias("_low"), F.max("high").alias("_high"), F.sum("items").alias("n"))
    open_ = stored(here.join(mixed.where("_low <> _high").select("bucket", "n"), "bucket"), "open")

    item = F.struct("id", "place", "outline")
    many, few = open_.where(F.col("n") > crowded), open_.where(F.col("n") <= crowded)
    leads = lambda rows: rows.select(F.col("entry.id").alias("lead")).distinct()
    alone = stored(placed.join(leads(many), "lead").select("id", "place"), "crowd")
    alone = finer(alone.select("id")).join(alone.join(outlines, "id"), "id")
    alone = alone.select("bucket", entry.alias("entry"), "place", "outline")

    def met_again(rows: DataFrame, test: Column) -> DataFrame:
        other = rows.select(*[F.col(c).alias(f"_{c}") for c in rows.columns])
        return rows.join(other, (F.col("bucket") == F.col("_bucket")) & may_link(F.col("entry"), F.col("_entry")) & test)

    others = met_again(alone, (F.col("place") < F.col("_place")) & may_overlap(F.col("outline"), F.col("_outline")))
    # Groups meet in many buckets, so their members join distinct pairs only.
    # They have no more items than their buckets, which keeps the lists short.
    apart = (F.col("low") < F.col("_high")) | (F.col("_low") < F.col("high"))
    both = met_again(few.select("bucket", "entry", "low", "high"), (F.col("entry.id") <= F.col("_entry.id")) & apart)
    both = both.select(F.col("entry.id").alias("a"), F.col("_entry.id").alias("b")).distinct()
    listed = stored(placed.join(leads(few), "lead").join(outlines, "id").groupBy("lead").agg(F.collect_list(item).alias("group")), "groups")
    one, two = (listed.select(F.col("lead").alias(c), F.col("group").alias(f"_{c}")) for c in "ab")
    pairs = both.join(one, "a").join(two, "b").select(F.explode("_a").alias("one"), "_b").select("one", F.explode("_b").alias("two"))
    pairs = pairs.where((F.col("one.place") != F.col("two.place")) & may_overlap(F.col("one.outline"), F.col("two.outline")))
    pairs = pairs.select(F.col("one.id").alias("a"), F.col("two.id").alias("b"))
    pairs = pairs.unionByName(others.select(F.col("entry.id").alias("a"), F.col("_entry.id").alias("b")))
    left = _distinct_pairs(pairs, F.col("a"), F.col("b")).join(tried, ["a", "b"], "left_anti")
    return _with_links(groups, stored(similar(stored(left, "pairs")), "links"))


def _distinct_pairs(rows: DataFrame, a: Column, b: Column) -> DataFrame:
    return rows.select(F.least(a, b).alias("a"), F.greatest(a, b).alias("b")).distinct()


def _shared(entries: DataFrame, keys: DataFrame) -> DataFrame:
    """The entries of buckets with more than one of the ``keys`` (bucket, key).
    Most buckets hold one item only. A bit map of the others keeps their entries
    from being shuffled."""
    shared = keys.groupBy("bucket").agg(F.min("key").alias("low"), F.max("key").alias("high")).where("low <> high").select("bucket")
    shared = stored(shared, "buckets")
    bits = bitmap(shared.select(bit_of(F.col("bucket"), is_hash=True).alias("bit")))

    def in_shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(is_set(bits, batch.column(4).to_numpy()))).select(["bucket", "rank", "size", "id"])

    rows = entries.select("bucket", F.col("rank").cast("int"), F.col("size").cast("int"), "id", bit_of(F.col("bucket"), is_hash=True).alias("bit"))
    rows = rows.mapInArrow(in_shared, "bucket long, rank int, size int, id long").join(shared, "bucket", "left_semi")
    return stored(rows.distinct(), "entries")


def _with_links(groups: DataFrame, more: DataFrame) -> DataFrame:
    """``groups`` (id, component) after further links (a, b)."""
    if more.isEmpty():
        return groups
    # The new links join whole groups, so only those are connected anew.
    ends = more.select(F.explode(F.array("a", "b")).alias("id")).distinct().join(groups, "id", "left")
    ends = stored(ends.select("id", F.coalesce("component", "id").alias("component")), "ends")
    a, b = (ends.select(F.col("id").alias(c), F.col("component").alias(f"_{c}")) for c in "ab")
    joined = connected_components(more.join(a, "a").join(b, "b").select(F.col("_a").alias("a"), F.col("_b").alias("b")))
    all_groups = groups.unionByName(ends.join(groups, "id", "left_anti"))
    joined = joined.select(F.col("id").alias("component"), F.col("component").alias("_joined"))
    return all_groups.join(joined, "component", "left").select("id", F.coalesce("_joined", "component").alias("component"))
