"""Linking documents whose sets of word shingles are nearly the same.

A prefix join: with its shingles in one global order, rarest first, two
documents can only reach the wanted similarity if the first few shingles of
each have some in common. A document that shares fewer with all others
together is left out. Documents with the same prefix and size are handled
as one group. Groups that share a prefix shingle are filtered by size and
by where in the order they meet, and the members of the remaining pairs are
verified on their whole sets. Shingles are compared by 64-bit hashes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sentinela.llm.bitmaps import bit_of, bitmap, is_set
from sentinela.llm.buckets import group_similar_members
from sentinela.llm.words import SPACED, distinct_per_row, hash_words, list_column, shingles, signed, slices
from sentinela.sources.tables import settled, stored

COUNTERS = 1 << 22  # shingles are counted by this many ranges of their hashes; only their order depends on it
BLOCK = 1 << 12  # counters summed together
BINS = 32  # the same for the shingles of one document, in its short summary
CROWDED = 128  # in buckets of more documents these are put into smaller buckets first


def _sets(part: pa.RecordBatch, size: int) -> tuple[np.ndarray, np.ndarray]:
    return distinct_per_row(*shingles(hash_words(part.column(1), SPACED), size))


def _weights(source: DataFrame, size: int) -> np.ndarray:
    """How often the shingles of each range of hashes occur, as a number that
    grows with the root of the count, like the chance differences between
    ranges. A shingle of many documents stands out from the rare ones that share
    its range. Any order gives the same links; a good one keeps prefixes apart."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(COUNTERS, np.uint32)
        for part in slices(batches, "text"):
            np.add.at(counts, _range(shingles(hash_words(part.column(1), SPACED), size)[0]), 1)
        blocks = [pa.compress(block.tobytes(), "zstd", asbytes=True) for block in counts.reshape(-1, BLOCK)]
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(blocks))), pa.array(blocks, pa.binary())], ["block", "counts"])

    def add(rows: pa.Table) -> pa.Table:
        total = np.zeros(BLOCK, np.int64)
        for counts in rows["counts"]:
            total += np.frombuffer(pa.decompress(counts.as_py(), 4 * BLOCK, "zstd"), np.uint32)
        weights = np.minimum(4 * np.sqrt(total), 65535).astype(np.uint16)
        return pa.table({"block": rows["block"][:1], "weights": pa.array([weights.tobytes()], pa.binary())})

    counts = source.mapInArrow(count, "block long, counts binary")
    blocks = counts.groupBy("block").applyInArrow(add, "block long, weights binary").toArrow().sort_by("block")
    found = np.frombuffer(b"".join(blocks["weights"].to_pylist()), np.uint16)
    return found if len(found) else np.zeros(COUNTERS, np.uint16)


def _range(values: np.ndarray) -> np.ndarray:
    return (values >> np.uint64(65 - COUNTERS.bit_length())).astype(np.int64)


def _parities(values: np.ndarray) -> np.ndarray:
    """A bit for each of about as many classes of hashes as there are values:
    whether it has an odd number of them."""
    bits = max(64, 1 << (len(values) - 1).bit_length())
    odd = np.bincount((values & np.uint64(bits - 1)).astype(np.int64), minlength=bits) & 1
    return np.packbits(odd.astype(np.uint8), bitorder="little").view(np.int64)


def fewest_differences(a: Column, b: Column) -> Column:
    """How many values at least are in one of two sets only, by their parities:
    every class in which these differ has one. Longer parities are folded to the
    length of the shorter ones."""
    length = F.least(F.size(a), F.size(b))
    at = lambda c, i: F.aggregate(F.sequence(i, F.size(c) - 1, length), F.lit(0).cast("long"), lambda x, j: x.bitwiseXOR(F.get(c, j)))
    return F.aggregate(F.sequence(F.lit(0), length - 1), F.lit(0), lambda n, i: n + F.bit_count(at(a, i).bitwiseXOR(at(b, i))))


def _signatures(source: DataFrame, size: int, percent: int) -> DataFrame:
    """Per document: the size of its set, a digest of the whole set, its
    prefix with a hash of it, its parities, and how many shingles fall in each bin."""
    weights = _weights(source, size)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            values, rows = _sets(part, size)
            n = np.diff(rows)
            often = weights[_range(values)]
            prefixes, whole, heads, odd = [], [], [], []
            for a, b in zip(rows[:-1].tolist(), rows[1:].tolist(), strict=True):
                one = values[a:b]
                prefix = one[np.argsort(often[a:b], kind="stable")[: b - a - -(-(b - a) * percent // 100) + fewest_shared(b - a, percent)]]
                prefixes.append(prefix)
                whole.append(hashlib.blake2b(one.tobytes(), digest_size=16).digest() if b > a else None)
                heads.append(int.from_bytes(hashlib.blake2b(prefix.tobytes(), digest_size=8).digest(), "little", signed=True))
                odd.append(_parities(one))
            ends, odd_ends = (np.concatenate(([0], np.cumsum([len(p) for p in parts]))) for parts in (prefixes, odd))
            bins = np.bincount(np.repeat(np.arange(len(n)), n) * BINS + (values >> np.uint64(65 - BINS.bit_length())).astype(np.int64), minlength=len(n) * BINS)
            yield pa.RecordBatch.from_arrays([
                part.column(0), pa.array(n.astype(np.int64)), pa.array(whole, pa.binary()), pa.array(heads, pa.int64()),
                list_column(signed(np.concatenate(prefixes)), ends), list_column(np.concatenate(odd), odd_ends), list_column(bins.astype(np.int32), np.arange(len(n) + 1) * BINS),
            ], ["doc_id", "n", "whole", "head", "prefix", "odd", "bins"])

    return stored(source.mapInArrow(sign, "doc_id long, n long, whole binary, head long, prefix array<long>, odd array<long>, bins array<int>"), "signatures")


def _sets_of(source: DataFrame, ids: DataFrame, size: int) -> DataFrame:
    """(id, shingles) of the documents in ``ids``, and of a few others."""
    wanted = bitmap(ids.select(bit_of(F.col("id")).alias("bit")))
    marked = source.withColumn("bit", bit_of(F.col("doc_id")))

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            chosen = batch.filter(pa.array(is_set(wanted, batch.column(2).to_numpy())))
            for part in slices(iter([chosen]), "text"):
                values, rows = _sets(part, size)
                yield pa.RecordBatch.from_arrays([part.column(0), list_column(signed(values), rows)], ["id", "shingles"])

    return marked.mapInArrow(sets, "id long, shingles array<long>")


def fewest_shared(size, percent: int):
    """How many shingles two similar sets, the smaller one of ``size``, have in
    common in their prefixes, if each prefix has so many more than the set may
    have for itself. A chance meeting in one or two of them is no candidate."""
    return 1 + size * (100 - percent) // 400


def may_meet(percent: int):
    """Whether two sets can reach the similarity if an entry's shingle is the
    first one they share: what stands before it is in one of them only."""

    def test(a: Column, b: Column) -> Column:
        left_a, left_b = a["size"] - a["rank"], b["size"] - b["rank"]
        return 100 * F.least(left_a, left_b) >= percent * (a["rank"] + b["rank"] + F.greatest(left_a, left_b))

    return test


def prefix_entries(sets: DataFrame, percent: int) -> DataFrame:
    """Buckets for sets (id, shingles): the shingles of each set's prefix,
    ordered by how many of the sets have them. Those of one set only come first
    in it and get no bucket, since nobody meets there."""
    rows = sets.select("id", F.size("shingles").alias("size"), F.explode("shingles").alias("bucket"))
    counts = rows.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1")
    shared = rows.join(counts, "bucket").groupBy("id", "size").agg(F.array_sort(F.collect_set(F.struct("n", "bucket"))).alias("shared"))
    own = F.col("size") - F.size("shared")
    length = F.col("size") - F.ceil(F.col("size") * percent / 100).cast("int") + 1 - own
    places = shared.select("id", "size", own.alias("own"), F.posexplode(F.slice("shared", F.lit(1), F.greatest(length, F.lit(0)))).alias("at", "one"))
    return places.select("one.bucket", (F.col("own") + F.col("at")).alias("rank"), "size", "id")


def link_documents(documents: DataFrame, shingle_words: int = 3, percent: int = 90) -> DataFrame:
    """One row per document (doc_id, text): ``doc_id``, ``n_shingles`` (the
    size of its set of shingles) and ``component_id``, the smallest doc_id it
    reaches over links. Two documents link when their common shingles are at
    least ``percent`` of their united ones.

    A text with fewer words than a shingle is one shingle; a null, empty or
    blank text has none and links with nothing. Words are split at white space
    and A-Z are read as a-z.
    """
    return settled(documents.sparkSession, lambda: _linked(documents.select("doc_id", "text"), shingle_words, percent), "linked")


def _linked(source: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    signed_rows = _signatures(source, shingle_words, percent)
    texts = stored(
        signed_rows.where("n > 0").groupBy("whole").agg(F.min("doc_id").alias("id"), F.min("n").alias("n"), F.min("head").alias("head")), "texts"
    )
    # Different sets with the same prefix and size form a group. The first one
    # stands for it: only its prefix is looked up.
    groups = stored(texts.groupBy("n", "head").agg(F.min("id").alias("lead")), "groups")
    members = texts.join(groups, ["n", "head"]).select("lead", "id")
    prefixes = signed_rows.select(F.col("doc_id").alias("lead"), "n", "head", "prefix").join(groups, ["lead", "n", "head"])
    entries = prefixes.select(F.col("lead").alias("id"), F.col("n").alias("size"), F.posexplode("prefix").alias("rank", "bucket"))
    keys = signed_rows.select(F.xxhash64("whole").alias("key"), F.explode("prefix").alias("bucket"))

    def similar(pairs: DataFrame) -> DataFrame:
        # Parities rule out nearly all other pairs before whole sets are compared.
        one, two = (signed_rows.select(F.col("doc_id").alias(c), F.col("n").alias(f"n_{c}"), F.col("odd").alias(f"_{c}")) for c in "ab")
        apart = fewest_differences(F.col("_a"), F.col("_b"))
        near = pairs.join(one, "a").join(two, "b").where((100 + percent) * apart <= (100 - percent) * (F.col("n_a") + F.col("n_b")))
        pairs = stored(near.select("a", "b"), "near-pairs")
        sets = stored(_sets_of(source, pairs.select(F.explode(F.array("a", "b")).alias("id")), shingle_words), "sets")
        one = sets.select(F.col("id").alias("a"), F.col("shingles").alias("_a"))
        two = sets.select(F.col("id").alias("b"), F.col("shingles").alias("_b"))
        common = F.size(F.array_intersect("_a", "_b"))
        return pairs.join(one, "a").join(two, "b").where(100 * common >= percent * (F.size("_a") + F.size("_b") - common)).select("a", "b")

    # Documents still apart in one bucket have a common passage in it. Their
    # shingles are put in order anew, by how many of them have each, which moves
    # such passages out of the prefixes.
    finer = lambda ids: prefix_entries(stored(_sets_of(source, ids, shingle_words), "sets"), percent)
    outlines = signed_rows.where("n > 0").select(F.col("doc_id").alias("id"), F.col("bins").alias("outline"))
    most = lambda c: F.aggregate(c, F.lit(0), lambda n, x: n + x)

    # Two sets share no more than the smaller count in each bin.
    def may_overlap(a: Column, b: Column) -> Column:
        shared = most(F.zip_with(a, b, lambda x, y: F.least(x, y)))
        return 100 * shared >= percent * (most(a) + most(b) - shared)

    # The other set of a pair can be smaller, but no smaller than this.
    least = lambda size: F.floor((F.ceil(size * percent / 100) * (100 - percent)) / 400) + 1
    linked = group_similar_members(entries, keys, members, outlines, similar, may_meet(percent), may_overlap, finer, CROWDED, least)
    places = texts.join(linked, "id", "left").select("whole", F.coalesce("component", "id").alias("component"))
    return signed_rows.join(places, "whole", "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.coalesce("component", "doc_id").alias("component_id")
    )
