"""Removing passages that repeat across documents.

Texts are cut into paragraphs at places that depend on the words around them
only: line ends, sentence ends and, in text without either, words with a
certain hash. A passage copied into other surroundings is therefore cut the
same way there. Paragraphs that collide in a MinHash band are compared by the
exact Jaccard similarity of their five-word shingles and clustered by
components. Passages copied word for word are found to their true ends,
wherever they stand in a paragraph. The document with the smallest id keeps its
copy; in the others, runs of repeated text of some length go.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sentinela.llm.bitmaps import BITS, bit_of, bitmap, is_set, join_some
from sentinela.llm.buckets import group_similar
from sentinela.llm.jaccard_join import may_meet, prefix_entries
from sentinela.llm.shared_runs import shared_runs
from sentinela.llm.words import SPACED, Words, hash_words, list_column, mix, signed, slices
from sentinela.operators.components import connected_components
from sentinela.sources.tables import settled, stored

SHINGLE = 5
SHORTEST = 8  # words; a shorter sentence belongs to the paragraph before it
NO_MARKS = 64  # a word in so many is a cut, whatever the marks
_TOP = np.uint64(0xFFFFFFFFFFFFFFFF)


def bands(similarity: float, recall: float) -> int:
    """How many bands of one minimum each find a pair of that similarity with
    at least that probability. Wider bands would need more of them, and the
    exact comparison removes chance collisions anyway."""
    return max(1, math.ceil(math.log(1 - recall) / math.log(1 - similarity) - 1e-9))


def cut_paragraphs(words: Words) -> np.ndarray:
    """Numbers of the words at which paragraphs begin."""
    n = len(words.hashes)
    if not n:
        return np.zeros(0, np.int64)
    heads = np.zeros(n, bool)
    heads[words.rows[:-1][np.diff(words.rows) > 0]] = True
    ends_sentence = np.isin(words.data[words.ends - 1], np.frombuffer(b".!?", np.uint8))
    lines = np.concatenate(([0], np.cumsum(words.data == 10)))
    new_line = lines[words.starts[1:]] > lines[words.ends[:-1]]
    starts = heads.copy()
    starts[1:] |= ends_sentence[:-1] | new_line | (words.hashes[:-1] % np.uint64(NO_MARKS) == 0)
    at = np.flatnonzero(starts)
    return at[heads[at] | (np.diff(at, append=n) >= SHORTEST)]


def _paragraphs(words: Words, keys: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Beginnings of paragraphs, a hash of each, its ``keys`` minima, and the
    shingle hash at each word (the highest value where none begins)."""
    begin = cut_paragraphs(words)
    n = len(words.hashes)
    length = np.diff(begin, append=n)
    shingle = np.zeros(n, np.uint64)
    for k in range(min(SHINGLE, n)):
        part = words.hashes[k:] * np.uint64(2 * k + 0x5851F42D4C957F2D)
        shingle[: len(part)] += part
    shingle = mix(shingle)
    left = np.repeat(begin + length, length) - np.arange(n)
    shingle[left < SHINGLE] = _TOP
    for i in np.flatnonzero(length < SHINGLE):  # only a text's first words can be so few
        shingle[begin[i]] = mix(np.bitwise_xor.reduce(words.hashes[begin[i]: begin[i] + length[i]] * np.arange(1, 2 * length[i], 2, np.uint64))[None])[0]
    real = np.where(shingle == _TOP, np.uint64(0), shingle)
    whole = mix(np.add.reduceat(mix(real), begin) + length.astype(np.uint64)) if n else shingle
    minima = [
        np.minimum.reduceat(np.where(shingle == _TOP, _TOP, mix(shingle ^ np.uint64(0x632BE59BD9B4E019 * (k + 1) % 2**64))), begin) if n else shingle
        for k in range(keys)
    ]
    return begin, whole, np.stack(minima, 1) if n else np.zeros((0, keys), np.uint64), shingle


def _all_paragraphs(source: DataFrame, keys: int) -> DataFrame:
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            words = hash_words(part.column(1), SPACED)
            begin, whole, minima, _ = _paragraphs(words, keys)
            row = np.searchsorted(words.rows, begin, "right") - 1
            head = np.concatenate(([0], np.cumsum((words.data & 0xC0) != 0x80)))
            start = head[words.starts[begin]] - head[words.texts[row]]
            after = np.append(start[1:], 0)
            last = np.append(row[1:] != row[:-1], True) if len(row) else np.zeros(0, bool)
            end = np.where(last, head[words.texts[row + 1]] - head[words.texts[row]], after) if len(row) else start
            yield pa.RecordBatch.from_arrays([
                part.column(0).take(pa.array(row)), pa.array(signed(whole)), list_column(signed(minima.ravel()), np.arange(len(begin) + 1) * keys),
                pa.array((begin - words.rows[row]).astype(np.int32)), pa.array(np.diff(begin, append=len(words.hashes)).astype(np.int32)),
                pa.array(start.astype(np.int32)), pa.array(end.astype(np.int32)),
            ], ["doc_id", "id", "keys", "word", "n", "start", "end"])

    return stored(source.mapInArrow(cut, "doc_id long, id long, keys array<long>, word int, n int, start int, end int"), "paragraphs")


def _shingles_of(source: DataFrame, wanted: DataFrame) -> DataFrame:
    """(id, shingles) of the ``wanted`` paragraphs (id, doc_id)."""
    texts = bitmap(wanted.select(bit_of(F.col("doc_id")).alias("bit")))
    ids = bitmap(wanted.select(bit_of(F.col("id"), is_hash=True).alias("bit")))
    marked = source.withColumn("bit", bit_of(F.col("doc_id")))

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            chosen = batch.filter(pa.array(is_set(texts, batch.column(2).to_numpy())))
            for part in slices(iter([chosen]), "text"):
                words = hash_words(part.column(1), SPACED)
                begin, whole, _, shingle = _paragraphs(words, 1)
                take = np.flatnonzero(is_set(ids, (whole % np.uint64(BITS)).astype(np.int64)))
                ends = np.append(begin[1:], len(words.hashes))
                found = [np.unique(shingle[begin[i]: ends[i]]) for i in take]
                found = [f[f != _TOP] for f in found]
                row = np.searchsorted(words.rows, begin[take], "right") - 1
                yield pa.RecordBatch.from_arrays([
                    part.column(0).take(pa.array(row)), pa.array(signed(whole[take])),
                    list_column(signed(np.concatenate([*found, np.zeros(0, np.uint64)])), np.concatenate(([0], np.cumsum([len(f) for f in found], dtype=np.int64)))),
                ], ["doc_id", "id", "shingles"])

    rows = marked.select("doc_id", "text", "bit").mapInArrow(sets, "doc_id long, id long, shingles array<long>")
    return rows.join(wanted, ["id", "doc_id"]).dropDuplicates(["id"]).select("id", "shingles")


def remove_repeats(
    documents: DataFrame, similarity: float = 0.8, recall: float = 0.95, shortest_passage: int = 40, keep: tuple[str, ...] = ()
) -> DataFrame:
    """One row per document (doc_id, text): ``doc_id``, the ``keep`` columns,
    ``text`` without the passages that a document of smaller id has too,
    ``removed_words``, and ``class_id``, the smallest id among the documents
    it shares removed passages with, directly or through others (its own, if
    it shares none).

    A passage is a run of at least ``shortest_passage`` words made up of
    repeated paragraphs and of words copied exactly. Repeats inside one
    document stay. Null and empty texts stay as they are.
    """
    source = documents.select("doc_id", "text")
    edits = settled(documents.sparkSession, lambda: _edits(source, similarity, recall, shortest_passage), "edits")
    return join_some(documents.select("doc_id", "text", *keep), edits, "left").select(
        "doc_id", *keep, F.when(F.col("cuts").isNull(), F.col("text")).otherwise(_without(F.col("text"), F.col("cuts"))).alias("text"),
        F.coalesce(F.aggregate("cuts", F.lit(0).cast("long"), lambda n, c: n + c["n"]), F.lit(0)).alias("removed_words"),
        F.coalesce("class_id", "doc_id").alias("class_id"),
    )


def _edits(source: DataFrame, similarity: float, recall: float, shortest_passage: int) -> DataFrame:
    """(doc_id, cuts, owners, class_id) of the documents that share passages."""
    keys = bands(similarity, recall)
    paragraphs = _all_paragraphs(source, keys)
    # Equal paragraphs are one from here on.
    distinct = stored(paragraphs.groupBy("id").agg(
        F.min("doc_id").alias("first"), F.max("doc_id").alias("last")
    ), "distinct")
    entries = paragraphs.select("id", F.col("n").alias("size"), F.lit(0).alias("rank"), F.posexplode("keys").alias("band", "key"))
    entries = entries.select(F.xxhash64("band", "key").alias("bucket"), "rank", "size", "id")

    def sets_of(ids: DataFrame) -> DataFrame:
        wanted = ids.distinct().join(distinct.select("id", F.col("first").alias("doc_id")), "id")
        return stored(_shingles_of(source, stored(wanted, "wanted")), "sets")

    def similar(pairs: DataFrame) -> DataFrame:
        sets = sets_of(pairs.select(F.explode(F.array("a", "b")).alias("id")))
        one = sets.select(F.col("id").alias("a"), F.col("shingles").alias("_a"))
        two = sets.select(F.col("id").alias("b"), F.col("shingles").alias("_b"))
        common = F.size(F.array_intersect("_a", "_b"))
        return pairs.join(one, "a").join(two, "b").where(common >= similarity * (F.size("_a") + F.size("_b") - common)).select("a", "b")

    percent = round(100 * similarity)
    grouped = lambda: group_similar(entries, similar, may_meet(percent), lambda ids: prefix_entries(sets_of(ids), percent))
    groups = settled(source.sparkSession, grouped, "groups")
    places = distinct.join(groups, "id", "left").select("id", "first", "last", F.coalesce("component", "id").alias("component"))
    owners = places.groupBy("component").agg(F.min("first").alias("owner"), F.max("last").alias("last")).where("owner <> last")
    repeated = places.join(owners.select("component", "owner"), "component").select("id", "owner")
    found = paragraphs.drop("keys").join(repeated, "id").where("doc_id <> owner")

    columns = ["doc_id", "word", "n", "start", "end", "owner"]
    parts = found.select(columns).unionByName(shared_runs(source, shortest_passage))
    cuts = stored(_long_runs(parts, shortest_passage), "cuts")
    shared = cuts.select(F.col("doc_id").alias("a"), F.explode("owners").alias("b"))
    classes = connected_components(shared).select(F.col("id").alias("doc_id"), F.col("component").alias("class_id"))
    return cuts.join(classes, "doc_id", "full")


def _long_runs(parts: DataFrame, shortest: int) -> DataFrame:
    """Join the parts of each document that touch or overlap and keep runs of
    enough words: (doc_id, cuts, owners), the latter of the parts in each run
    that are long enough by themselves or, without such, of all."""

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            row = np.repeat(np.arange(batch.num_rows), batch.column(1).value_lengths().to_numpy())
            word, n, start, end, owner = (a.to_numpy().astype(np.int64) for a in batch.column(1).flatten().flatten())
            order = np.lexsort((word, row))
            word, n, start, end, owner = (a[order] for a in (word, n, start, end, owner))
            stop = (row << 32) + word + n
            begin = np.flatnonzero(np.append(True, (row[1:] << 32) + word[1:] > np.maximum.accumulate(stop)[:-1]))
            length = np.maximum.reduceat(word + n, begin) - word[begin]
            take = length >= shortest
            runs = pa.StructArray.from_arrays([
                pa.array(a[take].astype(np.int32)) for a in (length, start[begin], np.maximum.reduceat(end, begin))
            ], ["n", "start", "end"])
            in_run = np.repeat(np.arange(len(begin)), np.diff(begin, append=len(row)))
            alone = n >= shortest
            inside = take[in_run] & (alone | ~np.logical_or.reduceat(alone, begin)[in_run])
            offsets = lambda rows: np.concatenate(([0], np.cumsum(np.bincount(rows, minlength=batch.num_rows))))
            yield pa.RecordBatch.from_arrays([
                batch.column(0), pa.ListArray.from_arrays(pa.array(offsets(row[begin][take]).astype(np.int32)), runs), list_column(owner[inside], offsets(row[inside])),
            ], ["doc_id", "cuts", "owners"])

    rows = parts.groupBy("doc_id").agg(F.collect_list(F.struct("word", "n", "start", "end", "owner")).alias("parts"))
    return rows.mapInArrow(join, "doc_id long, cuts array<struct<n:int,start:int,end:int>>, owners array<long>").where(F.size("cuts") > 0)


def _without(text: Column, cuts: Column) -> Column:
    """The text between the cuts."""
    begins = F.concat(F.array(F.lit(0)), F.transform(cuts, lambda c: c["end"]))
    ends = F.concat(F.transform(cuts, lambda c: c["start"]), F.array(F.length(text)))
    return F.array_join(F.transform(F.arrays_zip(begins.alias("a"), ends.alias("b")), lambda s: F.substring(text, s["a"] + 1, s["b"] - s["a"])), "")
