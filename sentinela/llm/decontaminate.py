"""Finding benchmark passages in training documents.

Every task builds FM-indexes over its own documents and searches all phrases
of the benchmark in them. A phrase is a window of 13 consecutive words of a
benchmark item, or a shorter item whole. Words that no benchmark item has
cannot be part of an occurrence, so an index holds only the runs of benchmark
words that are long enough for the shortest phrase; this loses no occurrence.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sentinela.llm.fm_index import FMIndex
from sentinela.llm.words import ALPHANUMERIC, hash_words, slices

WINDOW = 13
SHARD_WORDS = 1 << 19  # words in one index
BLOCK_CHARACTERS = 1 << 22  # benchmark text searched in one pass over the documents
FOUND = "n_words long, spans array<struct<first_word:long,end_word:long,start:long,end:long>>, items array<string>"


class Phrases:
    """The distinct windows of benchmark items, as numbers of their words."""

    def __init__(self, ids: list, texts: list[str | None], window: int = WINDOW):
        hashed = hash_words(pa.array(texts, pa.string()), ALPHANUMERIC)
        self.vocabulary, number = np.unique(hashed.hashes, return_inverse=True)
        number += 1
        names = sorted({str(item) for item in ids if item is not None})
        number_of = {name: i for i, name in enumerate(names)}
        rows, owners = [], []
        for item, a, b in zip(ids, hashed.rows[:-1], hashed.rows[1:], strict=True):
            if a < b:
                width = min(window, b - a)
                part = np.zeros((b - a - width + 1, window), np.int32)
                part[:, :width] = np.lib.stride_tricks.sliding_window_view(number[a:b], width)
                rows.append(part)
                owners.append(np.full(len(part), -1 if item is None else number_of[str(item)], np.int64))
        all_rows = np.concatenate(rows) if rows else np.zeros((0, window), np.int32)
        self.windows, place = np.unique(all_rows, axis=0, return_inverse=True)
        self.lengths = (self.windows > 0).sum(1)
        # Phrase and item of each occurrence in the benchmark, by phrase.
        found = np.unique(np.stack([place.ravel(), np.concatenate([*owners, np.zeros(0, np.int64)])], 1), axis=0)
        found = found[found[:, 1] >= 0]
        self.names, self.owner = names, found[:, 1].astype(np.int32)
        self.first_owner = np.searchsorted(found[:, 0], np.arange(len(self.windows) + 1))

    def items(self, phrase: int) -> list[str]:
        """The items that hold a phrase."""
        return [self.names[i] for i in self.owner[self.first_owner[phrase] : self.first_owner[phrase + 1]]]


class _Shard:
    """Documents gathered for one index."""

    def __init__(self, phrases: Phrases):
        self.phrases, self.shortest = phrases, int(phrases.lengths.min(initial=WINDOW))
        self.clear()

    def clear(self) -> None:
        self.ids, self.counts, self.size, self.documents = [], [], 0, 0
        self.text, self.document, self.word, self.start, self.end = [], [], [], [], []

    def add(self, part: pa.RecordBatch) -> None:
        hashed = hash_words(part.column(1), ALPHANUMERIC)
        self.ids.append(part.column(0))
        self.counts.append(np.diff(hashed.rows))
        vocabulary = self.phrases.vocabulary
        if len(vocabulary) and len(hashed.hashes):
            at = np.minimum(np.searchsorted(vocabulary, hashed.hashes), len(vocabulary) - 1)
            number = np.where(vocabulary[at] == hashed.hashes, at + 1, 0)
            # Runs of benchmark words inside one document, long enough to hold a phrase.
            known = number > 0
            opens = known.copy()
            opens[1:] &= ~known[:-1]
            heads = hashed.rows[:-1][np.diff(hashed.rows) > 0]
            opens[heads] = known[heads]
            begin = np.flatnonzero(opens)
            run = np.cumsum(opens) - 1
            length = np.bincount(run[known], minlength=len(begin))
            keep = np.flatnonzero(known & (length[np.maximum(run, 0)] >= self.shortest)) if len(begin) else np.zeros(0, np.int64)
            if len(keep):
                closing = np.flatnonzero(np.diff(run[keep], append=-1)) + 1  # a 0 after each run
                row = np.searchsorted(hashed.rows, keep, "right") - 1
                head = np.concatenate(([0], np.cumsum((hashed.data & 0xC0) != 0x80)))  # characters before each byte
                begins = head[hashed.texts[row]]
                for store, values in (
                    (self.text, number[keep]), (self.document, row + self.documents), (self.word, keep - hashed.rows[row]),
                    (self.start, head[hashed.starts[keep]] - begins), (self.end, head[hashed.ends[keep]] - begins),
                ):
                    store.append(np.insert(values, closing, 0))
                self.size += len(keep) + len(closing)
        self.documents += part.num_rows

    def search(self) -> pa.RecordBatch:
        """The gathered documents with their merged spans and found items."""
        spans: dict[int, list[dict]] = {}
        items: dict[int, set[str]] = {}
        if self.size and len(self.phrases.windows):
            document, word, start, end = (np.concatenate(x) for x in (self.document, self.word, self.start, self.end))
            index = FMIndex(np.concatenate(self.text))
            low, high = index.search(self.phrases.windows, self.phrases.lengths)
            found = np.flatnonzero(high > low)
            times = (high - low)[found]
            phrase = np.repeat(found, times)
            rows = np.repeat(low[found] - np.concatenate(([0], np.cumsum(times)[:-1])), times) + np.arange(times.sum())
            at = index.locate(rows)
            for d, p in np.unique(np.stack([document[at], phrase], 1), axis=0).tolist() if len(at) else ():
                items.setdefault(d, set()).update(self.phrases.items(p))
            cover = np.zeros(self.size + 1, np.int64)
            np.add.at(cover, at, 1)
            np.add.at(cover, at + self.phrases.lengths[phrase], -1)
            hit = np.concatenate(([0], (np.cumsum(cover)[:-1] > 0).astype(np.int8), [0]))
            for a, b in zip(np.flatnonzero(np.diff(hit) == 1).tolist(), np.flatnonzero(np.diff(hit) == -1).tolist(), strict=True):
                spans.setdefault(int(document[a]), []).append(
                    {"first_word": int(word[a]), "end_word": int(word[b - 1]) + 1, "start": int(start[a]), "end": int(end[b - 1])}
                )
        n = range(self.documents)
        span = pa.struct([(k, pa.int64()) for k in ("first_word", "end_word", "start", "end")])
        out = pa.RecordBatch.from_arrays([
            pa.concat_arrays(self.ids), pa.array(np.concatenate(self.counts).astype(np.int64)),
            pa.array([spans.get(i, []) for i in n], pa.list_(span)), pa.array([sorted(items.get(i, ())) for i in n], pa.list_(pa.string())),
        ], ["id", "n_words", "spans", "items"])
        self.clear()
        return out


def _pass(source: DataFrame, phrases: Phrases) -> DataFrame:
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = _Shard(phrases)
        for part in slices(batches, "text"):
            shard.add(part)
            if shard.size >= SHARD_WORDS or shard.documents >= 10_000:
                yield shard.search()
        if shard.documents:
            yield shard.search()

    return source.mapInArrow(search, f"id {source.schema['id'].dataType.simpleString()}, {FOUND}")


def words_hit(spans: str = "spans") -> Column:
    return F.aggregate(spans, F.lit(0).cast("long"), lambda n, s: n + s["end_word"] - s["first_word"])


def merged_spans(spans: Column) -> Column:
    """Join overlapping spans of one document into one."""
    empty = F.slice(F.array_sort(spans), 1, 0)

    def add(done: Column, s: Column) -> Column:
        last = F.element_at(done, -1)
        joined = F.struct(
            last["first_word"].alias("first_word"), F.greatest(last["end_word"], s["end_word"]).alias("end_word"),
            last["start"].alias("start"), F.greatest(last["end"], s["end"]).alias("end"),
        )
        return F.when((F.size(done) > 0) & (F.try_element_at(done, F.lit(-1))["end_word"] > s["first_word"]),
                      F.concat(F.slice(done, 1, F.greatest(F.size(done) - 1, F.lit(0))), F.array(joined))).otherwise(F.concat(done, F.array(s)))

    return F.aggregate(F.array_sort(spans), empty, add)


def find_benchmark(documents: DataFrame, benchmark: DataFrame, block_characters: int = BLOCK_CHARACTERS) -> DataFrame:
    """One row per document (doc_id, text): ``doc_id``, ``n_words``, the
    merged ``spans`` that benchmark items (item_id, text) cover, as words and
    as characters, and ``items``, the sorted ids found.

    Null or empty texts have no words and no spans; null or empty items occur
    nowhere, and an item with a null id covers words without being listed.
    Items go to the tasks in blocks of at most ``block_characters`` (a longer
    item is a block of its own), one pass over the documents for each.
    """
    items = benchmark.select("item_id", "text").where(F.length("text") > 0)
    total = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = -(-total // block_characters) or 1
    # Several passes meet again by id and text: ids may repeat or be missing.
    row = F.col("doc_id") if blocks == 1 else F.struct("doc_id", F.xxhash64("text").alias("text"))
    source = documents.select(row.alias("id"), "text")
    passes = []
    for i in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == i).collect()
        passes.append(_pass(source, Phrases([r[0] for r in rows], [r[1] for r in rows])))
    if blocks == 1:
        return passes[0].withColumnRenamed("id", "doc_id")
    found = reduce(DataFrame.unionByName, passes).groupBy("id").agg(
        F.max("n_words").alias("n_words"), merged_spans(F.flatten(F.collect_set("spans"))).alias("spans"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items"), (F.count("*") / blocks).cast("int").alias("copies"),
    )
    return found.withColumn("copy", F.explode(F.sequence(F.lit(1), "copies"))).select(F.col("id.doc_id").alias("doc_id"), "n_words", "spans", "items")


def is_contaminated(n_words: Column, n_hit: Column) -> Column:
    """A twentieth of the words or more come from the benchmark."""
    return (n_hit > 0) & (20 * n_hit >= n_words)
