"""Finding every run of words that a document shares with an earlier one.

A window is a run of a given number of words, wherever it begins. Its anchor is
the smallest hash among the shorter runs inside it, so equal windows have equal
anchors, and neighbouring windows mostly have the same one. A text thereby
falls into stretches of windows with one anchor. Equal stretches are compared
as a whole; only those that have an anchor in common but differ, which is where
shared runs begin and end, are compared window by window. No shared run of a
window's length or more is missed, whatever stands around it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sentinela.llm.bitmaps import BITS, bit_of, bitmap, is_set
from sentinela.llm.words import SPACED, Words, hash_words, mix, signed, slices
from sentinela.sources.tables import stored

ANCHOR = 8  # words whose hash can be an anchor


def character_places(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """For each word, the characters of its text before it, and before the
    next word; after a text's last word, all of them."""
    counts = np.diff(words.rows)
    head = np.concatenate(([0], np.cumsum((words.data & 0xC0) != 0x80)))
    start = head[words.starts] - np.repeat(head[words.texts[:-1]], counts)
    after = np.append(start[1:], 0)[: len(start)]
    after[words.rows[1:][counts > 0] - 1] = np.diff(head[words.texts])[counts > 0]
    return start, after


def _stretches(words: Words, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Numbers of the words at which windows begin and a hash of each window;
    the windows at which stretches begin, with the anchor and a hash of each."""
    n, size = len(words.hashes), min(ANCHOR, length)
    factor = lambda k: np.uint64(2 * k + 0x2545F4914F6CDD1D)
    short = np.zeros(n, np.uint64)
    for k in range(min(size, n)):
        short[: n - k] += words.hashes[k:] * factor(k)
    short = mix(short)
    at = np.flatnonzero(np.repeat(words.rows[1:], np.diff(words.rows)) - np.arange(n) >= length)
    window = np.zeros(len(at), np.uint64)
    for k, offset in enumerate([*range(0, length - size, size), length - size]):
        window += short[at + offset] * factor(k)
    window = mix(window)
    covered = 1
    while covered < length - size + 1:
        step = min(covered, length - size + 1 - covered)
        short[: max(n - step, 0)] = np.minimum(short[: max(n - step, 0)], short[step:])
        covered += step
    anchor = short[at]
    begin = np.flatnonzero((np.diff(at, prepend=-2) != 1) | (anchor != np.roll(anchor, 1)) | (np.arange(len(at)) == 0))
    if not len(begin):
        return at, window, begin, anchor, anchor
    whole = mix(np.add.reduceat(window, begin) + np.diff(begin, append=len(at)).astype(np.uint64))
    return at, window, begin, anchor[begin], whole


def shared_runs(source: DataFrame, length: int) -> DataFrame:
    """Parts of ``source`` texts (doc_id, text) that a document of smaller id
    has too: (doc_id, word, n, start, end, owner) with the first word, the
    number of words, the characters from ``start`` to ``end`` and that
    document. Together the parts cover all shared runs of at least ``length``
    words, and nothing else; they may overlap."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            words = hash_words(part.column(1), SPACED)
            at, _, begin, anchor, whole = _stretches(words, length)
            start, after = character_places(words)
            last = at[np.append(begin[1:], len(at))[: len(begin)] - 1] + length - 1
            first = at[begin]
            row = np.searchsorted(words.rows, first, "right") - 1
            yield pa.RecordBatch.from_arrays([
                part.column(0).take(pa.array(row)), pa.array(signed(anchor)), pa.array(signed(whole)),
                *(pa.array(a.astype(np.int32)) for a in (first - words.rows[row], last - first + 1, start[first], after[last])),
            ], ["doc_id", "anchor", "id", "word", "n", "start", "end"])

    source = source.where("doc_id is not null and text is not null")
    kind = "doc_id long, anchor long, id long, word int, n int, start int, end int"
    every = stored(source.mapInArrow(cut, kind), "stretches")
    anchors = every.groupBy("anchor").agg(
        F.min("doc_id").alias("low"), F.max("doc_id").alias("high"), (F.min("id") != F.max("id")).alias("differ")
    ).where("low <> high").select("anchor", "differ")
    anchors = stored(anchors, "anchors")
    bits = bitmap(anchors.select(bit_of(F.col("anchor"), is_hash=True).alias("bit")))

    def in_several(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(is_set(bits, batch.column(1).to_numpy() % BITS)))

    common = stored(every.mapInArrow(in_several, kind).join(anchors, "anchor"), "common-stretches")
    firsts = stored(common.groupBy("id").agg(F.min("doc_id").alias("owner"), F.max("doc_id").alias("last"), F.max("differ").alias("differ")), "first-stretches")
    copies = common.join(firsts.where("owner <> last").select("id", "owner"), "id").where("doc_id <> owner")

    # The first document with a stretch may share a part of it with one before.
    parts = _windows_of(source, firsts.where("differ").select("id", F.col("owner").alias("doc_id")), length)
    partly = parts.withColumn("owner", F.min("doc_id").over(Window.partitionBy("window"))).where("doc_id <> owner")
    columns = ["doc_id", "word", "n", "start", "end", "owner"]
    return copies.select(columns).unionByName(partly.withColumn("n", F.lit(length)).select(columns))


def _windows_of(source: DataFrame, wanted: DataFrame, length: int) -> DataFrame:
    """The windows of the ``wanted`` stretches (id, doc_id), and of a few others."""
    texts = bitmap(wanted.select(bit_of(F.col("doc_id")).alias("bit")))
    ids = bitmap(wanted.select(bit_of(F.col("id"), is_hash=True).alias("bit")))

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            chosen = batch.filter(pa.array(is_set(texts, batch.column(2).to_numpy())))
            for part in slices(iter([chosen]), "text"):
                words = hash_words(part.column(1), SPACED)
                at, window, begin, _, whole = _stretches(words, length)
                start, after = character_places(words)
                take = np.repeat(is_set(ids, (whole % np.uint64(BITS)).astype(np.int64)), np.diff(begin, append=len(at)))
                first = at[take]
                row = np.searchsorted(words.rows, first, "right") - 1
                yield pa.RecordBatch.from_arrays([
                    part.column(0).take(pa.array(row)), pa.array(signed(window[take])),
                    *(pa.array(a.astype(np.int32)) for a in (first - words.rows[row], start[first], after[first + length - 1])),
                ], ["doc_id", "window", "word", "start", "end"])

    marked = source.select("doc_id", "text", bit_of(F.col("doc_id")).alias("bit"))
    return marked.mapInArrow(windows, "doc_id long, window long, word int, start int, end int")
