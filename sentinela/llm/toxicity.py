"""Toxicity scores from two Kneser-Ney models, one per class.

A bigram model of toxic and one of ordinary texts give each word a likelihood
after the word before it. The score of a text is the difference of its two
log-likelihoods divided by its length, turned into a probability. Both models
fall back to the same continuation counts (after how many different words a
word occurs, in either class), so expressions too rare to say anything about
a class weigh the same in both and cancel out.

Expressions get counts of their own if their shares in the two classes differ
by more than chance explains, however rare they are; all others count together.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sentinela.llm.words import ALPHANUMERIC, hash_words, signed, slices
from sentinela.sources.tables import stored

COUNTS = ("docs0", "docs1", "uses0", "uses1")
DISCOUNT = 0.75
CHANCE = 5.0


@dataclass
class ToxicityModel:
    """Log-likelihood differences of words and of word pairs, and the line
    that turns a text's mean difference into a probability."""

    words: np.ndarray  # sorted hashes; word i has number i + 1, others 0
    word_gain: np.ndarray  # by number
    pairs: np.ndarray  # sorted (number before * size + number)
    pair_gain: np.ndarray
    slope: float = 1.0
    offset: float = 0.0
    steady_words: int = 30  # added to every length, so that short texts need clear signs

    def differences(self, text: pa.Array) -> np.ndarray:
        """Log-likelihood difference per word of each text; 0 if it has none."""
        hashed = hash_words(text, ALPHANUMERIC)
        number = word_numbers(hashed.hashes, self.words)
        gain = self.word_gain[number]
        if len(self.pairs):
            pair = pair_codes(number, hashed.rows, len(self.word_gain))
            at = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
            gain = np.where(self.pairs[at] == pair, self.pair_gain[at], gain)
        total = np.concatenate(([0.0], np.cumsum(gain)))
        return (total[hashed.rows[1:]] - total[hashed.rows[:-1]]) / (np.diff(hashed.rows) + self.steady_words)

    def scores(self, text: pa.Array) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * self.differences(text) + self.offset, -500, 500)))


def word_numbers(hashes: np.ndarray, words: np.ndarray) -> np.ndarray:
    if not len(words):
        return np.zeros(len(hashes), np.int64)
    at = np.minimum(np.searchsorted(words, hashes), len(words) - 1)
    return np.where(words[at] == hashes, at + 1, 0)


def pair_codes(number: np.ndarray, rows: np.ndarray, size: int) -> np.ndarray:
    """Each word with the one before it; a text's first word follows ``size - 1``."""
    before = np.roll(number, 1)
    before[rows[:-1][np.diff(rows) > 0]] = size - 1
    return before * size + number


def _tally(keys: np.ndarray, row: np.ndarray, toxic: np.ndarray) -> list[np.ndarray]:
    """Distinct keys with their documents and uses in either class."""
    distinct, place = np.unique(keys, return_inverse=True)
    uses = np.bincount(place * 2 + toxic[row], minlength=2 * len(distinct))
    once = np.unique(place * np.int64(len(toxic)) + row)
    docs = np.bincount(once // len(toxic) * 2 + toxic[once % len(toxic)], minlength=2 * len(distinct))
    return [distinct, docs[::2], docs[1::2], uses[::2], uses[1::2]]


def _counted(texts: DataFrame, words: np.ndarray | None, purpose: str) -> DataFrame:
    """Counts per word, or, given the known words, per pair of them. Tasks add
    up their own texts first; only those sums are shuffled."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            hashed = hash_words(part.column(0), ALPHANUMERIC)
            keys = signed(hashed.hashes)
            if words is not None:
                keys = pair_codes(word_numbers(hashed.hashes, words), hashed.rows, len(words) + 2)
            row = np.repeat(np.arange(part.num_rows), np.diff(hashed.rows))
            toxic = part.column(1).to_numpy(zero_copy_only=False).astype(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(a.astype(np.int64)) for a in _tally(keys, row, toxic)], ["key", *COUNTS])

    found = texts.select("text", "toxic").mapInArrow(count, "key long, docs0 long, docs1 long, uses0 long, uses1 long")
    return stored(found.groupBy("key").agg(*(F.sum(c).alias(c) for c in COUNTS)), purpose)


def _telling(counts: DataFrame, documents: tuple[int, int]) -> DataFrame:
    """The expressions whose shares in the two classes differ by more than
    ``CHANCE`` standard errors, however rare they are."""
    ordinary, toxic = documents
    pooled = (F.col("docs0") + F.col("docs1")) / (ordinary + toxic)
    error = F.sqrt(pooled * (1 - pooled) * (1 / ordinary + 1 / toxic))
    gap = F.abs(F.col("docs1") / toxic - F.col("docs0") / ordinary)
    return counts.where((F.greatest("docs0", "docs1") > 1) & (gap > CHANCE * error))


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    learn_from: Column | None = None,
    max_labels: int = 200_000,
) -> ToxicityModel:
    """Learn the models from ``documents`` (doc_id, text) that ``labels``
    (doc_id, toxic 0/1) covers and ``learn_from``, a condition on doc_id,
    allows. Beyond ``max_labels`` labelled documents, about that many are
    used, chosen by a hash of the id. A third of them is kept back to fit the
    probability line. Null labels teach nothing; of repeated ones the highest
    counts. Without both classes the model is neutral: every score is the
    share of toxic labels, or 0 without labels.
    """
    known = labels.where(F.col("toxic").isNotNull() & F.col("doc_id").isNotNull())
    if learn_from is not None:
        known = known.where(learn_from)
    known = known.groupBy("doc_id").agg((F.max("toxic") > 0).cast("int").alias("toxic"))
    draw = F.pmod(F.xxhash64("doc_id", F.lit(7)), F.lit(1_000_000))
    share = min(1.0, max_labels / max(1, known.count()))
    known = known.where(draw < share * 1_000_000).withColumn("part", F.pmod(F.xxhash64("doc_id", F.lit(11)), F.lit(3)))
    classes = {(r["part"] > 0, r["toxic"]): r["n"] for r in known.groupBy(F.col("part"), "toxic").agg(F.count("*").alias("n")).groupBy((F.col("part") > 0).cast("int").alias("part"), "toxic").agg(F.sum("n").alias("n")).collect()}
    sizes = classes.get((True, 0), 0), classes.get((True, 1), 0)
    if not all(sizes):
        toxic, total = sum(n for (_, t), n in classes.items() if t), sum(classes.values())
        prior = min(max(toxic / total if total else 0.0, 0.0), 1.0)
        return ToxicityModel(np.zeros(0, np.uint64), np.zeros(2), np.zeros(0, np.int64), np.zeros(0), 0.0, float(np.log(max(prior, 1e-300) / max(1 - prior, 1e-16))))
    # At most max_labels ids of 12 bytes: the side is bounded, so the texts stay where they are.
    texts = documents.select("doc_id", "text").join(F.broadcast(known), "doc_id")

    words = _telling(_counted(texts.where("part > 0"), None, "toxicity-words"), sizes).toPandas()
    hashes = words["key"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(hashes)
    hashes, words = hashes[order], words.iloc[order]
    size = len(hashes) + 2

    pairs = _counted(texts.where("part > 0"), hashes, "toxicity-pairs")
    after_number = F.pmod("key", F.lit(size))
    before = F.floor(F.col("key") / size).alias("n")
    after_rows = pairs.groupBy(after_number.alias("n")).agg(F.count("*").alias("kinds"), F.sum("uses0").alias("uses0"), F.sum("uses1").alias("uses1")).toPandas()
    before_rows = pairs.groupBy(before).agg(F.count("*").alias("kinds"), F.sum("uses0").alias("uses0"), F.sum("uses1").alias("uses1")).toPandas()
    kept = _telling(pairs.where(after_number > 0), sizes).toPandas().sort_values("key")

    def by_number(rows, column):
        out = np.zeros(size)
        out[rows["n"].to_numpy(np.int64)] = rows[column].to_numpy(float)
        return out

    continuation = by_number(after_rows, "kinds") + 0.5
    shared = continuation / continuation.sum()
    word_odds = []
    for k in ("uses0", "uses1"):
        uses = by_number(after_rows, k)
        word_odds.append((np.maximum(uses - DISCOUNT, 0) + DISCOUNT * (uses > 0).sum() * shared) / uses.sum())
    code = kept["key"].to_numpy(np.int64)
    first, second = code // size, code % size
    contexts = [by_number(before_rows, k) for k in ("uses0", "uses1")]
    left_over = DISCOUNT * by_number(before_rows, "kinds") / np.maximum(sum(contexts), 1)
    pair_odds = [
        np.maximum(kept[k].to_numpy(float) - DISCOUNT, 0) / np.maximum(contexts[i][first], 1) + left_over[first] * word_odds[i][second]
        for i, k in enumerate(("uses0", "uses1"))
    ]
    word_gain = np.log(word_odds[1] / word_odds[0])
    word_gain[[0, -1]] = 0.0  # all rare words together are as likely in either class
    model = ToxicityModel(hashes, word_gain, code, np.log(pair_odds[1] / pair_odds[0]))
    model.slope, model.offset = _fit_line(texts.where("part = 0"), model)
    return model


def _fit_line(texts: DataFrame, model: ToxicityModel) -> tuple[float, float]:
    """Logistic regression of the label on the difference per word, by
    Newton's method with a weak pull towards 0."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            yield pa.RecordBatch.from_arrays([pa.array(model.differences(part.column(0))), part.column(1)], ["x", "toxic"])

    rows = texts.select("text", "toxic").mapInArrow(measure, "x double, toxic int").toPandas()
    x = np.stack([rows["x"].to_numpy(float), np.ones(len(rows))], 1)
    toxic = rows["toxic"].to_numpy(float)
    line = np.zeros(2)
    pull = np.array([1e-4, 1e-3])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ line, -30, 30)))
        slope = x.T @ (toxic - p) - pull * line
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + np.diag(pull), slope)
        line += np.clip(step, -50, 50)
        if np.abs(step).max() < 1e-6:
            break
    return float(line[0]), float(line[1])


def score_toxicity(documents: DataFrame, model: ToxicityModel, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The ``keep`` columns of every document and ``score``, from 0 to 1 and
    higher for toxic texts. Texts without words, null ones included, get the
    score of a text that says nothing either way."""
    kept = [F.col(c) for c in keep]
    source = documents.select(F.col("text").alias("_text"), *kept)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "_text"):
            yield pa.RecordBatch.from_arrays([*part.columns[1:], pa.array(model.scores(part.column(0)))], [*keep, "score"])

    kinds = ", ".join(f"`{c}` {source.schema[c].dataType.simpleString()}" for c in keep)
    return source.mapInArrow(score, f"{kinds}, score double")
