"""Hashing the words of whole Arrow text columns without per-row Python.

Texts are read as one UTF-8 byte buffer. Each word gets a 64-bit hash from a
polynomial over its bytes, taken as differences of one running sum, so the
work per byte is a handful of numpy passes whatever the number of rows. Two
words are the same word when their hashes are; over 10^11 distinct words the
chance that any two collide is below one in a thousand per word compared.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK = 1 << 18  # bytes hashed at a time: the arrays stay in the processor cache
LONG_WORD = 1 << 16  # longer words are hashed by blake2b, in any position
SLICE_BYTES = 1 << 21  # text handled at a time
_BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2^64
_MASK = (1 << 64) - 1
_powers: list[np.ndarray] = []


@dataclass(frozen=True)
class Alphabet:
    """Which bytes belong to words, and the value of each byte. The letters
    A to Z have the values of a to z when ``fold`` is set."""

    letter: np.ndarray
    value: np.ndarray

    @staticmethod
    def make(separators: bytes, fold: bool = True) -> Alphabet:
        letter = np.ones(256, bool)
        letter[np.frombuffer(separators, np.uint8)] = False
        value = np.random.default_rng(20240229).integers(1, 1 << 63, 256, np.uint64) * np.uint64(2) + np.uint64(1)
        if fold:
            value[65:91] = value[97:123]
        return Alphabet(letter, value)


# Words of digits, letters and everything beyond ASCII; A-Z read as a-z.
ALPHANUMERIC = Alphabet.make(bytes(b for b in range(128) if not chr(b).isalnum()))
# Words between spaces and the control characters from tab to carriage return.
SPACED = Alphabet.make(b" \t\n\v\f\r")


@dataclass
class Words:
    """The words of a run of rows: hashes and byte positions in ``data``. Row
    i has the words from ``rows[i]`` to ``rows[i + 1]`` and the bytes from
    ``texts[i]`` to ``texts[i + 1]``."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    rows: np.ndarray
    texts: np.ndarray
    data: np.ndarray


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every bit of a 64-bit value over all bits."""
    h = h ^ (h >> np.uint64(33))
    h *= np.uint64(0xFF51AFD7ED558CCD)
    h ^= h >> np.uint64(33)
    h *= np.uint64(0xC4CEB9FE1A85EC53)
    h ^= h >> np.uint64(33)
    return h


def text_buffer(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a text column and the row offsets; null is empty."""
    if column.null_count:
        column = pc.fill_null(column, "")
    column = column.cast(pa.large_string())
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset: column.offset + len(column) + 1]
    body = column.buffers()[2]
    data = np.frombuffer(body, np.uint8) if body is not None and body.size else np.zeros(0, np.uint8)
    first = int(offsets[0]) if len(offsets) else 0
    return data[first: int(offsets[-1]) if len(offsets) else 0], offsets - first


def slices(batches: Iterator[pa.RecordBatch], column: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches into runs of rows with about ``limit`` bytes of text
    each (a longer text is a run of its own), so memory follows the longest
    text and not the number of rows in a batch."""
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = pc.fill_null(pc.binary_length(batch.column(batch.schema.get_field_index(column))), 0)
        ends = np.cumsum(sizes.to_numpy(zero_copy_only=False).astype(np.int64))
        at = 0
        while at < batch.num_rows:
            before = int(ends[at - 1]) if at else 0
            to = max(at + 1, int(np.searchsorted(ends, before + limit, "right")))
            yield batch.slice(at, to - at)
            at = to


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    if not _powers or len(_powers[0]) < n:
        both = []
        for base in (_BASE, pow(_BASE, -1, 1 << 64)):
            table = np.full(max(n, CHUNK) + 1, base, np.uint64)
            table[0] = 1
            both.append(np.multiply.accumulate(table))
        _powers[:] = both
    return _powers[0], _powers[1]


def hash_words(column: pa.Array, alphabet: Alphabet) -> Words:
    data, offsets = text_buffer(column)
    hashes, starts, ends = [], [], []
    at, n = 0, len(data)
    edges = offsets[:-1][np.diff(offsets) > 0]  # where a text begins
    while at < n:
        to = min(at + CHUNK, n)
        letter = alphabet.letter[data[at:to]]
        if to < n:  # cut where no word goes on: after a separator or between two texts
            row = int(np.searchsorted(edges, to, "right")) - 1
            gaps = np.flatnonzero(~letter[-LONG_WORD:])
            cut = max(to - min(LONG_WORD, to - at) + int(gaps[-1]) + 1 if len(gaps) else 0, int(edges[row]))
            while cut <= at:  # one word fills the chunk: go on to its end
                more = alphabet.letter[data[to: to + CHUNK]]
                after = int(edges[row + 1]) if row + 1 < len(edges) else n
                gap = np.flatnonzero(~more)
                end = min(after, to + int(gap[0]) if len(gap) else n)
                if end <= to + len(more) or to + len(more) >= n:
                    cut = end
                to += len(more)
            to = cut
            letter = alphabet.letter[data[at:to]]
        found = _hash_chunk(data[at:to], letter, edges[np.searchsorted(edges, at): np.searchsorted(edges, to)] - at, alphabet)
        hashes.append(found[0])
        starts.append(found[1] + at)
        ends.append(found[2] + at)
        at = to
    join = lambda parts, kind: np.concatenate(parts) if parts else np.zeros(0, kind)
    begin = join(starts, np.int64)
    return Words(join(hashes, np.uint64), begin, join(ends, np.int64), np.searchsorted(begin, offsets), offsets, data)


def _hash_chunk(data: np.ndarray, letter: np.ndarray, texts: np.ndarray, alphabet: Alphabet):
    opens, closes = letter.copy(), letter.copy()
    opens[1:] &= ~letter[:-1]
    closes[:-1] &= ~letter[1:]
    opens[texts] = letter[texts]
    last = texts[texts > 0] - 1
    closes[last] = letter[last]
    starts, ends = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    up, down = _power_tables(len(data))
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(alphabet.value[data] * up[: len(data)], out=total[1:])
    hashes = mix((total[ends] - total[starts]) * down[starts])
    for i in np.flatnonzero(ends - starts > LONG_WORD):
        word = alphabet.value[data[starts[i]: ends[i]]].tobytes()
        hashes[i] = int.from_bytes(hashlib.blake2b(word, digest_size=8).digest(), "little")
    return hashes, starts, ends


def shingles(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``size`` words inside a row, in order, and the
    row offsets. A row with fewer words, but not none, has one shingle: its
    whole sequence."""
    h, rows = words.hashes, words.rows
    counts = np.diff(rows)
    if not len(h):
        return h, np.zeros(len(rows), np.int64)
    value = np.zeros(len(h), np.uint64)
    for k in range(size):
        part = h[k:] * np.uint64((2 * k + 3) * _BASE & _MASK)
        value[: len(part)] += part
    value = mix(value)
    keep = np.ones(len(h), bool)
    for k in range(1, size):  # the last starts of each row would run into the next
        late = (rows[1:] - k)[counts >= k]
        keep[late] = False
    for i in np.flatnonzero((counts > 0) & (counts < size)):
        word = h[rows[i]: rows[i + 1]].tobytes()
        keep[rows[i]] = True
        value[rows[i]] = int.from_bytes(hashlib.blake2b(word, digest_size=8).digest(), "little")
    made = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    return value[keep], np.concatenate(([0], np.cumsum(made)))


def distinct_per_row(values: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct values of each row, and the new row offsets."""
    parts = [np.unique(values[a:b]) for a, b in zip(rows[:-1].tolist(), rows[1:].tolist(), strict=True)]
    sizes = np.fromiter((len(p) for p in parts), np.int64, len(parts))
    return (np.concatenate(parts) if parts else values[:0]), np.concatenate(([0], np.cumsum(sizes)))


def signed(h: np.ndarray) -> np.ndarray:
    """The same 64 bits as Spark's long."""
    return h.view(np.int64)


def list_column(values: np.ndarray, rows: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(rows.astype(np.int32)), pa.array(values))
