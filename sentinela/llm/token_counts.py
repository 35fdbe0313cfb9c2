"""Counting the tokens of whole texts without encoding every word.

A piece tokenizer whose pieces never run on past a space encodes each
pre-token (the spaces before a word, and the word) on its own, so a text's
token count is the sum over its pre-tokens. Lengths are looked up in two
tiers inside the scan: a sorted table of the frequent pre-tokens, which is sent
to every task, and a cache of the task's own for the others, each of which
the tokenizer encodes once. Nothing is shuffled.

The frequent pre-tokens are the whole words of the tokenizer's vocabulary, so
the table is never larger than the vocabulary. Which words it holds changes
the speed only, never a count.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sentinela.llm.words import Alphabet, Words, hash_words, mix, slices

CACHE_ENTRIES = 500_000  # of a task's own cache, which then starts anew
_SPACE, _MARK = 0x20, "▁"  # the tokenizer writes a space as this mark


class PreTokens:
    """How a tokenizer's model splits texts, with lengths of pre-tokens."""

    def __init__(self, model: bytes):
        self.model = model
        self._load()
        pieces = [self.tokenizer.id_to_piece(i) for i in range(self.tokenizer.get_piece_size()) if not self.tokenizer.is_byte(i)]
        if any(_MARK in p.lstrip(_MARK) for p in pieces):
            raise ValueError("pieces of this tokenizer run on past a space")
        odd = "ﬁ  Ａ\u00a0 e\u0301 "
        if self.tokenizer.decode(self.tokenizer.encode(odd)) != odd:
            raise ValueError("this tokenizer rewrites texts before it splits them")
        used = set("".join(pieces))
        # Control characters outside all pieces are a token each and split words.
        self.alone = bytes(b for b in range(32) if chr(b) not in used)
        self.alphabet = Alphabet.make(bytes([_SPACE]) + self.alone, fold=False)
        words = [p[1:] for p in pieces if len(p) > 1 and p[0] == _MARK and p[1] != _MARK]
        hashed = hash_words(pa.array(words), self.alphabet)
        whole = np.diff(hashed.rows) == 1
        keys = self.keys(hashed.hashes, np.ones(len(hashed.hashes), np.int64))
        lengths = np.array(self.lengths([(1, w) for w, one in zip(words, whole, strict=True) if one]), np.int32)
        keys = keys[np.repeat(whole, np.diff(hashed.rows))]
        order = np.argsort(keys)
        self.table = keys[order], lengths[order]

    def _load(self) -> None:
        self.tokenizer = sentencepiece.SentencePieceProcessor(model_proto=self.model)

    def __getstate__(self):
        return {k: v for k, v in self.__dict__.items() if k != "tokenizer"}

    def __setstate__(self, state):
        self.__dict__.update(state)
        self._load()

    @staticmethod
    def keys(word_hashes: np.ndarray, spaces: np.ndarray) -> np.ndarray:
        return mix(word_hashes + spaces.astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93))

    def lengths(self, pre_tokens: list[tuple[int, str]]) -> list[int]:
        """Tokens of each (number of spaces, word). A line feed is put in
        front, since the tokenizer adds a space to the start of a text; the
        two tokens of that start are taken off again."""
        start = len(self.tokenizer.encode("\n"))
        return [len(ids) - start for ids in self.tokenizer.encode(["\n" + " " * n + w for n, w in pre_tokens], num_threads=1)]


def _spaces_before(words: Words) -> tuple[np.ndarray, list[tuple[int, int]]]:
    """Spaces joined to each word, and (row, length) of the space runs that
    no word follows. The start of a text counts as one more space."""
    data, rows = words.data, words.rows
    before = np.zeros(len(words.starts), np.int64)
    texts = np.flatnonzero(np.diff(words.texts))
    begins, ends = words.texts[:-1][texts], words.texts[1:][texts]
    space = data == _SPACE
    first = np.zeros(len(data) + 1, bool)
    first[begins] = True
    open_ = space.copy()
    open_[1:] &= ~space[:-1] | first[1:-1]
    run_at = np.flatnonzero(open_)
    close = space.copy()
    close[:-1] &= ~space[1:] | first[1:-1]
    run_to = np.flatnonzero(close) + 1
    length = run_to - run_at + first[run_at]
    slot = np.searchsorted(words.starts, run_to)
    joined = (slot < len(words.starts)) & ~first[run_to]
    joined[joined] = words.starts[slot[joined]] == run_to[joined]
    before[slot[joined]] = length[joined]
    bare = begins[~space[begins]]  # texts that begin with a word or a control character
    slot = np.searchsorted(words.starts, bare)
    is_word = slot < len(words.starts)
    is_word[is_word] = words.starts[slot[is_word]] == bare[is_word]
    before[slot[is_word]] = 1
    loose = [(int(p), 1) for p in bare[~is_word]] + list(zip(run_at[~joined].tolist(), length[~joined].tolist(), strict=True))
    return before, [(int(np.searchsorted(words.texts, p, "right")) - 1, n) for p, n in loose]


def count_slice(text: pa.Array, how: PreTokens, cache: dict[int, int]) -> np.ndarray:
    """Tokens of each text of a column."""
    if pc.any(pc.match_substring(text, _MARK)).as_py():
        text = pc.replace_substring(text, _MARK, " ")
    words = hash_words(text, how.alphabet)
    before, loose = _spaces_before(words)
    keys = how.keys(words.hashes, before)
    table, known = how.table
    at = np.minimum(np.searchsorted(table, keys), len(table) - 1)
    lengths = np.where(table[at] == keys, known[at], 0)
    missed = np.flatnonzero(lengths == 0)
    if len(missed):
        new, where, back = np.unique(keys[missed], return_index=True, return_inverse=True)
        found = np.fromiter(map(cache.get, new.tolist(), [0] * len(new)), np.int32, len(new))
        ask = np.flatnonzero(found == 0)
        spots = missed[where[ask]]
        body = words.data.tobytes() if len(ask) else b""
        found[ask] = how.lengths([
            (n, body[a:b].decode()) for n, a, b in zip(before[spots].tolist(), words.starts[spots].tolist(), words.ends[spots].tolist(), strict=True)
        ])
        if len(cache) + len(ask) > CACHE_ENTRIES:
            cache.clear()
        cache.update(zip(new[ask].tolist(), found[ask].tolist(), strict=True))
        lengths[missed] = found[back]
    alone = np.zeros(256, bool)
    alone[np.frombuffer(how.alone, np.uint8)] = True
    singles = np.concatenate(([0], np.cumsum(alone[words.data])))
    total = np.concatenate(([0], np.cumsum(lengths)))
    counts = total[words.rows[1:]] - total[words.rows[:-1]] + singles[words.texts[1:]] - singles[words.texts[:-1]]
    if loose:
        sizes = {n: how.lengths([(n, "")])[0] for n in {n for _, n in loose}}
        for row, n in loose:
            counts[row] += sizes[n]
    return counts


def count_tokens(documents: DataFrame, model: bytes, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: its id, ``n_bytes`` (UTF-8) and ``n_tokens`` as
    the sentencepiece ``model`` encodes the whole text, without begin, end or
    added special tokens. A null or empty text has 0 of both. Repeated rows
    each give a row; other columns are not read."""
    source = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    how = PreTokens(model)  # under 2 MB; Spark broadcasts large closures itself

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cache: dict[int, int] = {}
        for part in slices(batches, "text"):
            text = part.column(1)
            sizes = pc.fill_null(pc.binary_length(text), 0).cast(pa.int64())
            yield pa.RecordBatch.from_arrays([part.column(0), sizes, pa.array(count_slice(text, how, cache).astype(np.int64))], ["id", "n_bytes", "n_tokens"])

    kind = source.schema["id"].dataType.simpleString()
    return source.mapInArrow(counted, f"id {kind}, n_bytes long, n_tokens long").withColumnRenamed("id", id_column)
