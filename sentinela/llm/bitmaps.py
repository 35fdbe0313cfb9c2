"""Bit maps of fixed size that let a scan pass over rows nobody will join.

A set bit may belong to several values, so a few rows too many pass; the join
after the scan is what decides.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BITS = 1 << 23


def bit_of(value: Column, is_hash: bool = False) -> Column:
    """The bit of an id, or of a value that is a hash itself."""
    return F.pmod(value if is_hash else F.xxhash64(value), F.lit(BITS))


def bitmap(bits: DataFrame) -> np.ndarray:
    """A map with the bits in column ``bit`` set."""
    one = F.call_function("shiftleft", F.lit(1).cast("long"), (F.col("bit") % 32).cast("int"))
    words = bits.groupBy(F.floor(F.col("bit") / 32).alias("at")).agg(F.bit_or(one).alias("word")).toArrow()
    out = np.zeros(BITS // 32, np.uint32)
    out[words["at"].to_numpy()] = words["word"].to_numpy().astype(np.uint32)
    return out


def is_set(words: np.ndarray, bit: np.ndarray) -> np.ndarray:
    return (words[bit // 32] >> (bit % 32).astype(np.uint32)) & 1 == 1


def join_some(documents: DataFrame, some: DataFrame, how: str) -> DataFrame:
    """``documents`` joined with the stored rows ``some`` on doc_id; ``how`` is
    "left" or "left_anti". Documents that have no such row are only scanned, so
    their texts are not shuffled, however many ids ``some`` has."""
    bits = bitmap(some.select(bit_of(F.col("doc_id")).alias("bit")))

    @F.pandas_udf("boolean")
    def may_be_there(bit: pd.Series) -> pd.Series:
        return pd.Series(is_set(bits, bit.to_numpy()))

    there = may_be_there(bit_of(F.col("doc_id")))
    return documents.where(there).join(some, "doc_id", how).unionByName(documents.where(~there), allowMissingColumns=True)
