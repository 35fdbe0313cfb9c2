"""A stored table that changes a little at a time.

Rows lie in buckets by the hash of their key. A version of the table is a list
that names, for every bucket, the folder holding its rows, so a change writes
the buckets it touches and takes over the others as they are. The list is
published in one step after everything is written: readers see the table
before a change or after it, and a writer that fails leaves no trace.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sentinela.sources.snapshot import newest_pointer, publish_pointer


@dataclass
class BucketTable:
    """A table under ``root``. It can have several parts, such as its rows and
    a summary of them, which always change together."""

    spark: SparkSession
    root: str

    def folders(self) -> list[str | None]:
        """Per bucket the folder with its rows; empty before the first write."""
        return (newest_pointer(self.spark, self.root) or {"folders": []})["folders"]

    def read(self, part: str, schema: str, only: Iterable[int] | None = None) -> DataFrame:
        """The rows of all buckets, or of some."""
        folders = self.folders()
        chosen = range(len(folders)) if only is None else only
        paths = [f"{self.root}/{folders[b]}/{part}/bucket={b}" for b in chosen if folders[b] is not None]
        return self.spark.read.schema(schema).parquet(*paths) if paths else self.spark.createDataFrame([], schema)

    def write(self, version: str, part: str, rows: DataFrame) -> DataFrame:
        """Write a part of a new version; ``rows`` has a column ``bucket``.
        Nobody sees it before ``publish``."""
        path = f"{self.root}/{version}/{part}"
        rows.write.partitionBy("bucket").parquet(path)
        return self.spark.read.schema(rows.schema).parquet(path)

    def publish(self, version: str, touched: Iterable[int], count: int) -> None:
        """Switch the touched buckets, of ``count`` in all, to a new version."""
        folders = self.folders() or [None] * count
        for bucket in touched:
            folders[bucket] = version
        publish_pointer(self.spark, self.root, {"folders": folders})


def new_version() -> str:
    return f"v-{uuid.uuid4().hex}"


def bucket_of(key: str, count: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(count)).cast("int")
