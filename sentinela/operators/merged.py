"""The merged notice table: loaded notices with the change feed applied.

For each notice the table keeps two things apart: what a load said, and the
newest change. Of several loads the first in line counts, of several changes
the one with the greatest (changed_at, change_id). Both are a minimum or a
maximum, so neither the order in which loads and changes arrive nor how they
are cut into batches matters, and a batch applied again changes nothing.
Deleted notices stay as rows that readers don't see, so an older change or a
later load never brings one back.

Beside its rows each bucket holds their sums per state and municipality. They
are written anew together with the rows, which keeps the headline figures
current at the price of the touched buckets only.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sentinela.operators.updates import DELETE
from sentinela.sources.buckets import BucketTable, bucket_of, new_version
from sentinela.sources.tables import fresh_dir

VALUES = ("status", "amount", "severity", "cancelled")
BASE = ("state", "infraction_type", "municipality_code", *VALUES)
MERGED_COLUMNS = ("notice_no", *VALUES, "last_change_id", "last_changed_at")

_VALUE_TYPES = "status:string, amount:decimal(18,2), severity:string, cancelled:string"
PLACE_TYPE = "struct<source:int, archive:string, member_index:int, member_id:bigint, record_no:bigint>"
BASE_TYPE = f"struct<state:string, infraction_type:string, municipality_code:bigint, {_VALUE_TYPES}>"
CHANGE_TYPE = f"struct<changed_at:timestamp_ntz, change_id:bigint, deleted:boolean, {_VALUE_TYPES}>"
ROWS_SCHEMA = f"notice_no string, place {PLACE_TYPE}, base {BASE_TYPE}, change {CHANGE_TYPE}"
CELLS_SCHEMA = "state string, municipality_code bigint, notices bigint, total_amount decimal(28,2)"
ROWS, CELLS = "rows", "cells"
STORED, ARCHIVE = 0, 1

ROWS_PER_BUCKET = 500_000


def stored_rows(curated: DataFrame) -> DataFrame:
    """The curated notices of the whole stored table. They come before all
    others, and a later state of that table replaces an earlier one."""
    place = F.struct(F.lit(STORED), F.lit(""), F.lit(0), F.lit(0), F.lit(0)).cast(PLACE_TYPE)
    return _loaded(curated, place)


def archive_rows(curated: DataFrame) -> DataFrame:
    """Notices curated from archive records, whose ``source_id`` is their
    (archive, member index, member id, record number)."""
    at = F.col("source_id")
    return _loaded(curated, F.struct(F.lit(ARCHIVE), *[at[i] for i in ("archive_name", "member_index", "member_id", "record_no")]).cast(PLACE_TYPE))


def _loaded(curated: DataFrame, place: Column) -> DataFrame:
    return curated.select("notice_no", place.alias("place"), F.struct(*BASE).cast(BASE_TYPE).alias("base"), F.lit(None).cast(CHANGE_TYPE).alias("change"))


def changed_rows(changes: DataFrame) -> DataFrame:
    """Cleaned changes of the feed."""
    deleted = F.coalesce(F.col("change_type") == DELETE, F.lit(False)).alias("deleted")
    change = F.struct("changed_at", "change_id", deleted, *VALUES).cast(CHANGE_TYPE)
    return changes.select("notice_no", F.lit(None).cast(PLACE_TYPE).alias("place"), F.lit(None).cast(BASE_TYPE).alias("base"), change.alias("change"))


def _fold(rows: DataFrame, *by: str) -> DataFrame:
    """One row per notice. ``held`` marks rows already in the table: of two
    loads with the same place the new one counts."""
    first = F.min(F.when(F.col("place").isNotNull(), F.struct("place", "held", "base"))).alias("first")
    return rows.groupBy(*by, "notice_no").agg(first, F.max("change").alias("change")).select(
        *by, "notice_no", F.col("first.place").alias("place"), F.col("first.base").alias("base"), "change"
    )


def merge_into(spark: SparkSession, root: str, *incoming: DataFrame, buckets: int | None = None) -> list[int]:
    """Merge loaded notices and changes into the table under ``root`` and return
    the buckets that were written: none if nothing is new.

    ``buckets`` sets their number when the table begins; by default there is one
    for every half a million notices, eight at least.
    """
    table = BucketTable(spark, root)
    rows = incoming[0]
    for more in incoming[1:]:
        rows = rows.unionByName(more)
    work = fresh_dir(spark, "merge")
    _fold(rows.withColumn("held", F.lit(False))).write.parquet(f"{work}/offered")
    new = spark.read.schema(ROWS_SCHEMA).parquet(f"{work}/offered")
    count = len(table.folders())
    if count:
        known = table.read(ROWS, ROWS_SCHEMA, only=_buckets(new.withColumn("bucket", bucket_of("notice_no", count))))
        old = known.select("notice_no", *[F.col(c).alias(f"old_{c}") for c in ("place", "base", "change")])
        place, old_place = F.col("place"), F.col("old_place")
        loaded = place.isNotNull() & (old_place.isNull() | (place < old_place) | ((place == old_place) & ~F.col("base").eqNullSafe(F.col("old_base"))))
        changed = F.col("change").isNotNull() & (F.col("old_change").isNull() | (F.col("change") > F.col("old_change")))
        new = new.join(old, "notice_no", "left").where(loaded | changed).select("notice_no", "place", "base", "change")
    else:
        count = buckets or max(8, -(-new.count() // ROWS_PER_BUCKET))
    new.withColumn("bucket", bucket_of("notice_no", count)).write.parquet(f"{work}/news")
    news = spark.read.parquet(f"{work}/news")
    touched = _buckets(news)
    if touched:
        held = table.read(ROWS, ROWS_SCHEMA, only=touched if table.folders() else ())
        both = news.withColumn("held", F.lit(False)).unionByName(held.withColumn("bucket", bucket_of("notice_no", count)).withColumn("held", F.lit(True)))
        version = new_version()
        written = table.write(version, ROWS, _fold(both.repartition("bucket"), "bucket"))
        table.write(version, CELLS, _cells(written))
        table.publish(version, touched, count)
    return touched


def _buckets(rows: DataFrame) -> list[int]:
    return sorted(r["bucket"] for r in rows.select("bucket").distinct().collect())


def _value(name: str) -> Column:
    """A changed notice has the change's values, nulls included."""
    return F.when(F.col("change").isNotNull(), F.col(f"change.{name}")).otherwise(F.col(f"base.{name}"))


def _stands() -> Column:
    return ~F.coalesce(F.col("change.deleted"), F.lit(False))


def _cells(rows: DataFrame) -> DataFrame:
    total = F.coalesce(F.sum(F.when(_stands(), _value("amount"))), F.lit(0)).cast("decimal(28,2)")
    keys = F.col("base.state").alias("state"), F.col("base.municipality_code").alias("municipality_code")
    return rows.groupBy("bucket", *keys).agg(F.count_if(_stands()).alias("notices"), total.alias("total_amount"))


def merged_notices(spark: SparkSession, root: str) -> DataFrame:
    """The notices readers see: where each comes from, its values and its last
    change. Deleted ones are left out."""
    origin = F.when(F.col("place.source") == STORED, "stored").when(F.col("place.source") == ARCHIVE, "archive").otherwise("update")
    return BucketTable(spark, root).read(ROWS, ROWS_SCHEMA).where(_stands()).select(
        "notice_no", origin.alias("origin"), "base.state", "base.infraction_type", *[_value(c).alias(c) for c in VALUES],
        F.col("change.change_id").alias("last_change_id"), F.col("change.changed_at").alias("last_changed_at"),
    )


def headline_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Notices, fines and municipalities per state, from the buckets' sums."""
    cells = BucketTable(spark, root).read(CELLS, CELLS_SCHEMA).where("notices > 0")
    places = cells.groupBy("state", "municipality_code").agg(F.sum("notices").alias("notices"), F.sum("total_amount").alias("total_amount"))
    return places.groupBy("state").agg(
        F.sum("notices").alias("notices"), F.sum("total_amount").cast("decimal(28,2)").alias("total_amount"), F.count("municipality_code").alias("municipalities")
    )
