"""What changed between two states of a table, cell by cell."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sentinela.operators.curate import keep_first


def _marked(rows: DataFrame, key: str, order: str, columns: Sequence[str]) -> DataFrame:
    """Key, place and fingerprint of the first row of each key."""
    mark = F.sha2(F.to_json(F.struct(*columns)), 256).alias("mark")
    return keep_first(rows.select(F.col(key).alias("key"), F.col(order).alias("at"), mark), "key", "at", drop_null_key=True)


def diff_tables(old: DataFrame, new: DataFrame, key: str, old_order: str, new_order: str, columns: Sequence[str]) -> DataFrame:
    """(key, column_name, change, old_value, new_value) for every difference.

    Of rows with one key the first by the order column counts, which must
    identify rows; those without a key are left out. A key on one side only
    gives one row, ``added`` or ``removed``, with the key as its value; a key on
    both sides one ``changed`` row per cell that differs. Nulls equal each other.

    Only fingerprints of the rows are compared; whole rows are fetched for the
    keys whose fingerprints differ. Whole rows are never broadcast: stored tables
    compress so well that Spark takes them for small ones.
    """
    left, right = _marked(old, key, old_order, columns), _marked(new, key, new_order, columns)
    left = left.select("key", F.col("at").alias("old_at"), F.col("mark").alias("old_mark"))
    right = right.select(F.col("key").alias("new_key"), F.col("at").alias("new_at"), F.col("mark").alias("new_mark"))
    pairs = left.join(right, F.col("key") == F.col("new_key"), "full_outer").where(~F.col("old_mark").eqNullSafe(F.col("new_mark")))
    one_side = pairs.where("key is null or new_key is null").select(
        F.coalesce("key", "new_key").alias("key"), F.lit(key).alias("column_name"), F.when(F.col("key").isNull(), "added").otherwise("removed").alias("change"),
        F.col("key").alias("old_value"), F.col("new_key").alias("new_value"),
    )
    text = lambda rows, at: rows.select(F.col(at).alias("at"), F.array(*[F.col(c).cast("string") for c in columns]).alias("cells"))
    olds, news = text(old, old_order).withColumnsRenamed({"at": "old_at", "cells": "old_cells"}), text(new, new_order).withColumnsRenamed({"at": "new_at", "cells": "new_cells"})
    both = pairs.where("key is not null and new_key is not null").select("key", "old_at", "new_at").join(olds.hint("merge"), "old_at").join(news.hint("merge"), "new_at")
    names = F.array(*[F.lit(c) for c in columns])
    cells = both.select("key", F.explode(F.arrays_zip(names.alias("name"), F.col("old_cells").alias("old"), F.col("new_cells").alias("new"))).alias("c"))
    changed = cells.where(~F.col("c.old").eqNullSafe(F.col("c.new"))).select(
        "key", F.col("c.name").alias("column_name"), F.lit("changed").alias("change"), F.col("c.old").alias("old_value"), F.col("c.new").alias("new_value")
    )
    return changed.unionByName(one_side)
