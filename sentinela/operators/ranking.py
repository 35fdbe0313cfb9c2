"""Top-k and positional helpers shared by the reports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sentinela.sources.tables import reliable_checkpoint


def top_k(df: DataFrame, k: int, order: Sequence[Column], by: Sequence[str] = (), rank: str = "rank") -> DataFrame:
    """The first ``k`` rows in ``order`` (per ``by`` group), numbered from 1.

    Without groups this is ``orderBy().limit()``, which Spark runs as a
    per-partition top-k followed by a merge of at most k rows per task; the
    numbering window then sees only those k rows. With groups it is a
    ``row_number`` filter, which Spark turns into a group limit before and
    after the shuffle.
    """
    order = list(order)
    if by:
        w = Window.partitionBy(*by).orderBy(*order)
        return df.withColumn(rank, F.row_number().over(w)).where(F.col(rank) <= k)
    head = df.orderBy(*order).limit(k)
    return head.withColumn(rank, F.row_number().over(Window.orderBy(*order)))


def number_rows(df: DataFrame, order: Sequence[Column], by: Sequence[str] = (), name: str = "position") -> DataFrame:
    """Number every row from 1 in ``order`` (per ``by`` group).

    Without groups this moves the rows to one task, so it is meant for small
    results such as a distribution over a handful of categories.
    """
    w = Window.partitionBy(*by).orderBy(*order) if by else Window.orderBy(*order)
    return df.withColumn(name, F.row_number().over(w))


def total_over(column: str, by: Sequence[str] = ()) -> Column:
    """The sum of ``column`` over the whole (small) result or per group."""
    w = Window.partitionBy(*by) if by else Window.partitionBy()
    return F.sum(column).over(w)



def running_offsets(df: DataFrame, order: Sequence[str], value: str, name: str = "offset", parts: int | None = None) -> DataFrame:
    """Add, per row, the sum of ``value`` over all rows before it in
    ``order`` (an exclusive prefix sum), without moving the rows to one task.

    The rows are range-partitioned on ``order`` and checkpointed, so the
    partition of every row is fixed; the per-partition totals (one number
    per partition) give each partition's starting offset, and a running sum
    inside each partition does the rest. ``order`` must identify rows
    uniquely.
    """
    spark = df.sparkSession
    parts = parts or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = reliable_checkpoint(df.repartitionByRange(parts, *order).withColumn("_part", F.spark_partition_id()))
    totals = sorted((r["_part"], r["s"] or 0) for r in ranged.groupBy("_part").agg(F.sum(value).alias("s")).collect())
    starts, running = [], 0
    for part, total in totals:
        starts.append((part, running))
        running += total
    base = spark.createDataFrame(starts, "_part int, _base long") if starts else None
    before = Window.partitionBy("_part").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    within = ranged.withColumn("_within", F.coalesce(F.sum(value).over(before), F.lit(0)))
    if base is None:
        return within.withColumn(name, F.lit(0).cast("long")).drop("_part", "_within")
    joined = within.join(F.broadcast(base), "_part")
    return joined.withColumn(name, (F.col("_base") + F.col("_within")).cast("long")).drop("_part", "_within", "_base")


def global_positions(df: DataFrame, order: Sequence[str], name: str = "position") -> DataFrame:
    """Number rows 1, 2, ... in ``order`` (which must identify rows), for
    results of any size."""
    ones = df.withColumn("_one", F.lit(1))
    return running_offsets(ones, order, "_one", "_before").withColumn(
        name, (F.col("_before") + 1).cast("int")
    ).drop("_one", "_before")
