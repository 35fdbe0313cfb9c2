"""Reading the notice change feed: cleaned changes and the history they make."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sentinela.functions.numbers import parse_decimal_comma
from sentinela.functions.text import blank_to_null

DELETE = "EXCLUSAO"


def change_rows(updates: DataFrame) -> DataFrame:
    """Keyed, cleaned changes; changes without a notice number are ignored."""
    return updates.select(
        blank_to_null("NUM_AUTO_INFRACAO").alias("notice_no"),
        "change_id",
        "changed_at",
        F.col("TP_ULT_ALTERACAO").alias("change_type"),
        blank_to_null("DES_STATUS_FORMULARIO").alias("status"),
        parse_decimal_comma(blank_to_null("VAL_AUTO_INFRACAO")).alias("amount"),
        blank_to_null("GRAVIDADE_INFRACAO").alias("severity"),
        blank_to_null("SIT_CANCELADO").alias("cancelled"),
    ).where(F.col("notice_no").isNotNull())


def notice_versions(curated: DataFrame, changes: DataFrame) -> DataFrame:
    """Every state a notice has been in, each with the time it holds for.

    The first version is the curated notice, valid since ever; each change
    starts another, and a deletion only ends the one before it. Of changes to
    one notice at the same time the one with the greatest id counts.
    """
    values = ("status", "amount", "severity", "cancelled")
    counting = changes.groupBy("notice_no", "changed_at").agg(F.max(F.struct("change_id", "change_type", *values)).alias("w"))
    steps = counting.select(
        "notice_no", F.lit(1).alias("step"), F.col("changed_at").alias("valid_from"), F.col("w.change_id").alias("change_id"),
        F.coalesce(F.col("w.change_type") == DELETE, F.lit(False)).alias("deleted"), *[F.col(f"w.{c}").alias(c) for c in values],
    )
    first = curated.select(
        "notice_no", F.lit(0).alias("step"), F.lit(None).cast("timestamp_ntz").alias("valid_from"),
        F.lit(None).cast("bigint").alias("change_id"), F.lit(False).alias("deleted"), *values,
    )
    w = Window.partitionBy("notice_no").orderBy("step", "valid_from")
    so_far = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    timed = first.unionByName(steps).select(
        "*", F.lead("valid_from").over(w).alias("valid_to"), F.count_if(~F.col("deleted")).over(so_far).cast("int").alias("version")
    )
    return timed.where(~F.col("deleted")).select("notice_no", "version", "valid_from", "valid_to", "change_id", *values)
