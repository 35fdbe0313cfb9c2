"""Offender rankings, the map sample and the stored-row preview.

An offender is the pair (name, document): two spellings of a name stay two
offenders. Rankings group on the full document and mask it afterwards, so
masking never merges or splits offenders.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sentinela.functions.documents import has_cnpj_shape, has_cpf_shape, mask_document
from sentinela.functions.text import cut_with_ellipsis, title_runs
from sentinela.operators.ranking import top_k, total_over
from sentinela.operators.reports import TOTAL_TYPE

OFFENDER = ("offender_name", "offender_doc")


def _rank_order() -> list[Column]:
    return [F.desc("total_amount"), F.asc("offender_name"), F.asc("offender_doc")]


def _by_offender_total(df: DataFrame, all_null_is_zero: bool = False) -> DataFrame:
    total = F.sum("amount").cast(TOTAL_TYPE)
    if all_null_is_zero:
        total = F.coalesce(total, F.lit(0).cast(TOTAL_TYPE))
    return df.groupBy(*OFFENDER).agg(total.alias("total_amount"))


def _ranked_output(ranked: DataFrame, display: Column, document: Column) -> DataFrame:
    return ranked.select(
        "rank",
        "offender_name",
        display.alias("display_name"),
        document.alias("document"),
        "total_amount",
        total_over("total_amount").cast(TOTAL_TYPE).alias("top_total"),
    )


def top_by_shape(curated: DataFrame, kind: str, k: int = 10) -> DataFrame:
    """Dashboard ranking of CPF-shaped (``kind='CPF'``) or CNPJ-shaped
    offenders by summed fines; CPFs are shown masked, CNPJs in full."""
    shape = has_cpf_shape("offender_doc") if kind == "CPF" else has_cnpj_shape("offender_doc")
    kept = curated.where(
        F.col("offender_name").isNotNull() & F.col("offender_doc").isNotNull() & F.col("amount").isNotNull() & shape
    )
    ranked = top_k(_by_offender_total(kept), k, _rank_order())
    document = mask_document("offender_doc") if kind == "CPF" else F.col("offender_doc")
    return _ranked_output(ranked, cut_with_ellipsis("offender_name", 40), document)


def top_offenders(prepared: DataFrame, doc_type: str | None = None, k: int = 10) -> DataFrame:
    """Offenders with the largest positive fines, optionally of one
    digit-rule document type; personal documents masked."""
    kept = prepared.where(
        F.col("offender_name").isNotNull() & (F.col("offender_name") != "")
        & F.col("offender_doc").isNotNull() & (F.col("offender_doc") != "")
        & (F.col("amount") > 0)
    )
    if doc_type is not None:
        kept = kept.where(F.col("doc_type") == doc_type)
    ranked = top_k(_by_offender_total(kept), k, _rank_order())
    display = title_runs(cut_with_ellipsis("offender_name", 50))
    return _ranked_output(ranked, display, mask_document("offender_doc"))


def segment_top_by_value(segment: DataFrame, k: int = 10) -> DataFrame:
    """Inside a segment, the offenders with the largest summed fines; an
    offender whose amounts are all null totals 0."""
    kept = segment.where(F.col("offender_name").isNotNull() & F.col("offender_doc").isNotNull())
    ranked = top_k(_by_offender_total(kept, all_null_is_zero=True), k, _rank_order())
    display = title_runs(cut_with_ellipsis("offender_name", 40))
    return _ranked_output(ranked, display, mask_document("offender_doc", by_shape=True))


def segment_top_by_count(segment: DataFrame, k: int = 10) -> DataFrame:
    """Inside a segment, the offenders with most notices, with the segment's
    row count (null names and documents included) on every row.

    One grouping-sets aggregate gives both the per-offender counts and the
    segment total; the total is carried to the ranked rows by a window over
    those few rows.
    """
    counts = segment.groupingSets([list(OFFENDER), []], *OFFENDER).agg(
        F.grouping_id().alias("gid"), F.count(F.lit(1)).alias("notices")
    )
    offenders = counts.where(
        (F.col("gid") == 0) & F.col("offender_name").isNotNull() & F.col("offender_doc").isNotNull()
    )
    ranked = top_k(offenders, k, [F.desc("notices"), F.asc("offender_name"), F.asc("offender_doc")])
    total = counts.where(F.col("gid") == 3).select(F.col("notices").alias("segment_rows"))
    rows = ranked.unionByName(total, allowMissingColumns=True)
    carried = rows.withColumn("segment_rows", F.max("segment_rows").over(Window.partitionBy()))
    return carried.where(F.col("rank").isNotNull()).select(
        "rank",
        "offender_name",
        title_runs(cut_with_ellipsis("offender_name", 40)).alias("display_name"),
        mask_document("offender_doc", by_shape=True).alias("document"),
        "notices",
        F.coalesce("segment_rows", F.lit(0)).cast("bigint").alias("segment_rows"),
    )


# Largest sample drawn with one top-n pass; each task then keeps at most this
# many rows in its heap. Larger samples are chosen through hash buckets.
TOP_N_LIMIT = 100_000


def map_points(curated: DataFrame, n: int = 5000, seed: int = 42) -> DataFrame:
    """Up to ``n`` notice points, sampled reproducibly when there are more.

    Eligible notices carry both coordinate texts. The sample keeps the ``n``
    notices with the smallest seeded hash of the notice number (ties by the
    number itself), so the same input gives the same rows whatever the
    partitioning. Chosen points whose text is not a number are dropped
    afterwards, so fewer than ``n`` may remain.

    Up to ``TOP_N_LIMIT`` the choice is one top-n pass (per-task heaps of n
    rows, then a merge). Beyond it, per-bucket counts of the hash's top 16
    bits (at most 65,536 numbers) locate the bucket holding the n-th point:
    buckets below it are taken whole and only that bucket is ordered.
    """
    eligible = curated.where(F.col("has_coordinates")).select(
        "notice_no", "lat", "lon", F.xxhash64(F.lit(int(seed)), F.col("notice_no")).alias("_draw")
    )
    order = [F.asc("_draw"), F.asc("notice_no")]
    if n <= TOP_N_LIMIT:
        chosen = eligible.orderBy(*order).limit(n)
    else:
        chosen = _first_by_buckets(eligible, n, order)
    return chosen.where(F.col("lat").isNotNull() & F.col("lon").isNotNull()).select("notice_no", "lat", "lon")


def _first_by_buckets(eligible: DataFrame, n: int, order) -> DataFrame:
    bucket = F.shiftright(F.col("_draw"), 48)
    counts = sorted(
        (r["b"], r["c"]) for r in eligible.groupBy(bucket.alias("b")).agg(F.count(F.lit(1)).alias("c")).collect()
    )
    taken = 0
    for b, c in counts:
        if taken + c >= n:
            below = eligible.where(bucket < b)
            edge = eligible.where(bucket == b).orderBy(*order).limit(n - taken)
            return below.unionByName(edge)
        taken += c
    return eligible


def preview_rows(raw: DataFrame, n: int = 1000, columns: tuple[str, ...] | None = None) -> DataFrame:
    """The first ``n`` stored rows by id, then one per exact notice number
    among them (null keys form one group, blank keys are kept)."""
    head = raw.orderBy("id").limit(n)
    w = Window.partitionBy("NUM_AUTO_INFRACAO").orderBy("id")
    kept = head.withColumn("_first", F.row_number().over(w)).where(F.col("_first") == 1).drop("_first")
    return kept.select(*(columns or kept.columns))


def offender_history(curated: DataFrame, min_years: int = 2) -> DataFrame:
    """Repeat offenders: per offender and issue year, notices and fines, for
    offenders with notices in at least ``min_years`` distinct years.

    Notices are first reduced to one row per (offender, year), so the
    per-offender window that counts active years sees a handful of rows
    even for the largest offender. Personal tax ids are masked.
    """
    kept = curated.where(F.col("offender_name").isNotNull() & F.col("offender_doc").isNotNull() & F.col("year").isNotNull())
    per_year = kept.groupBy(*OFFENDER, "year").agg(
        F.count(F.lit(1)).alias("notices"),
        F.coalesce(F.sum("amount"), F.lit(0)).cast(TOTAL_TYPE).alias("total_amount"),
    )
    active = F.count(F.lit(1)).over(Window.partitionBy(*OFFENDER))
    with_years = per_year.withColumn("years_active", active).where(F.col("years_active") >= min_years)
    return with_years.select(
        "offender_name",
        mask_document("offender_doc", by_shape=True).alias("document"),
        "year",
        "notices",
        "total_amount",
        "years_active",
    )


def offender_recidivism(curated: DataFrame, within_days: int = 365) -> DataFrame:
    """Per offender with two or more dated notices: notices, first and last
    issue day, the mean gap in days between consecutive notices, and the
    share of notices issued within ``within_days`` of the previous one.

    Notices are first reduced to (offender, issue day) counts, so the
    per-offender window over days sees at most one row per day even for the
    largest offender. Notices on the same day follow each other with gap 0.
    """
    kept = curated.where(F.col("offender_name").isNotNull() & F.col("offender_doc").isNotNull() & F.col("issued_at").isNotNull())
    days = kept.groupBy(*OFFENDER, F.to_date("issued_at").alias("day")).agg(F.count(F.lit(1)).alias("n"))
    w = Window.partitionBy(*OFFENDER).orderBy("day")
    gap = F.datediff("day", F.lag("day").over(w))
    follow = (F.col("n") - 1) + F.when(gap <= within_days, 1).otherwise(0)
    per_day = days.select(*OFFENDER, "day", "n", follow.alias("follow"))
    per_offender = per_day.groupBy(*OFFENDER).agg(
        F.sum("n").cast("bigint").alias("notices"),
        F.min("day").alias("first_day"),
        F.max("day").alias("last_day"),
        F.sum("follow").alias("within"),
    ).where(F.col("notices") >= 2)
    return per_offender.select(
        "offender_name",
        mask_document("offender_doc", by_shape=True).alias("document"),
        "notices",
        "first_day",
        "last_day",
        (F.datediff("last_day", "first_day") / (F.col("notices") - 1)).alias("mean_gap_days"),
        (F.col("within") / (F.col("notices") - 1)).alias("repeat_share"),
    )
