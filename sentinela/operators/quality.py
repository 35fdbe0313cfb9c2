"""Data-quality audits of the stored notice table.

Each audit is one pass over the table: conditional counts in a single
aggregate, or a keyed count followed by one more small aggregate.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sentinela.functions.dates import parse_issue_time
from sentinela.functions.text import strip_ws
from sentinela.operators.ranking import top_k

KEY = "NUM_AUTO_INFRACAO"


def valid_key(column: str = KEY) -> Column:
    """A key is valid when it is not null and not blank after stripping;
    valid keys still compare exactly, untrimmed."""
    c = F.col(column)
    return c.isNotNull() & (strip_ws(c) != "")


def key_counts(raw: DataFrame, key: str = KEY) -> DataFrame:
    """Rows per valid key, counted map-side first."""
    return raw.where(valid_key(key)).groupBy(F.col(key).alias("notice_key")).agg(F.count(F.lit(1)).alias("occurrences"))


def key_audit(raw: DataFrame, key: str = KEY) -> DataFrame:
    """Total rows, rows with a valid key, distinct valid keys, repeated keys,
    ``duplicates = total - distinct`` and the true surplus.

    One scan and one keyed count: invalid keys are counted as the null group,
    then a single aggregate over the (pre-combined) counts gives every figure.
    """
    grouped = raw.groupBy(F.when(valid_key(key), F.col(key)).alias("notice_key")).agg(
        F.count(F.lit(1)).alias("occurrences")
    )
    is_valid = F.col("notice_key").isNotNull()
    audit = grouped.agg(
        F.coalesce(F.sum("occurrences"), F.lit(0)).cast("bigint").alias("total_records"),
        F.coalesce(F.sum(F.when(is_valid, F.col("occurrences"))), F.lit(0)).cast("bigint").alias("total_collected"),
        F.count_if(is_valid).alias("unique_infractions"),
        F.count_if(is_valid & (F.col("occurrences") > 1)).alias("duplicated_infractions"),
    )
    return audit.select(
        "total_records",
        "total_collected",
        "unique_infractions",
        "duplicated_infractions",
        (F.col("total_records") - F.col("unique_infractions")).alias("duplicates"),
        (F.col("total_collected") - F.col("unique_infractions")).alias("true_surplus"),
    )


def duplicate_keys(raw: DataFrame, k: int = 10, key: str = KEY) -> DataFrame:
    """The k most repeated valid keys, ties by key ascending."""
    repeated = key_counts(raw, key).where(F.col("occurrences") > 1)
    ranked = top_k(repeated, k, [F.desc("occurrences"), F.asc("notice_key")])
    return ranked.select("rank", "notice_key", "occurrences")


def quality_profile(raw: DataFrame, key: str = KEY, time_column: str = "DAT_HORA_AUTO_INFRACAO") -> DataFrame:
    """Rows, distinct and null keys, columns, issue-time range, distinct
    states and municipality names, duplicates and a consistency flag."""
    issued = parse_issue_time(time_column)
    prof = raw.agg(
        F.count(F.lit(1)).alias("total_records"),
        F.countDistinct(key).alias("unique_infractions"),
        F.count_if(F.col(key).isNull()).alias("null_num_auto"),
        F.min(issued).alias("min_issued_at"),
        F.max(issued).alias("max_issued_at"),
        F.countDistinct("UF").alias("states_count"),
        F.countDistinct("MUNICIPIO").alias("municipalities_count"),
    )
    dup = F.col("total_records") - F.col("unique_infractions")
    return prof.select(
        "total_records",
        "unique_infractions",
        "null_num_auto",
        F.lit(len(raw.columns)).cast("int").alias("columns_count"),
        "min_issued_at",
        "max_issued_at",
        "states_count",
        "municipalities_count",
        dup.alias("duplicate_records"),
        (dup == 0).alias("data_consistency"),
    )


def missing_value_audit(raw: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Null, '' and 'N/A' counts per column, in one pass, one row per column."""
    aggs = [F.count(F.lit(1)).alias("total")]
    for i, c in enumerate(columns):
        col = F.col(c)
        aggs += [
            F.count_if(col.isNull()).alias(f"n{i}"),
            F.count_if(col == "").alias(f"e{i}"),
            F.count_if(col == "N/A").alias(f"a{i}"),
        ]
    wide = raw.agg(*aggs)
    entries = F.array(*[
        F.struct(
            F.lit(c).alias("column_name"),
            F.col(f"n{i}").alias("nulls"),
            F.col(f"e{i}").alias("empties"),
            F.col(f"a{i}").alias("na_text"),
        )
        for i, c in enumerate(columns)
    ])
    return wide.select("total", F.inline(entries)).select("column_name", "total", "nulls", "empties", "na_text")


def value_frequencies(raw: DataFrame, column: str, k: int = 15) -> DataFrame:
    """The k most frequent exact values, the null group included."""
    counts = raw.groupBy(F.col(column).alias("value")).agg(F.count(F.lit(1)).alias("occurrences"))
    ranked = top_k(counts, k, [F.desc("occurrences"), F.asc_nulls_last("value")])
    return ranked.select("rank", "value", "occurrences")


def reconcile_counts(
    audit: DataFrame,
    expected_total: int,
    expected_unique: int,
    expected_duplicates: int,
    tolerance: int = 10,
) -> DataFrame:
    """Compare a key audit with expected totals: differences, a pass flag,
    accuracy (percent of expected distinct keys) and its bands."""
    unique_diff = F.col("unique_infractions") - F.lit(expected_unique)
    accuracy = F.try_divide(F.col("unique_infractions") * F.lit(100.0), F.lit(float(expected_unique)))
    gap = F.abs(unique_diff)
    return audit.select(
        (F.col("total_records") - F.lit(expected_total)).alias("total_diff"),
        unique_diff.alias("unique_diff"),
        (F.col("duplicates") - F.lit(expected_duplicates)).alias("duplicates_diff"),
        (gap <= tolerance).alias("passed"),
        accuracy.alias("accuracy"),
        F.when(accuracy >= 99, "high").when(accuracy >= 95, "good").otherwise("low").alias("accuracy_band"),
        F.when(gap <= 50, "minimal").when(gap <= 500, "moderate").otherwise("significant").alias("gap_band"),
    )


def late_arrival_report(raw: DataFrame, late_days: int = 365) -> DataFrame:
    """Per load month: rows loaded, rows with a readable issue time, rows
    loaded more than ``late_days`` after issue, and the mean and largest
    delay in days. Sizes the backlog that each load carries."""
    issued = parse_issue_time("DAT_HORA_AUTO_INFRACAO")
    delay = F.datediff(F.to_date("created_at"), F.to_date(issued))
    rows = raw.select(F.trunc(F.to_date("created_at"), "month").alias("load_month"), delay.alias("delay"))
    return rows.groupBy("load_month").agg(
        F.count(F.lit(1)).alias("loaded"),
        F.count("delay").alias("dated"),
        F.count_if(F.col("delay") > late_days).alias("late"),
        F.avg("delay").alias("mean_delay_days"),
        F.max("delay").alias("max_delay_days"),
    )


def update_latency_report(updates: DataFrame, late_days: int = 1) -> DataFrame:
    """Per arrival day of the change feed: events received, distinct events,
    repeated deliveries, and distinct events that arrived more than
    ``late_days`` after the change was made."""
    late = F.col("received_at") > F.col("changed_at") + F.expr(f"INTERVAL {int(late_days)} DAYS")
    per_event = updates.groupBy(F.to_date("received_at").alias("received_on"), "change_id").agg(
        F.count(F.lit(1)).alias("copies"), F.max(late.cast("int")).alias("is_late")
    )
    return per_event.groupBy("received_on").agg(
        F.sum("copies").cast("bigint").alias("events"),
        F.count(F.lit(1)).alias("distinct_events"),
        (F.sum("copies") - F.count(F.lit(1))).cast("bigint").alias("repeated"),
        F.coalesce(F.sum("is_late"), F.lit(0)).cast("bigint").alias("late_events"),
    )


def frequent_values(rows: DataFrame, columns: Sequence[str], percent: int = 1, buckets: int = 4096) -> DataFrame:
    """Every value that fills at least ``percent`` of the rows of its column.

    Values compare exactly, null being one of them. A first pass counts hash
    buckets, a fixed number a column. A frequent value makes its bucket frequent,
    and at most 100 / ``percent`` buckets of a column can be, so the second pass
    counts the few values in those and the mass of rare ones never moves.
    """
    bucket = lambda c: F.pmod(F.xxhash64(c), F.lit(buckets)).cast("int")
    cell = lambda i, c, *more: F.struct(F.lit(i).alias("at"), bucket(c).alias("bucket"), *more)
    total = rows.count()
    cells = rows.select(F.inline(F.array(*[cell(i, c) for i, c in enumerate(columns)]))).groupBy("at", "bucket").count()
    full: list[list[int]] = [[] for _ in columns]
    for r in cells.where(F.col("count") * 100 >= percent * total).collect():
        full[r["at"]].append(r["bucket"])
    candidates = F.array(*[F.when(bucket(c).isin(full[i]), cell(i, c, F.col(c).alias("value"))) for i, c in enumerate(columns) if full[i]] or [F.lit(None).cast("struct<at:int,bucket:int,value:string>")])
    found = rows.select(F.explode(F.filter(candidates, lambda c: c.isNotNull())).alias("c")).groupBy("c.at", "c.value").agg(F.count("*").alias("occurrences"))
    name = F.get(F.array(*[F.lit(c) for c in columns]), F.col("at")).alias("column_name")
    return found.where(F.col("occurrences") * 100 >= percent * total).select(name, "value", "occurrences", (F.col("occurrences") * 100.0 / total).alias("share"))
