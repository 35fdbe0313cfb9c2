"""Landed notice archives: choosing members, parsing them, numbering rows.

The archive table holds one row per member file with its bytes. Choosing
members is decided on metadata alone (ids and names, never the bytes); the
chosen ids then filter the content scan, and each chosen member is parsed in
an executor task (``csv_members``). Parsed output is checkpointed to the
shared checkpoint folder, so the Python parse runs once even though the
records, the quarantine and the member report are all read from it, and a
lost executor re-reads the checkpoint instead of re-parsing.

Arrival order is made explicit: ``ingest_seq`` numbers all kept records in
(archive, member position, record number) order. It is computed from
per-member counts (one row per member) turned into offsets by a distributed
prefix sum, so no step orders the records, or the members, on one task.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sentinela.operators.ranking import running_offsets
from sentinela.schema import EXTRACT_COLUMNS, LEGACY_EXTRA_COLUMNS
from sentinela.sources import csv_members

# Ship the executor-side parser with each task rather than by module name.
cloudpickle.register_pickle_by_value(csv_members)

META_FIELDS = [
    T.StructField("member_id", T.LongType()),
    T.StructField("archive_name", T.StringType()),
    T.StructField("member_name", T.StringType()),
    T.StructField("member_index", T.IntegerType()),
]
STATUS_FIELDS = [
    T.StructField("kind", T.StringType()),
    T.StructField("record_no", T.LongType()),
    T.StructField("kept_no", T.LongType()),
    T.StructField("member_status", T.StringType()),
    T.StructField("encoding", T.StringType()),
    T.StructField("separator", T.StringType()),
    T.StructField("header", T.ArrayType(T.StringType())),
    T.StructField("records", T.LongType()),
    T.StructField("overlong", T.LongType()),
    T.StructField("fields", T.ArrayType(T.StringType())),
    T.StructField("chunk_idx", T.IntegerType()),
    T.StructField("body", T.BinaryType()),
]
ALL_EXTRACT_COLUMNS = tuple(EXTRACT_COLUMNS) + tuple(LEGACY_EXTRA_COLUMNS)

LONG_SCHEMA = T.StructType([
    T.StructField("member_id", T.LongType()),
    T.StructField("kind", T.StringType()),
    T.StructField("record_no", T.LongType()),
    T.StructField("col_pos", T.IntegerType()),
    T.StructField("column_name", T.StringType()),
    T.StructField("value", T.StringType()),
    T.StructField("member_status", T.StringType()),
    T.StructField("encoding", T.StringType()),
    T.StructField("overlong", T.LongType()),
])


def wide_schema(columns: Sequence[str] = ALL_EXTRACT_COLUMNS) -> T.StructType:
    return T.StructType(META_FIELDS + STATUS_FIELDS + [T.StructField(c, T.StringType()) for c in columns])


def is_csv_name(column: str = "member_name"):
    return F.lower(F.col(column)).endswith(".csv")


def _names_year(years: Iterable[int]):
    test = F.lit(False)
    for y in years:
        test = test | F.col("member_name").contains(str(int(y)))
    return test


def fallback_members(members: DataFrame, years: Iterable[int], fallback_n: int = 5) -> DataFrame:
    """Ids of the members taken from archives that hold no member named with
    a wanted year: their last ``fallback_n`` CSV members by name.

    Decided on names only; the bytes are never read here.
    """
    years = list(years)
    names = members.select("member_id", "archive_name", "member_name").where(is_csv_name())
    per_archive = Window.partitionBy("archive_name")
    by_name_desc = Window.partitionBy("archive_name").orderBy(F.desc("member_name"), F.desc("member_id"))
    ranked = (
        names.withColumn("_archive_has_year", F.max(_names_year(years).cast("int")).over(per_archive) == 1)
        .withColumn("_from_last", F.row_number().over(by_name_desc))
    )
    return ranked.where(~F.col("_archive_has_year") & (F.col("_from_last") <= fallback_n)).select("member_id")


def choose_members(members: DataFrame, years: Iterable[int], fallback_n: int = 5) -> DataFrame:
    """Ids of the CSV members to read: those whose name contains a wanted
    year, plus the fallback members of archives with none of them."""
    years = list(years)
    named = members.select("member_id", "member_name").where(is_csv_name() & _names_year(years)).select("member_id")
    return named.unionByName(fallback_members(members, years, fallback_n))


# Each parser input row carries a whole member, so Arrow batches of member
# rows are kept small while parsing.
PARSE_SETTINGS = {"spark.sql.execution.arrow.maxRecordsPerBatch": "16"}

# Fallback sets up to this many ids are broadcast to the content scan.
BROADCAST_IDS = 2_000_000


def parse_members(
    members: DataFrame,
    columns: Sequence[str] = ALL_EXTRACT_COLUMNS,
    detect: bool = True,
    headers_only: bool = False,
    split_bytes: int | None = None,
) -> DataFrame:
    """Parse member bytes into wide record rows, overlong rows and one
    outcome row per member (see ``csv_members.parse_wide``).

    With ``split_bytes``, members larger than that come out as record-aligned
    ``chunk`` rows instead of records; ``parse_large_members`` finishes them.
    """
    cols = list(columns)
    schema = wide_schema(cols)
    source = members.select("member_id", "archive_name", "member_name", "member_index", "content")
    parse = partial(
        csv_members.wide_batches, names=schema.fieldNames(), columns=cols, detect=detect,
        headers_only=headers_only, split_bytes=split_bytes,
    )
    return source.mapInPandas(parse, schema)


# Members above this size are cut into record-aligned pieces of about this
# size and the pieces are parsed in parallel.
SPLIT_BYTES = 64 << 20


def has_chunks(stage: DataFrame) -> bool:
    """Whether a parse left pieces of large members to finish (reads only
    the kind column)."""
    return stage.where(F.col("kind") == csv_members.CHUNK).select("kind").limit(1).count() > 0


def parse_large_members(stage: DataFrame, columns: Sequence[str] = ALL_EXTRACT_COLUMNS) -> DataFrame:
    """Finish a split parse: spread the pieces of large members over tasks
    by (member, piece) and parse them there; other rows pass through.

    Only large members' bytes are shuffled, so one huge member no longer
    sits in one task. ``stage`` should be materialised (checkpointed) first,
    since both branches read it.
    """
    cols = list(columns)
    schema = wide_schema(cols)
    pieces = stage.where(F.col("kind") == csv_members.CHUNK).repartition("member_id", "chunk_idx")
    parse = partial(csv_members.chunk_batches, names=schema.fieldNames(), columns=cols)
    parsed = pieces.mapInPandas(parse, schema)
    return stage.where(F.col("kind") != csv_members.CHUNK).unionByName(parsed)


def parse_members_long(members: DataFrame, sep: str = ";") -> DataFrame:
    source = members.select("member_id", "archive_name", "member_name", "member_index", "content")
    parse = partial(csv_members.long_batches, names=LONG_SCHEMA.fieldNames(), sep=sep)
    return source.mapInPandas(parse, LONG_SCHEMA)


@dataclass
class Extract:
    """The parts of one archive extraction, all lazy DataFrames."""

    records: DataFrame
    quarantine: DataFrame
    members: DataFrame
    archives_without_csv: DataFrame


def extract(parsed: DataFrame, members: DataFrame, columns: Sequence[str] = EXTRACT_COLUMNS, numbered: bool = True) -> Extract:
    """Split parser output into records, quarantined overlong records and
    the member report; number the records in arrival order."""
    records = parsed.where(F.col("kind") == csv_members.RECORD)
    meta = ["member_id", "record_no"]
    if numbered:
        counts = parsed.where(F.col("kind") == csv_members.MEMBER).select(
            "member_id", "archive_name", "member_index", F.coalesce("records", F.lit(0)).alias("_n")
        )
        offsets = running_offsets(counts, ["archive_name", "member_index", "member_id"], "_n", "_offset")
        records = records.join(offsets.select("member_id", "_offset"), "member_id").withColumn(
            "ingest_seq", (F.col("_offset") + F.col("kept_no")).cast("bigint")
        )
        meta.append("ingest_seq")
    records = records.select(*meta, "archive_name", "member_name", "member_index", *columns)
    quarantine = parsed.where(F.col("kind") == csv_members.OVERLONG).select(
        "member_id", "archive_name", "member_name", "record_no", "fields"
    )
    report = parsed.where(F.col("kind") == csv_members.MEMBER).select(
        "member_id", "archive_name", "member_name", "member_index", "member_status", "encoding",
        "separator", "header", "records", "overlong",
    )
    csv_archives = members.where(is_csv_name()).select("archive_name").distinct()
    no_csv = members.select("archive_name").distinct().join(csv_archives, "archive_name", "left_anti")
    return Extract(records, quarantine, report, no_csv)


def chosen_content(members: DataFrame, years: Iterable[int] | None, fallback_n: int = 5) -> DataFrame:
    """The member rows (with bytes) to parse: CSV members chosen by year, or
    every CSV member when ``years`` is None.

    A member named with a wanted year is chosen by its own name, so only the
    fallback members need archive-wide knowledge. Their ids are counted
    first (a metadata-only job); a set of at most ``BROADCAST_IDS`` ids is
    broadcast to the content scan, so the member bytes are never shuffled.
    A larger set falls back to a regular join chosen by adaptive execution.
    """
    if years is None:
        return members.where(is_csv_name())
    years = list(years)
    fallback = fallback_members(members, years, fallback_n).withColumn("_fallback", F.lit(True))
    size = fallback.count()
    right = F.broadcast(fallback) if size <= BROADCAST_IDS else fallback
    joined = members.join(right, "member_id", "left")
    keep = is_csv_name() & (_names_year(years) | F.col("_fallback").isNotNull())
    return joined.where(keep).drop("_fallback")


def union_extracts(frames: Sequence[DataFrame]) -> DataFrame:
    """Union extracts by column name, in the given order; columns missing
    from a frame become null and repeated rows are kept."""
    if not frames:
        raise ValueError("no extract to union")
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame, allowMissingColumns=True)
    return out
