"""Loading landed archives into the stored notice table.

The standard load takes the members of 2024 and 2025 (or, per archive
without such members, its last five CSV members), parses them into the raw
notice table, conforms it to the stored table's columns, cleans and types
the cells, and publishes it as a new snapshot with a load report.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sentinela import schema
from sentinela.operators.table_diff import diff_tables
from sentinela.sources import archives, csv_members, snapshot
from sentinela.sources.tables import fresh_dir, read_table, reliable_checkpoint, session_settings

LOAD_YEARS = (2024, 2025)
EXTRACT_OUTPUT = ("member_id", "record_no", "ingest_seq", "archive_name", "member_name") + schema.EXTRACT_COLUMNS


@dataclass
class LoadRun:
    """Where one extraction run wrote its tables."""

    root: str
    records: DataFrame
    quarantine: DataFrame
    members: DataFrame
    archives_without_csv: DataFrame


def run_extraction(
    spark: SparkSession, data_dir: str, years=LOAD_YEARS, split_bytes: int = archives.SPLIT_BYTES,
    more_columns: tuple[str, ...] = (),
) -> LoadRun:
    """Parse the chosen members once and write the raw notice table, the
    quarantine of overlong records and the member and archive reports.

    Members above ``split_bytes`` are cut into record-aligned pieces that
    are parsed in parallel; each stage is checkpointed so it runs once.
    ``more_columns`` are read besides the usual ones.
    """
    parsed_columns = tuple(dict.fromkeys((*archives.ALL_EXTRACT_COLUMNS, *more_columns)))
    members = read_table(spark, data_dir, schema.ARCHIVES)
    stage = archives.parse_members(archives.chosen_content(members, years), parsed_columns, split_bytes=split_bytes)
    with session_settings(spark, archives.PARSE_SETTINGS):
        parsed = reliable_checkpoint(stage)
        if archives.has_chunks(parsed):
            parsed = reliable_checkpoint(archives.parse_large_members(parsed, parsed_columns))
    ext = archives.extract(parsed, members, tuple(dict.fromkeys((*schema.EXTRACT_COLUMNS, *more_columns))))
    root = fresh_dir(spark, "extract")
    ext.records.write.parquet(f"{root}/raw_notices")
    ext.quarantine.write.parquet(f"{root}/quarantine")
    ext.members.write.parquet(f"{root}/member_report")
    ext.archives_without_csv.write.parquet(f"{root}/archives_without_csv")
    return LoadRun(
        root,
        spark.read.parquet(f"{root}/raw_notices"),
        spark.read.parquet(f"{root}/quarantine"),
        spark.read.parquet(f"{root}/member_report"),
        spark.read.parquet(f"{root}/archives_without_csv"),
    )


def load_archive_extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw notice table parsed from the 2024-2025 members."""
    return run_extraction(spark, data_dir).records.select(*EXTRACT_OUTPUT)


@dataclass
class TolerantRead:
    """Cells of the members, and per member how many records were dropped."""

    cells: DataFrame
    dropped: DataFrame


def read_members_tolerant(spark: SparkSession, data_dir: str) -> TolerantRead:
    """Read every CSV member with a fixed ';' separator. One parse writes both
    the cells and the count of over-long records that it dropped."""
    members = read_table(spark, data_dir, schema.ARCHIVES).where(archives.is_csv_name())
    path = f"{fresh_dir(spark, 'tolerant-read')}/cells"
    with session_settings(spark, archives.PARSE_SETTINGS):
        archives.parse_members_long(members, ";").write.partitionBy("kind").parquet(path)
    parsed = spark.read.schema(archives.LONG_SCHEMA).parquet(path)
    return TolerantRead(
        parsed.where("kind = 'record'").select("member_id", "record_no", "col_pos", "column_name", "value"),
        parsed.where("kind = 'member'").select("member_id", "member_status", "encoding", "overlong"),
    )


def read_csv_tolerant(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cells of every CSV member, in long form."""
    return read_members_tolerant(spark, data_dir).cells


def tolerant_dropped_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overlong records the tolerant read dropped, per member."""
    return read_members_tolerant(spark, data_dir).dropped


def target_names(spark: SparkSession, data_dir: str) -> list[str]:
    """The stored table's load columns in ordinal order (a column list:
    metadata, read to the driver)."""
    targets = read_table(spark, data_dir, schema.TARGET_COLUMNS).orderBy("ordinal").select("column_name").collect()
    return [r.column_name for r in targets if r.column_name not in schema.MANAGED_COLUMNS]


def schema_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per readable member taken by the standard load: header columns the
    stored table lacks ('extra') and stored columns the header lacks
    ('missing')."""
    members = read_table(spark, data_dir, schema.ARCHIVES)
    chosen = archives.chosen_content(members, LOAD_YEARS)
    headers = (
        archives.parse_members(chosen, headers_only=True)
        .where((F.col("kind") == "member") & (F.col("member_status") == "parsed"))
        .select("member_id", "header")
    )
    targets = F.array(*[F.lit(c) for c in target_names(spark, data_dir)]).cast("array<string>")
    extra = headers.select("member_id", F.explode(F.array_except("header", targets)).alias("column_name"), F.lit("extra").alias("status"))
    missing = headers.select("member_id", F.explode(F.array_except(targets, "header")).alias("column_name"), F.lit("missing").alias("status"))
    return extra.unionByName(missing)


@dataclass
class Refresh:
    root: str
    version: str | None
    offered: int
    loaded: int
    snapshot: DataFrame | None
    extra: list[str]
    missing: list[str]


def refresh_snapshot(spark: SparkSession, data_dir: str, root: str | None = None) -> Refresh:
    """Rebuild the stored notice table from the landed archives.

    Parses (S1), conforms to the target columns, cleans cells and types
    codes, then publishes a new snapshot under ``root`` only if records were
    read and the required columns exist; otherwise the current snapshot
    stays and the refresh reports 0 rows loaded.
    """
    root = root or fresh_dir(spark, "snapshots")
    load_targets = target_names(spark, data_dir)
    run = run_extraction(spark, data_dir, more_columns=tuple(load_targets))
    offered = run.records.count()
    # Metadata only: the distinct header names and the target column list.
    seen = run.members.where(F.col("member_status") == "parsed").select(F.explode("header").alias("c")).distinct()
    present = {r.c for r in seen.collect()}
    carried = [c for c in load_targets if c in present]
    extra = sorted(present - set(load_targets))
    missing = [c for c in load_targets if c not in present]
    try:
        if offered == 0:
            raise snapshot.LoadError("no record was read; the current snapshot is kept")
        conformed = snapshot.conform_schema(run.records.select("ingest_seq", *load_targets), load_targets, present=carried)
        clean = snapshot.coerce_codes(snapshot.normalize_cells(conformed.frame, conformed.kept))
        version, loaded = snapshot.publish_snapshot(spark, clean, root, expected_rows=offered)
        return Refresh(root, version, offered, loaded, snapshot.read_current(spark, root), extra, missing)
    except snapshot.LoadError:
        return Refresh(root, snapshot.current_version(spark, root), offered, 0, None, extra, missing)


def refresh_notice_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """The snapshot a full refresh publishes."""
    result = refresh_snapshot(spark, data_dir)
    if result.snapshot is None:
        raise snapshot.LoadError("the refresh did not publish a snapshot")
    return result.snapshot


def stored_as_loaded(stored: DataFrame, columns: list[str]) -> DataFrame:
    """The stored rows with their cells read, cleaned and typed like a load's."""
    cell = lambda c: F.when(~F.col(c).isin(*csv_members.NULL_TOKENS), F.col(c)).alias(c)
    return snapshot.coerce_codes(snapshot.normalize_cells(stored.select("id", *map(cell, columns)), columns))


def refresh_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """What a refresh changes against the stored table, cell by cell."""
    new = refresh_notice_snapshot(spark, data_dir)
    columns = [c for c in new.columns if c != "ingest_seq"]
    old = stored_as_loaded(read_table(spark, data_dir, schema.NOTICES), columns)
    return diff_tables(old, new, schema.KEY, "id", "ingest_seq", columns).withColumnRenamed("key", "notice_no")


def load_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records offered, rows loaded and failed, success rate and band."""
    result = refresh_snapshot(spark, data_dir)
    return snapshot.load_report(spark, result.offered, result.loaded)
