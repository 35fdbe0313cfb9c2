"""Ingesting archive members continuously as they land.

Every CSV member that arrives is parsed on an executor (no year choice) and
appended to the raw notice table; records longer than their header go to
the quarantine part of the same output. The output is Spark's file sink,
partitioned by row kind: its commit log and the query checkpoint make each
record land exactly once, however often the query stops and restarts.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sentinela import schema
from sentinela.sources import archives, csv_members
from sentinela.sources.tables import fresh_dir, stream_table

RECORD_COLUMNS = ("member_id", "record_no", "archive_name", "member_name") + archives.ALL_EXTRACT_COLUMNS
QUARANTINE_COLUMNS = ("member_id", "archive_name", "member_name", "record_no", "fields")


@dataclass
class IngestStream:
    checkpoint: str
    output_path: str


def start(spark: SparkSession, data_dir: str, work: IngestStream, available_now: bool = True, max_files_per_trigger=None):
    """Start (or resume) the ingest stream; returns the running query."""
    members = stream_table(spark, data_dir, schema.ARCHIVES, max_files_per_trigger).where(archives.is_csv_name())
    parsed = archives.parse_members(members).drop("body", "chunk_idx")
    writer = (
        parsed.writeStream.format("parquet")
        .partitionBy("kind")
        .option("checkpointLocation", work.checkpoint)
        .option("path", work.output_path)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def _output(spark: SparkSession, work: IngestStream, kind: str) -> DataFrame:
    return spark.read.parquet(work.output_path).where(F.col("kind") == kind)


def ingested_records(spark: SparkSession, work: IngestStream) -> DataFrame:
    """The raw notice rows the stream has committed."""
    return _output(spark, work, csv_members.RECORD).select(*RECORD_COLUMNS)


def quarantined_records(spark: SparkSession, work: IngestStream) -> DataFrame:
    """Records longer than their header, with their raw fields."""
    return _output(spark, work, csv_members.OVERLONG).select(*QUARANTINE_COLUMNS)


def new_work(spark: SparkSession) -> IngestStream:
    root = fresh_dir(spark, "archive-ingest")
    return IngestStream(f"{root}/checkpoint", f"{root}/output")
