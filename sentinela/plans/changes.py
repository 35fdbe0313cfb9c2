"""Change-feed jobs: batch upsert and the streaming equivalent."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sentinela import schema
from sentinela.operators import merged, timeline, updates
from sentinela.operators.curate import curate_notices
from sentinela.plans.common import curated
from sentinela.plans.ingest import run_extraction
from sentinela.sources import archives
from sentinela.sources.tables import fresh_dir, read_table, session_settings
from sentinela.streaming import archive_ingest, notice_updates, offender_alerts

# The first and the last day of the status timeline.
TIMELINE = (dt.date(2025, 1, 1), dt.date(2026, 1, 31))


def feed_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return merged.changed_rows(updates.change_rows(read_table(spark, data_dir, schema.UPDATES)))


def archived_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """The notices of the standard archive load, each by its first record."""
    records = run_extraction(spark, data_dir).records
    return merged.archive_rows(curate_notices(records.withColumn("id", F.struct("archive_name", "member_index", "member_id", "record_no"))))


def merge_notice_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The curated notices with the whole change feed upserted into a merged
    notice table, as readers see it."""
    root = fresh_dir(spark, "merged-notices")
    merged.merge_into(spark, root, merged.stored_rows(curated(spark, data_dir)), feed_changes(spark, data_dir))
    return merged.merged_notices(spark, root).select(*merged.MERGED_COLUMNS)


def sync_merged_notices(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """The merged notice table under ``root`` (a new one by default), brought up
    to date with the stored notices, the landed archives and the change feed."""
    root = root or fresh_dir(spark, "merged-notices")
    merged.merge_into(
        spark, root, merged.stored_rows(curated(spark, data_dir)), archived_notices(spark, data_dir), feed_changes(spark, data_dir)
    )
    return merged.merged_notices(spark, root)


def _streamed(spark: SparkSession, data_dir: str) -> str:
    """Load the stored notices into a merged table, run the change feed into it
    as a stream until everything available is read, and return its folder."""
    work = notice_updates.new_work(spark)
    merged.merge_into(spark, work.table, merged.stored_rows(curated(spark, data_dir)))
    notice_updates.start(spark, data_dir, work).awaitTermination()
    return work.table


def stream_notice_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The merged notice table that the streamed change feed keeps current."""
    return merged.merged_notices(spark, _streamed(spark, data_dir)).select(*merged.MERGED_COLUMNS)


def stream_live_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Notices, fines and municipalities per state, kept current while the
    change feed streams in."""
    return merged.headline_metrics(spark, _streamed(spark, data_dir))


def notice_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The history of every notice, to report as of any past date."""
    feed = read_table(spark, data_dir, schema.UPDATES)
    return updates.notice_versions(curated(spark, data_dir), updates.change_rows(feed))


def status_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """The backlog per processing status at the end of each day."""
    return timeline.status_timeline(notice_versions(spark, data_dir), curated(spark, data_dir), *TIMELINE)


def stream_archive_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the archive ingest stream over everything landed, then read the
    raw notice table it appended to."""
    work = archive_ingest.new_work(spark)
    with session_settings(spark, archives.PARSE_SETTINGS):
        query = archive_ingest.start(spark, data_dir, work, available_now=True)
        query.awaitTermination()
    return archive_ingest.ingested_records(spark, work)


def stream_offender_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the watch over everything landed, then read the alerts it gave."""
    work = offender_alerts.new_work(spark)
    with session_settings(spark, archives.PARSE_SETTINGS):
        offender_alerts.start(spark, data_dir, work).awaitTermination()
    return offender_alerts.alerts(spark, work)
