"""Keeping the merged notice table current from the change feed, as a stream.

Each micro-batch is merged into the stored table. The table itself knows the
newest change of every notice, so no state grows in the stream, late changes
are never dropped and never overwrite newer ones, and a batch that runs again
after a failure changes nothing.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from sentinela import schema
from sentinela.operators.merged import changed_rows, merge_into
from sentinela.operators.updates import change_rows
from sentinela.sources.tables import fresh_dir, stream_table


@dataclass
class UpdateStream:
    """Where a stream keeps its progress and the table it merges into."""

    checkpoint: str
    table: str


def new_work(spark: SparkSession) -> UpdateStream:
    root = fresh_dir(spark, "notice-updates")
    return UpdateStream(f"{root}/checkpoint", f"{root}/table")


def start(spark: SparkSession, data_dir: str, work: UpdateStream, available_now: bool = True, max_files_per_trigger=None) -> StreamingQuery:
    """Start (or resume) the change-feed stream; returns the running query."""

    def merge(batch: DataFrame, batch_id: int) -> None:
        merge_into(batch.sparkSession, work.table, changed_rows(change_rows(batch)))

    feed = stream_table(spark, data_dir, schema.UPDATES, max_files_per_trigger)
    writer = feed.writeStream.option("checkpointLocation", work.checkpoint).foreachBatch(merge)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
