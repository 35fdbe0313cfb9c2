"""Watching for offenders in archives as they land.

Every new notice whose offender's name matches a searched name gives one alert.
Names are matched with the watched terms in the stream itself; the only state
kept is the alerts already given, so a notice that comes again in another archive
doesn't repeat them. The file sink and the checkpoint write each alert once.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sentinela import schema
from sentinela.functions.text import blank_to_null
from sentinela.operators.matching import watch_list, watched_names
from sentinela.sources import archives, csv_members
from sentinela.sources.tables import fresh_dir, read_table, stored, stream_table

ALERTS_SCHEMA = "term_id bigint, notice_no string, offender_name string, score double"


@dataclass
class AlertStream:
    checkpoint: str
    alerts: str


def new_work(spark: SparkSession) -> AlertStream:
    root = fresh_dir(spark, "offender-alerts")
    return AlertStream(f"{root}/checkpoint", f"{root}/alerts")


def start(spark: SparkSession, data_dir: str, work: AlertStream, max_files_per_trigger=None) -> StreamingQuery:
    """Read the archives landed since the last start and append their alerts."""
    members = stream_table(spark, data_dir, schema.ARCHIVES, max_files_per_trigger).where(archives.is_csv_name())
    records = archives.parse_members(members, (schema.KEY, "NOME_INFRATOR")).where(F.col("kind") == csv_members.RECORD)
    named = records.select(blank_to_null(schema.KEY).alias("notice_no"), blank_to_null("NOME_INFRATOR").alias("offender_name"))
    watched = stored(watch_list(read_table(spark, data_dir, schema.SEARCH_TERMS)), "watched-names")
    known = read_table(spark, data_dir, schema.NOTICES).select(blank_to_null(schema.KEY).alias("notice_no")).where("notice_no is not null")
    found = watched_names(named.where("notice_no is not null and offender_name is not null"), watched)
    alerts = found.join(known, "notice_no", "left_anti").dropDuplicates(["term_id", "notice_no", "offender_name"])
    writer = alerts.select("term_id", "notice_no", "offender_name", "score").writeStream.format("parquet")
    return writer.option("checkpointLocation", work.checkpoint).option("path", work.alerts).trigger(availableNow=True).start()


def alerts(spark: SparkSession, work: AlertStream) -> DataFrame:
    """All alerts given so far."""
    return spark.read.schema(ALERTS_SCHEMA).parquet(work.alerts)
