"""Trend and backlog views over all years."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sentinela.operators import evidence, offenders, places, quality, register, reports, timeline
from sentinela import schema
from sentinela.plans.common import curated, raw_notices
from sentinela.sources.tables import read_table


def offender_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Offenders with notices in two or more years, per year."""
    return offenders.offender_history(curated(spark, data_dir), min_years=2)


def state_year_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Notices and fines per state and issue year."""
    return reports.state_year_matrix(curated(spark, data_dir))


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per load month, how many stored rows arrived over a year late."""
    return quality.late_arrival_report(raw_notices(spark, data_dir), late_days=365)


def municipality_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly notices and fines per municipality, with month-on-month change."""
    return reports.municipality_trend(curated(spark, data_dir))


def update_latency_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Health of the change feed per arrival day."""
    return quality.update_latency_report(read_table(spark, data_dir, schema.UPDATES), late_days=1)


def offender_recidivism(spark: SparkSession, data_dir: str) -> DataFrame:
    """How quickly offenders are fined again."""
    return offenders.offender_recidivism(curated(spark, data_dir), within_days=365)


def heat_map_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Notices and fines per quarter-degree map cell."""
    return reports.heat_map_grid(curated(spark, data_dir), cells_per_degree=4)


def enforcement_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Notices, fines and growth per year, state and type, with subtotals."""
    return reports.enforcement_cube(curated(spark, data_dir))


def type_mix_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each state's notices and fines divide over infraction types."""
    return reports.type_mix_by_state(curated(spark, data_dir))


def resolve_offenders(spark: SparkSession, data_dir: str) -> DataFrame:
    """The register of offenders over all notices."""
    return register.resolve_offenders(curated(spark, data_dir))


def offender_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Different offenders and municipalities over every trailing twelve months."""
    return timeline.offender_reach(curated(spark, data_dir))


def repair_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """States of all notices, filled in from their municipalities."""
    return evidence.repair_states(curated(spark, data_dir))


def damage_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hectares, timber and other damage that descriptions state."""
    return evidence.damage_by_state(curated(spark, data_dir, also={"description": "DES_AUTO_INFRACAO"}))


def enforcement_operations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Notices linked by place and time, 5 km and 7 days at most."""
    return places.enforcement_operations(curated(spark, data_dir), km=5.0, days=7)


def repeat_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mapped areas inside which later notices were issued."""
    return places.repeat_areas(curated(spark, data_dir, also={"area": "DS_WKT"}))
