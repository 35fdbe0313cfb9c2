"""Dashboard panels over the default period (2024 and 2025, all states)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sentinela import schema
from sentinela.operators import dashboard as batch
from sentinela.operators import offenders, reports
from sentinela.plans.common import curated, dashboard_notices
from sentinela.sources.tables import read_table


def overview_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headline figures: notices, total fines, municipalities."""
    return reports.overview_metrics(dashboard_notices(spark, data_dir))


def state_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Notices per state, top 15."""
    return reports.state_counts(dashboard_notices(spark, data_dir), k=15)


def municipality_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 10 municipalities (by code) with most notices."""
    return reports.municipality_hotspots(dashboard_notices(spark, data_dir), k=10)


def fines_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total fines per infraction type, top 10."""
    return reports.fines_by_type(dashboard_notices(spark, data_dir), k=10)


def severity_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Notices and share per severity, unassessed labelled."""
    return reports.severity_distribution(dashboard_notices(spark, data_dir))


def status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Notices per processing status, top 10."""
    return reports.status_counts(dashboard_notices(spark, data_dir), k=10)


def offender_kind_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Notices by offender document shape."""
    return reports.offender_kind_counts(dashboard_notices(spark, data_dir))


def top_individuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 10 CPF-shaped offenders with the largest fines, masked."""
    return offenders.top_by_shape(dashboard_notices(spark, data_dir), "CPF", k=10)


def top_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 10 CNPJ-shaped offenders with the largest fines."""
    return offenders.top_by_shape(dashboard_notices(spark, data_dir), "CNPJ", k=10)


def map_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Up to 5,000 reproducibly sampled notice points."""
    return offenders.map_points(dashboard_notices(spark, data_dir), n=5000, seed=42)


def dashboard_overview_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overview figures for every stored dashboard request."""
    requests = read_table(spark, data_dir, schema.DASHBOARD_REQUESTS)
    return batch.overview_batch(curated(spark, data_dir), requests)


def dashboard_panels_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Panel tables for every stored dashboard request."""
    requests = read_table(spark, data_dir, schema.DASHBOARD_REQUESTS)
    return batch.panels_batch(curated(spark, data_dir), requests)
