"""Inputs shared by the jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sentinela import schema
from sentinela.operators.curate import curate_notices, prepare_notices
from sentinela.operators.filters import filter_years
from sentinela.sources.tables import read_table

# The dashboard's default period: the two most recent years.
DASHBOARD_YEARS = (2024, 2025)


def raw_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, schema.NOTICES)


def curated(spark: SparkSession, data_dir: str, extra: bool = True, also: dict[str, str] | None = None) -> DataFrame:
    return curate_notices(raw_notices(spark, data_dir), extra=extra, also=also)


def prepared(spark: SparkSession, data_dir: str) -> DataFrame:
    return prepare_notices(raw_notices(spark, data_dir))


def dashboard_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Curated notices of the default dashboard period, all states."""
    return filter_years(curated(spark, data_dir), DASHBOARD_YEARS)
