"""Curated-table jobs: the table itself, its filters and small listings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sentinela.operators import filters, reports
from sentinela.operators.curate import CURATED_COLUMNS
from sentinela.plans.common import DASHBOARD_YEARS, curated, prepared
from sentinela.sources.tables import fresh_dir, read_by_year, write_by_year

FILTER_COLUMNS = ("notice_no", "state", "year", "month")
# The dashboard's advanced-mode example: all of 2024 and January to July 2025.
EXAMPLE_PERIODS = {2024: range(1, 13), 2025: range(1, 8)}


def curate_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """The typed analysis table, one row per notice, written partitioned by
    issue year (undated notices in their own partition) and read back."""
    path = fresh_dir(spark, "curated")
    write_by_year(curated(spark, data_dir), path)
    return read_by_year(spark, path, CURATED_COLUMNS)


def prepare_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """The question-view table, one row per exact notice number."""
    return prepared(spark, data_dir)


def filter_states(spark: SparkSession, data_dir: str) -> DataFrame:
    return filters.filter_states(curated(spark, data_dir), ["PA", "AM"]).select(*FILTER_COLUMNS)


def filter_years(spark: SparkSession, data_dir: str) -> DataFrame:
    return filters.filter_years(curated(spark, data_dir), DASHBOARD_YEARS).select(*FILTER_COLUMNS)


def filter_year_range(spark: SparkSession, data_dir: str) -> DataFrame:
    return filters.filter_year_range(curated(spark, data_dir), 2020, 2023).select(*FILTER_COLUMNS)


def filter_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    return filters.filter_periods(curated(spark, data_dir), EXAMPLE_PERIODS).select(*FILTER_COLUMNS)


def require_present(spark: SparkSession, data_dir: str) -> DataFrame:
    kept = filters.require_present(
        curated(spark, data_dir), ["offender_name", "offender_doc", "amount"], positive=["amount"]
    )
    return kept.select("notice_no", "offender_name", "offender_doc", "amount")


def distinct_values(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.distinct_values(curated(spark, data_dir), "state", drop_blank=True)


def monthly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.monthly_counts(curated(spark, data_dir), 2024)

