"""Audits of the stored notice table, duplicates included."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sentinela.operators import quality
from sentinela.operators.offenders import preview_rows as preview
from sentinela.plans.common import raw_notices
from sentinela.schema import SOURCE_COLUMNS

# Columns whose missing cells the audit counts.
AUDITED_COLUMNS = ("UF", "MUNICIPIO", "TIPO_INFRACAO", "VAL_AUTO_INFRACAO", "NOME_INFRATOR", "CPF_CNPJ_INFRATOR")
# The totals the stored table is expected to hold (a fixed reference snapshot).
EXPECTED_TOTAL = 21030
EXPECTED_UNIQUE = 21019
EXPECTED_DUPLICATES = 11


def key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.key_audit(raw_notices(spark, data_dir))


def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.duplicate_keys(raw_notices(spark, data_dir), k=10)


def quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.quality_profile(raw_notices(spark, data_dir))


def missing_value_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.missing_value_audit(raw_notices(spark, data_dir), AUDITED_COLUMNS)


def value_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.value_frequencies(raw_notices(spark, data_dir), "UF", k=15)


def reconcile_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    audit = quality.key_audit(raw_notices(spark, data_dir))
    return quality.reconcile_counts(audit, EXPECTED_TOTAL, EXPECTED_UNIQUE, EXPECTED_DUPLICATES)


def preview_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return preview(raw_notices(spark, data_dir), n=1000, columns=("id",) + SOURCE_COLUMNS)


def frequent_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every value that fills at least 1% of the stored rows in its column."""
    return quality.frequent_values(raw_notices(spark, data_dir), SOURCE_COLUMNS, percent=1)
