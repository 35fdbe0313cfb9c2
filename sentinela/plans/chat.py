"""Question-view answers over all prepared notices (no period filter)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sentinela.operators import offenders, reports
from sentinela.operators.filters import filter_segment as segment_rows
from sentinela.plans.common import prepared

# The segments the question views ask about by default.
VALUE_SEGMENT = {"state": "PA", "kind": "Flora"}
COUNT_SEGMENT = {"state": "PA", "kind": "Fauna", "doc_type": "CPF"}
FILTER_SEGMENT = {"state": "PA", "kind": "Flora", "doc_type": "CNPJ"}


def coverage_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.coverage_totals(prepared(spark, data_dir))


def state_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.state_shares(prepared(spark, data_dir), k=10)


def municipality_hotspots_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.municipality_hotspots_by_name(prepared(spark, data_dir), k=10)


def fine_share_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.fine_share_by_type(prepared(spark, data_dir), k=10)


def severity_distribution_chat(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.severity_distribution(
        prepared(spark, data_dir), missing_label=reports.UNASSESSED_CHAT, blank_is_missing=True
    )


def top_offenders(spark: SparkSession, data_dir: str) -> DataFrame:
    return offenders.top_offenders(prepared(spark, data_dir), k=10)


def top_offenders_cpf(spark: SparkSession, data_dir: str) -> DataFrame:
    return offenders.top_offenders(prepared(spark, data_dir), doc_type="CPF", k=10)


def top_offenders_cnpj(spark: SparkSession, data_dir: str) -> DataFrame:
    return offenders.top_offenders(prepared(spark, data_dir), doc_type="CNPJ", k=10)


def segment_top_by_value(spark: SparkSession, data_dir: str) -> DataFrame:
    return offenders.segment_top_by_value(segment_rows(prepared(spark, data_dir), **VALUE_SEGMENT), k=10)


def segment_top_by_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return offenders.segment_top_by_count(segment_rows(prepared(spark, data_dir), **COUNT_SEGMENT), k=10)


def filter_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = segment_rows(prepared(spark, data_dir), **FILTER_SEGMENT)
    return rows.select("source_id", "offender_name", "offender_doc", "amount")
