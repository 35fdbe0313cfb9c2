"""Physical plans: pruning, pushdown, no per-row Python, bounded shuffles."""

from __future__ import annotations

import os
import re

import pytest
from pyspark.sql import functions as F

from sentinela.functions.text import strip_ws
from sentinela.operators import filters, reports
from sentinela.operators.table_diff import diff_tables
from sentinela.plans import chat, dashboard, notices, quality, search
from sentinela.plans.common import curated
from sentinela.sources.tables import read_by_year, write_by_year
from sentinela.operators.curate import CURATED_COLUMNS
from tests.conftest import data_dir


def plan_of(df) -> str:
    """The formatted physical plan, as ``explain("formatted")`` prints it."""
    jvm = df.sparkSession._jvm
    return jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


@pytest.fixture(scope="module")
def folder():
    return data_dir("sf0.01")


def test_scan_reads_only_used_columns(spark, folder):
    plan = plan_of(dashboard.fines_by_type(spark, folder))
    schema = plan[plan.index("ReadSchema: ") :].split("\n")[0]
    for used in ("id", "NUM_AUTO_INFRACAO", "VAL_AUTO_INFRACAO", "DAT_HORA_AUTO_INFRACAO", "TIPO_INFRACAO"):
        assert used in schema
    for unused in ("DS_WKT", "DES_AUTO_INFRACAO", "NOME_INFRATOR", "UF"):
        assert unused not in schema


def test_keep_first_is_group_limited_on_both_sides(spark, folder):
    plan = plan_of(dashboard.state_counts(spark, folder))
    assert "WindowGroupLimit" in plan and ", Partial" in plan and ", Final" in plan


def test_top_k_avoids_a_global_sort(spark, folder):
    for df in (dashboard.top_individuals(spark, folder), chat.top_offenders(spark, folder), quality.duplicate_keys(spark, folder)):
        assert "TakeOrderedAndProject" in plan_of(df)


@pytest.mark.parametrize(
    "job",
    [
        dashboard.overview_metrics, dashboard.dashboard_overview_batch, chat.top_offenders, notices.filter_periods,
        quality.key_audit, search.match_names_substring,
    ],
)
def test_no_python_evaluation(spark, folder, job):
    plan = plan_of(job(spark, folder))
    for node in ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "PythonUDF"):
        assert node not in plan


def test_year_filters_prune_curated_partitions(spark, folder, scratch):
    path = os.path.join(scratch, "curated")
    write_by_year(curated(spark, folder), path)
    assert any(name.startswith("year=__HIVE_DEFAULT_PARTITION__") for name in os.listdir(path))
    table = read_by_year(spark, path, CURATED_COLUMNS)
    picked = filters.filter_years(table, (2024, 2025))
    plan = plan_of(picked)
    partition_filters = plan.split("PartitionFilters: [")[1].split("\n")[0]
    assert "year" in partition_filters and "2024" in partition_filters
    direct = reports.state_counts(filters.filter_years(curated(spark, folder), (2024, 2025)))
    assert sorted(map(tuple, reports.state_counts(picked).collect())) == sorted(map(tuple, direct.collect()))


def test_aggregates_are_partial_before_the_shuffle(spark, folder):
    plan = plan_of(quality.key_audit(spark, folder))
    assert "partial_count" in plan


def test_comparing_tables_broadcasts_no_whole_rows(spark):
    rows = spark.range(3).selectExpr("id as at", "string(id) as k", "string(id + 1) as a")
    plan = plan_of(diff_tables(rows, rows, "k", "at", "at", ["k", "a"]))
    assert "old_cells" in plan and "new_cells" in plan
    assert not [columns for columns in re.findall(r"BroadcastExchange\nInput[^:]*: (.*)", plan) if "cells" in columns]


def test_trimming_needs_no_regular_expression(spark):
    assert "regexp" not in plan_of(spark.range(3).select(strip_ws(F.col("id").cast("string"))))
