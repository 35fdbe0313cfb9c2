"""Jobs checked against brute-force versions and stated laws."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from sentinela.functions.text import fold_for_search
from sentinela.operators import dashboard as batch
from sentinela.operators import filters, matching, offenders, reports
from sentinela.operators.curate import curate_notices, prepare_notices
from sentinela.operators.ranking import top_k
from sentinela.plans import notices as notice_jobs
from sentinela.plans import reports_out, search
from sentinela.plans.common import curated
from sentinela.sources import sql
from tests.conftest import data_dir


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request):
    return data_dir(request.param)


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_dashboard_batch_equals_one_request_at_a_time(spark, folder):
    requests = spark.read.parquet(f"{folder}/dashboard_requests.parquet")
    cur = curated(spark, folder).persist()
    overview = {r.request_id: r for r in batch.overview_batch(cur, requests).collect()}
    panels = rows(batch.panels_batch(cur, requests))
    expected_panels = []
    for req in requests.collect():
        picked = filters.filter_states(cur, req.states).where(F.col("issued_at").isNotNull())
        if req.mode == "simple":
            picked = filters.filter_years(picked, req.years)
        elif req.mode == "advanced":
            picked = filters.filter_periods(picked, {p.year: p.months for p in req.periods} if req.periods else {})
        else:
            picked = picked.where(F.lit(False))
        want = reports.overview_metrics(picked).first()
        got = overview[req.request_id]
        assert (got.notices, got.total_amount, got.municipalities) == (want.notices, want.total_amount, want.municipalities)
        for name, df, label, value, rank in (
            ("states", reports.state_counts(picked, 15), "state", "notices", "rank"),
            ("types", reports.fines_by_type(picked, 10), "label", "total_amount", "rank"),
            ("severity", reports.severity_distribution(picked), "severity", "notices", "position"),
            ("status", reports.status_counts(picked, 10), "label", "notices", "rank"),
            ("municipalities", reports.municipality_hotspots(picked, 10), "label", "notices", "rank"),
        ):
            for r in df.collect():
                expected_panels.append((req.request_id, name, r[rank], r[label], r[value]))
    cur.unpersist()
    norm = lambda rs: sorted(((a, b, c, d, float(e)) for a, b, c, d, e in rs), key=repr)
    assert norm(panels) == norm(expected_panels)


def test_fuzzy_search_equals_all_pairs(spark, folder):
    got = rows(search.match_names_fuzzy(spark, folder))
    terms = spark.read.parquet(f"{folder}/search_terms.parquet").select("term_id", fold_for_search("term").alias("t")).where("t <> ''")
    names = (
        prepare_notices(spark.read.parquet(f"{folder}/infraction_notices.parquet"))
        .select("offender_name").where("offender_name IS NOT NULL").distinct()
        .select("offender_name", fold_for_search("offender_name").alias("n")).where("n <> ''")
    )
    pairs = terms.crossJoin(names).select("term_id", "offender_name", matching.score(F.col("t"), F.col("n")).alias("score"))
    want = top_k(pairs.where("score >= 90"), 5, [F.desc("score"), F.asc("offender_name")], by=["term_id"])
    assert got == rows(want.select("term_id", "rank", "offender_name", "score"))


def test_substring_search_equals_all_pairs(spark, folder):
    got = rows(search.match_names_substring(spark, folder))
    prepared = prepare_notices(spark.read.parquet(f"{folder}/infraction_notices.parquet"))
    names = prepared.where("offender_name IS NOT NULL").groupBy("offender_name").agg(F.min("source_id").alias("first"))
    terms = spark.read.parquet(f"{folder}/search_terms.parquet").where("term IS NOT NULL")
    pairs = terms.crossJoin(names).where(F.instr(F.lower("offender_name"), F.lower("term")) > 0)
    want = top_k(pairs, 5, [F.asc("first"), F.asc("offender_name")], by=["term_id"])
    assert got == rows(want.select("term_id", "rank", "offender_name"))


def test_offender_profile_counts(spark, folder):
    prof = search.offender_profile(spark, folder).collect()
    matches = search.match_names_fuzzy(spark, folder)
    prepared = prepare_notices(spark.read.parquet(f"{folder}/infraction_notices.parquet"))
    joined = matches.select("term_id", "offender_name").join(prepared, "offender_name")
    totals = {r.term_id: (r.n, r.amt) for r in joined.groupBy("term_id").agg(F.count(F.lit(1)).alias("n"), F.coalesce(F.sum("amount"), F.lit(0)).alias("amt")).collect()}
    per_type = {(r.term_id, r.infraction_type): r.n for r in joined.where("infraction_type IS NOT NULL").groupBy("term_id", "infraction_type").agg(F.count(F.lit(1)).alias("n")).collect()}
    assert {(r.term_id, r.infraction_type): r.notices for r in prof} == per_type
    for r in prof:
        assert (r.term_notices, r.term_amount) == totals[r.term_id]


def test_results_do_not_depend_on_partitioning(spark, folder):
    raw = spark.read.parquet(f"{folder}/infraction_notices.parquet")
    spread = raw.repartition(13, "UF")
    one_part = raw.coalesce(1)
    for make in (
        lambda r: reports.state_counts(filters.filter_years(curate_notices(r), (2024, 2025))),
        lambda r: offenders.top_by_shape(curate_notices(r), "CPF"),
        lambda r: offenders.map_points(curate_notices(r), n=500),
        lambda r: reports.fine_share_by_type(prepare_notices(r)),
    ):
        assert rows(make(spread)) == rows(make(one_part))


def test_map_sample_size_and_eligibility(spark, folder):
    cur = curated(spark, folder)
    eligible = filters.filter_years(cur, (2024, 2025)).where("has_coordinates")
    n = eligible.count()
    small = offenders.map_points(filters.filter_years(cur, (2024, 2025)), n=max(1, n // 3))
    chosen = small.count()
    assert chosen <= max(1, n // 3)
    assert small.where("lat IS NULL OR lon IS NULL").count() == 0
    full = offenders.map_points(filters.filter_years(cur, (2024, 2025)), n=10 ** 9)
    assert full.count() == eligible.where("lat IS NOT NULL AND lon IS NOT NULL").count()


def test_map_sample_bucket_path_equals_top_n(spark, folder, monkeypatch):
    cur = filters.filter_years(curated(spark, folder), (2024, 2025))
    n = max(1, cur.where("has_coordinates").count() // 2)
    by_top_n = rows(offenders.map_points(cur, n=n))
    monkeypatch.setattr(offenders, "TOP_N_LIMIT", 0)
    assert rows(offenders.map_points(cur, n=n)) == by_top_n


def test_curation_is_idempotent_on_keys(spark, folder):
    cur = notice_jobs.curate_notices(spark, folder)
    assert cur.count() == cur.select("notice_no").distinct().count()
    again = cur.groupBy("notice_no").agg(F.min("source_id").alias("s"))
    assert again.count() == cur.count()


def test_filter_laws(spark, folder):
    cur = curated(spark, folder)
    years = rows(filters.filter_years(cur, (2024, 2025)).select("notice_no"))
    months = rows(filters.filter_periods(cur, {2024: range(1, 13), 2025: range(1, 13)}).select("notice_no"))
    union = rows(filters.filter_years(cur, [2024]).unionByName(filters.filter_years(cur, [2025])).select("notice_no"))
    assert years == months == union
    assert rows(filters.filter_year_range(cur, 2020, 2023).select("notice_no")) == rows(
        filters.filter_years(cur, range(2020, 2024)).select("notice_no")
    )
    assert filters.filter_year_range(cur, 2023, 2020).count() == 0
    assert filters.filter_years(cur, []).count() == 0
    assert filters.filter_periods(cur, {2024: []}).count() == 0
    assert filters.filter_states(cur, []).count() == cur.count()


def test_overview_law(spark, folder):
    cur = curated(spark, folder)
    assert reports.overview_metrics(filters.filter_years(cur, (2024, 2025))).first().notices == filters.filter_years(cur, (2024, 2025)).count()


def test_sql_accepts_select_and_refuses_the_rest(spark, folder):
    assert reports_out.run_sql(spark, folder).count() > 0
    out = reports_out.run_sql(spark, folder, "  -- count\n select count(*) AS n from notices where state = 'PA';")
    assert out.first().n >= 0
    for bad in (
        "DROP VIEW notices",
        "WITH x AS (SELECT 1) INSERT INTO t SELECT * FROM x",
        "SELECT 1; DROP TABLE t",
        "SET spark.sql.ansi.enabled=false",
        "/* select */ DELETE FROM notices",
    ):
        with pytest.raises(sql.RefusedStatement):
            sql.check_select(bad)
    sql.check_select("SELECT ';' AS semicolon")


def test_published_report_has_no_full_personal_ids(spark, folder):
    report = reports_out.publish_offender_report(spark, folder)
    digits = report.select(F.regexp_replace("document", "[^0-9]", "").alias("d")).collect()
    assert all(len(r.d) != 11 for r in digits)
    for r in report.collect():
        assert "..." not in r.label or len(r.label) <= 53
