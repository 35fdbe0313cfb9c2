"""Offender alerts from streamed archives, against every name scored for every
term. The archives and terms that the tests write are made up."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from sentinela.functions.text import blank_to_null, fold_for_search
from sentinela.operators.matching import score
from sentinela.plans import changes
from sentinela.sources.tables import read_table
from sentinela.streaming import offender_alerts
from tests.conftest import data_dir


@pytest.mark.parametrize("name", ["sf0.001", "sf0.01"])
def test_alerts_equal_all_scores(spark, name):
    folder = data_dir(name)
    records = changes.stream_archive_ingest(spark, folder).select(blank_to_null("NUM_AUTO_INFRACAO").alias("notice_no"), blank_to_null("NOME_INFRATOR").alias("offender_name"))
    known = read_table(spark, folder, "infraction_notices").select(blank_to_null("NUM_AUTO_INFRACAO").alias("notice_no"))
    new = records.dropna().distinct().join(known, "notice_no", "left_anti").withColumn("n", fold_for_search("offender_name"))
    terms = read_table(spark, folder, "search_terms").select("term_id", fold_for_search("term").alias("t")).where("t <> ''")
    wanted = new.where("n <> ''").crossJoin(terms).withColumn("score", score(F.col("t"), F.col("n"))).where("score >= 90")
    expected = sorted(map(tuple, wanted.select("term_id", "notice_no", "offender_name", "score").collect()))
    assert expected or name == "sf0.001"
    assert sorted(map(tuple, changes.stream_offender_alerts(spark, folder).collect())) == expected


def test_a_restart_repeats_no_alert(spark, scratch):
    header = "NUM_AUTO_INFRACAO;NOME_INFRATOR;UF;MUNICIPIO;TIPO_INFRACAO;TIPO_AUTO\n"
    landed = [header + "1;MARIA DE SOUZA\n2;João\n;MARIA DE SOUZA\n", header + "1;MARIA DE SOUZA\n3;Maria de Sousa\n4;maria de souza\n", header + "3;Maria de Sousa\n"]
    spark.createDataFrame([(1, " maria de SOUZA "), (2, "???"), (3, None)], "term_id long, term string").write.parquet(f"{scratch}/search_terms.parquet")
    spark.createDataFrame([(" 4 ",)], "NUM_AUTO_INFRACAO string").write.parquet(f"{scratch}/infraction_notices.parquet")
    work, kind = offender_alerts.new_work(spark), "member_id bigint, archive_name string, member_name string, member_index int, landed_at timestamp_ntz, content binary"
    for i, text in enumerate(landed):
        rows = [(i, f"{i}.zip", "p.csv", 0, dt.datetime(2025, 1, 1), text.encode())]
        spark.createDataFrame(rows, kind).coalesce(1).write.mode("append").parquet(f"{scratch}/archive_members.parquet")
        offender_alerts.start(spark, scratch, work).awaitTermination()
    found = sorted((r.term_id, r.notice_no, r.offender_name) for r in offender_alerts.alerts(spark, work).collect())
    assert found == [(1, "1", "MARIA DE SOUZA"), (1, "3", "Maria de Sousa")]
