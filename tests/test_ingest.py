"""Archive parsing, the tolerant read, schema drift and snapshot refresh."""

from __future__ import annotations

import os

import pytest

from sentinela.plans import ingest
from sentinela.sources import snapshot
from tests.archive_fixture import write_archive_folder
from tests.conftest import data_dir


@pytest.fixture()
def folder(spark, scratch):
    return write_archive_folder(spark, scratch)


def test_extract_chooses_members_and_parses_cells(spark, folder):
    run = ingest.run_extraction(spark, folder)
    rows = {(r.member_id, r.record_no): r for r in run.records.collect()}
    # a.zip has 2024/2025 members; b.zip has none, so its last five by name.
    assert sorted(rows) == [(1, 1), (1, 2), (1, 4), (4, 1)] + [(10 + i, 1) for i in range(3, 8)]
    first = rows[(1, 1)]
    assert first.DES_AUTO_INFRACAO == 'texto; com "aspas"\r\nduas linhas'
    assert first.VAL_AUTO_INFRACAO == "10,50" and first.NOME_INFRATOR == "JOSÉ"
    short = rows[(1, 2)]
    assert short.VAL_AUTO_INFRACAO is None and short.NOME_INFRATOR is None and short.DES_AUTO_INFRACAO == "curto"
    assert rows[(1, 4)].UF == " MT "
    latin = rows[(4, 1)]
    assert latin.MUNICIPIO == "SÃO PAULO" and latin.VAL_AUTO_INFRACAO == "1.234,56" and latin.SEQ_AUTO_INFRACAO == "77"
    assert rows[(13, 1)].COD_MUNICIPIO == " 123" and rows[(13, 1)].DES_AUTO_INFRACAO is None
    seq = {k: r.ingest_seq for k, r in rows.items()}
    assert [seq[k] for k in sorted(seq, key=lambda k: (rows[k].archive_name, k))] == list(range(1, 10))
    assert seq[(1, 1)] == 1 and seq[(1, 4)] == 3 and seq[(4, 1)] == 4 and seq[(13, 1)] == 5


def test_extract_reports_and_quarantine(spark, folder):
    run = ingest.run_extraction(spark, folder)
    bad = run.quarantine.collect()
    assert [(r.member_id, r.record_no, len(r.fields)) for r in bad] == [(1, 3, 8)]
    status = {r.member_id: (r.member_status, r.encoding, r.separator) for r in run.members.collect()}
    assert status[1] == ("parsed", "UTF-8", ";")
    assert status[4] == ("parsed", "ISO-8859-1", ",")
    assert status[5][0] == "empty"
    assert status[6][0] == "unreadable"
    assert status[13] == ("parsed", "UTF-8", "\t")
    assert 2 not in status and 11 not in status
    assert [r.archive_name for r in run.archives_without_csv.collect()] == ["c.zip"]


def test_tolerant_read_uses_semicolons_only(spark, folder):
    cells = ingest.read_csv_tolerant(spark, folder).collect()
    m1 = sorted((r.record_no, r.col_pos, r.value) for r in cells if r.member_id == 1)
    assert {r for r, _, _ in m1} == {1, 2, 4}
    assert (2, 7, None) in m1 and (2, 4, "N/A") in m1 and (1, 6, 'texto; com "aspas"\r\nduas linhas') in m1
    m4 = [(r.column_name, r.value) for r in cells if r.member_id == 4]
    assert m4 == [
        ("NUM_AUTO_INFRACAO,UF,TIPO_INFRACAO,MUNICIPIO,VAL_AUTO_INFRACAO,SEQ_AUTO_INFRACAO", '5,SP,Flora,SÃO PAULO,"1.234,56",77')
    ]
    dropped = {r.member_id: r.overlong for r in ingest.tolerant_dropped_counts(spark, folder).collect()}
    assert dropped[1] == 1 and dropped[4] == 0


def test_schema_drift(spark, folder):
    rows = {(r.member_id, r.column_name, r.status) for r in ingest.schema_drift_report(spark, folder).collect()}
    assert (1, "EXTRA_COL", "extra") in rows and (1, "DES_AUTO_INFRACAO", "extra") in rows
    assert (1, "SEQ_AUTO_INFRACAO", "missing") in rows and (1, "COD_MUNICIPIO", "missing") in rows
    assert (4, "NOME_INFRATOR", "missing") in rows
    assert not any(m in (5, 6) for m, _, _ in rows)


def test_refresh_publishes_typed_snapshot(spark, folder, scratch):
    root = f"{scratch}/snapshots"
    result = ingest.refresh_snapshot(spark, folder, root)
    assert result.offered == result.loaded == 9
    snap = result.snapshot
    assert snap.columns == [
        "ingest_seq", "SEQ_AUTO_INFRACAO", "NUM_AUTO_INFRACAO", "VAL_AUTO_INFRACAO", "COD_MUNICIPIO",
        "MUNICIPIO", "UF", "TIPO_INFRACAO", "NOME_INFRATOR",
    ]
    rows = {r.ingest_seq: r for r in snap.collect()}
    assert rows[3].UF == "MT"
    assert rows[4].SEQ_AUTO_INFRACAO == 77 and rows[5].COD_MUNICIPIO == 123
    assert "EXTRA_COL" in result.extra and "DES_AUTO_INFRACAO" in result.extra
    report = snapshot.load_report(spark, result.offered, result.loaded).first()
    assert (report.failed, report.rate, report.outcome) == (0, 100.0, "success")


def test_failed_refresh_keeps_previous_snapshot(spark, scratch):
    good = write_archive_folder(spark, f"{scratch}/good")
    root = f"{scratch}/snapshots"
    first = ingest.refresh_snapshot(spark, good, root)
    empty = write_archive_folder(spark, f"{scratch}/empty", members=[(1, "c.zip", "LEIA-ME.txt", 0, b"x")])
    second = ingest.refresh_snapshot(spark, empty, root)
    assert second.loaded == 0 and second.version == first.version
    assert snapshot.read_current(spark, root).count() == 9
    no_state = write_archive_folder(
        spark, f"{scratch}/nostate", targets=["id", "NUM_AUTO_INFRACAO", "TIPO_INFRACAO", "VAL_AUTO_INFRACAO"]
    )
    third = ingest.refresh_snapshot(spark, no_state, root)
    assert third.loaded == 0 and "UF" not in third.missing
    assert snapshot.current_version(spark, root) == first.version
    outcome = snapshot.load_report(spark, third.offered, third.loaded).first()
    assert outcome.outcome == "failed" and outcome.failed == third.offered


def test_executors_parse_without_the_package_installed(spark, folder, scratch):
    """Executor-side parsing must not need ``sentinela`` importable by the
    Python workers; run from a folder where it is not."""
    import subprocess
    import sys
    import textwrap

    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    script = textwrap.dedent(
        f"""
        import sys
        sys.path.insert(0, {root!r})
        from pyspark.sql import SparkSession
        spark = SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false").getOrCreate()
        from sentinela.plans import ingest
        print("cells", ingest.read_csv_tolerant(spark, {folder!r}).count())
        """
    )
    env = {k: v for k, v in os.environ.items() if k != "PYTHONPATH"}
    out = subprocess.run(
        [sys.executable, "-c", script], cwd=scratch, env=env, capture_output=True, text=True, timeout=300
    )
    assert out.returncode == 0, out.stderr[-2000:]
    assert "cells " in out.stdout and int(out.stdout.split("cells ")[1].split()[0]) > 0


@pytest.mark.parametrize("split_bytes", [40, 300, 5000])
def test_split_parse_of_large_members_equals_whole_parse(spark, folder, split_bytes):
    whole = ingest.run_extraction(spark, folder, split_bytes=1 << 40)
    split = ingest.run_extraction(spark, folder, split_bytes=split_bytes)
    for part in ("records", "quarantine", "members"):
        a = sorted(map(tuple, getattr(whole, part).collect()), key=repr)
        b = sorted(map(tuple, getattr(split, part).collect()), key=repr)
        assert a == b, part


def test_split_parse_on_landed_archives(spark):
    folder = data_dir("sf0.01")
    whole = ingest.run_extraction(spark, folder, split_bytes=1 << 40).records
    split = ingest.run_extraction(spark, folder, split_bytes=2000).records
    assert sorted(map(tuple, whole.collect()), key=repr) == sorted(map(tuple, split.collect()), key=repr)


@pytest.mark.parametrize("encoding, sep", [("utf-8", ";"), ("iso-8859-1", ","), ("utf-8", "\t")])
def test_round_trip_of_stored_notices_through_an_archive(spark, scratch, encoding, sep):
    import csv
    import io


    columns = ["NUM_AUTO_INFRACAO", "UF", "TIPO_INFRACAO", "VAL_AUTO_INFRACAO", "NOME_INFRATOR", "DES_AUTO_INFRACAO", "MUNICIPIO"]
    source = spark.read.parquet(f"{data_dir('sf0.001')}/infraction_notices.parquet").orderBy("id").select(*columns).collect()
    buf = io.StringIO(newline="")
    writer = csv.writer(buf, delimiter=sep, quotechar='"', lineterminator="\r\n")
    writer.writerow(columns)
    for row in source:
        writer.writerow(["" if v is None else v for v in row])
    content = buf.getvalue().encode(encoding, errors="replace")
    folder = write_archive_folder(spark, scratch, members=[(1, "z.zip", "notices_2024.csv", 0, content)])
    got = ingest.run_extraction(spark, folder).records.orderBy("record_no").select(*columns).collect()

    def expect(v):
        if v is None or v in ("", "N/A"):
            return None
        return v.encode(encoding, errors="replace").decode(encoding)

    assert len(got) == len(source)
    for g, s in zip(got, source):
        assert tuple(g) == tuple(expect(v) for v in s)
