"""Generic source and sink helpers: scans, unions, cell normalisation, styles."""

from __future__ import annotations

import datetime as dt
from sentinela.operators.reports import municipality_hotspots
from sentinela.sources import snapshot
from sentinela.sources.archives import union_extracts
from sentinela.sources.tables import count_rows, scan_table
from tests.conftest import data_dir


def test_scan_table_projects_and_counts(spark):
    path = f"{data_dir('sf0.001')}/infraction_notices.parquet"
    df = scan_table(spark, path, ["id", "UF"])
    assert df.columns == ["id", "UF"]
    assert count_rows(df) == spark.read.parquet(path).count()


def test_union_by_name_keeps_duplicates_and_fills_missing(spark):
    a = spark.createDataFrame([("1", "PA")], "NUM_AUTO_INFRACAO string, UF string")
    b = spark.createDataFrame([("AM", "1", "x")], "UF string, NUM_AUTO_INFRACAO string, OBS_LEGADO string")
    rows = sorted(map(tuple, union_extracts([a, b, a]).collect()), key=repr)
    assert rows == sorted([("1", "PA", None), ("1", "AM", "x"), ("1", "PA", None)], key=repr)


def test_normalize_cells(spark):
    df = spark.createDataFrame(
        [("  a ", float("nan"), dt.datetime(2024, 1, 2, 3, 4, 5), [], {"k": 1}), ("   ", 1.5, None, ["x"], {})],
        "s string, d double, t timestamp_ntz, a array<string>, m map<string,int>",
    )
    rows = snapshot.normalize_cells(df).collect()
    assert tuple(rows[0]) == ("a", None, "2024-01-02 03:04:05", None, '{"k":1}')
    assert tuple(rows[1]) == (None, 1.5, None, '["x"]', None)
    filled = snapshot.normalize_cells(df, null_as="").collect()
    assert filled[1].s == "" and filled[1].t == ""


def test_hotspots_by_name_merge_codes(spark):
    df = spark.createDataFrame(
        [(1, "Alto", "PA"), (2, "Alto", "PA"), (3, "Baixo", "PA")],
        "municipality_code bigint, municipality string, state string",
    )
    by_name = municipality_hotspots(df, by_name=True).collect()
    assert [(r.label, r.notices) for r in by_name] == [("Alto (PA)", 2), ("Baixo (PA)", 1)]
    by_code = municipality_hotspots(df).collect()
    assert [r.notices for r in by_code] == [1, 1, 1]


def test_running_offsets_match_python_prefix_sums(spark):
    import random

    from sentinela.operators.ranking import global_positions, running_offsets

    rng = random.Random(7)
    rows = [(f"a{rng.randrange(20):02d}", i, rng.randrange(0, 50)) for i in range(500)]
    df = spark.createDataFrame(rows, "archive string, idx int, n int")
    got = {(r.archive, r.idx): r.offset for r in running_offsets(df, ["archive", "idx"], "n", parts=7).collect()}
    total = 0
    for archive, idx, n in sorted(rows):
        assert got[(archive, idx)] == total
        total += n
    few = running_offsets(df.limit(3), ["archive", "idx"], "n", parts=16).collect()
    assert sorted(r.offset for r in few)[0] == 0
    empty = running_offsets(df.where("n < 0"), ["archive", "idx"], "n")
    assert empty.count() == 0
    positions = [r.position for r in global_positions(df.select("archive", "idx"), ["archive", "idx"]).orderBy("archive", "idx").collect()]
    assert positions == list(range(1, 501))


def test_replace_table_publishes_new_versions(spark, scratch):
    root = f"{scratch}/table"
    first = spark.createDataFrame([(1, "a"), (2, "b")], "id bigint, v string")
    second = spark.createDataFrame([(3, "c")], "id bigint, v string")
    assert snapshot.replace_table(spark, first, root) == 2
    v1 = snapshot.current_version(spark, root)
    assert snapshot.replace_table(spark, second, root) == 1
    v2 = snapshot.current_version(spark, root)
    assert v1 != v2
    assert [tuple(r) for r in snapshot.read_current(spark, root).collect()] == [(3, "c")]
    assert spark.read.parquet(f"{root}/{v1}").count() == 2
