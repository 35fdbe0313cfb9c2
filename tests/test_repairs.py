"""Cells, names, statements and loads at the edges of what the jobs accept."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from sentinela.functions.numbers import parse_decimal_comma
from sentinela.operators.dashboard import request_filters
from sentinela.operators.matching import match_names_substring
from sentinela.plans import ingest
from sentinela.sources import csv_members
from sentinela.sources.sql import RefusedStatement, check_select, run_sql
from tests.archive_fixture import TARGETS, write_archive_folder

LONG_CELL = "POLYGON " + "1 2," * 50_000
# Made-up member with a cell of 200,000 characters and a column of its own.
LONG_MEMBER = (
    "NUM_AUTO_INFRACAO;UF;TIPO_INFRACAO;VAL_AUTO_INFRACAO;NOME_INFRATOR;DS_WKT;NOVA_COLUNA\n"
    f"1;PA;Flora;1,00;ANA;{LONG_CELL};novo\n2;AM;Fauna;2,00;BIA;x;\n"
).encode()


@pytest.fixture(scope="module")
def long_folder(spark, tmp_path_factory):
    members = [(1, "a.zip", "dados_2024.csv", 0, LONG_MEMBER)]
    return write_archive_folder(spark, str(tmp_path_factory.mktemp("long")), members, [*TARGETS, "NOVA_COLUNA"])


def test_long_cells_load_and_read(spark, long_folder):
    assert ingest.load_archive_extracts(spark, long_folder).agg(F.max(F.length("DS_WKT"))).first()[0] == len(LONG_CELL)
    assert ingest.read_csv_tolerant(spark, long_folder).agg(F.max(F.length("value"))).first()[0] == len(LONG_CELL)


def test_refresh_keeps_columns_that_file_and_target_share(spark, long_folder):
    rows = ingest.refresh_notice_snapshot(spark, long_folder).select("NUM_AUTO_INFRACAO", "NOVA_COLUNA").collect()
    assert sorted(map(tuple, rows), key=repr) == [("1", "novo"), ("2", None)]


def test_pieces_of_large_members_come_one_at_a_time():
    import pandas as pd

    body = ("a;b;c;d;e;f\n" + "1;2;3;4;5;6\n" * 500).encode()
    batch = pd.DataFrame([{"member_id": i, "archive_name": "a", "member_name": "b", "member_index": 0, "content": body} for i in range(3)])
    frames = list(csv_members.parse_wide(iter([batch]), ["a"], split_bytes=1000))
    pieces = [int((f["kind"] == csv_members.CHUNK).sum()) for f in frames]
    assert max(pieces) == 1 and sum(pieces) > 3


def test_substring_search_names_each_name_once(spark):
    names = spark.createDataFrame([(1, "ANA BANANA"), (2, "BRUNO"), (3, "CARLA"), (4, None)], "source_id long, offender_name string")
    terms = spark.createDataFrame([(1, "ana"), (2, "a"), (3, "")], "term_id long, term string")
    found = sorted(map(tuple, match_names_substring(terms, names).collect()))
    assert found == [(1, 1, "ANA BANANA"), (2, 1, "ANA BANANA"), (2, 2, "CARLA"), (3, 1, "ANA BANANA"), (3, 2, "BRUNO"), (3, 3, "CARLA")]


def test_statements_run_as_written(spark):
    view = spark.createDataFrame([(1,)], "n int")
    row = run_sql(spark, view, "SELECT /*+ COALESCE(1) */ 'A--B' a, 'x /* y */ z' b, 'p;q' c FROM notices; -- end").first()
    assert tuple(row) == ("A--B", "x /* y */ z", "p;q")
    for bad in ("DROP TABLE x", "SELECT 1; SELECT 2", "/* SELECT */ SET a=1", "WITH a AS (SELECT 1) INSERT INTO b SELECT * FROM a"):
        with pytest.raises(RefusedStatement):
            check_select(bad)


def test_a_line_feed_does_not_end_an_amount(spark):
    rows = spark.createDataFrame([("123\n",), ("123",), ("1,5",)], "v string").select(parse_decimal_comma("v")).collect()
    assert [None if r[0] is None else float(r[0]) for r in rows] == [None, 123.0, 1.5]


def test_a_state_list_of_nulls_names_no_state(spark):
    kind = "request_id long, states array<string>, mode string, years array<int>, periods array<struct<year:int,months:array<int>>>"
    rows = spark.createDataFrame([(1, [None], "simple", [2024], []), (2, [], "simple", [2024], []), (3, ["PA", None], "simple", [2024], [])], kind)
    found = {r["request_id"]: r["states"] for r in request_filters(rows).collect()}
    assert found == {1: [""], 2: [], 3: ["PA"]}
