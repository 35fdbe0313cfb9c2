"""The offender register and table differences, on rows made up for the tests."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import functions as F

from sentinela.operators.register import resolve_offenders
from sentinela.operators.table_diff import diff_tables
from sentinela.plans import ingest
from tests.archive_fixture import write_archive_folder


def test_offenders_meet_across_spellings_and_formats(spark):
    rows = [
        (1, "José  da Silva", "123.456.789-01", "10"),
        (2, "JOSE DA SILVA", "12345678901", "5"),
        (3, "jose da silva", None, "1"),  # only one documented offender has this name
        (4, "Madeireira Ltda", "12.345.678/0001-99", "100"),
        (5, "MADEIREIRA LTDA", "98.765.432/0001-11", None),
        (6, "madeireira ltda", None, "7"),  # two have this one
        (7, "Maria", "***.123.456-**", "2"),
        (8, "María", "***.123.456-**", "2"),
        (9, None, "***.123.456-**", "3"),
        (10, "Ana", None, None),
        (11, None, None, "50"),  # no offender at all
    ]
    kind = "source_id long, offender_name string, offender_doc string, amount decimal(18,2)"
    table = spark.createDataFrame([(i, n, d, a and Decimal(a)) for i, n, d, a in rows], kind)
    found = sorted(tuple(r) for r in resolve_offenders(table).collect())
    assert found == [
        (1, "JOSE DA SILVA", "123.***.***-01", 3, 3, Decimal("16.00")),
        (4, "Madeireira Ltda", "12345678000199", 1, 1, Decimal("100.00")),
        (5, "MADEIREIRA LTDA", "98765432000111", 1, 1, Decimal("0.00")),
        (6, "madeireira ltda", None, 1, 1, Decimal("7.00")),
        (7, "Maria", "***.***.***-**", 2, 2, Decimal("4.00")),
        (9, None, "***.***.***-**", 0, 1, Decimal("3.00")),
        (10, "Ana", None, 1, 1, Decimal("0.00")),
    ]
    assert resolve_offenders(table.where("false")).count() == 0


def test_differences_are_listed_cell_by_cell(spark):
    kind = "at long, k string, a string, n long"
    old = spark.createDataFrame([(1, "x", "1", 5), (2, "x", "9", 9), (3, "y", None, None), (4, "gone", "1", 1), (5, None, "1", 1), (6, "same", None, 3)], kind)
    new = spark.createDataFrame([(1, "same", None, 3), (2, "y", "", None), (3, "x", "1", 6), (4, "new", "1", 1)], kind)
    found = {tuple(r) for r in diff_tables(old, new, "k", "at", "at", ["k", "a", "n"]).collect()}
    assert found == {
        ("x", "n", "changed", "5", "6"), ("y", "a", "changed", None, ""), ("gone", "k", "removed", "gone", None), ("new", "k", "added", None, "new"),
    }


def test_a_refresh_that_repeats_the_stored_rows_changes_nothing(spark, scratch):
    folder = write_archive_folder(spark, f"{scratch}/land")
    loaded = ingest.refresh_notice_snapshot(spark, folder)
    stored = loaded.select(F.col("ingest_seq").alias("id"), *[F.col(c).cast("string").alias(c) for c in loaded.columns if c != "ingest_seq"])
    stored.write.parquet(f"{folder}/infraction_notices.parquet")
    assert ingest.refresh_diff(spark, folder).collect() == []


def test_one_tolerant_read_gives_cells_and_dropped_records(spark, scratch):
    read = ingest.read_members_tolerant(spark, write_archive_folder(spark, f"{scratch}/land"))
    assert {r.member_id: r.overlong for r in read.dropped.collect()}[1] == 1
    assert read.cells.where("member_id = 1").select("record_no").distinct().count() == 3
