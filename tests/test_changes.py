"""Change-feed upsert: rules, batch/stream equality, restarts and late events."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

from pyspark.sql import functions as F

from sentinela.operators import merged, updates
from sentinela.operators.curate import curate_notices
from sentinela.plans import changes, ingest
from sentinela.sources.buckets import BucketTable
from sentinela.streaming import archive_ingest, notice_updates
from tests.archive_fixture import write_archive_folder
from tests.conftest import data_dir

UPDATE_SCHEMA = (
    "change_id bigint, NUM_AUTO_INFRACAO string, TP_ULT_ALTERACAO string, changed_at timestamp_ntz, "
    "received_at timestamp_ntz, DES_STATUS_FORMULARIO string, VAL_AUTO_INFRACAO string, "
    "GRAVIDADE_INFRACAO string, SIT_CANCELADO string, JUSTIFICATIVA_ALTERACAO string"
)


def t(day: int, second: int = 0) -> dt.datetime:
    return dt.datetime(2025, 3, day, 12, 0, second)


def notices_frame(spark):
    cols = ["id", "NUM_AUTO_INFRACAO", "VAL_AUTO_INFRACAO", "GRAVIDADE_INFRACAO", "DES_STATUS_FORMULARIO", "SIT_CANCELADO"]
    rows = [
        (1, "A1", "10,00", "Baixa", "LAVRADO", "N"),
        (2, "A2", "20,00", "Média", "LAVRADO", " N "),
        (3, "A3", "30,00", None, "QUITADO", "N"),
        (4, "A1", "99,00", "Alta", "CANCELADO", "S"),
    ]
    df = spark.createDataFrame(rows, ", ".join(f"{c} {'bigint' if c == 'id' else 'string'}" for c in cols))
    for c in ("DAT_HORA_AUTO_INFRACAO", "UF", "COD_MUNICIPIO", "MUNICIPIO", "TIPO_INFRACAO", "NOME_INFRATOR",
              "CPF_CNPJ_INFRATOR", "NUM_LATITUDE_AUTO", "NUM_LONGITUDE_AUTO"):
        df = df.withColumn(c, F.lit(None).cast("string"))
    return df


def feed_rows():
    # Made-up revisions: a late older change, a repeated delivery, a same-second
    # tie, a deletion, an insert of an unknown notice and ignorable keys.
    return [
        (10, "A1", "ALTERACAO", t(5), t(5), "EM RECURSO", "11,00", "Baixa", "N", "ok; revisto\nlinha"),
        (11, "A1", "ALTERACAO", t(1), t(20), "HOMOLOGADO", "1,00", "Alta", "S", "chegou tarde"),
        (12, "A2", "ALTERACAO", t(3), t(3), " QUITADO ", None, "", "N", None),
        (12, "A2", "ALTERACAO", t(3), t(3), " QUITADO ", None, "", "N", None),
        (13, " A3 ", "EXCLUSAO", t(4), t(4), None, None, None, None, None),
        (14, "A9", "INCLUSAO", t(6), t(6), "LAVRADO", "5", "Baixa", "N", None),
        (15, "A2", "ALTERACAO", t(3), t(7), "PARCELADO", "7,5", "Média", "N", "mesmo segundo"),
        (16, None, "ALTERACAO", t(9), t(9), "X", "1", None, None, None),
        (17, "  ", "ALTERACAO", t(9), t(9), "X", "1", None, None, None),
    ]


def changes_of(spark, rows):
    return merged.changed_rows(updates.change_rows(spark.createDataFrame(rows, UPDATE_SCHEMA)))


def rows_of(spark, root):
    return {r.notice_no: r for r in merged.merged_notices(spark, root).collect()}


def test_merge_rules(spark, scratch):
    merged.merge_into(spark, scratch, merged.stored_rows(curate_notices(notices_frame(spark))), changes_of(spark, feed_rows()))
    found = rows_of(spark, scratch)
    assert set(found) == {"A1", "A2", "A9"}
    a1 = found["A1"]
    assert (a1.status, a1.amount, a1.severity, a1.cancelled, a1.last_change_id) == ("EM RECURSO", Decimal("11.00"), "Baixa", "N", 10)
    a2 = found["A2"]
    assert (a2.status, a2.amount, a2.severity, a2.last_change_id) == ("PARCELADO", Decimal("7.50"), "Média", 15)
    assert found["A9"].amount == Decimal("5.00") and found["A9"].last_changed_at == t(6)
    assert [found[n].origin for n in ("A1", "A2", "A9")] == ["stored", "stored", "update"]


def test_merge_without_changes_keeps_curated_values(spark, scratch):
    merged.merge_into(spark, scratch, merged.stored_rows(curate_notices(notices_frame(spark))), changes_of(spark, []))
    found = rows_of(spark, scratch)
    assert found["A1"].amount == Decimal("10.00") and found["A1"].cancelled == "N"
    assert found["A2"].cancelled == "N" and found["A2"].last_change_id is None


def test_any_order_of_loads_and_changes_gives_the_same_table(spark, scratch):
    stored = merged.stored_rows(curate_notices(notices_frame(spark)))
    feed = feed_rows()
    parts = [stored, changes_of(spark, feed[:3]), changes_of(spark, feed[3:])]
    tables = []
    for i, order in enumerate(((0, 1, 2), (2, 0, 1), (1, 2, 0))):
        for at in order:
            merged.merge_into(spark, f"{scratch}/{i}", parts[at])
        tables.append(sorted(map(tuple, rows_of(spark, f"{scratch}/{i}").values())))
        assert headline(spark, f"{scratch}/{i}") == {None: (3, Decimal("23.50"), 0)}
    assert all(table == tables[0] for table in tables)


def headline(spark, root):
    return {r.state: (r.notices, r.total_amount, r.municipalities) for r in merged.headline_metrics(spark, root).collect()}


def loaded(spark, rows, archive=None):
    """Curated notices made up of (notice_no, state, code, amount)."""
    kind = "notice_no string, state string, municipality_code long, amount decimal(18,2)"
    frame = spark.createDataFrame([(n, s, c, Decimal(a)) for n, s, c, a in rows], kind)
    for name in ("infraction_type", "status", "severity", "cancelled"):
        frame = frame.withColumn(name, F.lit(None).cast("string"))
    if archive is None:
        return merged.stored_rows(frame)
    at = F.struct(F.lit(archive).alias("archive_name"), F.lit(1).alias("member_index"), F.lit(1).alias("member_id"), F.lit(1).alias("record_no"))
    return merged.archive_rows(frame.withColumn("source_id", at))


def test_only_touched_buckets_are_written(spark, scratch):
    first = [(f"N{i}", "PA" if i % 2 else None, i % 5, "1.5") for i in range(200)]
    assert merged.merge_into(spark, scratch, loaded(spark, first), buckets=16) == list(range(16))
    before = BucketTable(spark, scratch).folders()
    assert merged.merge_into(spark, scratch, loaded(spark, first)) == []
    assert BucketTable(spark, scratch).folders() == before
    delete = [(1, "N7", "EXCLUSAO", t(1), t(1), None, None, None, None, None)]
    (touched,) = merged.merge_into(spark, scratch, changes_of(spark, delete))
    after = BucketTable(spark, scratch).folders()
    assert [b for b in range(16) if before[b] != after[b]] == [touched]
    assert merged.merge_into(spark, scratch, changes_of(spark, delete), loaded(spark, first), loaded(spark, first, "old.zip")) == []
    assert "N7" not in rows_of(spark, scratch)
    assert headline(spark, scratch) == {None: (100, Decimal("150.00"), 5), "PA": (99, Decimal("148.50"), 5)}


def test_the_first_archive_counts_until_the_notice_is_stored(spark, scratch):
    for archive, amount in (("b.zip", "2"), ("c.zip", "3"), ("a.zip", "1")):
        merged.merge_into(spark, scratch, loaded(spark, [("N", "PA", 1, amount)], archive))
    row = rows_of(spark, scratch)["N"]
    assert (row.origin, row.amount) == ("archive", Decimal(1))
    merged.merge_into(spark, scratch, loaded(spark, [("N", "AM", 2, "9")]))
    merged.merge_into(spark, scratch, loaded(spark, [("N", "AM", 2, "8")]))
    row = rows_of(spark, scratch)["N"]
    assert (row.origin, row.state, row.amount) == ("stored", "AM", Decimal(8))


def test_sync_adds_archived_notices_and_keeps_deleted_ones_out(spark, scratch):
    folder = write_archive_folder(spark, os.path.join(scratch, "land"))
    loaded_rows = ingest.load_archive_extracts(spark, folder).collect()
    numbers = sorted({r.NUM_AUTO_INFRACAO.strip() for r in loaded_rows if (r.NUM_AUTO_INFRACAO or "").strip()})
    notices_frame(spark).write.parquet(f"{folder}/infraction_notices.parquet")
    feed = [(50, numbers[0], "EXCLUSAO", t(8), t(8), None, None, None, None, None)]
    spark.createDataFrame(feed, UPDATE_SCHEMA).write.parquet(f"{folder}/notice_updates.parquet")
    root = os.path.join(scratch, "table")
    found = {r.notice_no: r.origin for r in changes.sync_merged_notices(spark, folder, root).collect()}
    expected = {n: "archive" for n in numbers[1:]} | {n: "stored" for n in ("A1", "A2", "A3") if n != numbers[0]}
    assert found == expected
    before = BucketTable(spark, root).folders()
    changes.sync_merged_notices(spark, folder, root)
    assert BucketTable(spark, root).folders() == before


def write_feed_in_parts(spark, folder, rows, parts):
    """Write the feed as several files in arrival order, one per part."""
    feed = spark.createDataFrame(rows, UPDATE_SCHEMA).orderBy("received_at", "change_id").collect()
    step = max(1, len(feed) // parts + 1)
    path = os.path.join(folder, "notice_updates.parquet")
    for i in range(0, len(feed), step):
        spark.createDataFrame(feed[i:i + step], UPDATE_SCHEMA).coalesce(1).write.mode("append").parquet(path)


def test_stream_equals_batch_across_restarts(spark, scratch):
    source = data_dir("sf0.001")
    folder = os.path.join(scratch, "data")
    spark.read.parquet(f"{source}/infraction_notices.parquet").write.parquet(f"{folder}/infraction_notices.parquet")
    rows = [tuple(r) for r in spark.read.parquet(f"{source}/notice_updates.parquet").collect()]
    half = len(rows) // 2
    arrival = sorted(rows, key=lambda r: (r[4], r[0]))
    write_feed_in_parts(spark, folder, arrival[:half], 3)
    work = notice_updates.new_work(spark)
    merged.merge_into(spark, work.table, merged.stored_rows(curate_notices(spark.read.parquet(f"{folder}/infraction_notices.parquet"))))
    notice_updates.start(spark, folder, work, max_files_per_trigger=1).awaitTermination()
    write_feed_in_parts(spark, folder, arrival[half:], 2)
    notice_updates.start(spark, folder, work, max_files_per_trigger=1).awaitTermination()
    # A third start finds nothing new and must not change the result.
    notice_updates.start(spark, folder, work).awaitTermination()
    streamed = sorted(map(tuple, merged.merged_notices(spark, work.table).select(*merged.MERGED_COLUMNS).collect()), key=repr)
    batch = sorted(map(tuple, changes.merge_notice_updates(spark, source).collect()), key=repr)
    assert streamed == batch


def test_archive_stream_restarts_without_repeats(spark, scratch):
    folder = write_archive_folder(spark, os.path.join(scratch, "land"))
    work = archive_ingest.new_work(spark)
    archive_ingest.start(spark, folder, work).awaitTermination()
    first = archive_ingest.ingested_records(spark, work).count()
    extra = spark.read.parquet(f"{folder}/archive_members.parquet").where("member_id = 1").withColumn(
        "member_id", F.lit(99).cast("bigint")
    )
    extra.write.mode("append").parquet(f"{folder}/archive_members.parquet")
    archive_ingest.start(spark, folder, work).awaitTermination()
    archive_ingest.start(spark, folder, work).awaitTermination()
    records = archive_ingest.ingested_records(spark, work)
    keys = [(r.member_id, r.record_no) for r in records.collect()]
    assert len(keys) == len(set(keys)) == first + 3
    # Every CSV member is taken, whatever its year: the 2023 member too.
    assert (2, 1) in keys and (11, 1) in keys


def test_older_changes_never_overwrite_newer_ones(spark, scratch):
    merged.merge_into(spark, scratch, merged.stored_rows(curate_notices(notices_frame(spark))), changes_of(spark, feed_rows()))
    first = rows_of(spark, scratch)
    # An older revision of A1 and a late re-insert of the deleted A3.
    stale = [
        (30, "A1", "ALTERACAO", t(2), t(25), "QUITADO", "3,00", "Alta", "N", None),
        (31, "A3", "ALTERACAO", t(2), t(25), "LAVRADO", "1", "Baixa", "N", None),
    ]
    assert merged.merge_into(spark, scratch, changes_of(spark, stale)) == []
    assert rows_of(spark, scratch) == first
    newer = [(40, "A1", "ALTERACAO", t(28), t(28), "BAIXADO", None, None, "S", None)]
    assert merged.merge_into(spark, scratch, changes_of(spark, newer))
    a1 = rows_of(spark, scratch)["A1"]
    assert (a1.status, a1.amount, a1.cancelled, a1.last_change_id) == ("BAIXADO", None, "S", 40)
