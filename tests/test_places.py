"""Notices near each other and areas hit again, against all pairs. Rows that the
tests build are made up."""

from __future__ import annotations

import datetime as dt
import math
import random

import pytest
from pyspark.sql import functions as F

from sentinela.operators import places
from sentinela.operators.components import connected_components
from sentinela.operators.places import enforcement_operations, polygon_rings, repeat_areas
from sentinela.plans.common import curated
from tests.conftest import data_dir


def all_pairs(rows, km, days):
    """notice_no -> (neighbours, lowest source_id and size of the operation)."""
    parent = list(range(len(rows)))

    def root(i):
        while parent[i] != i:
            parent[i] = parent[parent[i]]
            i = parent[i]
        return i

    rows, near = sorted(rows, key=lambda r: r.issued_at), [0] * len(rows)
    for i, a in enumerate(rows):
        for j in range(i + 1, len(rows)):
            b = rows[j]
            if b.issued_at - a.issued_at > dt.timedelta(days=days):
                break
            part = math.sin(math.radians(a.lat - b.lat) / 2) ** 2
            if part < 1e-6:
                part += math.cos(math.radians(a.lat)) * math.cos(math.radians(b.lat)) * math.sin(math.radians(a.lon - b.lon) / 2) ** 2
                if 2 * 6371 * math.asin(math.sqrt(part)) <= km:
                    near[i], near[j] = near[i] + 1, near[j] + 1
                    parent[root(i)] = root(j)
    groups = {}
    for i, row in enumerate(rows):
        groups.setdefault(root(i), []).append(row.source_id)
    return {row.notice_no: (near[i], min(groups[root(i)]), len(groups[root(i)])) for i, row in enumerate(rows)}


def checked(frame, km, days):
    usable = frame.where("issued_at is not null and lat between -90 and 90 and lon between -180 and 180")
    found = {r.notice_no: (r.nearby, r.operation_id, r.operation_notices) for r in enforcement_operations(frame, km, days).collect()}
    assert found == all_pairs(usable.select("notice_no", "source_id", "lat", "lon", "issued_at").collect(), km, days)
    return found


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_operations_of_stored_notices(spark, name):
    checked(curated(spark, data_dir(name)), 5.0, 7)


def test_operations_at_the_edges_of_the_map(spark):
    rng, rows = random.Random(4), []
    for lat, lon in ((0.0, 180.0), (0.0, -180.0), (89.99, 10.0), (89.99, -170.0), (-90.0, 0.0), (-10.0, -50.0)):
        for _ in range(25):
            spread = 20.0 if abs(lat) > 89 else 0.05
            point = max(-90.0, min(90.0, lat + rng.gauss(0, 0.03))), (lon + rng.gauss(0, spread) + 180) % 360 - 180
            rows.append((*point, dt.datetime(2025, 1, 1) + dt.timedelta(hours=rng.randrange(24 * 30))))
    rows += [rows[0]] * 5 + [(None, 1.0, rows[0][2]), (91.0, 1.0, rows[0][2]), (1.0, 1.0, None)]
    kind = "notice_no string, source_id long, lat double, lon double, issued_at timestamp_ntz"
    frame = spark.createDataFrame([(f"n{i}", i, *r) for i, r in enumerate(rows)], kind)
    found = checked(frame, 5.0, 7)
    assert max(size for *_, size in found.values()) > 5
    assert enforcement_operations(frame.where("false")).count() == 0


@pytest.mark.parametrize(
    ("text", "rings"),
    [
        ("POLYGON ((0 0, 4 0, 4 4, 0 0))", 1), (" polygon((0 0,4 0,4 4,0 0) , (1 1, 2 1, 2 2, 1 1)) ", 2), ("POLYGON ((0 0, 4 0, 0 0))", None),
        ("POLYGON ((0 0, 4 0, 4 4, 0 1))", None), ("POINT (1 1)", None), ("POLYGON ((0 0, 4 x, 4 4, 0 0))", None), ("POLYGON EMPTY", None),
        ("MULTIPOLYGON (((0 0, 4 0, 4 4, 0 0)))", None), ("", None), ("POLYGON ((" + "0 0, 1 1, " * 20_000 + "0 0))", 1),
    ],
)
def test_polygons(spark, text, rings):
    found = spark.createDataFrame([(text,)], "t string").select(polygon_rings(F.col("t")).alias("r")).first().r
    assert (None if found is None else len(found)) == rings


def test_points_in_holes_are_outside(spark):
    day = lambda n: dt.datetime(2025, 1, n)
    area = "POLYGON ((0 0, 10 0, 10 10, 0 10, 0 0), (4 4, 6 4, 6 6, 4 6, 4 4))"
    rows = [
        ("a", day(5), 50.0, 50.0, "d1", area), ("b", day(6), 5.0, 5.0, "d1", None), ("c", day(7), 1.0, 9.0, "d1", "x"), ("d", day(8), 9.0, 5.0, None, None),
        ("e", day(4), 1.0, 1.0, "d1", None), ("f", None, 1.0, 1.0, "d1", area), ("g", day(9), 11.0, 5.0, "d1", None),
    ]
    frame = spark.createDataFrame(rows, "notice_no string, issued_at timestamp_ntz, lat double, lon double, offender_doc string, area string")
    assert [tuple(r) for r in repeat_areas(frame).collect()] == [("a", 2, 1, day(7))]
    assert repeat_areas(frame.where("area is null")).count() == 0


def test_boxes_are_linked_by_short_ids(spark, monkeypatch):
    seen = []
    monkeypatch.setattr(places, "connected_components", lambda edges: seen.append(edges.dtypes) or connected_components(edges))
    rows = spark.range(3).selectExpr("string(id) notice_no", "id source_id", "id * 0.03D lat", "0D lon", "timestamp_ntz'2025-01-01' issued_at")
    assert {r.operation_notices for r in places.enforcement_operations(rows).collect()} == {3}
    assert seen == [[("a", "bigint"), ("b", "bigint")]]


def test_points_in_a_jagged_area(spark):
    rng = random.Random(7)
    ring = [((r := rng.uniform(0.2, 1.0)) * math.cos(a * math.pi / 30), r * math.sin(a * math.pi / 30)) for a in range(60)]
    ring.append(ring[0])
    points = [(rng.uniform(-1, 1), rng.uniform(-1, 1)) for _ in range(2000)]
    crossed = lambda x, y, a, b: (a[1] > y) != (b[1] > y) and x < (b[0] - a[0]) * (y - a[1]) / (b[1] - a[1]) + a[0]
    inside = sum(sum(crossed(x, y, a, b) for a, b in zip(ring, ring[1:])) % 2 for x, y in points)
    area = "POLYGON ((" + ", ".join(f"{x!r} {y!r}" for x, y in ring) + "))"
    rows = [("a", dt.datetime(2025, 1, 1), None, None, None, area)] + [(str(i), dt.datetime(2025, 1, 2), y, x, None, None) for i, (x, y) in enumerate(points)]
    frame = spark.createDataFrame(rows, "notice_no string, issued_at timestamp_ntz, lat double, lon double, offender_doc string, area string")
    assert [r.later_notices for r in repeat_areas(frame).collect()] == [inside]
