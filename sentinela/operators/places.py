"""Notices that belong together by where and when they were issued."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sentinela.operators.components import connected_components
from sentinela.sources.tables import stored

EARTH_KM = 6371.0
DAY = 86_400


def distance_km(lat: Column, lon: Column, other_lat: Column, other_lon: Column) -> Column:
    """Along the surface of a sphere."""
    half = lambda a, b: F.pow(F.sin(F.radians(a - b) / 2), 2)
    part = half(lat, other_lat) + F.cos(F.radians(lat)) * F.cos(F.radians(other_lat)) * half(lon, other_lon)
    return F.asin(F.sqrt(F.least(part, F.lit(1.0)))) * (2 * EARTH_KM)


def enforcement_operations(curated: DataFrame, km: float = 5.0, days: int = 7) -> DataFrame:
    """Notices linked into operations: neighbours are at most ``km`` and ``days``
    apart, and chains of neighbours form one operation.

    Per notice ``nearby`` counts its neighbours, ``operation_id`` is the lowest
    source_id of its operation and ``operation_notices`` the size of that.

    Notices of one point and time are counted as one spot. Spots meet in cells
    of space, not of degrees, so neither the poles nor the 180th meridian are
    special. A cell is twice as wide as the reach, which lets a spot meet all its
    neighbours in the two cells a direction that its reach touches. For the
    chains spots go into boxes so small that all within one are neighbours: only
    links between boxes are kept, however many notices a busy place has. A box is
    named by the lowest source_id in it, which is short to move around.
    """
    lat, lon, at = F.radians("lat"), F.radians("lon"), F.unix_micros(F.col("issued_at").cast("timestamp")) / 1_000_000
    dated = curated.where(F.col("issued_at").isNotNull() & F.col("lat").between(-90, 90) & F.col("lon").between(-180, 180))
    rows = dated.select("notice_no", "source_id", "lat", "lon", "issued_at")
    spots = rows.groupBy("lat", "lon", "issued_at").agg(F.min("source_id").alias("spot"), F.count("*").alias("n"))
    axes = {"x": F.cos(lat) * F.cos(lon) * EARTH_KM, "y": F.cos(lat) * F.sin(lon) * EARTH_KM, "z": F.sin(lat) * EARTH_KM, "t": at}
    reach = {"x": km, "y": km, "z": km, "t": days * DAY}
    # The diagonal of a box is a little shorter than the reach.
    box = {a: km * 0.57 if a != "t" else r for a, r in reach.items()}
    same_box = Window.partitionBy(*[F.floor(F.col(a) / w) for a, w in box.items()])
    spots = stored(spots.select("*", *[c.alias(a) for a, c in axes.items()]).withColumn("box", F.min("spot").over(same_box)), "spots")
    here = spots.select("*", *[F.floor(F.col(a) / (2 * r)).alias(f"cell_{a}") for a, r in reach.items()]).drop(*axes)
    there = spots
    for a, r in reach.items():
        there = there.withColumn(f"cell_{a}", F.explode(F.sequence(F.floor((F.col(a) - r) / (2 * r)), F.floor((F.col(a) + r) / (2 * r)))))
    cells = [f"cell_{a}" for a in reach]
    there = there.select(*cells, F.col("lat").alias("_lat"), F.col("lon").alias("_lon"), F.col("issued_at").alias("_at"), F.col("n").alias("_n"), F.col("box").alias("_box"))
    close = (distance_km(F.col("lat"), F.col("lon"), F.col("_lat"), F.col("_lon")) <= km) & (F.abs(F.unix_micros(F.col("issued_at").cast("timestamp")) - F.unix_micros(F.col("_at").cast("timestamp"))) <= days * DAY * 1_000_000)
    near = stored(here.join(there, cells).where(close).groupBy("spot", "box", "_box").agg(F.sum("_n").alias("near")), "near")
    linked = connected_components(near.where("box <> _box").select(F.col("box").alias("a"), F.col("_box").alias("b")))
    counted = near.groupBy("spot", "box").agg((F.sum("near") - 1).alias("nearby"))
    placed = spots.select("spot", "lat", "lon", "issued_at", "n").join(counted, "spot").join(linked.withColumnRenamed("id", "box"), "box", "left")
    placed = stored(placed.withColumn("component", F.coalesce("component", "box")).drop("box"), "placed")
    sizes = placed.groupBy("component").agg(F.min("spot").alias("operation_id"), F.sum("n").alias("operation_notices"))
    found = placed.join(sizes, "component").select("lat", "lon", "issued_at", "nearby", "operation_id", "operation_notices")
    return rows.join(found, ["lat", "lon", "issued_at"]).select("notice_no", "nearby", "operation_id", "operation_notices")


_NUMBER = r"[-+]?[0-9]*\.?[0-9]+(?:[eE][-+]?[0-9]+)?"


def polygon_rings(text: Column) -> Column:
    """The rings of ``POLYGON ((x y, ...), ...)`` as arrays of (x, y), or null for
    any other text: each ring has four pairs or more and ends where it began."""
    body = F.regexp_extract(text, r"(?is)^\s*polygon\s*\(\s*\((.*)\)\s*\)\s*$", 1)
    pairs = F.transform(F.split(body, r"\)\s*,\s*\("), lambda ring: F.split(ring, ","))
    sound = F.forall(pairs, lambda ring: (F.size(ring) >= 4) & F.forall(ring, lambda p: p.rlike(rf"^\s*{_NUMBER}\s+{_NUMBER}\s*$")))
    number = lambda pair, i: F.element_at(F.split(F.trim(F.regexp_replace(pair, r"\s+", " ")), " "), i).cast("double")
    rings = F.when(sound, F.transform(pairs, lambda ring: F.transform(ring, lambda p: F.struct(number(p, 1).alias("x"), number(p, 2).alias("y")))))
    return F.when(F.forall(rings, lambda ring: F.element_at(ring, 1) == F.element_at(ring, -1)), rings)


def repeat_areas(curated: DataFrame) -> DataFrame:
    """Areas of notices inside which later notices were issued: how many, how
    many of them to the same offender (by document), and when the first came.

    ``curated`` has the column ``area``, a polygon as text. A point is inside if
    a line from it crosses the rings an odd number of times, so further rings
    are holes. Areas and points meet in the cells of a grid as fine as the area
    is small: an area touches five columns and rows at most. In each cell it keeps
    only the sides that points there can lie on either side of.
    """
    dated = curated.where("issued_at is not null")
    drawn = dated.where("area is not null").select("notice_no", "issued_at", F.col("offender_doc").alias("doc"), polygon_rings(F.col("area")).alias("rings"))
    side = lambda ring: F.zip_with(F.slice(ring, 1, F.size(ring) - 1), F.slice(ring, 2, F.size(ring) - 1), lambda a, b: F.struct(a.x.alias("x"), a.y.alias("y"), b.x.alias("u"), b.y.alias("v")))
    areas = drawn.where("rings is not null").select("notice_no", "issued_at", "doc", F.flatten(F.transform("rings", side)).alias("sides"))
    ends = {"left": F.array_min("sides.x"), "right": F.array_max("sides.x"), "low": F.array_min("sides.y"), "high": F.array_max("sides.y")}
    areas = areas.select("*", *[c.alias(name) for name, c in ends.items()])
    extent = F.greatest(F.col("right") - F.col("left"), F.col("high") - F.col("low"), F.lit(1e-3))
    areas = stored(areas.withColumn("level", F.ceil(F.log2(extent)).cast("int") - 2), "areas")
    levels = [r["level"] for r in areas.select("level").distinct().collect()]
    if not levels:
        levels = [0]
    width = F.pow(F.lit(2.0), F.col("level"))
    cell = lambda c: F.floor(F.col(c) / width)
    bottom, top, start, end = F.col("row") * width, (F.col("row") + 1) * width, F.col("column") * width, (F.col("column") + 1) * width
    covered = areas.withColumn("row", F.explode(F.sequence(cell("low"), cell("high"))))
    covered = covered.withColumn("sides", F.filter("sides", lambda s: (F.least(s.y, s.v) <= top) & (F.greatest(s.y, s.v) >= bottom)))
    covered = covered.withColumn("column", F.explode(F.sequence(cell("left"), cell("right"))))
    # The line to the right from any point of the cell crosses these sides.
    beyond = lambda s: (F.least(s.x, s.u) > end) & (F.least(s.y, s.v) < bottom) & (F.greatest(s.y, s.v) > top)
    covered = covered.withColumn("beyond", F.size(F.filter("sides", beyond)) % 2)
    covered = covered.withColumn("sides", F.filter("sides", lambda s: (F.greatest(s.x, s.u) >= start) & ~beyond(s)))
    points = dated.where("lat is not null and lon is not null").select("lat", "lon", F.col("issued_at").alias("later"), F.col("offender_doc").alias("later_doc"))
    points = points.withColumn("level", F.explode(F.array(*[F.lit(n) for n in levels]))).withColumn("column", cell("lon")).withColumn("row", cell("lat"))
    x, y = F.col("lon"), F.col("lat")
    crossed = lambda s: ((s.y > y) != (s.v > y)) & (x < (s.u - s.x) * (y - s.y) / (s.v - s.y) + s.x)
    inside = (F.col("beyond") + F.size(F.filter("sides", crossed))) % 2 == 1
    boxed = x.between(F.col("left"), F.col("right")) & y.between(F.col("low"), F.col("high"))
    met = covered.join(points, ["level", "column", "row"]).where((F.col("later") > F.col("issued_at")) & boxed).where(inside)
    return met.groupBy("notice_no").agg(
        F.count("*").alias("later_notices"), F.count_if(F.col("doc") == F.col("later_doc")).alias("same_offender"), F.min("later").alias("first_return")
    )
