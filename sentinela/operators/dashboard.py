"""Answering many dashboard filter requests in one job.

A request selects notices by states (empty: all) and by period: whole years
in simple mode, or (year, month) pairs in advanced mode. Requests are first
reduced to distinct filters (many sessions ask the same thing). Rather than
filtering the notices once per filter, each filter is turned into the set
of (state, year, month) cells it covers, and the notices are reduced to
small per-cell aggregates first. Joining cells to those aggregates and
summing per request gives every request's figures; the notices themselves
are scanned and shuffled once, however many requests there are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sentinela.operators import reports
from sentinela.operators.reports import TOTAL_TYPE
from sentinela.sources.tables import reliable_checkpoint

CELL = ("state", "year", "month")


def request_filters(requests: DataFrame) -> DataFrame:
    """(request_id, filter_id, states, months): each request's filter in a
    normal form, so that requests asking the same thing share one filter.

    ``states`` is the sorted distinct state list (empty: all states) and
    ``months`` the sorted distinct year * 100 + month values it covers:
    all twelve months of each year in simple mode, the listed months of
    each listed year in advanced mode, nothing for other modes. Months
    outside 1-12 can match no notice and are dropped.
    """
    named = F.array_sort(F.array_distinct(F.array_compact("states")))
    # A list of nulls names no state; the blank one stands for that, since no notice has it.
    states = F.when((F.size("states") > 0) & (F.size(named) == 0), F.array(F.lit(""))).otherwise(named)
    whole_years = F.flatten(
        F.transform(F.array_compact("years"), lambda y: F.sequence(y * 100 + 1, y * 100 + 12))
    )
    listed = F.flatten(
        F.transform(
            F.coalesce(F.col("periods"), F.array()),
            lambda p: F.transform(
                F.filter(F.coalesce(p["months"], F.array().cast("array<int>")), lambda m: m.between(1, 12) & p["year"].isNotNull()),
                lambda m: p["year"] * 100 + m,
            ),
        )
    )
    months = (
        F.when(F.col("mode") == "simple", F.coalesce(whole_years, F.array().cast("array<int>")))
        .when(F.col("mode") == "advanced", F.coalesce(listed, F.array().cast("array<int>")))
        .otherwise(F.array().cast("array<int>"))
    )
    normal = requests.select("request_id", states.alias("states"), F.array_sort(F.array_distinct(months)).alias("months"))
    return normal.withColumn("filter_id", F.to_json(F.struct("states", "months")))


def filter_cells(filters: DataFrame) -> DataFrame:
    """(filter_id, all_states, state, year, month), one row per cell of each
    distinct filter."""
    distinct = filters.select("filter_id", "states", "months").dropDuplicates(["filter_id"])
    periods = distinct.select("filter_id", "states", F.explode("months").alias("ym")).select(
        "filter_id", "states", F.floor(F.col("ym") / 100).cast("int").alias("year"), (F.col("ym") % 100).cast("int").alias("month")
    )
    everywhere = periods.where(F.size("states") == 0).select(
        "filter_id", F.lit(True).alias("all_states"), F.lit(None).cast("string").alias("state"), "year", "month"
    )
    listed = periods.where(F.size("states") > 0).select(
        "filter_id", F.lit(False).alias("all_states"), F.explode("states").alias("state"), "year", "month"
    )
    return everywhere.unionByName(listed)


def request_cells(requests: DataFrame) -> DataFrame:
    """(request_id, all_states, state, year, month), one row per cell of
    each request (simple mode: every month of each year; advanced mode:
    the listed months; repeated values give one cell)."""
    filters = request_filters(requests)
    return filters.select("request_id", "filter_id").join(filter_cells(filters), "filter_id").drop("filter_id")


def cells_join(cells: DataFrame, per_cell: DataFrame) -> DataFrame:
    """Attach per-cell aggregates to the requests covering them.

    Requests with listed states join on (state, year, month); requests for
    all states join on (year, month) and so also take notices without a
    state. Both are equi-joins on small, pre-aggregated inputs.
    """
    listed = cells.where(~F.col("all_states")).drop("all_states").join(per_cell, list(CELL))
    everywhere = cells.where(F.col("all_states")).drop("all_states", "state").join(per_cell, ["year", "month"])
    return listed.unionByName(everywhere)


def dated(curated: DataFrame) -> DataFrame:
    return curated.where(F.col("issued_at").isNotNull())


def overview_batch(curated: DataFrame, requests: DataFrame) -> DataFrame:
    """Notices, total fines and distinct municipality codes per request;
    a request that selects nothing gets zeros. Requests with the same
    filter are answered once."""
    filters = request_filters(requests)
    per_cell = dated(curated).groupBy(*CELL, "municipality_code").agg(
        F.count(F.lit(1)).alias("n"), F.sum("amount").alias("amt")
    )
    per_filter = cells_join(filter_cells(filters), per_cell).groupBy("filter_id").agg(
        F.sum("n").alias("notices"),
        F.sum("amt").alias("total_amount"),
        F.countDistinct("municipality_code").alias("municipalities"),
    )
    return filters.select("request_id", "filter_id").join(per_filter, "filter_id", "left").select(
        "request_id",
        F.coalesce("notices", F.lit(0)).cast("bigint").alias("notices"),
        F.coalesce("total_amount", F.lit(0)).cast(TOTAL_TYPE).alias("total_amount"),
        F.coalesce("municipalities", F.lit(0)).cast("bigint").alias("municipalities"),
    )


def _panel(df: DataFrame, name: str, rank: str, label: str, value: str) -> DataFrame:
    return df.select(
        "filter_id",
        F.lit(name).alias("panel"),
        F.col(rank).cast("int").alias("rank"),
        F.col(label).alias("label"),
        F.col(value).cast(TOTAL_TYPE).alias("value"),
    )


# Extra grouping keys of each panel, on top of the (state, year, month) cell.
PANEL_KEYS = {
    "states": (),
    "types": ("infraction_type",),
    "severity": ("severity",),
    "status": ("status",),
    "municipalities": ("municipality_code", "municipality"),
}
PANEL_DIMS = ("infraction_type", "severity", "status", "municipality_code", "municipality")


def _grouping_id(keys) -> int:
    """The ``grouping_id()`` of the grouping set CELL + keys."""
    cols = CELL + PANEL_DIMS
    grouped = set(CELL) | set(keys)
    return sum(1 << (len(cols) - 1 - i) for i, c in enumerate(cols) if c not in grouped)


def panel_cells(curated: DataFrame) -> DataFrame:
    """Per-cell counts and fines for every panel's grouping, in one pass.

    One grouping-sets aggregate (a single scan and a single shuffle of
    partial aggregates) yields the rows of all five panels, told apart by
    ``gid``.
    """
    sets = [list(CELL) + list(keys) for keys in PANEL_KEYS.values()]
    return dated(curated).groupingSets(sets, *CELL, *PANEL_DIMS).agg(
        F.grouping_id().alias("gid"),
        F.count(F.lit(1)).alias("n"),
        F.sum("amount").alias("amount"),
    )


def panels_batch(curated: DataFrame, requests: DataFrame) -> DataFrame:
    """The states, types, severity, status and municipality panels of every
    request, as (request_id, panel, rank, label, value) rows."""
    # The per-cell aggregate is small and read by ten join branches; a
    # reliable checkpoint computes it once (and survives executor loss)
    # instead of letting each branch re-scan the notices.
    cells = reliable_checkpoint(panel_cells(curated))
    filters = request_filters(requests)
    joined = cells_join(filter_cells(filters), cells)
    by = ["filter_id"]

    def part(name: str) -> DataFrame:
        return joined.where(F.col("gid") == _grouping_id(PANEL_KEYS[name]))

    states = reports.state_counts(part("states"), k=15, by=by, weight="n")
    types = reports.fines_by_type(part("types"), k=10, by=by)
    severity = reports.severity_distribution(part("severity"), by=by, weight="n")
    status = reports.status_counts(part("status"), k=10, by=by, weight="n")
    places = reports.municipality_hotspots(part("municipalities"), k=10, by=by, weight="n")
    per_filter = (
        _panel(states, "states", "rank", "state", "notices")
        .unionByName(_panel(types, "types", "rank", "label", "total_amount"))
        .unionByName(_panel(severity, "severity", "position", "severity", "notices"))
        .unionByName(_panel(status, "status", "rank", "label", "notices"))
        .unionByName(_panel(places, "municipalities", "rank", "label", "notices"))
    )
    return filters.select("request_id", "filter_id").join(per_filter, "filter_id").select(
        "request_id", "panel", "rank", "label", "value"
    )
