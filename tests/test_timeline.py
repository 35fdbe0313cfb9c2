"""Timelines and facts held in words, on rows made up for the tests."""

from __future__ import annotations

import pytest

from sentinela.operators.evidence import mention_pattern
from sentinela.operators.quality import frequent_values
from sentinela.plans import trends
from sentinela.plans.reference_sql import OFFENDER_REACH_EXACT_SQL
from tests.compare import duck
from tests.conftest import data_dir


@pytest.mark.parametrize("name", ["sf0.01", "sf0.1", "odd"])
def test_reach_is_within_five_percent(spark, name):
    folder = data_dir(name)
    exact = {(s, m): rest for s, m, *rest in duck(folder).execute(OFFENDER_REACH_EXACT_SQL).fetchall()}
    found = {(r.state, r.month): r for r in trends.offender_reach(spark, folder).collect()}
    assert set(found) == set(exact)
    for key, (notices, offenders, municipalities) in exact.items():
        row = found[key]
        assert row.notices == notices
        assert abs(row.offenders - offenders) <= 0.05 * offenders and abs(row.municipalities - municipalities) <= 0.05 * municipalities


@pytest.mark.parametrize(
    ("text", "number"),
    [
        ("desmatou 1.234,5 Hectares", "1.234,5"), ("12.5 hectares", ""), ("7 hectare.", "7"), ("7 hectaresx", ""), ("1.23 hectares, 40 hectares", "40"),
        ("1,234 hectares", ""), ("10hectares", ""), ("cerca de12 hectares", "12"), ("1234 HECTARES e 5 hectares", "1234"), (",5 hectares", ""),
    ],
)
def test_mentions(spark, text, number):
    row = spark.createDataFrame([(text,)], "t string").selectExpr(f"regexp_extract(t, r'{mention_pattern('hectares')}', 1) AS n").first()
    assert row.n == number


def test_frequent_values_are_exact_whatever_their_length(spark):
    long = "x" * 50_000
    rows = [(long + "a", None)] * 30 + [(long + "b", "")] * 20 + [(f"rare {i}", "A") for i in range(49)] + [("a", " A")]
    table = spark.createDataFrame(rows, "one string, two string").repartition(5)
    found = {(r.column_name, r.value): (r.occurrences, r.share) for r in frequent_values(table, ["one", "two"], percent=20, buckets=3).collect()}
    assert found == {("one", long + "a"): (30, 30.0), ("one", long + "b"): (20, 20.0), ("two", None): (30, 30.0), ("two", ""): (20, 20.0), ("two", "A"): (49, 49.0)}
    assert frequent_values(table.where("false"), ["one", "two"]).count() == 0
