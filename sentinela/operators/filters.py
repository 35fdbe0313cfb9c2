"""Row filters of the dashboard sidebar and the question views.

All of them are plain predicates, so Catalyst can push them into scans of a
year-partitioned curated table and prune partitions.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def states_predicate(states: Sequence[str], column: str = "state") -> Column:
    """Exact match on the state code; an empty list keeps every row."""
    states = list(states)
    if not states:
        return F.lit(True)
    return F.coalesce(F.col(column).isin(states), F.lit(False))


def years_predicate(years: Iterable[int], column: str = "year") -> Column:
    """Year in a set; an empty set keeps nothing, a null year never matches."""
    years = sorted(set(int(y) for y in years))
    if not years:
        return F.lit(False)
    return F.coalesce(F.col(column).isin(years), F.lit(False))


def year_range_predicate(first: int, last: int, column: str = "year") -> Column:
    """Inclusive year range; ``first > last`` keeps nothing."""
    return F.coalesce(F.col(column).between(int(first), int(last)), F.lit(False))


def periods_predicate(periods: Mapping[int, Iterable[int]], year: str = "year", month: str = "month") -> Column:
    """OR over the map of (year equals y AND month in its list)."""
    terms = []
    for y, months in sorted(periods.items()):
        ms = sorted(set(int(m) for m in months))
        if ms:
            terms.append((F.col(year) == int(y)) & F.col(month).isin(ms))
    if not terms:
        return F.lit(False)
    return F.coalesce(reduce(lambda a, b: a | b, terms), F.lit(False))


def filter_states(df: DataFrame, states: Sequence[str], column: str = "state") -> DataFrame:
    return df.where(states_predicate(states, column))


def filter_years(df: DataFrame, years: Iterable[int], column: str = "year") -> DataFrame:
    return df.where(years_predicate(years, column))


def filter_year_range(df: DataFrame, first: int, last: int, column: str = "year") -> DataFrame:
    return df.where(year_range_predicate(first, last, column))


def filter_periods(df: DataFrame, periods: Mapping[int, Iterable[int]]) -> DataFrame:
    return df.where(periods_predicate(periods))


def present(column: str, string_blank: bool = False) -> Column:
    c = F.col(column)
    test = c.isNotNull()
    if string_blank:
        test = test & (c != "")
    return test


def require_present(
    df: DataFrame,
    columns: Sequence[str],
    positive: Sequence[str] = (),
    string_blank: bool = False,
) -> DataFrame:
    """Keep rows where every listed column is present (not null, and not ''
    when ``string_blank``) and every ``positive`` column is above 0."""
    text_cols = {f.name for f in df.schema.fields if f.dataType.typeName() == "string"}
    tests = [present(c, string_blank and c in text_cols) for c in columns]
    tests += [F.col(c) > 0 for c in positive]
    if not tests:
        return df
    return df.where(reduce(lambda a, b: a & b, tests))


def filter_segment(
    df: DataFrame,
    state: str | None = None,
    kind: str | None = None,
    doc_type: str | None = None,
) -> DataFrame:
    """AND of optional exact equalities on state, infraction type and
    document type; an absent parameter applies no test."""
    for column, value in (("state", state), ("infraction_type", kind), ("doc_type", doc_type)):
        if value is not None:
            df = df.where(F.col(column) == value)
    return df
