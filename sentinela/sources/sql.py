"""Ad hoc SQL over the curated notices.

Users type (or have generated) a SELECT; it runs through Spark SQL against
a temporary view of the curated notice table, so Catalyst plans it like any
other job. Only statements that begin with SELECT are accepted: Spark runs
commands such as INSERT, DROP or SET eagerly, and even a WITH clause can
wrap an INSERT. This is a guard against mistakes, not a sandbox: a SELECT
can still read files by path, so access control belongs to the deployment.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

VIEW = "notices"
_SELECT = re.compile(r"^\s*select\b", re.IGNORECASE)
# Literals and quoted names first, so that comment marks inside them stay text.
_QUOTED_OR_COMMENT = re.compile(r"""('(?:[^'\\]|\\.)*'|"(?:[^"\\]|\\.)*"|`[^`]*`)|--[^\n]*|/\*.*?\*/""", re.DOTALL)


class RefusedStatement(ValueError):
    """A statement other than a single SELECT."""


def check_select(query: str) -> None:
    """Refuse anything but one SELECT. The check reads a copy without
    comments and literals; the statement itself is never changed."""
    text = _QUOTED_OR_COMMENT.sub(lambda m: "''" if m[1] else " ", query).strip().rstrip(";").strip()
    if not _SELECT.match(text):
        raise RefusedStatement("only SELECT statements are accepted")
    if ";" in text:
        raise RefusedStatement("only one statement is accepted")


def run_sql(spark: SparkSession, notices: DataFrame, query: str, view: str = VIEW) -> DataFrame:
    """Run one SELECT against ``notices`` registered as the view ``view``."""
    check_select(query)
    notices.createOrReplaceTempView(view)
    return spark.sql(query)


def describe_view(notices: DataFrame) -> DataFrame:
    """One row per column of the view, for users writing queries: its place
    from 1, name, type, and how many notices have a value in it."""
    fields = notices.schema.fields
    counts = notices.agg(*[F.count(F.col(f.name)).alias(f.name) for f in fields])
    rows = [
        F.struct(
            F.lit(i).alias("position"), F.lit(f.name).alias("column_name"),
            F.lit(f.dataType.simpleString()).alias("data_type"), F.col(f.name).alias("filled"),
        )
        for i, f in enumerate(fields, 1)
    ]
    return counts.select(F.inline(F.array(*rows)))
