"""Facts that notices hold only indirectly: in other notices or in words."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sentinela.schema import STATE_CODES

UNITS = ("hectares", "metros cúbicos", "quilos", "litros", "espécimes")


def repair_states(curated: DataFrame) -> DataFrame:
    """A valid state for as many notices as possible, and what it rests on.

    ``given``: the notice's own state. ``code``: the state most such notices of
    its municipality code have, ties to the first by letter. ``name``: the only
    state that such notices of its municipality name have; case and repeated
    white space don't matter. ``none``: nothing is known.
    """
    own = F.upper("state")
    name = F.lower(F.regexp_replace("municipality", r"(?U)\s+", " "))
    rows = curated.select("notice_no", F.when(own.isin(*STATE_CODES), own).alias("own"), F.col("municipality_code").alias("code"), name.alias("name"))
    given = rows.where("own is not null").groupBy("own", "code", "name").agg(F.count("*").alias("n"))
    per_code = given.where("code is not null").groupBy("code", "own").agg(F.sum("n").alias("n"))
    by_code = per_code.groupBy("code").agg(F.min(F.struct(-F.col("n"), "own"))["own"].alias("of_code"))
    by_name = given.where("name is not null").groupBy("name").agg(F.min("own").alias("of_name"), F.max("own").alias("other")).where("of_name = other").drop("other")
    # Only notices without a state look for one.
    found = rows.where("own is null").join(by_code, "code", "left").join(by_name, "name", "left")
    source = F.when(F.col("of_code").isNotNull(), "code").when(F.col("of_name").isNotNull(), "name").otherwise("none")
    kept = rows.where("own is not null").select("notice_no", F.col("own").alias("state"), F.lit("given").alias("source"))
    return kept.unionByName(found.select("notice_no", F.coalesce("of_code", "of_name").alias("state"), source.alias("source")))


def mention_pattern(unit: str) -> str:
    """A Brazilian number, such as 1.234,5, before a unit in plural or singular."""
    plural = r"\s+".join(unit.split())
    singular = r"\s+".join(word.removesuffix("s") for word in unit.split())
    number = r"(?:[0-9]{1,3}(?:\.[0-9]{3})+|[0-9]+)(?:,[0-9]{1,2})?"
    # Looking for a digit first and ignoring case only in words is much faster.
    return rf"(?=[0-9])(?<![0-9.,])({number})(?iU:\s+(?:{plural}|{singular})(?![\p{{L}}\p{{N}}_]))"


def damage_by_state(curated: DataFrame, units: Sequence[str] = UNITS) -> DataFrame:
    """Quantities that descriptions state in words, per year, state and unit.
    Of several mentions of a unit in one notice the first counts, since texts
    repeat themselves. ``curated`` has the column ``description``."""
    said = lambda unit: F.struct(F.lit(unit).alias("unit"), F.regexp_extract("description", mention_pattern(unit), 1).alias("number"))
    mentions = curated.where("description is not null").select("year", "state", F.inline(F.array(*map(said, units)))).where("number <> ''")
    number = F.translate("number", ",.", ".").try_cast("decimal(28,2)")
    return mentions.groupBy("year", "state", "unit").agg(F.count("*").alias("notices"), F.sum(number).cast("decimal(28,2)").alias("quantity"))
