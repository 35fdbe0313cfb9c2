"""Offender search jobs over the stored search terms."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sentinela import schema
from sentinela.operators import matching
from sentinela.plans.common import prepared
from sentinela.sources.tables import read_table, reliable_checkpoint


def match_names_fuzzy(spark: SparkSession, data_dir: str) -> DataFrame:
    terms = read_table(spark, data_dir, schema.SEARCH_TERMS)
    return matching.match_names_fuzzy(terms, prepared(spark, data_dir).select("offender_name"))


def match_names_substring(spark: SparkSession, data_dir: str) -> DataFrame:
    terms = read_table(spark, data_dir, schema.SEARCH_TERMS)
    return matching.match_names_substring(terms, prepared(spark, data_dir))


def offender_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profiles of the fuzzy matches of every search term. The notices are
    reduced once to per-(name, type) counts, which feed both the name
    search and the profile."""
    counts = reliable_checkpoint(matching.name_type_counts(prepared(spark, data_dir)))
    matches = matching.match_names_fuzzy(read_table(spark, data_dir, schema.SEARCH_TERMS), counts.select("offender_name"))
    return matching.profile_from_counts(matches, counts)
