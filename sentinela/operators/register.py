"""One register of offenders from notices that name them in many ways."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sentinela.functions.documents import digit_count, mask_document
from sentinela.functions.text import fold_name


def resolve_offenders(curated: DataFrame) -> DataFrame:
    """One row per offender, with the spellings, notices and fines of all its
    notices.

    A full tax id, of 11 or 14 digits, identifies an offender whatever the name
    and format; any other document does so together with the name. A notice
    without a document goes to the documented offender of its name if exactly
    one bears it, and else to the name itself. Names match regardless of case,
    accents and repeated white space. Personal tax ids are masked.

    Notices are summed up per name and document first, so a company with a
    great share of all notices is a handful of rows in everything after.
    """
    doc, name = F.col("offender_doc"), F.col("offender_name")
    spelled = curated.where(doc.isNotNull() | name.isNotNull()).groupBy("offender_name", "offender_doc").agg(
        F.min("source_id").alias("first_id"), F.count("*").alias("notices"), F.sum("amount").alias("amount")
    )
    full = digit_count(doc).isin(11, 14)
    document = F.when(full, F.regexp_replace(doc, "[^0-9]", "")).otherwise(doc)
    own = F.struct(document.alias("document"), F.when(~full, F.col("match")).alias("match"), F.lit(True).alias("documented"))
    named = spelled.withColumn("match", fold_name(name)).withColumn("own", F.when(doc.isNotNull(), own))
    bearers = named.where("own is not null and match is not null").groupBy("match").agg(F.min("own").alias("bearer"), F.max("own").alias("other"))
    only = bearers.where("bearer = other").select(F.col("match").alias("bearer_name"), "bearer")
    nameless = F.struct(F.lit(None).cast("string").alias("document"), F.col("match"), F.lit(False).alias("documented"))
    found = named.join(only, F.col("own").isNull() & (F.col("match") == F.col("bearer_name")), "left").withColumn(
        "offender", F.coalesce("own", "bearer", nameless)
    )
    spellings = found.groupBy("offender", "offender_name").agg(
        F.min("first_id").alias("first_id"), F.sum("notices").alias("notices"), F.sum("amount").alias("amount")
    )
    usual = F.min(F.when(name.isNotNull(), F.struct((-F.col("notices")).alias("rarity"), name.alias("name"))))
    return spellings.groupBy("offender").agg(
        F.min("first_id").alias("offender_id"), usual.alias("usual"), F.count("offender_name").alias("spellings"),
        F.sum("notices").alias("notices"), F.coalesce(F.sum("amount"), F.lit(0)).cast("decimal(28,2)").alias("total_amount"),
    ).select("offender_id", "usual.name", mask_document("offender.document").alias("document"), "spellings", "notices", "total_amount")
