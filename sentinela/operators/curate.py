"""Curation: one typed row per notice.

Two tables are made from the stored notices. The **curated** table is the
analysis table of the dashboard: every text is stripped, the key is the
stripped notice number, the earliest load (lowest ``id``) of each notice wins,
and time, amount, codes and coordinates are typed. The **prepared** table is
the lighter form the question-answering views use: the key compares exactly,
unstripped, and only the text fields are stripped.

Keeping the first load is a ``row_number() == 1`` filter over a window on the
key. Spark plans it as a group limit on both sides of the key shuffle, so a
notice loaded many times sends at most one row per map task: a hot key does
not pile up in one reducer.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sentinela.functions.dates import parse_issue_time
from sentinela.functions.documents import doc_type_by_digits
from sentinela.functions.numbers import digits_only_code, parse_decimal_comma
from sentinela.functions.text import blank_to_null, strip_ws

# Columns of the curated notice table, in order.
CURATED_COLUMNS = (
    "notice_no", "source_id", "issued_at", "year", "month", "amount", "state",
    "municipality_code", "municipality", "infraction_type", "severity", "status",
    "offender_name", "offender_doc", "doc_type", "lat", "lon",
)
# Extra curated columns that some reports read: the kept row's cancellation
# flag and whether it carried both coordinate texts.
CURATED_EXTRA_COLUMNS = ("cancelled", "has_coordinates")

PREPARED_COLUMNS = (
    "source_id", "notice_key", "amount", "doc_type", "offender_name", "offender_doc",
    "infraction_type", "state", "municipality", "severity",
)


def keep_first(df: DataFrame, key: str | Column, order_by: str | Column, drop_null_key: bool = False) -> DataFrame:
    """Keep one row per ``key``: the one that sorts first by ``order_by``.

    Null keys form one group unless ``drop_null_key`` removes them first.
    """
    key_col = F.col(key) if isinstance(key, str) else key
    if drop_null_key:
        df = df.where(key_col.isNotNull())
    order_col = F.col(order_by) if isinstance(order_by, str) else order_by
    w = Window.partitionBy(key_col).orderBy(order_col)
    return df.withColumn("_first", F.row_number().over(w)).where(F.col("_first") == 1).drop("_first")


def curate_notices(raw: DataFrame, extra: bool = True, also: dict[str, str] | None = None) -> DataFrame:
    """The typed analysis table, one row per stripped notice number. ``also``
    names further source columns to take along as text, by their new names."""
    also = also or {}
    clean = raw.select(
        F.col("id").alias("source_id"),
        blank_to_null("NUM_AUTO_INFRACAO").alias("notice_no"),
        blank_to_null("DAT_HORA_AUTO_INFRACAO").alias("_issued_text"),
        blank_to_null("VAL_AUTO_INFRACAO").alias("_amount_text"),
        blank_to_null("UF").alias("state"),
        blank_to_null("COD_MUNICIPIO").alias("_code_text"),
        blank_to_null("MUNICIPIO").alias("municipality"),
        blank_to_null("TIPO_INFRACAO").alias("infraction_type"),
        blank_to_null("GRAVIDADE_INFRACAO").alias("severity"),
        blank_to_null("DES_STATUS_FORMULARIO").alias("status"),
        blank_to_null("NOME_INFRATOR").alias("offender_name"),
        blank_to_null("CPF_CNPJ_INFRATOR").alias("offender_doc"),
        blank_to_null("NUM_LATITUDE_AUTO").alias("_lat_text"),
        blank_to_null("NUM_LONGITUDE_AUTO").alias("_lon_text"),
        blank_to_null("SIT_CANCELADO").alias("cancelled"),
        *[blank_to_null(source).alias(name) for name, source in also.items()],
    )
    first = keep_first(clean, "notice_no", "source_id", drop_null_key=True)
    issued = parse_issue_time("_issued_text", strip=False)
    typed = first.select(
        "notice_no",
        "source_id",
        issued.alias("issued_at"),
        F.year(issued).alias("year"),
        F.month(issued).alias("month"),
        parse_decimal_comma("_amount_text").alias("amount"),
        "state",
        digits_only_code("_code_text").alias("municipality_code"),
        "municipality",
        "infraction_type",
        "severity",
        "status",
        "offender_name",
        "offender_doc",
        doc_type_by_digits("offender_doc").alias("doc_type"),
        parse_decimal_comma("_lat_text", "double").alias("lat"),
        parse_decimal_comma("_lon_text", "double").alias("lon"),
        "cancelled",
        (F.col("_lat_text").isNotNull() & F.col("_lon_text").isNotNull()).alias("has_coordinates"),
        *also,
    )
    cols = (*CURATED_COLUMNS, *(CURATED_EXTRA_COLUMNS if extra else ()), *also)
    return typed.select(*cols)


def prepare_notices(raw: DataFrame) -> DataFrame:
    """The question-answering table: one row per exact notice number.

    The key is compared as stored (no trimming, null keys form one group).
    Names, types, states and municipalities are stripped but keep their
    case; blanks stay as ''. The document type follows the digit rule.
    """
    picked = raw.select(
        F.col("id").alias("source_id"),
        F.col("NUM_AUTO_INFRACAO").alias("notice_key"),
        "VAL_AUTO_INFRACAO",
        "CPF_CNPJ_INFRATOR",
        "NOME_INFRATOR",
        "TIPO_INFRACAO",
        "UF",
        "MUNICIPIO",
        "GRAVIDADE_INFRACAO",
    )
    first = keep_first(picked, "notice_key", "source_id")
    return first.select(
        "source_id",
        "notice_key",
        parse_decimal_comma("VAL_AUTO_INFRACAO").alias("amount"),
        doc_type_by_digits("CPF_CNPJ_INFRATOR").alias("doc_type"),
        strip_ws("NOME_INFRATOR").alias("offender_name"),
        F.col("CPF_CNPJ_INFRATOR").alias("offender_doc"),
        strip_ws("TIPO_INFRACAO").alias("infraction_type"),
        strip_ws("UF").alias("state"),
        strip_ws("MUNICIPIO").alias("municipality"),
        F.col("GRAVIDADE_INFRACAO").alias("severity"),
    )
