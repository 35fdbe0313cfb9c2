"""Whole-table transforms of the stored rows: typing, classifying, masking
and standardising. Each is a single projection, so it runs fused into the
scan with no shuffle."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sentinela.functions.dates import parse_issue_time
from sentinela.functions.documents import doc_type_by_digits, doc_type_by_shape, mask_document
from sentinela.functions.numbers import parse_decimal_comma, repair_amount
from sentinela.functions.text import cut_with_ellipsis, is_blank, strip_ws, title_runs
from sentinela.schema import STATE_CODES

# Words kept lower-case inside a municipality name (Portuguese particles).
NAME_PARTICLES = ("de", "da", "do", "das", "dos", "e")
MISSING = "N/A"


def type_measures(raw: DataFrame) -> DataFrame:
    """Fine and coordinates typed with the strict decimal-comma rule."""
    return raw.select(
        "id",
        parse_decimal_comma("VAL_AUTO_INFRACAO", strip=True).alias("amount"),
        parse_decimal_comma("NUM_LATITUDE_AUTO", "double", strip=True).alias("lat"),
        parse_decimal_comma("NUM_LONGITUDE_AUTO", "double", strip=True).alias("lon"),
    )


def type_event_time(raw: DataFrame, column: str = "DAT_HORA_AUTO_INFRACAO") -> DataFrame:
    """Issue time with year and month; unparseable values are null."""
    issued = parse_issue_time(column)
    return raw.select("id", issued.alias("issued_at"), F.year(issued).alias("year"), F.month(issued).alias("month"))


def repair_amounts(raw: DataFrame, column: str = "VAL_AUTO_INFRACAO") -> DataFrame:
    """Lenient amount repair; unreadable amounts give 0."""
    return raw.select("id", repair_amount(column).alias("amount"))


def classify_documents(raw: DataFrame, column: str = "CPF_CNPJ_INFRATOR") -> DataFrame:
    """CPF, CNPJ or Unknown by the digit rule and by the shape rule."""
    return raw.select(
        "id",
        doc_type_by_digits(column).alias("by_digits"),
        doc_type_by_shape(column).alias("by_shape"),
    )


def mask_offenders(raw: DataFrame, name_width: int = 40) -> DataFrame:
    """Publishable name and tax id: long names cut, every personal id masked."""
    return raw.select(
        "id",
        cut_with_ellipsis("NOME_INFRATOR", name_width).alias("name"),
        mask_document("CPF_CNPJ_INFRATOR", trim=True, by_shape=True).alias("document"),
    )


def standard_state(c: Column | str) -> Column:
    s = F.upper(strip_ws(c))
    return F.when(s.isin(list(STATE_CODES)), s).otherwise(F.lit(MISSING))


def standard_municipality(c: Column | str) -> Column:
    """Lower-case, split at white space, capitalise each word except
    non-initial particles, and join with single spaces."""
    words = F.split(F.lower(strip_ws(c)), r"(?U)[\s\x1c-\x1f]+")

    def cap(w: Column, i: Column) -> Column:
        capitalised = F.concat(F.upper(F.substring(w, 1, 1)), F.substring(w, 2, 1 << 30))
        return F.when((i > 0) & w.isin(list(NAME_PARTICLES)), w).otherwise(capitalised)

    joined = F.array_join(F.transform(words, cap), " ")
    return F.when(is_blank(c), F.lit(MISSING)).otherwise(joined)


def standard_offender(c: Column | str) -> Column:
    return F.when(is_blank(c), F.lit(MISSING)).otherwise(title_runs(strip_ws(c)))


def standardize_dimensions(raw: DataFrame) -> DataFrame:
    """State, municipality and offender name standardised for display."""
    return raw.select(
        "id",
        standard_state("UF").alias("state"),
        standard_municipality("MUNICIPIO").alias("municipality"),
        standard_offender("NOME_INFRATOR").alias("offender"),
    )
