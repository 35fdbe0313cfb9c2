"""Tax-id (CPF / CNPJ) rules.

Two classifiers are in use. The digit rule counts digits: 11 is a CPF (a
person), 14 a CNPJ (a company). The shape rule looks at punctuation:
``000.000.000-00`` is a CPF and ``00.000.000/0000-00`` a CNPJ, which also
recognises ids that are already masked such as ``***.123.456-**``. Check
digits are never tested.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from sentinela.functions.text import col_of, strip_ws

CPF = "CPF"
CNPJ = "CNPJ"
UNKNOWN = "Unknown"


def count_char(c: Column, ch: str) -> Column:
    return F.length(c) - F.length(F.translate(c, ch, ""))


def digit_count(c: Column | str) -> Column:
    return F.length(F.regexp_replace(col_of(c), "[^0-9]", ""))


def doc_type_by_digits(c: Column | str) -> Column:
    n = digit_count(c)
    return F.when(n == 11, CPF).when(n == 14, CNPJ).otherwise(UNKNOWN)


def has_cpf_shape(c: Column | str) -> Column:
    s = strip_ws(c)
    return (F.length(s) == 14) & (count_char(s, ".") == 2) & (count_char(s, "-") == 1)


def has_cnpj_shape(c: Column | str) -> Column:
    s = strip_ws(c)
    return (
        (F.length(s) == 18)
        & (count_char(s, ".") == 2)
        & (count_char(s, "/") == 1)
        & (count_char(s, "-") == 1)
    )


def doc_type_by_shape(c: Column | str) -> Column:
    return (
        F.when(has_cpf_shape(c), CPF)
        .when(has_cnpj_shape(c), CNPJ)
        .otherwise(UNKNOWN)
    )


def looks_personal(c: Column | str, by_shape: bool = False) -> Column:
    """Whether an id must be masked: 11 characters once '.', '-' and '/'
    are removed, or exactly 11 digits, or (optionally) the CPF shape."""
    c = col_of(c)
    test = (F.length(F.translate(c, ".-/", "")) == 11) | (digit_count(c) == 11)
    if by_shape:
        test = test | has_cpf_shape(c)
    return F.coalesce(test, F.lit(False))


def mask_document(c: Column | str, trim: bool = False, by_shape: bool = False) -> Column:
    """Show a personal id as its first 3 characters, '.***.***-' and its
    last 2; other ids are returned unchanged. Masking is idempotent."""
    c = strip_ws(c) if trim else col_of(c)
    masked = F.concat(F.substring(c, 1, 3), F.lit(".***.***-"), F.substring(c, -2, 2))
    return F.when(looks_personal(c, by_shape), masked).otherwise(c)
