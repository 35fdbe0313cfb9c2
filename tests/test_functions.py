"""Value cases for the column expressions."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from sentinela.functions.dates import parse_issue_time
from sentinela.functions.documents import doc_type_by_digits, doc_type_by_shape, mask_document
from sentinela.functions.numbers import parse_decimal_comma, repair_amount
from sentinela.functions.text import blank_to_null, fit_label, fold_for_search, strip_ws, title_runs
from sentinela.operators.transforms import standard_municipality, standard_offender, standard_state


def one(spark, expr, value, dtype="string"):
    df = spark.createDataFrame([(value,)], f"v {dtype}")
    return df.select(expr(F.col("v")).alias("out")).first()["out"]


@pytest.mark.parametrize(
    "text, expected",
    [
        ("1500,50", Decimal("1500.50")),
        ("1.234,56", None),
        ("12d", None),
        ("nan", None),
        ("", None),
        ("N/A", None),
        ("-50,00", Decimal("-50.00")),
        ("1234.5", Decimal("1234.50")),
        ("R$ 10,00", None),
        (None, None),
    ],
)
def test_strict_amounts(spark, text, expected):
    assert one(spark, lambda c: parse_decimal_comma(c, strip=True), text) == expected


@pytest.mark.parametrize(
    "text, expected",
    [
        ("1.234,56", Decimal("1234.56")),
        ("1,234", Decimal("1234")),
        ("1,234.56", Decimal("1.23")),
        ("R$ 10", Decimal("10")),
        ("abc", Decimal("0")),
        ("€ 5,5", Decimal("5.50")),
        ("  -7,125 ", Decimal("-7125")),
        ("-7.125", Decimal("-7.13")),
        ("7.125", Decimal("7.13")),
        ("", Decimal("0")),
        (None, Decimal("0")),
    ],
)
def test_lenient_amounts(spark, text, expected):
    assert one(spark, repair_amount, text) == expected


@pytest.mark.parametrize(
    "text, expected",
    [
        ("2024-03-05", dt.datetime(2024, 3, 5)),
        ("2024-03-05 10:11:12", dt.datetime(2024, 3, 5, 10, 11, 12)),
        (" 2024-03-05T10:11:12 ", dt.datetime(2024, 3, 5, 10, 11, 12)),
        ("05/03/2024 10:11:12", None),
        ("sem data", None),
        ("2024", None),
        ("2024-02-30", None),
        ("", None),
    ],
)
def test_issue_time(spark, text, expected):
    assert one(spark, parse_issue_time, text) == expected


@pytest.mark.parametrize(
    "doc, digits, shape",
    [
        ("00000000200", "CPF", "Unknown"),
        ("***.123.456-**", "Unknown", "CPF"),
        ("00.000.001/0001-00", "CNPJ", "CNPJ"),
        (" 00.000.001/0001-00 ", "CNPJ", "CNPJ"),
        ("000.000.001-00", "CPF", "CPF"),
        ("", "Unknown", "Unknown"),
        (None, "Unknown", "Unknown"),
    ],
)
def test_document_rules(spark, doc, digits, shape):
    assert one(spark, doc_type_by_digits, doc) == digits
    assert one(spark, doc_type_by_shape, doc) == shape


@pytest.mark.parametrize(
    "doc, expected",
    [
        ("000.000.001-00", "000.***.***-00"),
        ("000.***.***-00", "000.***.***-00"),
        ("***.123.456-**", "***.***.***-**"),
        ("00000000200", "000.***.***-00"),
        ("00.000.001/0001-00", "00.000.001/0001-00"),
        (" 000.000.001-00 ", "000.***.***-00"),
        (None, None),
    ],
)
def test_masking_is_idempotent(spark, doc, expected):
    masked = one(spark, lambda c: mask_document(c, trim=True, by_shape=True), doc)
    assert masked == expected
    assert one(spark, lambda c: mask_document(c, trim=True, by_shape=True), masked) == expected


@pytest.mark.parametrize(
    "text, expected",
    [
        ("SÃO JOÃO DO RIO", "São João Do Rio"),
        ("D'ÁGUA VILA-NOVA", "D'Água Vila-Nova"),
        ("ALFA S.A.", "Alfa S.A."),
        ("3rd", "3Rd"),
        ("", ""),
        (None, None),
    ],
)
def test_title_runs_match_python_title(spark, text, expected):
    assert one(spark, title_runs, text) == expected
    if text is not None:
        assert text.title() == expected


def test_strip_and_blank(spark):
    assert one(spark, strip_ws, "\t a b  ") == "a b"
    assert one(spark, blank_to_null, "   ") is None
    assert one(spark, blank_to_null, " x ") == "x"


@pytest.mark.parametrize(
    "text, expected",
    [
        ("Consórcio Madeireiro  Igarapé-Turvo LTDA.", "consorcio madeireiro igarape turvo ltda"),
        ("  Ω-ÿ test ", "ω y test"),
        ("---", ""),
        ("José", "jose"),
    ],
)
def test_fold_for_search(spark, text, expected):
    assert one(spark, fold_for_search, text) == expected


def python_currency(v: float) -> str:
    if v >= 1e9:
        return f"R$ {v / 1e9:,.1f} bi".replace(",", "X").replace(".", ",").replace("X", ".")
    if v >= 1e6:
        return f"R$ {v / 1e6:,.1f} mi".replace(",", "X").replace(".", ",").replace("X", ".")
    if v >= 1e3:
        return f"R$ {v:,.2f}".replace(",", "X").replace(".", ",").replace("X", ".")
    return f"R$ {v:.2f}".replace(".", ",")


def test_fit_label(spark):
    assert one(spark, fit_label, "x" * 51) == "x" * 47 + "..."
    assert one(spark, fit_label, "é" * 50) == "é" * 50
    assert one(spark, fit_label, None) == "-"


@pytest.mark.parametrize(
    "state, expected",
    [(" pa ", "PA"), ("XX", "N/A"), ("N/A", "N/A"), ("", "N/A"), (None, "N/A"), ("df", "DF")],
)
def test_standard_state(spark, state, expected):
    assert one(spark, standard_state, state) == expected


@pytest.mark.parametrize(
    "name, expected",
    [
        ("SÃO JOÃO  DO RIO", "São João do Rio"),
        ("DE PAULA E SILVA", "De Paula e Silva"),
        ("VILA-NOVA", "Vila-nova"),
        ("   ", "N/A"),
        (None, "N/A"),
    ],
)
def test_standard_municipality(spark, name, expected):
    assert one(spark, standard_municipality, name) == expected


def test_standard_offender(spark):
    assert one(spark, standard_offender, " ALFA S.A. ") == "Alfa S.A."
    assert one(spark, standard_offender, "") == "N/A"
