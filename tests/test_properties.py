"""Property tests: column rules against plain-Python statements of the same
rules, over generated text (including odd characters)."""

from __future__ import annotations

import datetime as dt
import re
from decimal import ROUND_HALF_UP, Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from sentinela.functions.dates import parse_issue_time
from sentinela.functions.documents import doc_type_by_digits, mask_document
from sentinela.functions.numbers import parse_decimal_comma, repair_amount
from sentinela.functions.text import title_runs

NUMBER = re.compile(r"-?[0-9]+(\.[0-9]+)?")
amount_text = st.one_of(
    st.from_regex(r"\A\s?(R\$ ?)?-?[0-9]{1,3}([.,][0-9]{3})*([.,][0-9]{1,3})?\s?\Z"),
    st.text(alphabet="0123456789,.-R$€£ abN/", max_size=12),
    st.none(),
)
SETTINGS = settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def quantize(text: str) -> Decimal | None:
    value = Decimal(text).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
    return value if abs(value) < Decimal(10) ** 16 else None


def strict_rule(v: str | None) -> Decimal | None:
    if v is None:
        return None
    s = v.strip().replace(",", ".")
    return quantize(s) if NUMBER.fullmatch(s) else None


def lenient_rule(v: str | None) -> Decimal:
    if v is None:
        return Decimal("0.00")
    s = v.strip()
    for token in ("R$", "€", "£"):
        s = s.replace(token, "")
    s = "".join(ch for ch in s if not ch.isspace())
    if "," in s and "." in s:
        s = s.replace(".", "").replace(",", ".")
    elif s.count(",") == 1 and len(s.split(",")[1]) <= 2:
        s = s.replace(",", ".")
    else:
        s = s.replace(",", "")
    value = quantize(s) if NUMBER.fullmatch(s) else None
    return Decimal("0.00") if value is None else value


def run(spark, values, expr):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    return [r.out for r in df.select("i", expr(F.col("v")).alias("out")).orderBy("i").collect()]


@SETTINGS
@given(st.lists(amount_text, min_size=1, max_size=40))
def test_amount_rules(spark, values):
    assert run(spark, values, lambda c: parse_decimal_comma(c, strip=True)) == [strict_rule(v) for v in values]
    assert run(spark, values, repair_amount) == [lenient_rule(v) for v in values]


def time_rule(v: str | None):
    if v is None:
        return None
    s = v.strip()
    for fmt, pattern in (
        ("%Y-%m-%d", r"\d{4}-\d{2}-\d{2}"),
        ("%Y-%m-%d %H:%M:%S", r"\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}"),
        ("%Y-%m-%dT%H:%M:%S", r"\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}"),
    ):
        if re.fullmatch(pattern, s, re.ASCII):
            try:
                return dt.datetime.strptime(s, fmt)
            except ValueError:
                return None
    return None


time_text = st.one_of(
    st.from_regex(r"\A ?20[0-9]{2}-[01][0-9]-[0-3][0-9]([ T][0-2][0-9]:[0-5][0-9]:[0-6][0-9])? ?\Z"),
    st.from_regex(r"\A[0-3][0-9]/[01][0-9]/20[0-9]{2}( [0-2][0-9]:[0-5][0-9]:[0-5][0-9])?\Z"),
    st.sampled_from(["sem data", "2024", "", "  "]),
    st.none(),
)


@SETTINGS
@given(st.lists(time_text, min_size=1, max_size=40))
def test_issue_time_rule(spark, values):
    assert run(spark, values, parse_issue_time) == [time_rule(v) for v in values]


doc_text = st.one_of(
    st.from_regex(r"\A ?[0-9*]{3}\.[0-9*]{3}\.[0-9*]{3}-[0-9*]{2} ?\Z"),
    st.from_regex(r"\A[0-9]{2}\.[0-9]{3}\.[0-9]{3}/[0-9]{4}-[0-9]{2}\Z"),
    st.from_regex(r"\A[0-9]{9,15}\Z"),
    st.text(alphabet="0123456789.-/ *x", max_size=20),
    st.none(),
)


@SETTINGS
@given(st.lists(doc_text, min_size=1, max_size=40))
def test_masking_never_leaves_a_personal_id(spark, values):
    masked = run(spark, values, lambda c: mask_document(c, trim=True, by_shape=True))
    again = run(spark, masked, lambda c: mask_document(c, trim=True, by_shape=True))
    assert again == masked
    kinds = run(spark, masked, doc_type_by_digits)
    assert all(k != "CPF" for k in kinds)


words = st.text(alphabet="abcçãéíóúâêôàüñAÁÉÇÃÕ'-. 0123456789", max_size=24)


@SETTINGS
@given(st.lists(words, min_size=1, max_size=40))
def test_title_runs_equals_python_title(spark, values):
    assert run(spark, values, title_runs) == [v.title() for v in values]
