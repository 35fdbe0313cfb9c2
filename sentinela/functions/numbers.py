"""Reading amounts and coordinates written as text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from sentinela.functions.text import col_of, strip_ws

AMOUNT_TYPE = "decimal(18,2)"

# An optional minus, digits, and optionally a point followed by digits.
DECIMAL_TEXT = r"^-?[0-9]+(\.[0-9]+)?\z"
# An optional minus and digits only.
INTEGER_TEXT = r"^-?[0-9]+\z"


def parse_decimal_comma(c: Column | str, dtype: str = AMOUNT_TYPE, strip: bool = False) -> Column:
    """Strict decimal-comma rule: every ',' becomes '.', then the text must be
    a plain decimal number; anything else ('1.234,56', 'R$ 10', 'nan') is null.

    Money is read into a decimal type so that sums do not depend on the
    order in which partitions are combined.
    """
    s = col_of(c)
    if strip:
        s = strip_ws(s)
    s = F.translate(s, ",", ".")
    return F.when(s.rlike(DECIMAL_TEXT), s.try_cast(dtype))


def parse_integer_code(c: Column | str, dtype: str = "bigint") -> Column:
    """A code column as an integer when it is an optional minus and digits."""
    s = col_of(c)
    return F.when(s.rlike(INTEGER_TEXT), s.try_cast(dtype))


def digits_only_code(c: Column | str) -> Column:
    """A code column as bigint when it holds digits only."""
    s = col_of(c)
    return F.when(s.rlike(r"^[0-9]+\z"), s.try_cast("bigint"))


def repair_amount(c: Column | str) -> Column:
    """Lenient amount repair; anything unreadable gives 0.

    Trim, drop 'R$', '€', '£' and all white space. With both ',' and '.',
    dots group thousands and the comma is decimal. Otherwise one comma
    followed by at most two characters is decimal and other commas group
    thousands. Rounds half away from zero to 2 decimals.
    """
    s = F.regexp_replace(strip_ws(c), r"(?U)R\$|€|£|\s", "")
    commas = F.length(s) - F.length(F.translate(s, ",", ""))
    has_dot = F.instr(s, ".") > 0
    after_comma = F.length(F.substring_index(s, ",", -1))
    both = F.translate(F.translate(s, ".", ""), ",", ".")
    one_decimal = F.translate(s, ",", ".")
    no_commas = F.translate(s, ",", "")
    fixed = (
        F.when((commas > 0) & has_dot, both)
        .when((commas == 1) & (after_comma <= 2), one_decimal)
        .otherwise(no_commas)
    )
    value = F.when(fixed.rlike(DECIMAL_TEXT), fixed.try_cast(AMOUNT_TYPE))
    return F.coalesce(value, F.lit(0).cast(AMOUNT_TYPE))
