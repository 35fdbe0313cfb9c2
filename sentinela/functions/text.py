"""Text cleaning and display helpers."""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space as Python's str.strip() sees it: Unicode White_Space plus the
# four ASCII information separators.
_WS = r"[\s\x1c-\x1f]"
_WS_CHARS = "".join(ch for ch in map(chr, range(0x3001)) if ch.isspace())


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: Column | str) -> Column:
    """Remove leading and trailing white space (tabs and Unicode spaces too)."""
    return F.trim(col_of(c), F.lit(_WS_CHARS))


def blank_to_null(c: Column | str) -> Column:
    """Strip; an empty result becomes null."""
    s = strip_ws(c)
    return F.when(s != "", s)


def is_blank(c: Column | str) -> Column:
    """True when the value is null or only white space."""
    c = col_of(c)
    return c.isNull() | (strip_ws(c) == "")


def title_runs(c: Column | str) -> Column:
    """Title-case by runs of letters, like Python's ``str.title``.

    Each maximal run of letters gets its first letter upper-cased and the rest
    lower-cased; everything else is left as it is ("D'ÁGUA" -> "D'Água").
    Spark's ``initcap`` only splits on spaces, so the text is cut into letter
    and non-letter runs first.
    """
    parts = F.regexp_extract_all(col_of(c), F.lit(r"(\p{L}+|\P{L}+)"), 1)
    cased = F.transform(parts, lambda p: F.when(p.rlike(r"^\p{L}"), F.initcap(p)).otherwise(p))
    return F.array_join(cased, "")


def cut_with_ellipsis(c: Column | str, width: int) -> Column:
    """Keep the first ``width`` characters and append '...' when longer."""
    c = col_of(c)
    return F.when(F.length(c) > width, F.concat(F.substring(c, 1, width), F.lit("..."))).otherwise(c)


def fit_label(c: Column | str, width: int = 50, missing: str = "-") -> Column:
    """Trim and fit into ``width`` characters, the ellipsis included."""
    s = strip_ws(c)
    cut = F.concat(F.substring(s, 1, width - 3), F.lit("..."))
    return F.when(s.isNull(), F.lit(missing)).when(F.length(s) > width, cut).otherwise(s)


def _accent_table() -> tuple[str, str]:
    """Map each precomposed character to its base letter.

    Built from the Unicode canonical decompositions: a character whose NFD form
    is one base character followed by combining marks maps to that base.
    """
    src, dst = [], []
    for code in range(0x00C0, 0x3000):
        ch = chr(code)
        nfd = unicodedata.normalize("NFD", ch)
        if len(nfd) > 1 and not unicodedata.combining(nfd[0]) and all(unicodedata.combining(m) for m in nfd[1:]):
            src.append(ch)
            dst.append(nfd[0])
    return "".join(src), "".join(dst)


_ACCENTED, _BASES = _accent_table()


def fold_for_search(c: Column | str) -> Column:
    """Normalise a name for matching.

    Lower-case, drop accents (decompose, then drop combining marks), turn
    every run of characters other than letters and digits into one space, and
    trim.
    """
    lowered = F.lower(col_of(c))
    bare = F.regexp_replace(F.translate(lowered, _ACCENTED, _BASES), r"\p{M}+", "")
    spaced = F.regexp_replace(bare, r"[^\p{L}\p{N}]+", " ")
    return F.regexp_replace(spaced, r"^ +| +$", "")


def fold_name(c: Column | str) -> Column:
    """A name without case, accents and repeated white space."""
    bare = F.regexp_replace(F.translate(F.lower(col_of(c)), _ACCENTED, _BASES), r"\p{M}+", "")
    return F.regexp_replace(bare, rf"(?U){_WS}+", " ")
