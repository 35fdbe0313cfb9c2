"""Issue-time parsing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from sentinela.functions.text import col_of, strip_ws

# yyyy-MM-dd, optionally followed by ' HH:mm:ss' or 'THH:mm:ss'.
ISSUE_TIME_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2})?\z"


def parse_issue_time(c: Column | str, strip: bool = True) -> Column:
    """Parse an ISO date or date-time without zone; other forms are null.

    Each value is judged on its own, so the result does not depend on row
    order. The shape is checked first because Spark's cast also accepts
    partial forms such as a bare year; the cast then rejects impossible
    calendar values such as 2024-02-30.
    """
    s = col_of(c)
    if strip:
        s = strip_ws(s)
    return F.when(s.rlike(ISSUE_TIME_TEXT), s.try_cast("timestamp_ntz"))
