"""Strict month-first date parsing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Month and day with one or two digits, a four-digit year, nothing else.
MONTH_FIRST = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"


def parse_month_first(text: Column | str) -> Column:
    """``M/d/yyyy`` text as a DATE; null when the text is not exactly that or the day does not exist."""
    text = F.col(text) if isinstance(text, str) else text
    return F.when(text.rlike(MONTH_FIRST), F.try_to_date(text, "M/d/yyyy"))
