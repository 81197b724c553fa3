"""Strict parsing of day-first date text."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

DAY_FIRST = "dd/MM/yyyy"

_TOKEN_PATTERNS = {"dd": "[0-9]{2}", "MM": "[0-9]{2}", "yyyy": "[0-9]{4}"}


def _shape_regex(fmt: str) -> str:
    """Regex of the exact text shape a date format demands (fixed-width fields)."""
    out = []
    for part in re.split(r"(dd|MM|yyyy)", fmt):
        out.append(_TOKEN_PATTERNS.get(part, re.escape(part)))
    return "^" + "".join(out) + "$"


def strict_date(column: Column | str, fmt: str = DAY_FIRST) -> Column:
    """Parse text as a date only when it has exactly the shape of ``fmt`` and names a real day.

    Unpadded (``3/5/2021``), ISO-form, impossible (``31/02/2022``), empty and
    blank texts give NULL instead of raising, whatever the ANSI setting.
    """
    c = F.col(column) if isinstance(column, str) else column
    return F.when(c.rlike(_shape_regex(fmt)), F.try_to_date(c, fmt))
