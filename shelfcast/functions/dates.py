"""Sale date text to calendar dates, and month-index calendar features."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# day.month.four-digit year with dots; day and month may omit the leading zero.
SALE_DATE_TEXT = r"^[0-9]{1,2}\.[0-9]{1,2}\.[0-9]{4}$"


def parse_sale_date(c: Column | str) -> Column:
    """Parse ``d.M.yyyy`` text to a date; other shapes and impossible dates give null."""
    text = F.col(c) if isinstance(c, str) else c
    return F.when(text.rlike(SALE_DATE_TEXT), F.try_to_date(text, "d.M.yyyy"))


def calendar_month(t: Column | str) -> Column:
    """Calendar month 0..11 of a month index whose 0 is a January."""
    t = F.col(t) if isinstance(t, str) else t
    return F.pmod(t, F.lit(12)).cast("int")


def calendar_year(t: Column | str) -> Column:
    """Year index of a month index (0 for months 0..11)."""
    t = F.col(t) if isinstance(t, str) else t
    return F.floor(t / F.lit(12)).cast("int")


def month_sin(month: Column | str, period: int = 12) -> Column:
    month = F.col(month) if isinstance(month, str) else month
    return F.sin(F.lit(2 * math.pi) * month / F.lit(period))


def month_cos(month: Column | str, period: int = 12) -> Column:
    month = F.col(month) if isinstance(month, str) else month
    return F.cos(F.lit(2 * math.pi) * month / F.lit(period))
