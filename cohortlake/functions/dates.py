"""Date expressions: vocabulary date text, calendar days and ages."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# A vocabulary date is exactly eight ASCII digits, year-month-day.
YYYYMMDD_PATTERN = r"^[0-9]{8}$"


def parse_yyyymmdd(col: Column | str) -> Column:
    """Date of an eight-digit ``YYYYMMDD`` text, NULL when it is no real date."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c.rlike(YYYYMMDD_PATTERN), F.try_to_date(c, "yyyyMMdd"))


def is_valid_yyyymmdd(col: Column | str) -> Column:
    """True when the text parses as a real calendar date; never NULL."""
    return F.coalesce(parse_yyyymmdd(col).isNotNull(), F.lit(False))


def day_of(col: Column | str) -> Column:
    """Calendar day of a date or zone-less timestamp column."""
    c = F.col(col) if isinstance(col, str) else col
    return F.to_date(c)


def as_date(value: str | dt.date) -> Column:
    """A date literal."""
    if isinstance(value, str):
        value = dt.date.fromisoformat(value)
    return F.lit(value)


def completed_years(birth: Column | str, on: Column | str | dt.date) -> Column:
    """Whole years from ``birth`` to ``on``.

    ``on`` is a date column or a date (ISO text accepted). A person turns a
    year older on the birthday itself; someone born on 29 February turns
    older on 1 March in common years.
    """
    b = F.col(birth) if isinstance(birth, str) else birth
    o = on if isinstance(on, Column) else as_date(on)
    before_birthday = (F.month(o) * 100 + F.dayofmonth(o)) < (F.month(b) * 100 + F.dayofmonth(b))
    return (F.year(o) - F.year(b) - F.when(before_birthday, 1).otherwise(0)).cast("int")
