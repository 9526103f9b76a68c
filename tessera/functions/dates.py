"""Strict, non-failing date and time parsing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO_DATE_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
COMPACT_DATE_SHAPE = r"^[0-9]{8}\z"


def iso_date(text: Column) -> Column:
    """Parse exactly ``yyyy-MM-dd``; anything else (en dashes, ``dd/MM/yyyy``) is NULL."""
    return F.when(text.rlike(ISO_DATE_SHAPE), F.try_to_date(text, "yyyy-MM-dd"))


def compact_date(text: Column) -> Column:
    """Parse exactly ``yyyyMMdd`` as a valid calendar date, else NULL."""
    return F.when(text.rlike(COMPACT_DATE_SHAPE), F.try_to_date(text, "yyyyMMdd"))


def local_datetime(text: Column) -> Column:
    """Read text as a date and time without any time zone, NULL if unreadable."""
    return text.try_cast("timestamp_ntz")


def month_start(day: Column) -> Column:
    """First day of the calendar month of a date."""
    return F.trunc(day, "month")


def month_index(day: Column) -> Column:
    """Months since year 0, so calendar months are consecutive integers."""
    return F.year(day) * 12 + F.month(day) - 1
