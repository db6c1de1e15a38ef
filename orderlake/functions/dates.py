"""Date expressions: strict ISO parsing, calendar keys and labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_ISO_DAY = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def strict_iso_date(text: Column) -> Column:
    """The date named by text that is exactly ``yyyy-MM-dd`` and a real calendar day, else null.

    ``2024-1-5``, ``2023-02-29``, a trailing space, line break or time part all give null.
    """
    return F.when(text.rlike(_ISO_DAY), text.try_cast("date"))


def is_iso_date(text: Column) -> Column:
    """True when text is a valid ISO calendar date; false for null or other text."""
    return F.coalesce(strict_iso_date(text).isNotNull(), F.lit(False))


def date_key(d: Column) -> Column:
    """Integer key ``yyyymmdd`` of a date."""
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def month_name(d: Column) -> Column:
    """English three-letter month name, Jan to Dec."""
    return F.date_format(d, "MMM")


def month_abbrev(month: Column) -> Column:
    """English three-letter name of a month number 1 to 12."""
    return F.date_format(F.make_date(F.lit(2000), month, F.lit(1)), "MMM")


def quarter_label(d: Column) -> Column:
    """Quarter as text, Q1 to Q4."""
    return F.concat(F.lit("Q"), F.quarter(d).cast("string"))


def month_start(d: Column) -> Column:
    """First day of the date's month."""
    return F.trunc(d, "MM")


def month_label(d: Column) -> Column:
    """Month as ``yyyy-MM`` text."""
    return F.date_format(d, "yyyy-MM")


def day_label(d: Column) -> Column:
    """Date as ``yyyy-MM-dd`` text."""
    return F.date_format(d, "yyyy-MM-dd")


def utc_day(ts: Column) -> Column:
    """UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def month_spine(first: Column, last: Column) -> Column:
    """Array of month starts from ``first`` to ``last`` inclusive (both month starts).

    Empty when ``last`` is before ``first``, so it never counts backwards.
    """
    months = F.months_between(last, first).cast("int")
    return F.when(
        months >= 0,
        F.transform(F.sequence(F.lit(0), months), lambda i: F.add_months(first, i)),
    ).otherwise(F.array().cast("array<date>"))
