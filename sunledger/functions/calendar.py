"""Calendar expressions: season labels, day to timestamp, month lengths."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from sunledger.functions._col import as_col

SEASONS = ("Winter", "Spring", "Summer", "Autumn")


def season_published(c) -> Column:
    """The dashboard's season formula, first match wins.

    month < 3 and day <= 20 is Winter; month < 6 and day <= 21 is Spring; month < 3 and
    day <= 23 is Autumn; everything else, December included, is Summer. As in the formula, a
    null day matches no test and so falls to Summer.
    """
    d = as_col(c)
    m, dd = F.month(d), F.dayofmonth(d)
    return (F.when((m < 3) & (dd <= 20), "Winter")
            .when((m < 6) & (dd <= 21), "Spring")
            .when((m < 3) & (dd <= 23), "Autumn")
            .otherwise("Summer"))


def season_meteorological(c) -> Column:
    """December to February Winter, March to May Spring, June to August Summer, else Autumn."""
    m = F.month(as_col(c))
    return (F.when(m.isin(12, 1, 2), "Winter")
            .when(m.isin(3, 4, 5), "Spring")
            .when(m.isin(6, 7, 8), "Summer")
            .when(m.isin(9, 10, 11), "Autumn"))


def season_label(c, scheme: str = "published") -> Column:
    """Season of a date by ``scheme``: ``published`` or ``meteorological``."""
    if scheme == "published":
        return season_published(c)
    if scheme == "meteorological":
        return season_meteorological(c)
    raise ValueError(f"unknown season scheme {scheme!r}")


def date_to_utc_midnight(c) -> Column:
    """The day at 00:00 UTC as a timestamp, whatever the session time zone."""
    return F.timestamp_seconds(F.unix_date(as_col(c)).cast("bigint") * F.lit(86400))


def date_to_timestamp(c) -> Column:
    """A day widened to a timestamp at its midnight in UTC (see :func:`date_to_utc_midnight`)."""
    return date_to_utc_midnight(c)


def days_in_month(c) -> Column:
    """Calendar length of the month of a date (29 for February in leap years)."""
    return F.dayofmonth(F.last_day(as_col(c)))


def utc_day(c) -> Column:
    """The UTC calendar day of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(as_col(c)) / F.lit(86400)).cast("int"))
