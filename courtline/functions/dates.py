"""Date expressions: strict parsing, date keys and ISO text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def parse_ymd(c: Column) -> Column:
    """Year-month-day with a four-digit year and one- or two-digit month and day, nothing else.

    Impossible dates such as 2024-02-30 give null.
    """
    return F.when(
        c.rlike(r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$"), F.try_to_date(c, "yyyy-M-d")
    )


def date_key(d: Column) -> Column:
    """yyyymmdd of a date as an integer."""
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def date_from_key(k: Column) -> Column:
    """Date of a yyyymmdd integer key."""
    return F.make_date((k / 10000).cast("int"), ((k / 100).cast("int") % 100), k % 100)


def iso_midnight_utc(d: Column) -> Column:
    """A date written as YYYY-MM-DDT00:00:00Z."""
    return F.when(d.isNotNull(), F.concat(F.date_format(d, "yyyy-MM-dd"), F.lit("T00:00:00Z")))


# ISO-8601 date or date-time as Python's datetime.fromisoformat reads it (with 'Z' allowed).
_ISO = (
    r"^[0-9]{4}-[0-9]{2}-[0-9]{2}"
    r"([T ][0-9]{2}(:[0-9]{2}(:[0-9]{2}([.,][0-9]{1,6})?)?)?"
    r"(Z|[+-][0-9]{2}(:?[0-9]{2}(:?[0-9]{2})?)?)?)?$"
)


def iso_instant(c: Column) -> Column:
    """Instant of an ISO date or date-time text (UTC when no offset), null if invalid."""
    return F.when(c.rlike(_ISO), F.try_to_timestamp(c))


def utc_date(ts: Column) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / 86400).cast("int"))
