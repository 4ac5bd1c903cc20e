"""Time literals without a zone, so plans fold them into constants."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F


def ntz(at: datetime | str) -> Column:
    """A ``TIMESTAMP_NTZ`` literal for a datetime or ``YYYY-MM-DD HH:MM:SS`` text."""
    text = at.isoformat(sep=" ") if isinstance(at, datetime) else str(at)
    return F.lit(text).cast("timestamp_ntz")


def as_datetime(at: datetime | str) -> datetime:
    return at if isinstance(at, datetime) else datetime.fromisoformat(str(at))


def as_date(at: datetime | date | str) -> date:
    if isinstance(at, datetime):
        return at.date()
    if isinstance(at, date):
        return at
    return datetime.fromisoformat(str(at)).date()


MINUTE_MICROS = 60_000_000
DAY_MICROS = 86_400_000_000


def micros(ts: Column) -> Column:
    """Microseconds since 1970 of a ``TIMESTAMP_NTZ``, whatever the session's time zone."""
    second = (F.extract(F.lit("SECOND"), ts) * 1_000_000).cast("bigint")
    return F.unix_date(F.to_date(ts)) * F.lit(DAY_MICROS) + (F.hour(ts) * 60 + F.minute(ts)).cast("bigint") * MINUTE_MICROS + second


def slice_start(at: Column, width: int) -> Column:
    """Start of the time slice of ``width`` that an integer time lies in."""
    return at - F.pmod(at, F.lit(width).cast("bigint"))


def date_of_micros(at: Column) -> Column:
    """The date that starts at ``at`` microseconds since 1970."""
    return F.date_from_unix_date((at / DAY_MICROS).cast("int"))
