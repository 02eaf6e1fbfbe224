"""Date helpers that do not depend on the session time zone.

Trip days are UTC days. Spark's ``to_date`` on a timestamp follows the session
time zone, so the day is computed from microseconds since the epoch instead.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, functions as F, types as T

_MICROS_PER_DAY = 86_400_000_000

ColumnOrName = Column | str


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_date(c: ColumnOrName) -> Column:
    """UTC calendar date of a timestamp; NULL stays NULL."""
    micros = F.unix_micros(_col(c))
    whole_days = (micros - F.pmod(micros, F.lit(_MICROS_PER_DAY))) / F.lit(_MICROS_PER_DAY)
    return F.date_from_unix_date(whole_days.cast(T.IntegerType()))


def utc_day_start(day: dt.date) -> Column:
    """Literal timestamp of 00:00 UTC on ``day``, whatever the session zone."""
    epoch = dt.datetime(day.year, day.month, day.day, tzinfo=dt.timezone.utc)
    return F.timestamp_micros(F.lit(int(epoch.timestamp()) * 1_000_000))


def dashed_key(c: ColumnOrName) -> Column:
    """Date as ``YYYY-MM-DD`` text."""
    return F.date_format(_col(c), "yyyy-MM-dd")


def compact_key(c: ColumnOrName) -> Column:
    """Date as ``YYYYMMDD`` text."""
    return F.date_format(_col(c), "yyyyMMdd")


def days_before(c: ColumnOrName, days: int) -> Column:
    """The date ``days`` calendar days before ``c``."""
    return F.date_sub(_col(c), days)


_ISO_DATE = r"^\d{4}-\d{2}-\d{2}\z"


def strict_iso_date(c: ColumnOrName) -> Column:
    """Text that is exactly a real ``YYYY-MM-DD`` day as a date, else NULL.

    Spaces, a time part, other layouts and impossible days such as
    2023-11-31 all give NULL.
    """
    c = _col(c)
    return F.when(c.rlike(_ISO_DATE), c.try_cast(T.DateType()))


_LENIENT_DATE = r"^\d{4}-\d{2}-\d{2}( ([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?\z"


def lenient_date(c: ColumnOrName) -> Column:
    """Date text as a date, forgiving surrounding white space and a time part.

    ``'YYYY-MM-DD'`` and ``'YYYY-MM-DD HH:MM:SS'`` (after trimming) give the
    day; NULL, empty text, impossible days or times and other layouts give NULL.
    """
    t = F.regexp_replace(_col(c).cast(T.StringType()), r"^\s+|\s+\z", "")
    day = F.substring(t, 1, 10)
    return F.when(t.rlike(_LENIENT_DATE), day.try_cast(T.DateType()))


def parse_day(value: str | dt.date) -> dt.date:
    """A run date given as ``YYYY-MM-DD`` text or a date."""
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(value)
