"""Timestamp literals without a time zone."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def ntz_literal(value: dt.datetime | str) -> Column:
    """A ``timestamp_ntz`` literal, independent of the Python and session zones."""
    if isinstance(value, dt.datetime):
        value = value.strftime("%Y-%m-%d %H:%M:%S.%f")
    return F.lit(value).cast("timestamp_ntz")


def as_datetime(value: dt.datetime | str) -> dt.datetime:
    if isinstance(value, dt.datetime):
        return value
    return dt.datetime.fromisoformat(value)


def ntz_micros(ts: Column) -> Column:
    """Microseconds from 1970-01-01 00:00:00 to a zone-less timestamp, from its wall-clock fields.

    Casting a zone-less timestamp to an instant (or diffing two of them) goes
    through the session time zone, so an interval across a daylight-saving
    change would gain or lose an hour; the date and time fields do not.
    """
    return (
        F.unix_date(F.to_date(ts)).cast("bigint") * F.lit(86_400_000_000)
        + F.hour(ts).cast("bigint") * F.lit(3_600_000_000)
        + F.minute(ts).cast("bigint") * F.lit(60_000_000)
        + (F.date_part(F.lit("SECOND"), ts) * F.lit(1_000_000)).cast("bigint")
    )


def minute_of(ts: Column) -> Column:
    """Whole minutes since 1970 of a zone-less timestamp, for windows over short stretches of time."""
    return F.floor(ntz_micros(ts) / F.lit(60_000_000))
