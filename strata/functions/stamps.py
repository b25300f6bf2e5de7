"""Time stamps as text and as instants, independent of the session time zone.

Lineage stamps are ISO-8601 UTC text without a zone, with six fractional digits or
none. Spark renders and parses zone-less text in the session time zone, so every
conversion here goes through epoch microseconds, which carry no zone.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000
MICROS_PER_HOUR = 3_600_000_000
_ZONE_SUFFIX = r"(Z|[+-][0-9]{2}:?[0-9]{2})$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def to_micros(value: datetime | str) -> int:
    """Epoch microseconds of a Python time; naive values and zone-less text are UTC."""
    if isinstance(value, str):
        value = datetime.fromisoformat(value.replace("Z", "+00:00"))
    if value.tzinfo is None:
        value = value.replace(tzinfo=timezone.utc)
    delta = value - datetime(1970, 1, 1, tzinfo=timezone.utc)
    return (delta.days * 86_400 + delta.seconds) * 1_000_000 + delta.microseconds


def timestamp_literal(value: datetime | str) -> Column:
    """A TIMESTAMP literal for an instant; naive values and zone-less text are UTC."""
    return F.timestamp_micros(F.lit(to_micros(value)))


def stamp_to_timestamp(stamp: Column | str) -> Column:
    """Read ISO-8601 text as an instant, taking zone-less text as UTC; unreadable text is NULL."""
    s = _col(stamp)
    with_zone = F.when(s.rlike(_ZONE_SUFFIX), s).otherwise(F.concat(s, F.lit("Z")))
    return with_zone.try_cast("timestamp")


def stamp_micros(stamp: Column | str) -> Column:
    """Epoch microseconds of an ISO-8601 UTC stamp, NULL when unreadable; for ordering."""
    return F.unix_micros(stamp_to_timestamp(stamp))


def _floor_div(x: Column, d: int) -> Column:
    return (x - F.pmod(x, F.lit(d))) / F.lit(d)


def utc_date(ts: Column | str) -> Column:
    """Calendar date of an instant in UTC."""
    us = F.unix_micros(_col(ts))
    days = _floor_div(us, MICROS_PER_DAY).cast("int")
    return F.date_from_unix_date(days)


def utc_text(ts: Column | str) -> Column:
    """Render an instant as yyyy-MM-ddTHH:mm:ss.SSSSSS in UTC (always six fractional digits)."""
    us = F.unix_micros(_col(ts))
    tod = F.pmod(us, F.lit(MICROS_PER_DAY))
    return F.format_string(
        "%sT%02d:%02d:%02d.%06d",
        utc_date(ts).cast("string"),
        (tod / F.lit(MICROS_PER_HOUR)).cast("int"),
        F.pmod((tod / F.lit(60_000_000)).cast("long"), F.lit(60)).cast("int"),
        F.pmod((tod / F.lit(1_000_000)).cast("long"), F.lit(60)).cast("int"),
        F.pmod(tod, F.lit(1_000_000)).cast("int"),
    )


def utc_hour_start(ts: Column | str) -> Column:
    """Start of the UTC hour holding an instant."""
    us = F.unix_micros(_col(ts))
    return F.timestamp_micros(us - F.pmod(us, F.lit(MICROS_PER_HOUR)))


def date_partition_values(ts: Column | str) -> dict[str, Column]:
    """Folder values year=YYYY, month=MM, day=DD of an instant's UTC date, as text."""
    d = utc_date(ts)
    return {
        "year": F.lpad(F.year(d).cast("string"), 4, "0"),
        "month": F.lpad(F.month(d).cast("string"), 2, "0"),
        "day": F.lpad(F.dayofmonth(d).cast("string"), 2, "0"),
    }


def whole_seconds_between(start: Column | str, end: Column | str) -> Column:
    """Whole seconds from start to end, rounded down."""
    diff = F.unix_micros(_col(end)) - F.unix_micros(_col(start))
    return _floor_div(diff, 1_000_000).cast("long")
