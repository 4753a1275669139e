"""Strict instant parsing and zone-independent calendar arithmetic.

`try_cast` alone is too lenient for article feeds: it accepts a bare year or
year-month and turns a lone time of day into that time *today*. Texts must
therefore match a strict shape first. Every day derived here is a UTC calendar
day whatever the session time zone, so the same job gives the same days on
any cluster.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The whole text (a trailing line break is none of it): yyyy-MM-dd, optionally THH:mm:ss with a fraction, then optionally Z or +HH:mm / -HH:mm.
DATE_ONLY = r"^\d{4}-\d{2}-\d{2}\z"
NO_ZONE = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?\z"
WITH_ZONE = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})\z"

MICROS_PER_DAY = 86_400_000_000
MICROS_PER_HOUR = 3_600_000_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_instant(c: Column | str) -> Column:
    """Text to TIMESTAMP, or null unless it is a strict ISO instant.

    A missing zone means UTC and a lone date means midnight UTC. Shapes that
    match but name no real time (month 13, hour 25) give null as well.
    """
    s = _col(c)
    normalized = (
        F.when(s.rlike(WITH_ZONE), s)
        .when(s.rlike(NO_ZONE), F.concat(s, F.lit("Z")))
        .when(s.rlike(DATE_ONLY), F.concat(s, F.lit("T00:00:00Z")))
    )
    return normalized.try_cast("timestamp")


def utc_day(ts: Column | str) -> Column:
    """UTC calendar day of an instant, independent of the session time zone."""
    micros = F.unix_micros(_col(ts))
    return F.date_from_unix_date(F.floor(micros / F.lit(MICROS_PER_DAY)).cast("int"))


def hours_between(later: Column | str, earlier: Column | str) -> Column:
    """Exact difference of two instants in hours, as a double."""
    diff = F.unix_micros(_col(later)) - F.unix_micros(_col(earlier))
    return diff / F.lit(float(MICROS_PER_HOUR))


def week_start(day: Column | str) -> Column:
    """Monday of the ISO week holding a date."""
    d = _col(day)
    return F.date_sub(d, (F.dayofweek(d) + F.lit(5)) % F.lit(7))


def month_start(day: Column | str) -> Column:
    """First day of the month holding a date."""
    return F.trunc(_col(day), "month")


def floor_instant(ts: Column | str, minutes: int) -> Column:
    """Rounds an instant down to a multiple of `minutes` since the epoch (UTC aligned)."""
    step = minutes * 60_000_000
    micros = F.unix_micros(_col(ts))
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(step)))


def utc_wall_clock(ts: Column | str) -> Column:
    """Instant as a TIMESTAMP_NTZ holding its UTC wall-clock time."""
    return F.convert_timezone(F.current_timezone(), F.lit("UTC"), _col(ts).cast("timestamp_ntz"))


def utc_iso_text(ts: Column | str) -> Column:
    """Instant as ISO text with microseconds and a +00:00 offset, whatever the session zone."""
    return F.concat(F.date_format(utc_wall_clock(ts), "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"), F.lit("+00:00"))
