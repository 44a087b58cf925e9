"""Event-time helpers: epoch milliseconds, tumbling windows, zones."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

_EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)


def epoch_ms(ts: Column) -> Column:
    """Milliseconds since 1970-01-01T00:00Z (truncating any sub-millisecond part)."""
    return F.unix_millis(ts)


def window_start(ts: Column, size_ms: int) -> Column:
    """Start of the epoch-aligned, half-open tumbling window holding ``ts``."""
    ms = F.unix_millis(ts)
    return F.timestamp_millis(ms - F.pmod(ms, F.lit(size_ms)))


def window_end(start: Column, size_ms: int) -> Column:
    return F.timestamp_millis(F.unix_millis(start) + F.lit(size_ms))


_DAY_US = 86_400_000_000


def _wall_clock_text(us: Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss.SSS`` of a wall-clock time given as microseconds."""
    day = F.floor(us / F.lit(_DAY_US))
    rem = us - day * F.lit(_DAY_US)
    date = F.date_from_unix_date(day.cast("int")).cast("string")
    return F.format_string(
        "%s %02d:%02d:%02d.%03d", date,
        F.floor(rem / F.lit(3_600_000_000)), F.floor(rem / F.lit(60_000_000)) % 60,
        F.floor(rem / F.lit(1_000_000)) % 60, F.floor(rem / F.lit(1000)) % 1000)


def render_time(ts: Column, zone: str = "UTC") -> Column:
    """An instant as ``yyyy-MM-dd HH:mm:ss.SSS`` wall-clock text in ``zone``.

    Daylight saving follows the zone's rules.  The wall clock is computed
    against explicit zones only and formatted arithmetically, so the result
    never depends on the session time zone (whose own gaps and overlaps
    would otherwise shift some times by an hour).
    """
    wall = F.unix_micros(ts) if zone == "UTC" else F.unix_micros(F.from_utc_timestamp(ts, zone))
    return _wall_clock_text(wall)


def local_instant(local: str | dt.datetime, zone: str = "UTC") -> Column:
    """The instant a wall-clock date-time denotes in ``zone``.

    In an autumn overlap the earlier instant is taken; in a spring-forward gap
    the time is moved forward by the length of the gap (java.time rules, which
    Spark's ``make_timestamp`` applies).
    """
    if isinstance(local, str):
        local = dt.datetime.fromisoformat(local)
    seconds = local.second + local.microsecond / 1_000_000
    return F.make_timestamp(F.lit(local.year), F.lit(local.month), F.lit(local.day),
                            F.lit(local.hour), F.lit(local.minute),
                            F.lit(seconds).cast("decimal(16,6)"), F.lit(zone))


def instant(value: str | dt.datetime) -> Column:
    """A timestamp literal for an ISO-8601 instant (``Z`` or an offset required)."""
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value.replace("Z", "+00:00"))
    if value.tzinfo is None:
        raise ValueError("an instant needs a zone offset, e.g. 2026-03-05T12:00:00Z")
    micros = (value - _EPOCH) // dt.timedelta(microseconds=1)
    return F.timestamp_micros(F.lit(micros))
