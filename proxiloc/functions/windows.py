"""Epoch-aligned tumbling windows as exact integer arithmetic on microseconds.

A window of size ``s`` holding time ``t`` is ``[start, start + s)`` with
``start`` the largest multiple of ``s`` since the epoch not after ``t``. Using
``pmod`` on whole microseconds keeps the rule exact for times before 1970 and
for boundaries, where dividing doubles could round into the next window.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def interval_micros(duration: str) -> int:
    """Whole microseconds of a duration such as ``"10 seconds"`` or ``"1 day"``."""
    amount, unit = duration.strip().split(None, 1)
    unit = unit.lower().rstrip("s")
    scale = {
        "microsecond": 1,
        "millisecond": 1_000,
        "second": 1_000_000,
        "minute": 60_000_000,
        "hour": 3_600_000_000,
        "day": 86_400_000_000,
        "week": 604_800_000_000,
    }
    if unit not in scale:
        raise ValueError(f"unsupported duration unit in {duration!r}")
    micros = int(float(amount) * scale[unit])
    if micros <= 0:
        raise ValueError(f"duration must be positive: {duration!r}")
    return micros


def window_start_micros(ts: Column, size_us: int) -> Column:
    """Epoch microseconds of the start of the window holding ``ts``."""
    us = F.unix_micros(ts)
    return us - F.pmod(us, F.lit(size_us))


def window_number(ts: Column, size: str) -> Column:
    """Number of the epoch-aligned window holding ``ts``: 0 for the one that starts at the epoch."""
    size_us = interval_micros(size)
    return F.call_function("div", window_start_micros(ts, size_us), F.lit(size_us))


def window_start(ts: Column, size: str) -> Column:
    """Start of the epoch-aligned window of length ``size`` holding ``ts``."""
    return F.timestamp_micros(window_start_micros(ts, interval_micros(size)))


def window_end(ts: Column, size: str) -> Column:
    """End (exclusive) of the epoch-aligned window of length ``size`` holding ``ts``."""
    size_us = interval_micros(size)
    return F.timestamp_micros(window_start_micros(ts, size_us) + F.lit(size_us))


def window_stamp(ts: Column, size: str) -> Column:
    """Last millisecond of the window holding ``ts``: its end minus 1 ms."""
    size_us = interval_micros(size)
    return F.timestamp_micros(window_start_micros(ts, size_us) + F.lit(size_us - 1_000))


def stamp_from_start(start: Column, size: str) -> Column:
    """Last millisecond of the window that starts at ``start``."""
    return F.timestamp_micros(F.unix_micros(start) + F.lit(interval_micros(size) - 1_000))


def utc_date(ts: Column) -> Column:
    """UTC calendar date of a timestamp, whatever the session time zone."""
    day_us = 86_400_000_000
    us = F.unix_micros(ts)
    days = F.round((us - F.pmod(us, F.lit(day_us))) / F.lit(day_us)).cast("int")
    return F.date_from_unix_date(days)
