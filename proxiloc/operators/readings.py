"""Row-level operators on readings: device filter, windows and lateness."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from proxiloc.constants import BEACON_PREFIX, LATENESS_DELAY, SNIFFER_PREFIX, WINDOW
from proxiloc.functions.windows import interval_micros, window_end, window_stamp, window_start


def known_devices(
    beacon_prefix: str = BEACON_PREFIX, sniffer_prefix: str = SNIFFER_PREFIX
) -> Column:
    """Predicate on ``adv_addr`` and ``sniffer_addr``: both prefixes match.

    The match is literal and case-sensitive: upper case, a leading space or a
    missing final colon fail. ``startswith`` reaches Parquet scans as a
    pushed ``StringStartsWith`` filter.
    """
    return F.col("adv_addr").startswith(beacon_prefix) & F.col("sniffer_addr").startswith(
        sniffer_prefix
    )


def filter_devices(
    readings: DataFrame,
    beacon_prefix: str = BEACON_PREFIX,
    sniffer_prefix: str = SNIFFER_PREFIX,
) -> DataFrame:
    """Keep readings of known beacons heard by known sniffers, all columns unchanged."""
    return readings.where(known_devices(beacon_prefix, sniffer_prefix))


def tumbling_windows(readings: DataFrame, size: str = WINDOW) -> DataFrame:
    """Readings with ``window_start`` and ``window_end`` of their epoch-aligned window."""
    ts = F.col("datetime")
    return readings.select(
        "*", window_start(ts, size).alias("window_start"), window_end(ts, size).alias("window_end")
    )


def stamp_windows(readings: DataFrame, size: str = WINDOW) -> DataFrame:
    """Readings with ``stamp``: the last millisecond of their window, the report time."""
    return readings.select("*", window_stamp(F.col("datetime"), size).alias("stamp"))


def is_late(size: str = WINDOW, delay: str = LATENESS_DELAY) -> Column:
    """True when ``publish_ts`` is at or after the reading's window end plus ``delay``.

    A reading without a publish time is never late.
    """
    deadline_us = F.unix_micros(window_end(F.col("datetime"), size)) + F.lit(interval_micros(delay))
    return F.coalesce(F.unix_micros("publish_ts") >= deadline_us, F.lit(False))


def drop_late(readings: DataFrame, size: str = WINDOW, delay: str = LATENESS_DELAY) -> DataFrame:
    """Readings that arrive in time for their window, as a live stream counts them."""
    return readings.where(~is_late(size, delay))


def late_readings(
    readings: DataFrame, size: str = WINDOW, delay: str = LATENESS_DELAY
) -> DataFrame:
    """Readings published at or after their window end plus ``delay``, with that end."""
    return readings.where(is_late(size, delay)).select(
        "rssi",
        "adv_addr",
        "sniffer_addr",
        "datetime",
        "publish_ts",
        window_end(F.col("datetime"), size).alias("window_end"),
    )


def late_messages(
    readings: DataFrame, size: str = WINDOW, delay: str = LATENESS_DELAY
) -> DataFrame:
    """Decoded messages left out as late, with their id and window end."""
    return readings.where(is_late(size, delay)).select(
        "message_id",
        "publish_ts",
        "adv_addr",
        "sniffer_addr",
        "datetime",
        window_end(F.col("datetime"), size).alias("window_end"),
    )
