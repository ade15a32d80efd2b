"""Live presence: the visits of beacons, reported once each has gone silent."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from proxiloc.constants import CURRENT_TTL_MS
from proxiloc.functions.windows import interval_micros

# A stream's watermark starts at the epoch and drops what lies before. Times are moved by as much as the first
# one lies before it (microseconds since 0001-01-01), and back in the result.
SHIFT_US = 62_135_596_800_000_000


def beacon_visits(
    locations: DataFrame, clock: DataFrame | None = None, silence: str = f"{CURRENT_TTL_MS // 1000} seconds", wait: str = "1 hour"
) -> DataFrame:
    """Every visit of a beacon: a longest run of locations, each less than ``silence`` after the one before.

    ``locations`` is a stream of ``adv_addr, sniffer_addr, datetime``. A visit is reported once, when the newest
    time seen is ``silence`` and ``wait`` past its end, so rows that come up to ``wait`` late still lengthen or
    join visits. ``clock`` may add a stream of further times (column ``clock``), such as the end of the input.

    Repeated rows count once. Where a time has several sniffers, the smallest address stands for it.
    ``silent_at`` is when the stored location of the beacon would expire.
    """
    ticks = locations.select(F.col("datetime").alias("clock"))
    ticks = ticks if clock is None else ticks.unionByName(clock)
    none = F.lit(None).cast("string")
    moved = F.timestamp_micros(F.unix_micros("clock") + F.lit(SHIFT_US)).alias("moment")
    ticks = ticks.select(moved, none.alias("adv_addr"), none.alias("sniffer_addr")).withWatermark("moment", wait)
    rows = locations.select(F.timestamp_micros(F.unix_micros("datetime") + F.lit(SHIFT_US)).alias("moment"), "adv_addr", "sniffer_addr")
    # No time lies before the first one: the clock moves the watermark and adds no rows.
    rows = ticks.where(F.unix_micros("moment") < F.lit(-(2**62))).unionByName(rows)
    moments = rows.groupBy("moment", "adv_addr").agg(F.min("sniffer_addr").alias("sniffer_addr"))
    place = F.struct("moment", "sniffer_addr")
    # Spark joins sessions that touch, so a gap of exactly ``silence`` must just not be bridged.
    gap = f"{interval_micros(silence) - 1} microseconds"
    visits = moments.groupBy(F.session_window("moment", gap), "adv_addr").agg(
        F.min(place).alias("first"), F.max(place).alias("last"), F.count(F.lit(1)).alias("n_windows")
    )
    seen = F.unix_micros("last.moment") - F.lit(SHIFT_US)
    return visits.select(
        "adv_addr",
        F.timestamp_micros(F.unix_micros("first.moment") - F.lit(SHIFT_US)).alias("arrived_at"),
        F.timestamp_micros(seen).alias("last_seen"),
        F.timestamp_micros(seen + F.lit(interval_micros(silence) + 1_000)).alias("silent_at"),
        F.col("first.sniffer_addr").alias("first_sniffer_addr"),
        F.col("last.sniffer_addr").alias("last_sniffer_addr"),
        "n_windows",
    )
