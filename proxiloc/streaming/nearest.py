"""Nearest sniffer over readings that arrive as a stream.

Windows are counted and scored by Spark's own aggregations, and each is emitted once, in append mode. What
decides that a window is complete is a clock: a column of times whose largest value, less an allowance, is the
stream's watermark. Spark closes the groups of an aggregation by the column that carries the watermark, so the
clock joins the readings as a branch of its own that yields no rows, and every reading carries the time at which
its window closes.

* :func:`nearest_sniffer_by_publish_time` takes publish times as the clock, so that lateness means the same as in
  :func:`proxiloc.operators.readings.is_late`.
* :func:`nearest_sniffer_by_event_time` takes the times of the readings themselves.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from proxiloc.constants import BEACON_PREFIX, DISORDER, LATENESS_DELAY, SNIFFER_PREFIX, WINDOW
from proxiloc.functions.windows import interval_micros, stamp_from_start, window_end, window_start
from proxiloc.operators.readings import is_late, known_devices
from proxiloc.operators.scoring import check_method, strongest_sniffer

#: A stream's watermark starts at the epoch. Windows that would close before are held until the clock moves.
FIRST_CLOSING_US = 1_000


def _score_by_clock(
    readings: DataFrame, clock: DataFrame, allowance: str, delay_us: int, method: str, size: str
) -> DataFrame:
    """Scores ``readings`` per window, each closing ``delay_us`` after its end by ``clock`` (column ``clock``)."""
    ends: Column = F.unix_micros(window_end(F.col("datetime"), size)) + F.lit(delay_us)
    windowed = readings.select(
        F.timestamp_micros(F.greatest(ends, F.lit(FIRST_CLOSING_US))).alias("closes"),
        window_start(F.col("datetime"), size).alias("window_start"),
        "adv_addr",
        "sniffer_addr",
        F.col("rssi").cast("double").alias("rssi"),
    )
    missing = [F.lit(None).cast(field.dataType).alias(field.name) for field in windowed.schema.fields[1:]]
    # No time lies before the first one, so no row of the clock reaches the aggregation. The filter reads the
    # column with the watermark and thus stays behind it.
    ticks = clock.select(F.col("clock").alias("closes"), *missing).withWatermark("closes", allowance)
    ticks = ticks.where(F.unix_micros("closes") < F.lit(-(2**62)))
    score = F.avg("rssi") if method == "mean" else F.median("rssi")
    scores = ticks.unionByName(windowed).groupBy("closes", "window_start", "adv_addr", "sniffer_addr").agg(score.alias("score"))
    top = strongest_sniffer(scores, "closes")
    return top.select("adv_addr", "sniffer_addr", stamp_from_start(F.col("window_start"), size).alias("datetime"))


def nearest_sniffer_by_publish_time(
    readings: DataFrame,
    clock: DataFrame | None = None,
    method: str = "mean",
    size: str = WINDOW,
    delay: str = LATENESS_DELAY,
    disorder: str = DISORDER,
    beacon_prefix: str = BEACON_PREFIX,
    sniffer_prefix: str = SNIFFER_PREFIX,
) -> DataFrame:
    """Streaming nearest sniffer per beacon and window, windows closing by publish time.

    ``readings`` is a stream of ``rssi, adv_addr, sniffer_addr, datetime, publish_ts``. A reading counts unless
    it was published at or after its window end plus ``delay``; one without a publish time always does. A window
    is emitted when publish times have passed that deadline by ``disorder``. This is how long the job waits for
    readings that arrive behind newer ones; what comes later still is left out, and Spark reports the number of
    such rows in the query's progress. ``clock`` may give the publish times (column ``clock``) of a wider stream,
    such as all raw messages. Output: ``adv_addr, sniffer_addr, datetime`` (window end minus 1 ms).
    """
    check_method(method)
    clock = readings.select(F.col("publish_ts").alias("clock")) if clock is None else clock
    counted = readings.where(known_devices(beacon_prefix, sniffer_prefix) & ~is_late(size, delay))
    return _score_by_clock(counted, clock, disorder, interval_micros(delay), method, size)


def nearest_sniffer_by_event_time(
    readings: DataFrame,
    end: DataFrame | None = None,
    method: str = "mean",
    size: str = WINDOW,
    delay: str = LATENESS_DELAY,
    beacon_prefix: str = BEACON_PREFIX,
    sniffer_prefix: str = SNIFFER_PREFIX,
    max_clock_lead: str | None = None,
) -> DataFrame:
    """Streaming nearest sniffer with lateness judged by the times of the readings.

    A window is emitted when the largest reading time seen, less ``delay``, has passed its end; readings of
    emitted windows are left out. ``end`` may add a stream of further clock times, such as the end of the input.

    One sniffer whose clock runs fast would drag the watermark ahead and make every other reading late. With
    ``max_clock_lead`` set, readings claiming a time more than that far after their publication are left out
    (readings without a publish time are kept).
    """
    check_method(method)
    counted = readings.where(known_devices(beacon_prefix, sniffer_prefix))
    if max_clock_lead is not None:
        lead_us = interval_micros(max_clock_lead)
        ahead = F.unix_micros("datetime") > F.unix_micros("publish_ts") + F.lit(lead_us)
        counted = counted.where(~F.coalesce(ahead, F.lit(False)))
    clock = counted.select(F.col("datetime").alias("clock"))
    return _score_by_clock(counted, clock if end is None else clock.unionByName(end), delay, 0, method, size)
