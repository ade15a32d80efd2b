"""Scoring sniffers per beacon and window, and picking the nearest one.

The flagship plan is two chained aggregations. The first scores each
(beacon, window, sniffer) with a partial (map-side) aggregate, so a hot
beacon never funnels its raw readings into one task; the second picks the top
sniffer per (beacon, window) over at most one row per sniffer. Both run in
batch and in append-mode streaming.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from proxiloc.constants import BEACON_PREFIX, METHODS, SNIFFER_PREFIX, WINDOW
from proxiloc.functions.windows import stamp_from_start, window_start
from proxiloc.operators.readings import filter_devices

SCORE_METHODS = (*METHODS, "median_as_written")


def check_method(method: str, allowed: tuple[str, ...] = METHODS) -> str:
    """Fail fast, before any data is read, on an unknown scoring method."""
    if method not in allowed:
        raise ValueError(f"method must be one of {', '.join(allowed)}; got {method!r}")
    return method


def _windowed(readings: DataFrame, size: str) -> DataFrame:
    return readings.select(
        "adv_addr",
        "sniffer_addr",
        window_start(F.col("datetime"), size).alias("window_start"),
        F.col("rssi").cast("double").alias("rssi"),
    )


def _score(method: str) -> Column:
    rssi = F.col("rssi")
    if method == "mean":
        return F.avg(rssi)
    if method == "median":
        return F.median(rssi)
    # The original scorer: true median for an even count, half the largest
    # sample for an odd count.
    return F.when(F.count(F.lit(1)) % 2 == 0, F.median(rssi)).otherwise(F.max(rssi) / F.lit(2.0))


def group_by_beacon(readings: DataFrame, size: str = WINDOW) -> DataFrame:
    """Readings and distinct sniffers per beacon and window.

    Counted as two hash aggregations (per sniffer, then per beacon window)
    instead of a distinct count, so both stay partial and skew-safe.
    """
    per_sniffer = (
        _windowed(readings, size)
        .groupBy("adv_addr", "window_start", "sniffer_addr")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return per_sniffer.groupBy("adv_addr", "window_start").agg(
        F.sum("n").alias("n_readings"), F.count(F.lit(1)).alias("n_sniffers")
    )


def samples_by_sniffer(readings: DataFrame, size: str = WINDOW, sort: bool = False) -> DataFrame:
    """Every sniffer's RSSI samples (doubles, duplicates kept) per beacon and window."""
    samples = F.collect_list("rssi")
    if sort:
        samples = F.sort_array(samples)
    return (
        _windowed(readings, size)
        .groupBy("adv_addr", "sniffer_addr", "window_start")
        .agg(samples.alias("samples"), F.count(F.lit(1)).alias("n"))
    )


def sorted_samples(readings: DataFrame, size: str = WINDOW) -> DataFrame:
    """Every sniffer's samples per beacon and window in ascending order."""
    return samples_by_sniffer(readings, size, sort=True).drop("n")


def sniffer_scores(readings: DataFrame, method: str = "mean", size: str = WINDOW) -> DataFrame:
    """Score of every sniffer per beacon and window, with its sample count ``n``.

    ``mean`` is the arithmetic mean, ``median`` the exact median (the even
    case averages the two middle values), ``median_as_written`` the original
    scorer's value. No minimum count or signal threshold applies.
    """
    check_method(method, SCORE_METHODS)
    return (
        _windowed(readings, size)
        .groupBy("adv_addr", "sniffer_addr", "window_start")
        .agg(_score(method).alias("score"), F.count(F.lit(1)).alias("n"))
    )


def strongest_sniffer(scores: DataFrame, *keys: str) -> DataFrame:
    """Top sniffer per beacon and window: highest score, ties to the smallest address.

    ``min`` over ``(-score, sniffer_addr)`` gives that order in one aggregate. ``keys`` names columns to group
    by as well, which a stream needs for the one that carries its watermark.
    """
    best = F.min(F.struct((-F.col("score")).alias("neg_score"), F.col("sniffer_addr")))
    return (
        scores.groupBy(*keys, "adv_addr", "window_start")
        .agg(best.alias("best"))
        .select(
            "adv_addr",
            "window_start",
            F.col("best.sniffer_addr").alias("sniffer_addr"),
            (-F.col("best.neg_score")).alias("score"),
        )
    )


def _nearest(
    readings: DataFrame, method: str, size: str, beacon_prefix: str, sniffer_prefix: str
) -> DataFrame:
    kept = filter_devices(readings, beacon_prefix, sniffer_prefix)
    top = strongest_sniffer(sniffer_scores(kept, method, size))
    return top.select(
        "adv_addr", "sniffer_addr", stamp_from_start(F.col("window_start"), size).alias("datetime")
    )


def nearest_sniffer(
    readings: DataFrame,
    method: str = "mean",
    size: str = WINDOW,
    beacon_prefix: str = BEACON_PREFIX,
    sniffer_prefix: str = SNIFFER_PREFIX,
) -> DataFrame:
    """The nearest sniffer per beacon and window, stamped at the window's last ms.

    Readings are filtered to known devices, scored by ``method`` (``mean`` or
    ``median``; anything else fails before data is read), and the highest
    score wins with ties to the smallest ``sniffer_addr``. Empty windows give
    nothing.
    """
    check_method(method)
    return _nearest(readings, method, size, beacon_prefix, sniffer_prefix)


def nearest_sniffer_as_written_median(
    readings: DataFrame,
    size: str = WINDOW,
    beacon_prefix: str = BEACON_PREFIX,
    sniffer_prefix: str = SNIFFER_PREFIX,
) -> DataFrame:
    """The nearest sniffer under the original median scorer, to reproduce its results.

    That scorer returns half the largest sample for an odd count, so
    ``-90, -85, -80`` scores -40 and beats a sniffer at -51.
    """
    return _nearest(readings, "median_as_written", size, beacon_prefix, sniffer_prefix)


def method_disagreement(
    readings: DataFrame,
    size: str = WINDOW,
    beacon_prefix: str = BEACON_PREFIX,
    sniffer_prefix: str = SNIFFER_PREFIX,
) -> DataFrame:
    """Beacon windows where the mean and the median name different nearest sniffers.

    Both scores come from one scan and one aggregation per sniffer; the two
    winners are then picked in a single aggregation per beacon window.
    """
    kept = filter_devices(readings, beacon_prefix, sniffer_prefix)
    scores = (
        _windowed(kept, size)
        .groupBy("adv_addr", "sniffer_addr", "window_start")
        .agg(_score("mean").alias("mean_score"), _score("median").alias("median_score"))
    )
    sniffer = F.col("sniffer_addr")
    winners = scores.groupBy("adv_addr", "window_start").agg(
        F.min(F.struct((-F.col("mean_score")).alias("k"), sniffer)).alias("by_mean"),
        F.min(F.struct((-F.col("median_score")).alias("k"), sniffer)).alias("by_median"),
    )
    return winners.where(F.col("by_mean.sniffer_addr") != F.col("by_median.sniffer_addr")).select(
        "adv_addr",
        stamp_from_start(F.col("window_start"), size).alias("datetime"),
        F.col("by_mean.sniffer_addr").alias("mean_sniffer_addr"),
        F.col("by_median.sniffer_addr").alias("median_sniffer_addr"),
    )
