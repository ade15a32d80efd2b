"""Monitoring reports over readings: sniffer clocks and how clear each decision is."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from proxiloc.constants import BEACON_PREFIX, SNIFFER_PREFIX, WINDOW
from proxiloc.functions.json_values import millis_to_timestamp
from proxiloc.functions.windows import stamp_from_start, window_start
from proxiloc.operators.readings import filter_devices
from proxiloc.operators.scoring import sniffer_scores


def sniffer_clock_skew(readings: DataFrame, bucket: str = "1 hour") -> DataFrame:
    """Publish lag of each sniffer's readings per ``bucket`` of publish time.

    The lag is ``publish_ts - datetime`` in milliseconds: a clock running
    fast shows negative lags (``n_ahead`` readings claim a time after their
    publication), a slow clock or a delayed burst shows large positive ones,
    and those readings are the ones a live stream drops as late. Readings
    without a publish time are left out. The median is exact; groups are one
    sniffer and one bucket of time, so a busy sniffer is split by time.
    """
    lag = F.unix_millis("publish_ts") - F.unix_millis("datetime")
    return (
        readings.where(F.col("publish_ts").isNotNull())
        .select("sniffer_addr", window_start(F.col("publish_ts"), bucket).alias("bucket_start"), lag.alias("lag_ms"))
        .groupBy("sniffer_addr", "bucket_start")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.median("lag_ms").alias("median_lag_ms"),
            F.min("lag_ms").alias("min_lag_ms"),
            F.max("lag_ms").alias("max_lag_ms"),
            F.count(F.when(F.col("lag_ms") < 0, True)).alias("n_ahead"),
        )
    )


def nearest_sniffer_margin(
    readings: DataFrame,
    method: str = "mean",
    size: str = WINDOW,
    beacon_prefix: str = BEACON_PREFIX,
    sniffer_prefix: str = SNIFFER_PREFIX,
) -> DataFrame:
    """The nearest sniffer per beacon and window with its lead over the runner-up.

    ``margin`` is the winner's score minus the second best (NULL when one
    sniffer heard the beacon), so small margins flag decisions that a single
    reading could flip. What is ranked is one score per sniffer, so a group
    has at most as many rows as there are sniffers.
    """
    kept = filter_devices(readings, beacon_prefix, sniffer_prefix)
    score = F.struct((-F.col("score")).alias("k"), "sniffer_addr", "score", "n")
    ranked = sniffer_scores(kept, method, size).groupBy("adv_addr", "window_start").agg(F.sort_array(F.collect_list(score)).alias("_s"))
    first, second = F.col("_s")[0], F.get("_s", F.lit(1))
    return ranked.select(
        "adv_addr",
        stamp_from_start(F.col("window_start"), size).alias("datetime"),
        first["sniffer_addr"].alias("sniffer_addr"),
        first["score"].alias("score"),
        first["n"].alias("n"),
        second["sniffer_addr"].alias("runner_up_sniffer_addr"),
        second["score"].alias("runner_up_score"),
        (first["score"] - second["score"]).alias("margin"),
        F.size("_s").cast("long").alias("n_sniffers"),
    )


def correct_clocks(readings: DataFrame, least_ms: int = 900_000) -> DataFrame:
    """Decoded readings with the clocks of their sniffers put right.

    Per sniffer and UTC hour of publication, the clock's error is the lag (publication minus reading time) that a
    tenth of the readings don't exceed. Readings that an outage held back thus don't pass for a slow clock.
    Errors of ``least_ms`` or more, either way, are added to ``datetime`` and given as ``correction_ms``; others
    count as 0. ``datetime`` becomes NULL outside years 1 to 9999.

    Equal lags are counted before they are put in order, and only the few wrong clocks join the readings.
    """
    keys = ["sniffer_addr", "hour"]
    rows = readings.withColumn("hour", window_start(F.col("publish_ts"), "1 hour"))
    lag = (F.unix_millis("publish_ts") - F.unix_millis("datetime")).alias("lag")
    counted = rows.groupBy(*keys, lag).agg(F.count(F.lit(1)).alias("n"))
    up_to_here = F.sum("n").over(Window.partitionBy(*keys).orderBy("lag"))
    ranked = counted.select(*keys, "lag", up_to_here.alias("rank"), F.sum("n").over(Window.partitionBy(*keys)).alias("all"))
    errors = ranked.where(F.col("rank") * 10 >= F.col("all")).groupBy(*keys).agg(F.min("lag").alias("error"))
    corrected = rows.join(errors.where(F.abs("error") >= least_ms), keys, "left")
    correction = F.coalesce("error", F.lit(0)).cast("long")
    return corrected.select(
        "message_id",
        "publish_ts",
        "rssi",
        "adv_addr",
        "adv_constructor",
        "sniffer_addr",
        millis_to_timestamp(F.unix_millis("datetime") + correction).alias("datetime"),
        correction.alias("correction_ms"),
    )
