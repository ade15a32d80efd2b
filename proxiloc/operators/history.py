"""Operators over the appended location history."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from proxiloc.functions.codecs import encode_location
from proxiloc.functions.json_values import timestamp_to_seconds
from proxiloc.functions.windows import interval_micros, utc_date

LOCATION_COLUMNS = ("adv_addr", "sniffer_addr", "datetime")


def history_rows(locations: DataFrame) -> DataFrame:
    """Locations laid out as history rows, with the UTC ``date`` they are partitioned by."""
    return locations.select(*LOCATION_COLUMNS, utc_date(F.col("datetime")).alias("date"))


def with_seconds(locations: DataFrame) -> DataFrame:
    """Locations with ``seconds``: whole milliseconds since the epoch divided by 1000."""
    return locations.select(*LOCATION_COLUMNS, timestamp_to_seconds(F.col("datetime")).alias("seconds"))


def encode_locations(locations: DataFrame) -> DataFrame:
    """Locations with ``json``: the text the current-location store holds."""
    return locations.select(
        *LOCATION_COLUMNS,
        encode_location(F.col("sniffer_addr"), F.col("adv_addr"), F.col("datetime")).alias("json"),
    )


def current_pairs(locations: DataFrame) -> DataFrame:
    """Locations keyed by beacon for the serving store, one pair per location."""
    return locations.select(
        F.col("adv_addr").alias("key"),
        encode_location(F.col("sniffer_addr"), F.col("adv_addr"), F.col("datetime")).alias("value"),
    )


def history_dedup(history: DataFrame) -> DataFrame:
    """Distinct history rows with ``copies``, the number of times each was appended."""
    return history.groupBy(*LOCATION_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))


def history_conflicts(history: DataFrame) -> DataFrame:
    """Beacon windows for which the history names two or more different sniffers."""
    return (
        history.groupBy("adv_addr", "datetime")
        .agg(
            F.sort_array(F.collect_set("sniffer_addr")).alias("sniffers"),
            F.count(F.lit(1)).alias("n_rows"),
        )
        .where(F.size("sniffers") >= 2)
    )


def repair_history(archive: DataFrame, history: DataFrame) -> DataFrame:
    """The history as it should be, given the locations recomputed from archived messages.

    ``archive`` has one row per beacon and time. It decides wherever it has one; all other distinct rows of
    ``history`` stay, also where several sniffers share a time. ``action`` tells what happened to a row:

    * ``added``: the history had nothing for this beacon and time;
    * ``confirmed``: all its rows there name this sniffer;
    * ``corrected``: some named another, and this one alone remains;
    * ``kept``: the archive has nothing for this beacon and time.

    Both tables meet in one aggregation. Repairing a repaired history adds and corrects nothing.
    """
    none = F.lit(None).cast("string")
    recomputed = archive.select("adv_addr", "datetime", F.col("sniffer_addr").alias("right"), none.alias("stored"))
    stored = history.select("adv_addr", "datetime", none.alias("right"), F.col("sniffer_addr").alias("stored"))
    met = recomputed.unionByName(stored).groupBy("adv_addr", "datetime").agg(
        F.max("right").alias("right"), F.collect_set("stored").alias("stored")
    )
    action = (
        F.when(F.col("right").isNull(), F.lit("kept"))
        .when(F.size("stored") == 0, F.lit("added"))
        .when(F.col("stored") == F.array("right"), F.lit("confirmed"))
        .otherwise(F.lit("corrected"))
    )
    sniffers = F.when(F.col("right").isNull(), F.col("stored")).otherwise(F.array("right"))
    return met.select("adv_addr", F.explode(sniffers).alias("sniffer_addr"), "datetime", action.alias("action"))


def latest_per_beacon(locations: DataFrame) -> DataFrame:
    """Each beacon's newest location: its latest ``datetime`` and a sniffer at that time.

    Among sniffers sharing the latest time the largest address is taken, so
    the choice is deterministic. The aggregate is partial, so a hot beacon is
    reduced on the map side before the shuffle.
    """
    newest = F.max(F.struct("datetime", "sniffer_addr"))
    return locations.groupBy("adv_addr").agg(newest.alias("_n")).select(
        "adv_addr", F.col("_n.sniffer_addr").alias("sniffer_addr"), F.col("_n.datetime").alias("datetime")
    )


def current_from_history(history: DataFrame) -> DataFrame:
    """Every beacon's current location as an empty store would hold it after all rows."""
    return latest_per_beacon(history)


def with_previous_location(history: DataFrame, bucket: str = "1 hour") -> DataFrame:
    """Change feed: each later location of a beacon next to the one before it.

    Per beacon, the distinct times are taken in order and every time but the
    first gives a row with the previous and the new sniffer, even when they
    are equal. Where one time carries several sniffers the smallest stands
    for it.

    The previous location is found without sorting a beacon's whole history
    in one task: times are split into ``bucket``-long ranges, ``lag`` runs
    within each (beacon, range), and the first time of a range takes the last
    location of the beacon's previous non-empty range through a second
    ``lag`` over the ranges' first rows only, one row per beacon and range.
    """
    bucket_us = interval_micros(bucket)
    points = history.groupBy("adv_addr", "datetime").agg(F.min("sniffer_addr").alias("sniffer_addr"))
    points = points.withColumn(
        "_b", F.floor(F.unix_micros("datetime") / F.lit(bucket_us)).cast("long")
    )
    in_bucket = Window.partitionBy("adv_addr", "_b").orderBy("datetime")
    whole_bucket = Window.partitionBy("adv_addr", "_b")
    points = points.select(
        "adv_addr",
        "datetime",
        "sniffer_addr",
        "_b",
        F.lag("sniffer_addr").over(in_bucket).alias("_prev_in"),
        F.lag("datetime").over(in_bucket).alias("_prev_time"),
        F.max(F.struct("datetime", "sniffer_addr")).over(whole_bucket).alias("_last"),
    )
    # One row per (beacon, range): its first location, next to the last
    # location of the beacon's previous non-empty range.
    across = Window.partitionBy("adv_addr").orderBy("_b")
    firsts = (
        points.where(F.col("_prev_time").isNull())
        .select(
            "adv_addr",
            "datetime",
            "sniffer_addr",
            F.lag("_last").over(across).alias("_prev"),
        )
        .where(F.col("_prev").isNotNull())
    )
    rest = points.where(F.col("_prev_time").isNotNull()).select(
        "adv_addr",
        "datetime",
        "sniffer_addr",
        F.struct(F.col("_prev_time").alias("datetime"), F.col("_prev_in").alias("sniffer_addr")).alias("_prev"),
    )
    return firsts.unionByName(rest).select(
        "adv_addr",
        "datetime",
        F.col("_prev.datetime").alias("old_datetime"),
        F.col("_prev.sniffer_addr").alias("old_sniffer_addr"),
        F.col("sniffer_addr").alias("new_sniffer_addr"),
        (F.col("_prev.sniffer_addr") != F.col("sniffer_addr")).alias("changed"),
    )


def history_updates(history: DataFrame, bucket: str = "1 hour") -> DataFrame:
    """For every beacon, each later location next to the one before it (see ``with_previous_location``)."""
    return with_previous_location(history, bucket).drop("old_datetime")
