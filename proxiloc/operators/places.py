"""Reports on places and movement: stays, receiver coverage, occupancy, flows, contacts and shared addresses."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from proxiloc.constants import WINDOW
from proxiloc.functions.windows import interval_micros, utc_date, window_number, window_start
from proxiloc.operators.history import with_previous_location
from proxiloc.operators.readings import filter_devices
from proxiloc.operators.scoring import nearest_sniffer

HOUR = "1 hour"


def _placed(locations: DataFrame, size: str) -> DataFrame:
    """Distinct ``adv_addr``, ``sniffer_addr`` and number ``w`` of the epoch-aligned window."""
    number = window_number(F.col("datetime"), size)
    return locations.select("adv_addr", "sniffer_addr", number.alias("w")).distinct()


def location_dwell(locations: DataFrame, size: str = WINDOW) -> DataFrame:
    """Every unbroken run of windows in which a beacon was at one sniffer, with its length.

    Runs are first built within hours, so that a busy beacon's windows are never sorted in one task, and
    then joined where one ends as the next begins.
    """
    size_us = interval_micros(size)
    hour = F.floor(F.col("w") / F.lit(interval_micros(HOUR) // size_us))
    placed = _placed(locations, size).withColumn("hour", hour)
    keys = ["adv_addr", "sniffer_addr"]
    run = F.col("w") - F.row_number().over(Window.partitionBy(*keys, "hour").orderBy("w"))
    pieces = placed.withColumn("run", run).groupBy(*keys, "hour", "run").agg(F.min("w").alias("first"), F.max("w").alias("last"))
    order = Window.partitionBy(*keys).orderBy("first")
    begins = F.coalesce(F.lag("last").over(order) + 1 != F.col("first"), F.lit(True)).cast("long")
    stays = pieces.withColumn("begins", begins).withColumn("stay", F.sum("begins").over(order))
    ends = stays.groupBy(*keys, "stay").agg(F.min("first").alias("first"), F.max("last").alias("last"))
    at = lambda w: F.timestamp_micros(w * F.lit(size_us))
    return ends.select(*keys, at(F.col("first")).alias("stay_start"), at(F.col("last") + 1).alias("stay_end"), (F.col("last") - F.col("first") + 1).alias("n_windows"))


def _hour(time: Column) -> Column:
    return window_start(time, HOUR)


def sniffer_coverage(readings: DataFrame) -> DataFrame:
    """Beacons heard and windows won per sniffer and hour, with zeros for hours in which others heard something."""
    known = filter_devices(readings).withColumn("hour", _hour(F.col("datetime")))
    heard = known.groupBy("sniffer_addr", "hour").agg(F.countDistinct("adv_addr").alias("beacons_heard"))
    won = nearest_sniffer(readings).groupBy("sniffer_addr", _hour(F.col("datetime")).alias("hour")).agg(F.count("*").alias("windows_won"))
    hours = heard.agg(F.collect_set("hour").alias("hours"))
    grid = heard.select("sniffer_addr").distinct().crossJoin(hours).select("sniffer_addr", F.explode("hours").alias("hour"))
    both = grid.join(heard, ["sniffer_addr", "hour"], "left").join(won, ["sniffer_addr", "hour"], "left")
    return both.select("sniffer_addr", "hour", *(F.coalesce(x, F.lit(0)).cast("long").alias(x) for x in ("beacons_heard", "windows_won")))


def sniffer_occupancy(locations: DataFrame, size: str = WINDOW) -> DataFrame:
    """Per sniffer and hour: the beacons located there, the most in any one window, and the first such window."""
    size_us = interval_micros(size)
    placed = _placed(locations, size).withColumn("start", F.timestamp_micros(F.col("w") * F.lit(size_us)))
    placed = placed.withColumn("hour", _hour(F.col("start")))
    keys = ["sniffer_addr", "hour"]
    full = placed.groupBy(*keys, "w", "start").agg(F.count("*").alias("n"))
    peaks = full.groupBy(*keys).agg(F.max(F.struct("n", -F.col("w"), "start")).alias("peak"))
    beacons = placed.groupBy(*keys).agg(F.countDistinct("adv_addr").alias("beacons"))
    return beacons.join(peaks, keys).select(*keys, "beacons", F.col("peak.n").alias("peak_beacons"), F.col("peak.start").alias("peak_start"))


def movement_flows(locations: DataFrame) -> DataFrame:
    """Moves between sniffers per hour of arrival: how many, by how many beacons, and the median time taken."""
    moves = with_previous_location(locations).where("changed")
    seconds = (F.unix_micros("datetime") - F.unix_micros("old_datetime")) / F.lit(1e6)
    keys = [F.col("old_sniffer_addr").alias("from_sniffer_addr"), F.col("new_sniffer_addr").alias("to_sniffer_addr"), _hour(F.col("datetime")).alias("hour")]
    return moves.groupBy(*keys).agg(F.count("*").alias("moves"), F.countDistinct("adv_addr").alias("beacons"), F.median(seconds).alias("median_seconds"))


def shared_addresses(readings: DataFrame, locations: DataFrame, size: str = HOUR, times: float = 3.0) -> DataFrame:
    """Beacon addresses heard by far more sniffers within an hour than one tag can reach.

    ``sniffers_heard_by`` is the mean number of sniffers that hear the address in an hour; it is reported
    where it exceeds ``times`` the median over all addresses, which is given as ``typical``. ``places`` is the
    mean number of sniffers that ``locations`` places the address at in an hour, NULL if it is never placed.
    """
    placed = _placed(filter_devices(readings), size)
    at_once = placed.groupBy("adv_addr", "w").agg(F.count("*").alias("n"))
    beacons = at_once.groupBy("adv_addr").agg(F.count("*").alias("n_hours"), F.avg("n").alias("sniffers_heard_by"), F.max("n").alias("most_in_an_hour"))
    typical = beacons.agg(F.percentile_approx("sniffers_heard_by", 0.5, 10_000).alias("typical"))
    shared = beacons.crossJoin(F.broadcast(typical)).where(F.col("sniffers_heard_by") > F.lit(times) * F.col("typical"))
    located = _placed(locations, size).groupBy("adv_addr", "w").agg(F.count("*").alias("n"))
    return shared.join(located.groupBy("adv_addr").agg(F.avg("n").alias("places")), "adv_addr", "left")


def beacon_contacts(locations: DataFrame, size: str = WINDOW) -> DataFrame:
    """How long each pair of beacons was together per UTC day: at the same sniffer in the same window.

    ``seconds_together`` counts each window once, also where the two meet at several sniffers.
    ``longest_seconds`` is the longest run of adjacent windows within the day, wherever they were. Beacons meet
    by sniffer and window, so the work follows the number of meetings, not of pairs.
    """
    size_us = interval_micros(size)
    placed = _placed(locations, size)
    others = placed.toDF("other", "sniffer_addr", "w")
    met = placed.join(others, ["sniffer_addr", "w"]).where(F.col("adv_addr") < F.col("other"))
    together = met.select(F.col("adv_addr").alias("adv_addr_a"), F.col("other").alias("adv_addr_b"), "w").distinct()
    pair = ["adv_addr_a", "adv_addr_b", "day"]
    together = together.withColumn("day", utc_date(F.timestamp_micros(F.col("w") * F.lit(size_us))))
    run = F.col("w") - F.row_number().over(Window.partitionBy(*pair).orderBy("w"))
    runs = together.withColumn("run", run).groupBy(*pair, "run").agg(F.count("*").alias("n"))
    seconds = lambda n: (n * F.lit(size_us) / F.lit(1_000_000)).cast("long")
    return runs.groupBy(*pair).agg(seconds(F.sum("n")).alias("seconds_together"), seconds(F.max("n")).alias("longest_seconds"))
