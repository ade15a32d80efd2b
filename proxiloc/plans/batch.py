"""Batch reports over a folder of tables, one function per report.

Each function takes a ``SparkSession`` and the folder holding the tables
(``beacon_messages``, ``sniffer_readings``, ``location_history``,
``current_locations``), reads them under their declared schemas and returns
the report as a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from proxiloc.operators import decode, history, monitoring, paths, places, readings, scoring, store
from proxiloc.sources.tables import read_table


def _messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "beacon_messages")


def _readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "sniffer_readings")


def _history(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "location_history")


def _store(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "current_locations")


def _known_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return readings.filter_devices(_readings(spark, data_dir))


# Raw messages -------------------------------------------------------------


def read_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw message feed under its declared schema, bytes untouched."""
    return _messages(spark, data_dir)


def payload_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every payload as UTF-8 text, never failing on invalid bytes."""
    return decode.payload_texts(_messages(spark, data_dir))


def coerce_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five reading fields of every payload holding a JSON object, leniently coerced."""
    return decode.coerce_fields(_messages(spark, data_dir))


def seconds_to_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payload epoch seconds next to the millisecond timestamp they give."""
    return decode.seconds_to_timestamps(_messages(spark, data_dir))


def decode_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed readings of every accepted message."""
    return decode.decode_readings(_messages(spark, data_dir))


def rejected_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every dropped message with its payload text and reason."""
    return decode.rejected_payloads(_messages(spark, data_dir))


def strict_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed readings, also rejecting invented RSSI or time values."""
    return decode.decode_readings(_messages(spark, data_dir), strict=True)


def strict_rejected_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages the strict decoder drops, the invented-value ones under their own reason."""
    return decode.rejected_payloads(_messages(spark, data_dir), strict=True)


def rejects_by_reason(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected message count per reason."""
    return decode.rejects_by_reason(_messages(spark, data_dir))


def rejects_by_reason_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected message count per reason under the strict decoder."""
    return decode.rejects_by_reason(_messages(spark, data_dir), strict=True)


def assign_event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decoded readings with event time and publish lag."""
    return decode.assign_event_time(decode.decode_readings(_messages(spark, data_dir)))


def late_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decoded messages of known devices that a live stream leaves out as late."""
    decoded = readings.filter_devices(decode.decode_readings(_messages(spark, data_dir)))
    return readings.late_messages(decoded)


# Readings ---------------------------------------------------------------


def filter_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings of known beacons heard by known sniffers."""
    return _known_readings(spark, data_dir)


def drop_late(spark: SparkSession, data_dir: str) -> DataFrame:
    """Known-device readings that arrive in time for their window."""
    return readings.drop_late(_known_readings(spark, data_dir))


def late_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Known-device readings published after their window closed."""
    return readings.late_readings(_known_readings(spark, data_dir))


def tumbling_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every reading with its 10-second window."""
    return readings.tumbling_windows(_readings(spark, data_dir))


def window_stamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every reading with the last millisecond of its window."""
    return readings.stamp_windows(_readings(spark, data_dir))


def group_by_beacon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings and distinct sniffers per beacon and window."""
    return scoring.group_by_beacon(_known_readings(spark, data_dir))


def samples_by_sniffer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Signal samples per beacon, sniffer and window."""
    return scoring.samples_by_sniffer(_known_readings(spark, data_dir))


def sorted_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ascending signal samples per beacon, sniffer and window."""
    return scoring.sorted_samples(_known_readings(spark, data_dir))


def mean_rssi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean-RSSI score per beacon, sniffer and window."""
    return scoring.sniffer_scores(_known_readings(spark, data_dir), "mean")


def median_rssi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact median RSSI per beacon, sniffer and window."""
    return scoring.sniffer_scores(_known_readings(spark, data_dir), "median")


def median_rssi_as_written(spark: SparkSession, data_dir: str) -> DataFrame:
    """The original scorer's median per beacon, sniffer and window."""
    return scoring.sniffer_scores(_known_readings(spark, data_dir), "median_as_written")


def strongest_sniffer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top mean-scored sniffer per beacon and window, with its score."""
    scores = scoring.sniffer_scores(_known_readings(spark, data_dir), "mean")
    return scoring.strongest_sniffer(scores)


def nearest_sniffer(spark: SparkSession, data_dir: str) -> DataFrame:
    """The flagship: nearest sniffer per beacon and 10-second window by mean RSSI."""
    return scoring.nearest_sniffer(_readings(spark, data_dir), method="mean")


def nearest_sniffer_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nearest sniffer per beacon and 10-second window by exact median RSSI."""
    return scoring.nearest_sniffer(_readings(spark, data_dir), method="median")


def nearest_sniffer_as_written_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nearest sniffer under the original median scorer."""
    return scoring.nearest_sniffer_as_written_median(_readings(spark, data_dir))


def nearest_sniffer_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nearest sniffer per beacon and UTC day by mean RSSI."""
    return scoring.nearest_sniffer(_readings(spark, data_dir), method="mean", size="1 day")


def method_disagreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Beacon windows where the mean and the median name different sniffers."""
    return scoring.method_disagreement(_readings(spark, data_dir))


def sniffer_clock_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish lag of every sniffer's readings per hour, to find fast and slow clocks."""
    return monitoring.sniffer_clock_skew(_readings(spark, data_dir))


def nearest_sniffer_margin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nearest sniffer per beacon and 10-second window with its lead over the runner-up."""
    return monitoring.nearest_sniffer_margin(_readings(spark, data_dir))


# History ------------------------------------------------------------------


def history_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """History rows with their UTC partition date."""
    return history.history_rows(_history(spark, data_dir))


def timestamp_to_seconds(spark: SparkSession, data_dir: str) -> DataFrame:
    """History rows with fractional epoch seconds."""
    return history.with_seconds(_history(spark, data_dir))


def encode_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """History rows with the JSON text the store holds."""
    return history.encode_locations(_history(spark, data_dir))


def current_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """History rows keyed by beacon for the serving store."""
    return history.current_pairs(_history(spark, data_dir))


def history_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct history rows with their copy count."""
    return history.history_dedup(_history(spark, data_dir))


def history_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Beacon windows the history gives two or more sniffers."""
    return history.history_conflicts(_history(spark, data_dir))


def history_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Change feed over the history, one row per later location of each beacon."""
    return history.history_updates(_history(spark, data_dir))


def current_from_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each beacon's newest location from the full history."""
    return history.current_from_history(_history(spark, data_dir))


# Current-location store -----------------------------------------------------


def decode_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored current locations read back into typed rows."""
    return store.decode_locations(_store(spark, data_dir))


def current_store_problems(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored values that cannot be read, with the reason."""
    return store.current_store_problems(_store(spark, data_dir))


def store_value_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored current locations whose value names another beacon than the key."""
    return store.store_value_conflicts(_store(spark, data_dir))


def lookup_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored location of each history beacon, classified against its newest time."""
    return store.lookup_current(_history(spark, data_dir), _store(spark, data_dir))


def upsert_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The store after merging the history's newest locations, expiry ignored."""
    return store.upsert_latest(_history(spark, data_dir), _store(spark, data_dir))


def location_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replacements the upsert of the history's newest locations makes."""
    return store.location_updates(_history(spark, data_dir), _store(spark, data_dir))


def expire_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store rows still live at the latest stored time."""
    return store.expire_current(_store(spark, data_dir))


# Places and movement --------------------------------------------------------


def location_dwell(spark: SparkSession, data_dir: str) -> DataFrame:
    """How long each beacon stayed at a sniffer."""
    return places.location_dwell(_history(spark, data_dir))


def sniffer_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each sniffer heard and won per hour, to find dead or misplaced ones."""
    return places.sniffer_coverage(_readings(spark, data_dir))


def sniffer_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many beacons were at each sniffer per hour."""
    return places.sniffer_occupancy(_history(spark, data_dir))


def movement_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Moves between sniffers per hour."""
    return places.movement_flows(_history(spark, data_dir))


def shared_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Addresses that several beacons share, such as factory defaults."""
    return places.shared_addresses(_readings(spark, data_dir), _history(spark, data_dir))


def beacon_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """How long each pair of beacons was together, per UTC day."""
    return places.beacon_contacts(_history(spark, data_dir))


def beacon_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each beacon's most plausible path over its windows, which noise does not make jump."""
    return paths.beacon_paths(mean_rssi(spark, data_dir))
