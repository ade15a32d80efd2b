"""Streaming jobs replayed over a folder of tables, to the end of their input.

Each function streams a table of ``data_dir`` through its job in a fresh workspace under the session's shared
checkpoint folder: the data is consumed with an ``availableNow`` trigger, then the end of the input is marked,
which closes what is still open. The function returns what the job's sinks hold. As the table is finite, jobs
wait for late rows until it ends.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from proxiloc.plans.jobs import current_table
from proxiloc.sinks.current import CurrentTable
from proxiloc.sinks.history import read_history
from proxiloc.sinks.workspace import new_workspace
from proxiloc.sources.tables import LOCATIONS_SCHEMA, MESSAGES_SCHEMA, read_table_stream
from proxiloc.streaming import jobs
from proxiloc.streaming.runner import UNTIL_END, await_all, ensure_folder, write_end_marker

UPDATES_SCHEMA = "adv_addr STRING, datetime TIMESTAMP, old_sniffer_addr STRING, new_sniffer_addr STRING, batch STRING"
VISITS_SCHEMA = (
    "adv_addr STRING, arrived_at TIMESTAMP, last_seen TIMESTAMP, silent_at TIMESTAMP, "
    "first_sniffer_addr STRING, last_sniffer_addr STRING, n_windows BIGINT"
)


def run_to_end(spark: SparkSession, checkpoint: str, start: Callable[[bool], Iterable[StreamingQuery]]) -> None:
    """Run the job that ``start(closing)`` starts over all its input, then mark the end and close it."""
    await_all(*start(False))
    write_end_marker(spark, checkpoint)
    await_all(*start(True))


def read_payloads_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """``beacon_messages`` ingested as a stream into Parquet, read back."""
    work = new_workspace(spark, "read_payloads_stream")
    messages = read_table_stream(spark, data_dir, "beacon_messages")
    writer = messages.writeStream.format("parquet").option("checkpointLocation", f"{work}/checkpoint").option("path", f"{work}/messages")
    await_all(writer.trigger(availableNow=True).start())
    return spark.read.schema(MESSAGES_SCHEMA).parquet(f"{work}/messages")


def archive_messages_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """``beacon_messages`` archived as a stream, each message once; returns the archive."""
    work = new_workspace(spark, "archive_messages_stream")
    messages = read_table_stream(spark, data_dir, "beacon_messages")
    await_all(jobs.start_archive_stream(messages, f"{work}/archive", f"{work}/checkpoint", UNTIL_END, available_now=True))
    archive = spark.read.schema(f"{MESSAGES_SCHEMA}, date DATE").parquet(f"{work}/archive")
    return archive.select("message_id", "publish_ts", "payload")


def _nearest_stream(spark: SparkSession, data_dir: str, method: str) -> DataFrame:
    work = new_workspace(spark, f"nearest_sniffer_stream_{method}")
    readings = read_table_stream(spark, data_dir, "sniffer_readings")

    def start(closing: bool) -> list[StreamingQuery]:
        return [jobs.start_nearest_sniffer_stream(readings, f"{work}/locations", f"{work}/checkpoint", method, disorder=UNTIL_END, available_now=True, closing=closing)]

    run_to_end(spark, f"{work}/checkpoint", start)
    return spark.read.schema(LOCATIONS_SCHEMA).parquet(f"{work}/locations")


def nearest_sniffer_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """``sniffer_readings`` streamed to nearest sniffers by mean, windows closing by publish time."""
    return _nearest_stream(spark, data_dir, "mean")


def nearest_sniffer_stream_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """``sniffer_readings`` streamed to nearest sniffers by exact median."""
    return _nearest_stream(spark, data_dir, "median")


def nearest_sniffer_event_watermark(spark: SparkSession, data_dir: str) -> DataFrame:
    """``sniffer_readings`` streamed with an event-time watermark, closed at the end of input."""
    work = new_workspace(spark, "nearest_sniffer_event_watermark")
    readings = read_table_stream(spark, data_dir, "sniffer_readings")

    def start(closing: bool) -> list[StreamingQuery]:
        return [jobs.start_event_time_stream(readings, f"{work}/locations", f"{work}/checkpoint", available_now=True, closing=closing)]

    run_to_end(spark, f"{work}/checkpoint", start)
    return spark.read.schema(LOCATIONS_SCHEMA).parquet(f"{work}/locations")


def _main_job(spark: SparkSession, data_dir: str, name: str) -> tuple[str, CurrentTable]:
    """The main job over ``beacon_messages``: the path of its history, which starts empty, and its current locations."""
    work = new_workspace(spark, name)
    current = current_table(spark, data_dir, work)
    messages = read_table_stream(spark, data_dir, "beacon_messages")

    def start(closing: bool) -> list[StreamingQuery]:
        return jobs.start_beacon_location_stream(
            messages, f"{work}/history", current, f"{work}/rejects", f"{work}/checkpoint", disorder=UNTIL_END, available_now=True, closing=closing
        )

    run_to_end(spark, f"{work}/checkpoint", start)
    ensure_folder(spark, f"{work}/history")  # nothing was written if no reading counted
    return f"{work}/history", current


def beacon_location_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main job over ``beacon_messages`` as a stream; returns the history rows it wrote."""
    return read_history(spark, _main_job(spark, data_dir, "beacon_location_stream")[0])


def beacon_location_external_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main job over ``beacon_messages`` as a stream; returns the current locations it published.

    They start as ``current_locations``. Here a table takes the place of the outside service, which a caller of
    the job names by a client of their own.
    """
    return _main_job(spark, data_dir, "beacon_location_external_stream")[1].rows()


def _current_stream(spark: SparkSession, data_dir: str, name: str, updates: bool) -> tuple[str, CurrentTable]:
    work = new_workspace(spark, name)
    current = current_table(spark, data_dir, work)
    history = read_table_stream(spark, data_dir, "location_history")
    updates_path = f"{work}/updates" if updates else None
    await_all(jobs.start_current_location_stream(history, current, f"{work}/checkpoint", updates_path, available_now=True))
    return f"{work}/updates", current


def current_location_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """``location_history`` streamed into current locations that start as ``current_locations``."""
    return _current_stream(spark, data_dir, "current_location_stream", updates=False)[1].rows()


def location_updates_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Change feed of the streamed history: one row per replaced current location."""
    updates_path, _ = _current_stream(spark, data_dir, "location_updates_stream", updates=True)
    ensure_folder(spark, updates_path)
    return spark.read.schema(UPDATES_SCHEMA).parquet(updates_path)


def beacon_visits_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every visit of a beacon in ``location_history``, read as a stream."""
    work = new_workspace(spark, "beacon_visits_stream")
    history = read_table_stream(spark, data_dir, "location_history")

    def start(closing: bool) -> list[StreamingQuery]:
        return [jobs.start_beacon_visits_stream(history, f"{work}/visits", f"{work}/checkpoint", UNTIL_END, available_now=True, closing=closing)]

    run_to_end(spark, f"{work}/checkpoint", start)
    return spark.read.schema(VISITS_SCHEMA).parquet(f"{work}/visits")
