"""Long-running streaming jobs: stateful operators and exactly-once sinks.

Each ``start_*`` function takes its source as a streaming DataFrame, its sinks and a checkpoint folder, and
returns the started queries. Restarting with the same checkpoint resumes where the last committed micro-batch
ended; the sinks are idempotent per micro-batch, so a batch replayed after a failure neither loses nor repeats
history rows or published locations. ``closing`` starts a job once more after the end of its input was marked.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from proxiloc.constants import DISORDER, LATENESS_DELAY, WINDOW
from proxiloc.functions.windows import utc_date
from proxiloc.operators import decode
from proxiloc.operators.store import location_updates
from proxiloc.sinks.current import CurrentLocations, CurrentTable
from proxiloc.sinks.history import append_history
from proxiloc.streaming.nearest import nearest_sniffer_by_event_time, nearest_sniffer_by_publish_time
from proxiloc.streaming.runner import end_of_input
from proxiloc.streaming.visits import beacon_visits


def _trigger(writer, available_now: bool, interval: str | None):
    if available_now:
        return writer.trigger(availableNow=True)
    if interval:
        return writer.trigger(processingTime=interval)
    return writer


def _to_table(stream: DataFrame, path: str, checkpoint: str, *partitions: str):
    writer = stream.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint).option("path", path)
    return writer.partitionBy(*partitions) if partitions else writer


def _writer(batch: DataFrame, epoch_id: int) -> str:
    """A name for one micro-batch of one streaming query, the same when it is replayed.

    The query's id is kept in its checkpoint, so jobs that share a sink never share names.
    """
    return f"{batch.sparkSession.sparkContext.getLocalProperty('sql.streaming.queryId')}-{epoch_id}"


def start_nearest_sniffer_stream(
    readings: DataFrame,
    output_path: str,
    checkpoint: str,
    method: str = "mean",
    size: str = WINDOW,
    delay: str = LATENESS_DELAY,
    disorder: str = DISORDER,
    available_now: bool = False,
    interval: str | None = None,
    closing: bool = False,
) -> StreamingQuery:
    """Stream ``readings`` to nearest-sniffer rows appended to ``output_path``, windows closing by publish time."""
    end = end_of_input(readings.sparkSession, checkpoint, closing)
    clock = readings.select(F.col("publish_ts").alias("clock")).unionByName(end)
    located = nearest_sniffer_by_publish_time(readings, clock, method, size, delay, disorder)
    return _trigger(_to_table(located, output_path, f"{checkpoint.rstrip('/')}/query"), available_now, interval).start()


def start_event_time_stream(
    readings: DataFrame,
    output_path: str,
    checkpoint: str,
    method: str = "mean",
    size: str = WINDOW,
    delay: str = LATENESS_DELAY,
    available_now: bool = False,
    interval: str | None = None,
    closing: bool = False,
    max_clock_lead: str | None = None,
) -> StreamingQuery:
    """Stream ``readings`` to nearest-sniffer rows, windows closing by the times of the readings."""
    end = end_of_input(readings.sparkSession, checkpoint, closing)
    located = nearest_sniffer_by_event_time(readings, end, method, size, delay, max_clock_lead=max_clock_lead)
    return _trigger(_to_table(located, output_path, f"{checkpoint.rstrip('/')}/query"), available_now, interval).start()


def start_beacon_location_stream(
    messages: DataFrame,
    history_path: str,
    current: CurrentLocations,
    rejects_path: str,
    checkpoint: str,
    method: str = "mean",
    size: str = WINDOW,
    delay: str = LATENESS_DELAY,
    disorder: str = DISORDER,
    available_now: bool = False,
    interval: str | None = None,
    closing: bool = False,
) -> list[StreamingQuery]:
    """The main job: raw ``messages`` to history rows and published current locations.

    ``messages`` is a stream of ``message_id, publish_ts, payload``. Messages are decoded (rejects go to
    ``rejects_path`` with their reason, never stopping the job), filtered to known devices, scored per beacon and
    window with publish-time lateness, and every closed window is computed once and fed to both sinks.
    ``current`` is a :class:`~proxiloc.sinks.current.CurrentTable`, or a
    :class:`~proxiloc.sinks.current.KeyValueService` with a client for an outside service.
    """
    root = checkpoint.rstrip("/")
    clock = messages.select(F.col("publish_ts").alias("clock")).unionByName(end_of_input(messages.sparkSession, root, closing))
    located = nearest_sniffer_by_publish_time(decode.decode_readings(messages), clock, method, size, delay, disorder)

    def feed_sinks(batch: DataFrame, epoch_id: int) -> None:
        batch = batch.persist()
        try:
            if not batch.isEmpty():
                append_history(batch, history_path, _writer(batch, epoch_id))
                current.offer(batch, _writer(batch, epoch_id))
        finally:
            batch.unpersist()

    main = located.writeStream.foreachBatch(feed_sinks).option("checkpointLocation", f"{root}/main")
    rejects = _to_table(decode.rejected_payloads(messages), rejects_path, f"{root}/rejects")
    return [_trigger(main, available_now, interval).start(), _trigger(rejects, available_now, interval).start()]


def start_current_location_stream(
    locations: DataFrame,
    current: CurrentTable,
    checkpoint: str,
    updates_path: str | None = None,
    available_now: bool = False,
    interval: str | None = None,
) -> StreamingQuery:
    """Publish ``locations`` that arrive as a stream, such as appended history rows, to ``current``.

    With ``updates_path``, every replacement of an older location is written to a change feed there, in a
    partition for each micro-batch.
    """

    def publish(batch: DataFrame, epoch_id: int) -> None:
        batch = batch.persist()
        try:
            if batch.isEmpty():
                return
            name = _writer(batch, epoch_id)
            if updates_path is not None:
                before = current.rows(without=name, keys=batch.select(F.col("adv_addr").alias("key")))
                updates = location_updates(batch, before).withColumn("batch", F.lit(name))
                updates.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch").parquet(updates_path)
            current.offer(batch, name)
        finally:
            batch.unpersist()

    writer = locations.writeStream.foreachBatch(publish).option("checkpointLocation", f"{checkpoint.rstrip('/')}/query")
    return _trigger(writer, available_now, interval).start()


def start_beacon_visits_stream(
    locations: DataFrame,
    output_path: str,
    checkpoint: str,
    wait: str = "1 hour",
    available_now: bool = False,
    interval: str | None = None,
    closing: bool = False,
) -> StreamingQuery:
    """Append every visit of a beacon to ``output_path`` once it has gone silent (see :func:`beacon_visits`)."""
    visits = beacon_visits(locations, end_of_input(locations.sparkSession, checkpoint, closing), wait=wait)
    return _trigger(_to_table(visits, output_path, f"{checkpoint.rstrip('/')}/query"), available_now, interval).start()


def start_archive_stream(
    messages: DataFrame,
    archive_path: str,
    checkpoint: str,
    remember: str = "7 days",
    available_now: bool = False,
    interval: str | None = None,
) -> StreamingQuery:
    """Archive raw ``messages``, each once, in a table partitioned by the UTC date of publication.

    A queue may deliver a message again. Copies are known by their ``message_id`` for the time ``remember``
    after the first delivery. No message is left out for being old, and none for having a payload like another's.
    """
    arrived = messages.withColumn("arrived_at", F.current_timestamp()).withWatermark("arrived_at", remember)
    once = arrived.dropDuplicatesWithinWatermark(["message_id"]).drop("arrived_at")
    dated = once.withColumn("date", utc_date(F.col("publish_ts")))
    return _trigger(_to_table(dated, archive_path, f"{checkpoint.rstrip('/')}/query", "date"), available_now, interval).start()
