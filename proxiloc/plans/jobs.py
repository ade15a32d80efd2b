"""Batch jobs that write the history table and publish current locations.

``fan_out`` and ``backfill`` are what a pipeline calls. The ``(spark, data_dir)`` functions run the jobs over a
folder of tables in a fresh workspace under the session's shared checkpoint folder, and return what the sinks
hold afterwards.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from proxiloc.operators import decode, monitoring, scoring, store
from proxiloc.operators.history import repair_history
from proxiloc.sinks.current import CurrentLocations, CurrentTable
from proxiloc.sinks.history import append_history as write_history
from proxiloc.sinks.history import merge_history_files, read_history, write_dated
from proxiloc.sinks.workspace import new_workspace, written
from proxiloc.sources.tables import read_table


def fan_out(locations: DataFrame, history_path: str, current: CurrentLocations, batch_id: str) -> None:
    """Feed both sinks from one computed set of locations.

    They are appended to the history and offered to ``current`` as batch ``batch_id``. Replaying the same batch
    changes neither sink.
    """
    locations = locations.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        write_history(locations, history_path, batch_id)
        current.offer(locations, batch_id)
    finally:
        locations.unpersist()


def backfill(
    messages: DataFrame,
    history_path: str,
    current: CurrentLocations,
    rejects_path: str,
    batch_id: str,
    method: str = "mean",
) -> None:
    """Batch rerun of the main job over archived raw messages.

    Every accepted reading of a known device counts; nothing is late. The nearest sniffer per beacon and
    10-second window goes to the history and to ``current``. A rerun with the same ``batch_id`` replaces its
    rows, so each archive needs its own. Rejected payloads are written with their reason to ``rejects_path``.
    """
    scoring.check_method(method)
    spark = messages.sparkSession
    # Decoded once, for both outputs; raw bytes are kept for rejected rows only.
    classified = decode.classify_payloads(messages).withColumn("payload", F.when(F.col("reason").isNotNull(), F.col("payload")))
    classified = written(spark, classified, new_workspace(spark, "decoded_messages"))
    rejects = decode.rejected(classified).withColumn("batch", F.lit(batch_id))
    rejects.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch").parquet(rejects_path)
    fan_out(scoring.nearest_sniffer(decode.accepted(classified), method=method), history_path, current, batch_id)


# Jobs over a folder of tables ------------------------------------------------


def current_table(spark: SparkSession, data_dir: str, work: str) -> CurrentTable:
    """A table of current locations in folder ``work`` that starts as ``current_locations``."""
    return CurrentTable(spark, f"{work}/current").start(read_table(spark, data_dir, "current_locations"))


def append_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """History starting as ``location_history`` after appending the nearest-sniffer rows once."""
    history_path = f"{new_workspace(spark, 'append_history')}/history"
    write_history(read_table(spark, data_dir, "location_history"), history_path, "initial")
    locations = scoring.nearest_sniffer(read_table(spark, data_dir, "sniffer_readings"))
    write_history(locations, history_path, "nearest_sniffer")
    return read_history(spark, history_path)


def history_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """The history repaired from all archived messages, written as a new table by date, with what was done."""
    path = f"{new_workspace(spark, 'history_repair')}/history"
    archive = scoring.nearest_sniffer(decode.decode_readings(read_table(spark, data_dir, "beacon_messages")))
    write_dated(repair_history(archive, read_table(spark, data_dir, "location_history")), path)
    schema = "adv_addr STRING, sniffer_addr STRING, datetime TIMESTAMP, action STRING, date DATE"
    return spark.read.schema(schema).parquet(path).drop("date")


def history_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and files per date after merging a history table of many small files."""
    work = new_workspace(spark, "history_compaction")
    write_history(read_table(spark, data_dir, "location_history").repartition(16), f"{work}/appended", "initial")
    return merge_history_files(spark, f"{work}/appended", f"{work}/merged")


def correct_clocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """All decoded readings of ``beacon_messages`` with the clocks of their sniffers put right."""
    readings = decode.decode_readings(read_table(spark, data_dir, "beacon_messages"))
    return monitoring.correct_clocks(written(spark, readings, new_workspace(spark, "decoded_readings")))


def fan_out_sinks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nearest-sniffer rows fed once into both sinks; returns the appended rows."""
    work = new_workspace(spark, "fan_out_sinks")
    history_path = f"{work}/history"
    write_history(read_table(spark, data_dir, "location_history"), history_path, "initial")
    locations = scoring.nearest_sniffer(read_table(spark, data_dir, "sniffer_readings"))
    fan_out(locations, history_path, current_table(spark, data_dir, work), "nearest_sniffer")
    appended = read_history(spark, history_path, with_batch=True)
    return appended.where(F.col("batch") == "nearest_sniffer").select("adv_addr", "sniffer_addr", "datetime")


def beacon_location_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill over ``beacon_messages``; returns the history rows it wrote."""
    work = new_workspace(spark, "beacon_location_backfill")
    messages = read_table(spark, data_dir, "beacon_messages")
    backfill(messages, f"{work}/history", current_table(spark, data_dir, work), f"{work}/rejects", "backfill")
    return read_history(spark, f"{work}/history")


def _merged(spark: SparkSession, data_dir: str, name: str, merge: Callable[[DataFrame, DataFrame], DataFrame]) -> DataFrame:
    """The history merged into the current locations, written as a keyed table next to its unreadable values."""
    work = new_workspace(spark, name)
    current = read_table(spark, data_dir, "current_locations")
    store.current_store_problems(current).write.parquet(f"{work}/problems")
    return written(spark, merge(read_table(spark, data_dir, "location_history"), current), f"{work}/current")


def publish_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current locations after publishing the history's newest ones, with their expiry."""
    return _merged(spark, data_dir, "publish_current", store.publish_current)


def upsert_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current locations after upserting the history's newest ones, expiry ignored."""
    return _merged(spark, data_dir, "upsert_latest", store.upsert_latest)


def publish_current_external(spark: SparkSession, data_dir: str) -> DataFrame:
    """What publishing the history's newest locations does to each key of an outside service.

    The service holds ``current_locations``. Returns ``key, action, value, expire_at``, the last two as stored
    afterwards.
    """
    return store.publish_actions(read_table(spark, data_dir, "location_history"), read_table(spark, data_dir, "current_locations"))
