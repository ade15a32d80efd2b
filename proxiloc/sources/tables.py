"""Declared schemas of the tables and readers for batch and streaming use.

Nothing is inferred: every table is read with the schema declared here, so a
stream and a backfill see exactly the same columns and types.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Raw queue messages: one JSON reading per payload.
MESSAGES_SCHEMA = "message_id STRING, publish_ts TIMESTAMP, payload BINARY"

# Readings already decoded by an earlier loader.
READINGS_SCHEMA = (
    "rssi INT, adv_addr STRING, adv_constructor STRING, sniffer_addr STRING, "
    "datetime TIMESTAMP, publish_ts TIMESTAMP"
)

# Appended nearest-sniffer results.
LOCATIONS_SCHEMA = "adv_addr STRING, sniffer_addr STRING, datetime TIMESTAMP"

# Export of the keyed current-location store.
STORE_SCHEMA = "key STRING, value STRING, expire_at BIGINT"

SCHEMAS = {
    "beacon_messages": MESSAGES_SCHEMA,
    "sniffer_readings": READINGS_SCHEMA,
    "location_history": LOCATIONS_SCHEMA,
    "current_locations": STORE_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    """Path of table ``name`` (one Parquet file or folder) under ``data_dir``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``data_dir`` in batch, under its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_table_stream(
    spark: SparkSession, data_dir: str, name: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Read table ``name`` from ``data_dir`` as a stream, under its declared schema.

    A table stored as one Parquet file is streamed by watching its folder with
    a file-name filter; a table stored as a folder of files is streamed file by
    file in modification order.
    """
    path = table_path(data_dir, name)
    return read_parquet_stream(spark, path, SCHEMAS[name], max_files_per_trigger)


def read_parquet_stream(
    spark: SparkSession, path: str, schema: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Stream Parquet files at ``path`` (a folder, or a single file) under ``schema``."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    if _is_single_file(spark, path):
        folder, file_name = path.rstrip("/").rsplit("/", 1)
        return reader.option("pathGlobFilter", file_name).parquet(folder)
    return reader.parquet(path)


def _is_single_file(spark: SparkSession, path: str) -> bool:
    if "://" not in path:
        return os.path.isfile(path)
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.getFileStatus(hpath).isFile()


def read_payloads(spark: SparkSession, path: str, stream: bool = False) -> DataFrame:
    """Ingest the raw message feed at ``path`` under the declared message schema.

    ``stream=True`` gives a streaming DataFrame (live ingestion), otherwise a
    batch DataFrame (backfill). Payload bytes are passed through unchanged.
    """
    if stream:
        return read_parquet_stream(spark, path, MESSAGES_SCHEMA)
    return spark.read.schema(MESSAGES_SCHEMA).parquet(path)


def as_messages(
    rows: DataFrame, payload: str = "value", publish_ts: str | None = "timestamp", message_id: str | None = None
) -> DataFrame:
    """Rows of any source, such as a message queue or text files, in the declared message schema.

    The arguments name the columns that hold the payload (text or bytes), the publish time and the id. Without
    an id, a queue's ``topic``, ``partition`` and ``offset`` make one where present; what is missing stays NULL.
    A source read as a stream stays one: ``as_messages(spark.readStream.format(...).load())``.
    """
    place = [name for name in ("topic", "partition", "offset") if name in rows.columns]
    made = F.concat_ws("-", *[F.col(name).cast("string") for name in place]) if place else F.lit(None)
    known = publish_ts is not None and publish_ts in rows.columns
    return rows.select(
        (made if message_id is None else F.col(message_id)).cast("string").alias("message_id"),
        (F.col(publish_ts) if known else F.lit(None)).cast("timestamp").alias("publish_ts"),
        F.col(payload).cast("binary").alias("payload"),
    )
