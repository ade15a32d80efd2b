"""Where current locations are published: a table, or an outside key-value service.

Both take locations batch by batch through ``offer`` and keep each beacon's newest under the rules of
:func:`proxiloc.operators.store.publish_current`. Neither the order of batches nor a repeated one changes what
they end up with, so several jobs may write to one of them at the same time.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import Protocol

import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from proxiloc.constants import CURRENT_TTL_MS
from proxiloc.operators.history import latest_per_beacon
from proxiloc.operators.store import current_store_problems, publish_changes, publish_current
from proxiloc.sources.tables import LOCATIONS_SCHEMA, STORE_SCHEMA


class CurrentLocations(Protocol):
    """What a job needs of the place it publishes current locations to."""

    def offer(self, locations: DataFrame, batch_id: str) -> None: ...


class CurrentTable:
    """Current locations as two plain Parquet tables under ``path``.

    ``initial`` holds the rows it started with, and ``newest`` each batch's newest location per beacon, in a
    partition named by the batch. :meth:`rows` merges them by one aggregation per beacon. When many batches have
    gathered, start a new table from the rows of the old one.
    """

    def __init__(self, spark: SparkSession, path: str, ttl_ms: int | None = CURRENT_TTL_MS):
        self.spark, self.path, self.ttl_ms = spark, path.rstrip("/"), ttl_ms

    def start(self, rows: DataFrame) -> CurrentTable:
        """Begin with ``rows`` (key, value, expire_at), unless the table exists already.

        Stored values that can't be read are reported in the table ``problems``: published ones always can.
        """
        rows.select("key", "value", "expire_at").write.mode("ignore").parquet(f"{self.path}/initial")
        current_store_problems(self._initial()).write.mode("ignore").parquet(f"{self.path}/problems")
        empty = self.spark.createDataFrame([], f"{LOCATIONS_SCHEMA}, batch STRING")
        empty.write.mode("ignore").partitionBy("batch").parquet(f"{self.path}/newest")
        return self

    def offer(self, locations: DataFrame, batch_id: str) -> None:
        """Append the newest location per beacon; offering the same batch again replaces its rows."""
        newest = latest_per_beacon(locations).withColumn("batch", F.lit(batch_id))
        newest.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch").parquet(f"{self.path}/newest")

    def rows(self, without: str | None = None, keys: DataFrame | None = None) -> DataFrame:
        """The current rows (key, value, expire_at).

        ``without`` leaves out what the batch of that name offered, and ``keys`` all keys but its own (``key``).
        """
        newest = self.spark.read.schema(f"{LOCATIONS_SCHEMA}, batch STRING").parquet(f"{self.path}/newest")
        initial = self._initial()
        if without is not None:
            newest = newest.where(F.col("batch") != without)
        if keys is not None:
            newest = newest.join(keys.select(F.col("key").alias("adv_addr")), "adv_addr", "left_semi")
            initial = initial.join(keys, "key", "left_semi")
        return publish_current(newest, initial, self.ttl_ms)

    def problems(self) -> DataFrame:
        """The stored values that can't be read, with the reason."""
        return self.spark.read.schema("key STRING, value STRING, reason STRING").parquet(f"{self.path}/problems")

    def _initial(self) -> DataFrame:
        return self.spark.read.schema(STORE_SCHEMA).parquet(f"{self.path}/initial")


class KeyValueClient(Protocol):
    """A connection to a key-value service; expiries are epoch milliseconds, None for never."""

    def get_many(self, keys: list[str]) -> dict[str, tuple[str, int | None]]: ...

    def set_many(self, rows: list[tuple[str, str, int | None]]) -> None: ...

    def close(self) -> None: ...


class KeyValueService:
    """Current locations in an outside key-value service.

    ``connect`` opens a client; each task opens one and closes it. Stored values are fetched and written in
    batches, while Spark decides which locations win. With ``problems_path``, stored values that can't be read
    are reported there, by batch.
    """

    def __init__(self, connect: Callable[[], KeyValueClient], ttl_ms: int | None = CURRENT_TTL_MS, problems_path: str | None = None):
        self.connect, self.ttl_ms, self.problems_path = connect, ttl_ms, problems_path

    def offer(self, locations: DataFrame, batch_id: str) -> None:
        """Write each beacon's newest location unless the service holds one as new, or an unreadable value."""
        newest = latest_per_beacon(locations).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            stored = self.stored(newest.select(F.col("adv_addr").alias("key")))
            if self.problems_path:
                problems = current_store_problems(stored).withColumn("batch", F.lit(batch_id))
                problems.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch").parquet(self.problems_path)
            self._write(publish_changes(newest, stored, self.ttl_ms))
        finally:
            newest.unpersist()

    def stored(self, keys: DataFrame) -> DataFrame:
        """The rows (key, value, expire_at) that the service holds for ``keys`` (column ``key``)."""
        connect = self.connect

        def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            client = connect()
            try:
                for batch in batches:
                    rows = [(key, *row) for key, row in client.get_many(batch["key"].to_pylist()).items()]
                    columns = list(zip(*rows, strict=True)) or [(), (), ()]
                    types = (pa.string(), pa.string(), pa.int64())
                    yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(columns, types, strict=True)], ["key", "value", "expire_at"])
            finally:
                client.close()

        return keys.mapInArrow(fetch, STORE_SCHEMA)

    def _write(self, rows: DataFrame) -> None:
        connect = self.connect

        def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            client = connect()
            try:
                for batch in batches:
                    client.set_many([tuple(row.values()) for row in batch.to_pylist()])
                    yield batch.slice(0, 0)
            finally:
                client.close()

        rows.select("key", "value", "expire_at").mapInArrow(send, STORE_SCHEMA).write.format("noop").mode("overwrite").save()
