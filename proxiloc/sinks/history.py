"""The append-only location history table.

Rows are stored as Parquet partitioned by UTC ``date`` and by ``batch``, the
id of the write that appended them. A write replaces only its own
``(date, batch)`` partitions (dynamic partition overwrite), so replaying a
batch after a failure rewrites its rows instead of adding copies, while rows
of other batches are never touched.

Many appends leave many small files. :func:`merge_history_files` writes the same
rows to a new table with few files per date.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from proxiloc.functions.windows import utc_date

HISTORY_TABLE_SCHEMA = "adv_addr STRING, sniffer_addr STRING, datetime TIMESTAMP, date DATE, batch STRING"


def append_history(locations: DataFrame, path: str, batch_id: str | int) -> None:
    """Append ``locations`` to the history table at ``path`` as batch ``batch_id``.

    The table is created if missing. Appending the same batch again leaves
    one copy of its rows.
    """
    rows = locations.select(
        "adv_addr",
        "sniffer_addr",
        "datetime",
        utc_date(F.col("datetime")).alias("date"),
        F.lit(str(batch_id)).alias("batch"),
    )
    (
        rows.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("date", "batch")
        .parquet(path)
    )


def read_history(spark: SparkSession, path: str, with_batch: bool = False) -> DataFrame:
    """The history table at ``path``: ``adv_addr, sniffer_addr, datetime`` per stored row."""
    table = spark.read.schema(HISTORY_TABLE_SCHEMA).parquet(path)
    if with_batch:
        return table
    return table.select("adv_addr", "sniffer_addr", "datetime")


def write_dated(locations: DataFrame, path: str) -> None:
    """Write ``locations`` as a new table at ``path``, partitioned by UTC date, each date in a few files.

    Rows are gathered by date before they are written; dates too large for one task are split.
    """
    dated = locations.withColumn("date", utc_date(F.col("datetime")))
    dated.hint("rebalance", "date").write.partitionBy("date").parquet(path)


def merge_history_files(
    spark: SparkSession, path: str, target: str, dates: list[str] | None = None, file_bytes: int = 128 << 20
) -> DataFrame:
    """Write the history at ``path`` to a new table ``target``, in as few files of ``file_bytes`` as each date needs.

    ``dates`` (ISO dates that get no more appends; all by default) chooses what to merge. The rows stay as they
    are, repeated ones too: their number and a checksum per date are compared, and a difference raises an error
    before anybody gives up the old files. Returns ``date, n_rows, n_files`` of the new table.
    """
    old = spark.read.schema(HISTORY_TABLE_SCHEMA).parquet(path)
    if dates is not None:
        old = old.where(F.col("date").cast("string").isin(dates))
    files = old.select("date", "_metadata.file_path", "_metadata.file_size").distinct()
    needed = files.groupBy("date").agg(F.ceil(F.sum("file_size") / F.lit(file_bytes)).alias("n"))
    row = F.xxhash64("adv_addr", "sniffer_addr", "datetime")
    # A date's rows are dealt to as many parts as it may have files, and each part goes to one task.
    dealt = old.join(needed, "date").withColumn("part", F.pmod(F.xxhash64(row, "batch"), "n"))
    dealt = dealt.repartition("date", "part").select("adv_addr", "sniffer_addr", "datetime", "date", "batch")
    dealt.drop("batch").write.partitionBy("date").parquet(target)

    new = spark.read.schema("adv_addr STRING, sniffer_addr STRING, datetime TIMESTAMP, date DATE").parquet(target)
    checksum = F.sum(row.cast("decimal(20,0)"))
    before = old.groupBy("date").agg(F.count("*").alias("n"), checksum.alias("sum"))
    after = new.groupBy("date").agg(F.count("*").alias("n"), checksum.alias("sum"))
    if not before.exceptAll(after).isEmpty() or not after.exceptAll(before).isEmpty():
        raise RuntimeError(f"the rows merged into {target} differ from those of {path}; keep the old files")
    return new.groupBy("date").agg(F.count("*").alias("n_rows"), F.count_distinct("_metadata.file_path").alias("n_files"))
