"""Running streaming queries over inputs that end, and closing their last windows.

A stream's clock only moves when data arrives, so the windows of an input's last moments would stay open
forever. An end-of-input marker fixes that: a time after all others, written to a small control folder that the
job watches as part of its clock. The marker ends an input for good: the clock is saved in the checkpoint, so
nothing sent later would count, and a job whose input has ended refuses to start again. To pause a job, just
stop its query; open windows stay in the checkpoint and go on after a restart.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from proxiloc.sources.tables import read_parquet_stream

#: Allowance of a job that replays a finite input: all windows stay open until the input ends.
UNTIL_END = "3650000 days"

# The marker's time in microseconds, about the year 100,000: after every window, even less the allowance above.
END_OF_TIME_US = 98_000 * 365 * 86_400_000_000


def control_folder(checkpoint: str) -> str:
    """Folder watched for the end-of-input marker of the job checkpointed at ``checkpoint``."""
    return f"{checkpoint.rstrip('/')}/_control"


def end_of_input(spark: SparkSession, checkpoint: str, closing: bool) -> DataFrame:
    """The stream of the job's end-of-input marker, as column ``clock``.

    Unless the job is started for ``closing``, an input that has ended is refused, as new data would be dropped.
    """
    folder = control_folder(checkpoint)
    ensure_folder(spark, folder)
    if not closing and not spark.read.schema("clock TIMESTAMP").parquet(folder).isEmpty():
        raise RuntimeError(f"the input of this job has ended ({folder}); start it with a new checkpoint folder")
    return read_parquet_stream(spark, folder, "clock TIMESTAMP")


def write_end_marker(spark: SparkSession, checkpoint: str) -> None:
    """End the input of the job checkpointed at ``checkpoint``; its open windows close when it runs next."""
    marker = spark.range(1).select(F.timestamp_micros(F.lit(END_OF_TIME_US)).alias("clock"))
    marker.write.mode("append").parquet(control_folder(checkpoint))


def ensure_folder(spark: SparkSession, path: str) -> None:
    """Create folder ``path`` if missing, so a file stream can watch it."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).mkdirs(hpath)


def await_all(*queries: StreamingQuery) -> None:
    """Wait for queries started with an ``availableNow`` trigger to finish."""
    for query in queries:
        query.awaitTermination()
