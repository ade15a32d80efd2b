"""Small helpers shared by the document operators: saved intermediate tables and connected groups."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from proxiloc.sinks.workspace import new_workspace

#: Spark's setting that frees the shuffle files of a query when it ends, not when the driver next collects garbage.
FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def _write(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    before = spark.conf.get(FREE_SHUFFLES, "false")
    spark.conf.set(FREE_SHUFFLES, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(FREE_SHUFFLES, before)
    return spark.read.schema(df.schema).parquet(path)


def saved(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """Writes ``df`` as Parquet under the cluster's shared checkpoint folder and reads it back.

    Later steps then start from the files, so a lost executor costs only the step that runs.
    """
    return _write(spark, df, new_workspace(spark, name))


@contextmanager
def saved_for_now(spark: SparkSession, df: DataFrame, name: str) -> Iterator[DataFrame]:
    """As ``saved``, but the files are removed at the end of the ``with`` block."""
    path = new_workspace(spark, name)
    try:
        yield _write(spark, df, path)
    finally:
        folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)


def numbered(spark: SparkSession, df: DataFrame) -> DataFrame:
    """``df`` as saved rows (id, row). Each row has an id of its own, also where rows are equal."""
    return saved(spark, df.select(F.monotonically_increasing_id().alias("id"), F.struct("*").alias("row")), "rows")


def connected_groups(spark: SparkSession, edges: DataFrame) -> DataFrame:
    """The connected groups of the graph with ``edges`` (a, b), as rows (node, group).

    ``group`` is the smallest node of the group. Each round points every node at the neighbour (or
    itself) that comes first in an order drawn anew for the round, and contracts the edges along these
    pointers, so that the edges left shrink by a constant factor. Nodes without an edge are not returned;
    an empty edge table gives an empty result.
    """
    edges = edges.select(F.col("a").cast("long"), F.col("b").cast("long")).where("a <> b")
    left = saved(spark, edges.distinct(), "edges")
    labels, turn = None, 0
    while not left.isEmpty():
        both = left.unionByName(left.select(F.col("b").alias("a"), F.col("a").alias("b")))
        first = F.min(F.struct(F.xxhash64("b", F.lit(turn)).alias("order"), F.col("b").alias("node")))
        own = F.struct(F.xxhash64("a", F.lit(turn)).alias("order"), F.col("a").alias("node"))
        to = saved(spark, both.groupBy("a").agg(first.alias("near")).select(F.col("a").alias("from"), F.least(own, "near")["node"].alias("to")), "pointers")
        if labels is None:
            labels = to.select(F.col("from").alias("node"), F.col("to").alias("group"))
        else:
            moved = labels.join(to, labels["group"] == to["from"], "left")
            labels = moved.select("node", F.coalesce("to", "group").alias("group"))
        labels = saved(spark, labels, "labels")
        ends = left.join(to.toDF("a", "a2"), "a").join(to.toDF("b", "b2"), "b")
        ends = ends.select(F.least("a2", "b2").alias("a"), F.greatest("a2", "b2").alias("b")).where("a <> b")
        left = saved(spark, ends.distinct(), "edges")
        turn += 1
    if labels is None:
        return spark.createDataFrame([], "node long, group long")
    smallest = labels.groupBy("group").agg(F.min("node").alias("smallest"))
    return labels.join(smallest, "group").select("node", F.col("smallest").alias("group"))
