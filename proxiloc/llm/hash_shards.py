"""Shards of bounded size by extendible hashing, as DataFrame expressions.

A directory maps the first bits of a document's hash to a shard. It starts as one shard; only a shard
above the limit is split by its next bit. Bits of the key come first and then bits drawn for each row, so rows
of one key stay together unless they alone exceed the limit. The sizes of hash cells are summed once, at a depth that gives
each shard many cells, and again deeper only inside cells that are still too large.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from proxiloc.llm.tables import saved

#: Bits summed below the depth at which shards would reach the limit if hashes were spread evenly.
MORE_BITS = 6
#: Bits of the key's hash, then of the row's own.
KEY_BITS, ROW_BITS = 40, 20
HASH_BITS = KEY_BITS + ROW_BITS


def _split(cells: DataFrame, start: int, end: int, limit: int) -> DataFrame:
    """Shards over ``cells`` (cell, size, rows, low, high), whose hashes agree in ``start`` bits or more.

    Returns (cell, depth, prefix, shard_bytes, shard_rows, alike). The shard of a cell is its longest-lived
    ancestor within the limit. For a cell that is too large but holds different hashes, ``alike`` is the number
    of first bits that these share; otherwise it is null.
    """
    depth = F.explode(F.sequence(F.lit(start), F.lit(end)))
    above = cells.select("*", depth.alias("depth")).withColumn("prefix", F.expr(f"shiftright(cell, {end} - depth)"))
    nodes = above.groupBy("depth", "prefix").agg(F.sum("size").alias("shard_bytes"), F.sum("rows").alias("shard_rows"), F.min("low").alias("low"), F.max("high").alias("high"))
    fits = (F.col("shard_bytes") <= limit) | (F.col("low") == F.col("high")) | (F.col("depth") == end)
    fitting = nodes.where(fits)
    found = above.select("cell", "depth", "prefix").join(fitting, ["depth", "prefix"])
    alike = F.lit(HASH_BITS) - F.length(F.bin(F.col("low").bitwiseXOR(F.col("high"))))
    alike = F.when((F.col("shard_bytes") > limit) & (F.col("low") < F.col("high")), alike).alias("alike")
    least = F.min(F.struct("depth", "prefix", "shard_bytes", "shard_rows", alike))
    return found.groupBy("cell").agg(least.alias("node")).select("cell", "node.*")


def assign_shards(rows: DataFrame, limit: int, key: str = "doc_id", size: Column | None = None) -> DataFrame:
    """Each row's shard: (key, bytes, shard, shard_bytes, shard_rows).

    ``size`` is a row's bytes, by default those of the column text (null: 0). ``shard`` is the bits of their
    hash that the shard's rows share (empty: all rows are one shard). No shard exceeds ``limit``
    bytes, unless it is a single larger row; such rows are never cut. Rows of one key, null included, share a
    shard if they fit into one. An empty table gives an empty result.
    """
    spark = rows.sparkSession
    size = F.coalesce(F.octet_length("text"), F.lit(0)) if size is None else size
    of_key, of_row = F.shiftrightunsigned(F.xxhash64(key), 64 - KEY_BITS), F.xxhash64(F.monotonically_increasing_id())
    hashed = F.shiftleft(of_key, ROW_BITS) + F.shiftrightunsigned(of_row, 64 - ROW_BITS)
    left = saved(spark, rows.select(F.col(key).alias("key"), size.cast("long").alias("bytes"), hashed.alias("hash")), "hashes")
    total = left.agg(F.sum("bytes")).first()[0] or 0
    start, end = 0, min(HASH_BITS, max(0, total // max(1, limit)).bit_length() + MORE_BITS)
    done = []
    while True:
        cells = left.groupBy(F.shiftright("hash", HASH_BITS - end).alias("cell"))
        cells = cells.agg(F.sum("bytes").alias("size"), F.count("*").alias("rows"), F.min("hash").alias("low"), F.max("hash").alias("high"))
        directory = saved(spark, _split(cells, start, end, limit), "directory")
        placed = left.withColumn("cell", F.shiftright("hash", HASH_BITS - end)).join(directory, "cell")
        bits = F.when(F.col("depth") == 0, "").otherwise(F.expr("lpad(conv(cast(prefix as string), 10, 2), depth, '0')"))
        done.append(placed.where("alike is null").select("key", "bytes", bits.alias("shard"), "shard_bytes", "shard_rows"))
        if end == HASH_BITS or (alike := directory.agg(F.min("alike")).first()[0]) is None:
            break
        left = saved(spark, placed.where("alike is not null").select("key", "bytes", "hash"), "hashes")
        start, end = end, min(HASH_BITS, max(end, alike) + MORE_BITS)
    out = done[0]
    for more in done[1:]:
        out = out.unionByName(more)
    return out.withColumnRenamed("key", key)
