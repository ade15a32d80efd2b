"""Mixes sources to target weights by systematic sampling, as DataFrame expressions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from proxiloc.llm.tables import numbered, saved

WORD = r"[^\x20\x09-\x0D]+"

#: Documents of a source and size are numbered in so many parts, as one source may hold most rows.
PARTS = 64


def word_count(text: str) -> Column:
    """The number of runs of characters other than ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, most: float) -> DataFrame:
    """(source, source_size, target) from rows (source, size).

    Sources in code point order, null last, take ``weights`` in turn and share ``share`` times all sizes by
    weight. A target stops at ``most`` times its source's size; what is above goes to the others by weight.
    Sources are filled up in the order of size by weight: one is full if the level that the rest of the
    total then reaches, shared by the weights left, is at least its own.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    turn = F.row_number().over(W.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*(F.lit(float(x)) for x in weights)), F.pmod(turn, F.lit(len(weights))) + 1)
    whole = W.partitionBy()
    rows = totals.withColumn("weight", weight).withColumn("top", F.col("source_size") * F.lit(float(most)))
    before = W.orderBy(F.col("top") / F.col("weight"), F.col("source").asc_nulls_last()).rowsBetween(W.unboundedPreceding, -1)
    left = F.lit(float(share)) * F.sum("source_size").over(whole) - F.coalesce(F.sum("top").over(before), F.lit(0.0))
    level = left / (F.sum("weight").over(whole) - F.coalesce(F.sum("weight").over(before), F.lit(0.0)))
    levels = rows.withColumn("level", level).withColumn("full", F.col("level") >= F.col("top") / F.col("weight"))
    # The first source that is not full sets the level of all that follow.
    shared = F.min(F.when(~F.col("full"), F.struct(F.col("top") / F.col("weight"), "source", "level"))).over(whole)["level"]
    target = F.when(F.col("full"), F.col("top")).otherwise(shared * F.col("weight"))
    return levels.select("source", "source_size", target.alias("target"))


def sampled_copies(documents: DataFrame, weights: Sequence[float] = (3, 1, 2), share: float = 1.5, most: float = 2.0, seed: int = 0) -> DataFrame:
    """How often the mix takes each document: (doc_id, source, size, source_size, target, copies).

    A document's size is its number of words. All documents of a source expect the same number of copies,
    its target by its size. They are laid end to end, from long to short so that the words taken stay near
    the target, and a document is taken once for each whole number that its stretch crosses, counted from
    one offset drawn from ``seed``. No document is taken more than ``most`` times, rounded up. Sources
    without words have target 0 and take nothing. Reruns agree. Rows that repeat a doc_id count each; an
    empty table gives an empty result.
    """
    return _sampled(documents, ["doc_id"], weights, share, most, seed)


def _sampled(documents: DataFrame, names: list[str], weights: Sequence[float], share: float, most: float, seed: int) -> DataFrame:
    """``sampled_copies`` with the columns ``names``, doc_id first, which order documents of one size."""
    spark = documents.sparkSession
    sizes = saved(spark, documents.select(*names, "source", word_count("text").alias("size")), "sizes")
    targets = source_targets(sizes, weights, share, most).withColumnRenamed("source", "of")

    part = F.pmod(F.xxhash64("doc_id"), F.lit(PARTS))
    rows = sizes.withColumn("part", part)
    keys = ["source", "size", "part"]
    counts = rows.groupBy(*keys).agg(F.count("*").alias("n"))
    ahead = W.partitionBy("source").orderBy(F.desc("size"), "part").rowsBetween(W.unboundedPreceding, -1)
    starts = counts.select(*(F.col(x).alias(f"of_{x}") for x in keys), F.coalesce(F.sum("n").over(ahead), F.lit(0)).alias("start"))
    place = F.row_number().over(W.partitionBy(*keys).orderBy(*names))
    numbered = rows.withColumn("inside", place)
    same = F.col("source").eqNullSafe(F.col("of_source")) & (F.col("size") == F.col("of_size")) & (F.col("part") == F.col("of_part"))
    numbered = numbered.join(starts, same).withColumn("place", F.col("start") + F.col("inside"))

    offset = F.pmod(F.xxhash64(F.lit(seed)), F.lit(1 << 20)) / F.lit(float(1 << 20))
    expected = F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))
    copies = F.floor(F.col("place") * expected + offset) - F.floor((F.col("place") - 1) * expected + offset)
    mixed = numbered.join(targets, F.col("source").eqNullSafe(F.col("of")))
    return mixed.select(*names, "source", "size", "source_size", "target", F.least(copies, F.ceil(F.lit(float(most)))).alias("copies"))


def mix_sources(documents: DataFrame, weights: Sequence[float] = (3, 1, 2), share: float = 1.5, most: float = 2.0, seed: int = 0) -> DataFrame:
    """The rows of the mix: each row of ``documents`` as often as it is taken. A doc_id may be null or repeated."""
    rows = numbered(documents.sparkSession, documents)
    named = rows.select("id", "row.doc_id", "row.source", "row.text", F.xxhash64("row.text").alias("digest"))
    copies = _sampled(named, ["doc_id", "digest", "id"], weights, share, most, seed).where("copies > 0")
    taken = copies.select("id", F.sequence(F.lit(1).cast("long"), "copies").alias("taken"))
    return rows.join(taken, "id").select("row", F.explode("taken")).select("row.*")
