"""Removes lines that many documents share, such as menus, licences and footers.

Lines are compared without white space at their ends and without the case of A to Z, by a 128-bit digest.
The digests that enough documents hold are dealt to shards. Each shard becomes a minimal perfect hash, which
gives every digest a place of its own in two compact arrays: half of the digest as a fingerprint, and the
number of documents. Documents look their lines up in these arrays, so line texts are never joined, and a
line that a third of all documents hold costs one entry. The arrays of a busy shard are copied, and each copy
serves a part of the documents.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from hashlib import blake2b
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from proxiloc.llm.tables import saved
from proxiloc.llm.words import mix

#: Digests in a shard, and lines looked up in one copy of it, about.
SHARD_KEYS = 100_000
SHARD_LOOKUPS = 100_000

LOWER = bytes.maketrans(ascii_uppercase.encode(), ascii_lowercase.encode())
INDEX = "shard long, sizes array<long>, places binary, fingerprints binary, counts binary"


def line_digests(text: bytes | None, min_chars: int = 1) -> list[bytes]:
    """The digest of each line of a text, empty for lines that are too short to count."""
    lines = [line.strip() for line in (text or b"").translate(LOWER).split(b"\n")]
    if min_chars > 1:
        lines = [line if len(line.decode()) >= min_chars else b"" for line in lines]
    return [blake2b(line, digest_size=16).digest() if line else b"" for line in lines]


def as_numbers(digests: pa.Array) -> np.ndarray:
    """Digests as rows of two 64-bit numbers."""
    return np.frombuffer(b"".join(digests.to_pylist()), "<u8").reshape(-1, 2)


def _slots(keys: np.ndarray, level: int, size: int) -> np.ndarray:
    return mix(keys[:, 0] ^ mix(keys[:, 1] + np.uint64(level))) % np.uint64(size)


def build_index(keys: np.ndarray, counts: np.ndarray) -> dict:
    """The minimal perfect hash of distinct ``keys``, with their fingerprints and counts in its order.

    Each level deals the keys left to twice as many slots. Keys alone in their slot stay there and the others
    go on. A key's place is the number of taken slots before its own, over all levels.
    """
    sizes, taken, order, left = [], [], [], np.arange(len(keys))
    while len(left):
        size = 2 * len(left)
        slots = _slots(keys[left], len(sizes), size)
        alone = np.bincount(slots.astype(np.int64), minlength=size) == 1
        stays = alone[slots]
        order.append(left[stays][np.argsort(slots[stays])])
        taken.append(alone)
        sizes.append(size)
        left = left[~stays]
    order = np.concatenate([np.zeros(0, np.int64), *order])
    return {
        "sizes": sizes,
        "places": np.packbits(np.concatenate([np.zeros(0, bool), *taken])).tobytes(),
        "fingerprints": keys[order, 1].tobytes(),
        "counts": np.minimum(counts[order], 2**32 - 1).astype("<u4").tobytes(),
    }


def look_up(index: dict, keys: np.ndarray) -> np.ndarray:
    """The count of each key, 0 for keys that the index doesn't hold."""
    taken = np.unpackbits(np.frombuffer(index["places"], np.uint8)).astype(bool)
    places = np.cumsum(taken) - 1
    fingerprints, counts = np.frombuffer(index["fingerprints"], "<u8"), np.frombuffer(index["counts"], "<u4")
    found, left, start = np.zeros(len(keys), np.int64), np.arange(len(keys)), 0
    for level, size in enumerate(index["sizes"]):
        slots = _slots(keys[left], level, size).astype(np.int64) + start
        here = taken[slots]
        place, own = places[slots[here]], left[here]
        found[own] = np.where(fingerprints[place] == keys[own, 1], counts[place], 0)
        left, start = left[~here], start + size
    return found


def _schema(ddl: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(ddl))


def _document_lines(documents: DataFrame, min_chars: int) -> DataFrame:
    """The distinct lines of each row, as (a, b, line): a and b tell the row, line is its digest."""
    ddl = "a long, b long, line binary"
    schema = _schema(ddl)

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                part = batch.slice(start, 256)
                lines = [sorted({*line_digests(text, min_chars)} - {b""}) for text in part["text"].to_pylist()]
                rows = np.repeat(np.arange(len(lines)), [len(x) for x in lines])
                columns = [part["a"].take(pa.array(rows)), part["b"].take(pa.array(rows)), pa.array([x for some in lines for x in some], pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, schema=schema)

    return documents.select("a", "b", "text").mapInArrow(split, ddl)


def _common_lines(spark: SparkSession, lines: DataFrame, min_documents: int) -> DataFrame:
    """The rows (a, b, line) whose line at least ``min_documents`` documents hold."""
    counted = lines.groupBy("line").agg(F.count("*").alias("n")).where(F.col("n") >= min_documents)
    counted = saved(spark, counted, "line_counts")
    shards = math.ceil(counted.count() / SHARD_KEYS) or 1
    share = lines.count() / shards
    shard = F.pmod(F.xxhash64("line"), F.lit(shards)).alias("shard")

    schema = _schema(INDEX)

    def build(keys: pa.Table) -> pa.Table:
        index = build_index(as_numbers(keys["line"]), keys["n"].to_numpy())
        return pa.Table.from_pylist([{"shard": keys["shard"][0].as_py(), **index}], schema)

    index = counted.select(shard, "line", "n").groupBy("shard").applyInArrow(build, INDEX)
    copies = counted.groupBy(shard).agg(F.ceil((F.sum("n") + share) / SHARD_LOOKUPS).alias("copies"))
    index = index.join(copies, "shard").select("*", F.explode(F.sequence(F.lit(0).cast("long"), F.col("copies") - 1)).alias("copy"))
    asked = lines.select("*", shard).join(copies.toDF("shard", "copies"), "shard").withColumn("copy", F.pmod("a", "copies"))

    def probe(rows: pa.Table, arrays: pa.Table) -> pa.Table:
        rows = rows.select(["a", "b", "line"])
        if not rows.num_rows or not arrays.num_rows:
            return rows.slice(0, 0)
        return rows.filter(pa.array(look_up(arrays.to_pylist()[0], as_numbers(rows["line"])) >= min_documents))

    return asked.groupBy("shard", "copy").cogroup(index.groupBy("shard", "copy")).applyInArrow(probe, "a long, b long, line binary")


def without_common_lines(spark: SparkSession, documents: DataFrame, min_documents: int = 10, min_chars: int = 1) -> DataFrame:
    """Every document without the lines of ``min_chars`` or more characters that ``min_documents`` hold.

    Returns ``doc_id, n_lines, n_dropped, kept_text``, one row for each row of ``documents``. A null text is an
    empty line. Empty lines stay. Rows count as documents of their own, also with a null or repeated doc_id.
    """
    # Rows that are equal in doc_id and text lose the same lines, so these two hashes tell rows apart.
    keys = [F.xxhash64("doc_id", "text").alias("a"), F.xxhash64("text", "doc_id").alias("b")]
    documents = documents.select("doc_id", F.col("text").cast("binary").alias("text"), *keys)
    lines = saved(spark, _document_lines(documents, min_chars), "document_lines")
    common = _common_lines(spark, lines, min_documents).groupBy("a", "b").agg(F.collect_set("line").alias("common"))
    result = StructType([documents.schema["doc_id"], *StructType.fromDDL("n_lines long, n_dropped long, kept_text string")])
    schema = to_arrow_schema(result)

    def drop(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, n_lines, n_dropped = [], [], []
            for text, common in zip(batch["text"].to_pylist(), batch["common"].to_pylist(), strict=True):
                lines = (text or b"").split(b"\n")
                n_lines.append(len(lines))
                if common:
                    common = set(common)
                    digests = line_digests(text, min_chars)
                    lines = [line for line, digest in zip(lines, digests, strict=True) if digest not in common]
                n_dropped.append(n_lines[-1] - len(lines))
                kept.append(b"\n".join(lines))
            columns = [batch["doc_id"], pa.array(n_lines, pa.int64()), pa.array(n_dropped, pa.int64()), pa.array(kept, pa.binary()).cast(pa.string())]
            yield pa.RecordBatch.from_arrays(columns, schema=schema)

    return documents.join(common, ["a", "b"], "left").select("doc_id", "text", "common").mapInArrow(drop, result)
