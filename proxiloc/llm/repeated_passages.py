"""Removes long word passages that already occur earlier in the corpus, by compacting a De Bruijn graph.

Every window of ``window`` consecutive words is an edge between the shorter k-mers at its two ends.
Neighbouring windows that contain the same anchor (the k-mer with the smallest hash among them) form a
path without branches, kept as one row: its anchor, the hash of its whole word sequence and the document
and word where it starts. Equal windows have equal anchors, so only paths with a repeated anchor matter:

1. A path whose whole sequence also starts earlier is repeated as a whole.
2. Where different paths share an anchor, the graph branches (a passage begins or ends there). The first
   copy of each such path is taken apart into its windows, and each window that also starts earlier in
   another path is repeated.

Start positions in the source texts then give the words to remove.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from proxiloc.llm.tables import saved
from proxiloc.llm.words import mix, window_hashes, word_hashes

#: Words in an anchor, at most; a shorter window has shorter anchors.
ANCHOR_WORDS = 8
_PLACE = np.uint64((1 << 24) - 1)
_FACTOR = np.uint64(0x9E3779B97F4A7C15)


def paths(words: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The unbranched paths of a text: anchor, hash of the sequence, first window, number of windows."""
    windows = window_hashes(words, window)
    if not len(windows):
        nothing = np.zeros(0, np.int64)
        return windows, windows, nothing, nothing
    size = min(ANCHOR_WORDS, window)
    anchors = window_hashes(words, size)
    place = np.arange(len(anchors), dtype=np.uint64)
    # The smallest hash of each window and, among equal ones, the first place.
    least, span, width = (anchors & ~_PLACE) | (place & _PLACE), 1, window - size + 1
    while span < width:
        step = min(span, width - span)
        least = np.minimum(least[: len(least) - step], least[step:])
        span += step
    start = np.flatnonzero(np.r_[True, least[1:] != least[:-1]])
    count = np.diff(np.r_[start, len(windows)])
    first = start.astype(np.uint64)
    at = first + (((least[start] & _PLACE) - first) & _PLACE)
    turn = np.full(int(count.max()), _FACTOR)
    turn = np.multiply.accumulate(turn)
    inside = np.arange(len(windows)) - np.repeat(start, count)
    return anchors[at.astype(np.int64)], mix(np.add.reduceat(windows * turn[inside], start)), start, count


def _words(text: pa.Scalar) -> np.ndarray:
    return word_hashes(text.as_py())


def _column(parts: list[np.ndarray]) -> pa.Array:
    joined = np.concatenate([*parts, parts[0][:0]]) if parts else np.zeros(0, np.int64)
    return pa.array(joined.view(np.int64))


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for whole in batches:
        for at in range(0, whole.num_rows, 200):
            yield whole.slice(at, 200)


def _anchors(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    for batch in _slices(batches):
        found = [paths(_words(x), window)[0] for x in batch.column("text").cast(pa.large_binary())]
        anchor, n = np.unique(np.concatenate([*found, np.zeros(0, np.uint64)]), return_counts=True)
        yield pa.record_batch([pa.array(anchor.view(np.int64)), pa.array(n.astype(np.int64))], ["anchor", "n"])


def _paths(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    for batch in _slices(batches):
        found = [paths(_words(x), window) for x in batch.column("text").cast(pa.large_binary())]
        sizes = [len(x[0]) for x in found]
        ids = [pa.array(np.repeat(np.array(batch.column(name), np.int64), sizes)) for name in ("doc_id", "digest")]
        yield pa.record_batch([*(_column([x[i] for x in found]) for i in range(4)), *ids], ["anchor", "path", "start", "n", "doc_id", "digest"])


def _windows(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    for batch in _slices(batches):
        found, starts, ids = [], [], []
        for *doc, text, spans in zip(batch.column("doc_id").to_pylist(), batch.column("digest").to_pylist(), batch.column("text").cast(pa.large_binary()), batch.column("spans").to_pylist(), strict=True):
            at = np.concatenate([np.arange(x["start"], x["start"] + x["n"]) for x in spans])
            found.append(window_hashes(_words(text), window)[at])
            starts.append(at)
            ids.append(np.repeat(np.array([doc], np.int64), len(at), 0))
        ids = np.concatenate([*ids, np.zeros((0, 2), np.int64)])
        yield pa.record_batch([_column(found), _column(starts), pa.array(ids[:, 0]), pa.array(ids[:, 1])], ["hash", "start", "doc_id", "digest"])


def _kept(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    for batch in _slices(batches):
        texts, total, gone = [], [], []
        columns = batch.column("text").cast(pa.large_binary()), batch.column("spans").to_pylist(), batch.column("repeat").to_pylist()
        for text, spans, repeat in zip(*columns, strict=True):
            words = (text.as_py() or b"").split()
            keep = np.ones(len(words), bool)
            if repeat and len(words) >= window:
                spans = [{"start": 0, "n": len(words)}]
            for x in spans or ():
                keep[x["start"] : x["start"] + x["n"] + window - 1] = False
            texts.append(b" ".join(words[i] for i in np.flatnonzero(keep)) if spans else b" ".join(words))
            total.append(len(words))
            gone.append(len(words) - int(keep.sum()))
        columns = [batch.column("doc_id"), pa.array(texts, pa.binary()).cast(pa.string()), pa.array(total, pa.int64()), pa.array(gone, pa.int64())]
        yield pa.record_batch(columns, ["doc_id", "kept_text", "n_words", "n_removed"])


def without_repeated_passages(documents: DataFrame, window: int = 20) -> DataFrame:
    """Each document without the words of passages that occur earlier: (doc_id, kept_text, n_words, n_removed).

    Words are runs of characters other than ASCII white space; kept words are joined by one space. A word
    goes if a window of ``window`` words around it has the same words as a window that starts earlier, in a
    document with a smaller doc_id or before it in the same one. Windows are judged on the input. Null,
    empty and blank texts give an empty text; texts of fewer than ``window`` words stay whole. A row
    without a doc_id stays whole too, as it has no place in the order. Different texts under one doc_id are
    ordered by a digest, and of rows equal in both only one comes first. Only doc_id and text are read, so
    further columns do no harm; an empty table gives an empty result.
    """
    spark = documents.sparkSession
    documents = documents.select("doc_id", "text", F.xxhash64("text").alias("digest"))
    texts, document = documents.where("doc_id is not null"), ["doc_id", "digest"]
    anchors = texts.mapInArrow(lambda x: _anchors(x, window), "anchor long, n long")
    repeated = anchors.groupBy("anchor").agg(F.sum("n").alias("n")).where("n > 1").select("anchor")
    found = texts.mapInArrow(lambda x: _paths(x, window), "anchor long, path long, start long, n long, doc_id long, digest long")
    found = saved(spark, found.join(repeated, "anchor", "left_semi"), "paths")

    place = F.struct(*document, "start")
    firsts = saved(spark, found.groupBy("anchor", "path").agg(F.min(F.struct(*document, "start", "n")).alias("first")), "first-paths")
    earlier = firsts.select("anchor", "path", F.struct("first.doc_id", "first.digest", "first.start").alias("first"))
    copies = found.join(earlier, ["anchor", "path"]).where(place != F.col("first")).select(*document, "start", "n")

    forks = firsts.groupBy("anchor").agg(F.min("path").alias("one"), F.max("path").alias("other")).where("one <> other")
    apart = firsts.join(forks, "anchor", "left_semi").select("first.*")
    apart = apart.groupBy(*document).agg(F.collect_list(F.struct("start", "n")).alias("spans"))
    # What is joined with the texts grows with them, so it is never broadcast.
    windows = texts.join(apart.hint("merge"), document).mapInArrow(lambda x: _windows(x, window), "hash long, start long, doc_id long, digest long")
    windows = saved(spark, windows, "windows")
    first = windows.groupBy("hash").agg(F.min(place).alias("first"), F.max(place).alias("last")).where("first <> last")
    within = windows.join(first, "hash").where(place != F.col("first")).select(*document, "start", F.lit(1).cast("long").alias("n"))

    spans = copies.unionByName(within).groupBy(*document).agg(F.collect_list(F.struct("start", "n")).alias("spans"))
    again = F.row_number().over(Window.partitionBy(*document).orderBy(*document)) > 1
    marked = documents.withColumn("repeat", again & F.col("doc_id").isNotNull()).join(spans.hint("merge"), document, "left")
    return marked.mapInArrow(lambda x: _kept(x, window), "doc_id long, kept_text string, n_words long, n_removed long")
