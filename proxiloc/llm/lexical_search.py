"""Ranks documents for items by shared terms, exactly, through ball trees.

A term is a run of ASCII letters, digits and non-ASCII characters, with A to Z in lower case. A document's score
for an item is the inner product of two sparse vectors: the weights of the item's terms (rare terms weigh more),
and the impacts of the document's terms (more occurrences and shorter texts count more). Both are whole numbers.

Each task gathers its documents into trees of balls. A ball's centre and radius bound the score of all documents
within, so a search opens balls best first and stops at the first whose bound lies below the scores found so far.
What remains is scored in exact integers.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from heapq import heappop, heappush
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField, StructType

from proxiloc.llm.tables import saved

#: Items searched for in one pass over the documents.
BLOCK_ITEMS = 256
#: Documents times terms of a tree, which bounds its memory (8 bytes each, twice), and documents in a leaf.
TREE_CELLS = 4_000_000
LEAF_DOCUMENTS = 64

#: Letters in lower case, and a space for every ASCII character that is no letter or digit.
TERM_BYTES = bytes(ord(chr(i).lower()) if i < 128 and chr(i).isalnum() else i if i > 127 else 32 for i in range(256))


def terms_of(text: bytes | None) -> list[bytes]:
    """The terms of a text in order."""
    return (text or b"").translate(TERM_BYTES).split()


class BallTree:
    """Balls over the rows of ``points``, each split in two halves along its widest direction."""

    def __init__(self, points: np.ndarray):
        self.order = np.arange(len(points))
        self.spans: list[tuple[int, int]] = []
        self.halves: list[tuple[int, int] | None] = []
        centres, radii = [], []

        def grow(start: int, end: int) -> int:
            rows = points[self.order[start:end]]
            centre = rows.mean(axis=0)
            apart = np.linalg.norm(rows - centre, axis=1)
            node = len(centres)
            centres.append(centre)
            radii.append(apart.max())
            self.spans.append((start, end))
            self.halves.append(None)
            if end - start > LEAF_DOCUMENTS:
                one = rows[apart.argmax()]
                other = rows[np.linalg.norm(rows - one, axis=1).argmax()]
                self.order[start:end] = self.order[start:end][np.argsort(rows @ (other - one), kind="stable")]
                middle = (start + end) // 2
                self.halves[node] = grow(start, middle), grow(middle, end)
            return node

        grow(0, len(points))
        self.centres, self.radii = np.array(centres), np.array(radii)

    def bounds(self, queries: np.ndarray) -> np.ndarray:
        """For each query and ball, a number that no inner product with a point of the ball exceeds.

        The margin is far above what rounding can add up to.
        """
        lengths = np.linalg.norm(queries, axis=1)[:, None]
        reach = np.linalg.norm(self.centres, axis=1) + self.radii
        return queries @ self.centres.T + lengths * self.radii + 1e-9 * lengths * reach + 1


class Best:
    """The ``limit`` best documents of an item so far: highest score first, then smallest id, null ids last."""

    def __init__(self, limit: int):
        self.limit, self.found, self.least = limit, [], 1

    def offer(self, scores: np.ndarray, ids: list) -> None:
        good = np.flatnonzero(scores >= self.least)
        if len(good):
            self.found += [(-int(scores[i]), ids[i] is None, ids[i] if ids[i] is not None else 0) for i in good]
            self.found = sorted(self.found)[: self.limit]
            if len(self.found) == self.limit:
                self.least = -self.found[-1][0]


def search_tree(impacts: np.ndarray, ids: list, items: list[tuple[np.ndarray, np.ndarray]], scale: np.ndarray, best: list[Best]) -> None:
    """Offers the documents with ``impacts`` (a row each, a column a term) to the ``best`` of all items.

    An item is the columns of its terms and their weights. ``scale`` spreads each term's weight evenly over both
    vectors, which leaves inner products as they are and makes the bounds tighter.
    """
    tree = BallTree(impacts * scale)
    impacts, ids = impacts[tree.order], [ids[i] for i in tree.order]
    queries = np.zeros((len(items), impacts.shape[1]))
    for i, (columns, weights) in enumerate(items):
        queries[i, columns] = weights / scale[columns]
    for bounds, (columns, weights), found in zip(tree.bounds(queries), items, best, strict=True):
        balls = [(-bounds[0], 0)]
        while balls and -balls[0][0] >= found.least:
            node = heappop(balls)[1]
            if tree.halves[node]:
                for half in tree.halves[node]:
                    heappush(balls, (-bounds[half], half))
            else:
                start, end = tree.spans[node]
                found.offer(impacts[start:end, columns] @ weights, ids[start:end])


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = zip(*rows, strict=True) if rows else [[]] * len(schema)
    return pa.RecordBatch.from_arrays([pa.array(x, field.type) for x, field in zip(columns, schema, strict=True)], schema=schema)


def _term_counts(documents: DataFrame, numbers: dict[bytes, int]) -> DataFrame:
    """Documents with a term: ``doc_id``, their number of terms ``n``, and the counts of the numbered terms."""
    result = StructType([documents.schema["doc_id"], *StructType.fromDDL("n long, terms array<int>, counts array<long>")])
    schema = to_arrow_schema(result)
    shared = documents.sparkSession.sparkContext.broadcast(numbers)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers = shared.value
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist(), strict=True):
                if terms := terms_of(text):
                    found = [(numbers[term], n) for term, n in Counter(terms).items() if term in numbers]
                    rows.append((doc_id, len(terms), [x for x, _ in found], [n for _, n in found]))
            yield _batch(rows, schema)

    return documents.select("doc_id", F.col("text").cast("binary").alias("text")).mapInArrow(count, result)


def _search_block(documents: DataFrame, items: list[tuple], id_field: StructField, limit: int) -> DataFrame:
    """The best documents that each task finds for each of ``items``, given as (number, item_id, text)."""
    spark = documents.sparkSession
    terms = [Counter(terms_of(text)) for _, _, text in items]
    numbers = {term: i for i, term in enumerate(sorted(set().union(*terms)))}
    counted = saved(spark, _term_counts(documents, numbers), "term_counts")
    n_documents, n_terms = counted.agg(F.count("*"), F.sum("n")).first()
    holding = np.zeros(len(numbers), np.int64)
    for term, n in counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        holding[term] = n  # a row for each term of the items, at most
    weights = np.array([math.floor(1000 * math.log((2 * n_documents + 2) / (2 * int(n) + 1))) for n in holding], np.int64)
    columns = [np.array([numbers[term] for term in some], np.int64) for some in terms]
    queries = [(at, weights[at] * np.array(list(some.values()), np.int64)) for at, some in zip(columns, terms, strict=True)]
    shared = spark.sparkContext.broadcast((queries, np.sqrt(np.maximum(weights, 1)), [item[:2] for item in items]))
    result = StructType([*StructType.fromDDL("item long"), id_field, documents.schema["doc_id"], *StructType.fromDDL("score long")])
    schema = to_arrow_schema(result)
    height = max(TREE_CELLS // max(len(numbers), 1), 1)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries, scale, names = shared.value
        best = [Best(limit) for _ in queries]
        rows = (row for batch in batches for start in range(0, batch.num_rows, 512) for row in batch.slice(start, 512).to_pylist())
        while some := list(islice(rows, height)):
            impacts = np.zeros((len(some), len(scale)), np.int64)
            for i, row in enumerate(some):
                counts, length = np.array(row["counts"], np.int64), 25 + 75 * row["n"] * n_documents // n_terms
                impacts[i, row["terms"]] = 1_000_000_000 * counts // (1000 * counts + 8 * length)
            search_tree(impacts, [row["doc_id"] for row in some], queries, scale, best)
        found = [(*name, None if unnamed else doc_id, -score) for name, b in zip(names, best, strict=True) for score, unnamed, doc_id in b.found]
        yield _batch(found, schema)

    return counted.where(F.size("terms") > 0).mapInArrow(search, result)


def search_documents(documents: DataFrame, items: DataFrame, limit: int = 10) -> DataFrame:
    """The ``limit`` documents with the highest scores above 0 for each row of ``items`` (item_id, text).

    Returns ``item_id, rank, doc_id, score``. Equal scores go by ``doc_id``, nulls last. Each row of
    ``documents`` (doc_id, text) is a document of its own, also with a null or repeated doc_id, and each row of
    ``items`` an item. Null texts have no terms. Items are read block by block, each searched for in all documents.
    """
    fields = items.select("item_id", F.col("text").cast("binary").alias("text"))
    rows = ((number, row["item_id"], row["text"]) for number, row in enumerate(fields.toLocalIterator()))
    found = None
    while block := list(islice(rows, BLOCK_ITEMS)):
        part = _search_block(documents, block, items.schema["item_id"], limit)
        found = part if found is None else found.unionByName(part)
    if found is None:
        empty = StructType([*StructType.fromDDL("item long"), items.schema["item_id"], documents.schema["doc_id"], *StructType.fromDDL("score long")])
        found = documents.sparkSession.createDataFrame([], empty)
    order = Window.partitionBy("item").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= limit)
    return ranked.select("item_id", "rank", "doc_id", "score")
