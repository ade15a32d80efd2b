"""Approximate nearest neighbours by cosine, with an adaptive scan of dimensions in probed lists.

Vectors are dealt to lists by their nearest of some centres. A query reads only the lists with the nearest
centres. There, vectors are rotated at random and stored in blocks of columns, so that a few columns
already estimate a whole distance. After each block of columns a hypothesis test abandons the candidates
whose partial distance shows them to be farther than the best found so far. The few nearest lists are read
first, and what is found there is the distance to beat in all others.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from proxiloc.llm.tables import saved

#: Vectors from which the centres are fitted, and centres, at most.
SAMPLE, MOST_LISTS = 20_000, 1000
#: A query reads as many lists as hold this share of the neighbours in a sample, and those with at least
#: ``LEAST_CANDIDATES`` vectors; ``FIRST`` is the share of these that it reads first.
FOUND, LEAST_CANDIDATES, FIRST = 0.96, 1000, 0.1
#: Vectors and queries that are compared at a time, and pairs of them whose columns are held at once.
BLOCK_VECTORS, BLOCK_QUERIES, BLOCK_PAIRS = 4096, 1024, 500_000
#: Columns in a block, and how far the test lets a partial distance exceed its share: lower is faster.
COLUMNS, SLACK = 4, 1.5


def _unit(vectors: np.ndarray) -> np.ndarray:
    scaled = vectors / np.abs(vectors).max(1, keepdims=True)
    return scaled / np.sqrt((scaled * scaled).sum(1, keepdims=True))


def _matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    return np.array([x.values.to_numpy(zero_copy_only=False) for x in column], np.float64)


def fitted_centres(units: np.ndarray, lists: int, rounds: int = 8, seed: int = 0) -> np.ndarray:
    """Centres of unit vectors by spherical k-means."""
    centres = units[np.random.default_rng(seed).choice(len(units), lists, replace=False)]
    for _ in range(rounds):
        nearest = (units @ centres.T).argmax(1)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, units)
        filled = np.abs(sums).max(1) > 1e-9
        centres[filled] = _unit(sums[filled])
    return centres


def cosines(query: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """The cosine of ``query`` with each row, in double precision; equal rows give equal values."""
    lengths = np.sqrt((vectors * vectors).sum(1)) * np.sqrt((query * query).sum())
    return (vectors * query).sum(1) / lengths


def share_to_read(units: np.ndarray, centres: np.ndarray, most: int, found: float = FOUND, asked: int = 200) -> float:
    """The share of lists, nearest first, that hold the share ``found`` of the nearest neighbours in a sample.

    Neighbours in a sample lie farther away than those among all vectors, so the estimate errs on the safe side.
    """
    queries = units[:asked]
    near = queries @ units.T
    near[np.arange(len(queries)), np.arange(len(queries))] = -np.inf
    most = min(most, len(units) - 1)
    if most < 1:
        return 1.0
    neighbours = np.argpartition(-near, most - 1)[:, :most]
    places = np.argsort(np.argsort(-(queries @ centres.T), 1), 1)
    lists = (units @ centres.T).argmax(1)
    return float(np.quantile(np.take_along_axis(places, lists[neighbours], 1) + 1, found, method="higher")) / len(centres)


def scan(queries: np.ndarray, beat: np.ndarray, vectors: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray, int]:
    """Pairs (query, vector) that may be among the ``most`` nearest, and the number of components looked at.

    All are rotated unit vectors. ``beat`` holds each query's squared distance to beat; where it is infinite,
    some first vectors set it. Pairs are read block of columns by block, and dropped once their squared distance
    so far, scaled to all columns, is above it by more than chance explains.
    """
    width, looked = vectors.shape[1], 0
    head = min(len(vectors), 4 * most)
    if np.isinf(beat).any() and head >= most:
        full = ((queries[:, None] - vectors[None, :head]) ** 2).sum(2)
        beat, looked = np.minimum(beat, np.partition(full, most - 1)[:, most - 1]), full.size * width
    rows, places = [], []
    step = max(1, BLOCK_PAIRS // len(vectors))
    for begin in range(0, len(queries), step):
        row, place = (x.ravel() for x in np.indices((len(queries[begin : begin + step]), len(vectors))))
        row, so_far = row + begin, np.zeros(len(row))
        for start in range(0, width, COLUMNS):
            columns = slice(start, min(start + COLUMNS, width))
            apart = queries[row, columns] - vectors[place, columns]
            so_far, looked, read = so_far + np.einsum("ij,ij->i", apart, apart), looked + apart.size, columns.stop
            allowed = beat[row] * (read / width * (1 + SLACK / np.sqrt(read)) ** 2 if read < width else 1)
            near = so_far <= allowed + 1e-9
            row, place, so_far = row[near], place[near], so_far[near]
        rows.append(row)
        places.append(place)
    return np.concatenate(rows), np.concatenate(places), looked


def _searched(queries: pa.Table, vectors: pa.Table, rotation: np.ndarray, most: int) -> pa.Table:
    found: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
    if queries.num_rows and vectors.num_rows:
        asked, originals = _matrix(queries.column("vector")), _matrix(vectors.column("vector"))
        ids, asked_ids = np.array(vectors.column("vec_id")), np.array(queries.column("query"))
        row, place, _ = scan(_unit(asked) @ rotation, np.array(queries.column("beat")), _unit(originals) @ rotation, most)
        ends = np.searchsorted(row, np.arange(len(asked) + 1))
        for number, query, start, end in zip(asked_ids, asked, ends, ends[1:], strict=False):
            places = place[start:end]
            scores = cosines(query, originals[places])
            best = np.lexsort((ids[places], -scores))[:most]
            found.append((np.full(len(best), number), ids[places][best], scores[best]))
    columns = [np.concatenate(x) for x in zip(*found, strict=True)] if found else [[], [], []]
    return pa.table([pa.array(x, t) for x, t in zip(columns, (pa.int64(), pa.int64(), pa.float64()), strict=True)], ["query", "vec_id", "score"])


def usable(embeddings: DataFrame) -> DataFrame:
    """(vec_id, vector) of the vectors of the usual length that have a direction: finite, no null, not all zero."""
    vectors = embeddings.select("vec_id", F.col("embedding").cast("array<double>").alias("vector")).where("vec_id is not null")
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    vectors = vectors.where(finite & F.exists("vector", lambda x: x != 0))
    lengths = vectors.groupBy(F.size("vector").alias("length")).count().orderBy(F.desc("count"), "length").first()
    return vectors.where(F.size("vector") == (lengths["length"] if lengths else 0))


def nearest_vectors(embeddings: DataFrame, is_query: str, nearest: int = 5, probed: float | None = None) -> DataFrame:
    """(query_id, rank, vec_id, score): the vectors with the largest cosine to each query, best first.

    ``embeddings`` has a unique vec_id and embedding; ``is_query`` is an SQL condition on vec_id. A query
    isn't its own neighbour. Ties go to the smaller vec_id. Vectors that are null, zero, of an unusual
    length or hold a null or non-finite component take no part. Scores are exact; a neighbour in a list
    that isn't read can be missed. ``probed`` is the share of lists read, by default one measured on a sample (see
    :func:`share_to_read`). An empty table gives an empty result.
    """
    spark, most = embeddings.sparkSession, nearest + 1
    every = saved(spark, usable(embeddings), "vectors")
    # Of equal vectors only the first few can be among the nearest, and equal queries are searched once.
    copy = F.row_number().over(W.partitionBy("vector").orderBy("vec_id"))
    vectors = saved(spark, every.withColumn("copy", copy).where(F.col("copy") <= most).drop("copy"), "distinct-vectors")
    asked = every.where(is_query)
    queries = asked.groupBy("vector").agg(F.min("vec_id").alias("query"))

    count = vectors.count()
    if not count:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    sample = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE).toArrow()
    units = _unit(_matrix(sample.column("vector")))
    centres = fitted_centres(units, min(len(units), MOST_LISTS, max(1, round(count**0.5))))
    rotation = np.linalg.qr(np.random.default_rng(1).normal(size=(units.shape[1],) * 2))[0]

    def dealt(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                nearest_centre = (_unit(_matrix(batch.column("vector"))) @ centres.T).argmax(1)
                yield pa.record_batch([*batch.columns, pa.array(nearest_centre, pa.int64())], [*batch.schema.names, "list"])

    listed = saved(spark, vectors.mapInArrow(dealt, "vec_id long, vector array<double>, list long"), "lists")
    sizes = np.zeros(len(centres), np.int64)
    for row in listed.groupBy("list").count().collect():  # one number for each of at most MOST_LISTS lists
        sizes[row["list"]] = row["count"]
    parts = -(-sizes // BLOCK_VECTORS)

    probed = share_to_read(units, centres, nearest) if probed is None else probed
    least = int(np.ceil(probed * len(centres)))

    def with_probes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                order = np.argsort(-(_unit(_matrix(batch.column("vector"))) @ centres.T), 1)
                enough = (np.cumsum(sizes[order], 1) < LEAST_CANDIDATES).sum(1) + 1
                lists = [o[: max(least, n)] for o, n in zip(order, enough, strict=True)]
                pairs = [[{"list": int(x), "part": p, "early": i < FIRST * len(row)} for i, x in enumerate(row) for p in range(parts[x])] for row in lists]
                kind = pa.list_(pa.struct([("list", pa.int64()), ("part", pa.int64()), ("early", pa.bool_())]))
                yield pa.record_batch([batch.column("query"), batch.column("vector"), pa.array(pairs, kind)], ["query", "vector", "probes"])

    probes = queries.mapInArrow(with_probes, "query long, vector array<double>, probes array<struct<list: long, part: long, early: boolean>>")
    probes = saved(spark, probes.select("query", "vector", F.inline("probes")), "probes")
    asked_parts = max(1, -(-probes.groupBy("list", "part").count().agg(F.max("count")).first()[0] // BLOCK_QUERIES)) if not probes.isEmpty() else 1
    part_of = F.element_at(F.array(*(F.lit(int(max(1, x))) for x in parts)), (F.col("list") + 1).cast("int"))
    candidates = listed.withColumn("part", F.pmod(F.xxhash64("vec_id"), part_of)).withColumn("turn", F.explode(F.sequence(F.lit(0), F.lit(asked_parts - 1))))
    probes = probes.withColumn("turn", F.pmod(F.xxhash64("query"), F.lit(asked_parts)).cast("int"))
    keys = ["list", "part", "turn"]

    def search(asked: DataFrame) -> DataFrame:
        pairs = asked.groupBy(*keys).cogroup(candidates.groupBy(*keys))
        return pairs.applyInArrow(lambda q, v: _searched(q, v, rotation, most), "query long, vec_id long, score double")

    order = [F.desc("score"), "vec_id"]
    place = F.row_number().over(W.partitionBy("query").orderBy(*order))
    first = search(probes.where("early").withColumn("beat", F.lit(float("inf"))))
    first = saved(spark, first.withColumn("place", place).where(F.col("place") <= most), "first-found")
    # The squared distance of unit vectors is 2 less twice their cosine.
    beat = first.where(F.col("place") == most).select("query", (2 - 2 * F.col("score")).alias("beat"))
    others = probes.where("not early").join(beat, "query", "left").withColumn("beat", F.coalesce("beat", F.lit(float("inf"))))
    found = first.drop("place").unionByName(search(others))
    best = found.withColumn("place", place).where(F.col("place") <= most)

    members = asked.join(queries, "vector").select(F.col("vec_id").alias("query_id"), "query")
    answers = members.join(best.drop("place"), "query").where("query_id <> vec_id")
    ranked = answers.withColumn("rank", F.row_number().over(W.partitionBy("query_id").orderBy(*order)))
    return ranked.where(F.col("rank") <= nearest).select("query_id", "rank", "vec_id", "score")
