"""Documents whose sets of word shingles have a high Jaccard similarity, found by parity sketches.

Each shingle of a document falls into one block of a sketch and XORs its hash into it. A shingle that only
one of two documents has changes one block, so the number of differing blocks is at most the number of such
shingles (the symmetric difference), which the similarity bounds by some ``d`` for sets of known sizes. If
the blocks of either document are put in one common order, the first ``d + 1`` of each must then share a
block (pigeonhole). Documents are joined on these blocks within size bands, which loses no similar pair.
Leaving the same shingles out of all sets moves no two of them apart, so passages that very many documents
share are left out first; they would otherwise tie together documents that have little else in common.

Documents that share a block, directly or through others, form a family. A large one is split into
overlapping ranges of set sizes, as sets of very different sizes can't be similar. Inside, in blocks of
bounded size, parity bit sketches give a lower bound of each pair's symmetric difference as a matrix product, and
the pairs that remain are verified on their shingles until the links found connect them.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from contextlib import ExitStack

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from proxiloc.llm.tables import connected_groups, saved, saved_for_now
from proxiloc.llm.words import mix, window_hashes, word_hashes

#: Each band ends where its sizes exceed its first size by this factor.
BAND_GROWTH = 2
#: Ways to deal shingles to blocks that are tried until a document fills enough of them.
SEEDS = 4
#: All shingles are counted in so many counters. Those of a counter are common if it reaches this share of the
#: documents and this multiple of its neighbours' mean. The choice changes how fast similar documents are found, not which.
COUNTERS, COMMON_IN, COMMON_OF, COMMON_TIMES = 1 << 22, 3, 10_000, 4
#: Counters that are added up together.
COUNTERS_IN_PART = 1 << 12
#: Documents and shingles that one side of a comparison holds, on average.
BLOCK_DOCUMENTS, BLOCK_SHINGLES = 1024, 4_000_000


def shingles(text: bytes | str | None, size: int, lower: bool) -> np.ndarray:
    """The distinct ``size``-word shingles as sorted hashes; a shorter text is one shingle as a whole."""
    words = word_hashes(text, lower)
    if not len(words):
        return words
    return np.unique(window_hashes(words, min(size, len(words))))


def most_apart(size: int, other: int, percent: int) -> int:
    """The largest symmetric difference of two sets of these sizes that are similar enough."""
    return (size + other) * (100 - percent) // (100 + percent)


def bands(size: int, percent: int) -> Iterator[tuple[int, int]]:
    """The first and last size of every band in which a set of ``size`` can meet a similar one."""
    first = 1
    while 100 * size >= percent * first:
        after = first * BAND_GROWTH
        if size < after:
            yield first, after - 1
        first = after


def _counter(items: np.ndarray) -> np.ndarray:
    return (items % np.uint64(COUNTERS)).astype(np.int64)


def block_keys(items: np.ndarray, percent: int, common: np.ndarray) -> np.ndarray:
    """The join keys of a set: the first ``d + 1`` of its filled sketch blocks in each band, by hash.

    ``d`` bounds how far similar sets of the band can be apart. The first deal leaves out the shingles whose
    counter is ``common``. A set that fills no more than ``d`` blocks gives them all and is dealt again, whole and
    by another seed; after the last seed it gives its single shingles.
    """
    rare = items[~common[_counter(items)]]
    keys = []
    for first, last in bands(len(items), percent):
        apart = most_apart(len(items), min(last, 100 * len(items) // percent), percent)
        blocks = most_apart(last, last, percent) * 5 // 4 + 2
        for seed in range(SEEDS):
            hashes = mix((items if seed else rare) + np.uint64(seed))
            if not len(hashes):
                continue
            place = (hashes >> np.uint64(20)) % np.uint64(blocks)
            place = place.astype(np.uint16 if blocks < 1 << 16 else np.uint32)
            order = np.argsort(place, kind="stable")
            place = place[order]
            start = np.flatnonzero(np.r_[True, place[1:] != place[:-1]])
            parity = np.bitwise_xor.reduceat(hashes[order], start)
            found = mix(parity ^ mix(place[start].astype(np.uint64) + np.uint64((first << 24) + (seed << 60))))
            if len(found) > apart:
                keys.append(np.partition(found, apart)[: apart + 1])
                break
            keys.append(found)
        else:
            keys.append(mix(items ^ mix(np.uint64([first]))))
    return np.concatenate(keys)


def _texts(batch: pa.RecordBatch) -> Iterator[tuple[int, bytes | None]]:
    text = batch.column("text").cast(pa.large_binary())
    return zip(batch.column("doc_id").to_pylist(), (x.as_py() for x in text), strict=True)


def _lists(arrays: list[np.ndarray]) -> pa.Array:
    ends = np.cumsum([0, *map(len, arrays)]).astype(np.int32)
    values = np.concatenate([*arrays, np.zeros(0, np.uint64)]).view(np.int64)
    return pa.ListArray.from_arrays(ends, values)


def _sketched(batches: Iterator[pa.RecordBatch], size: int, lower: bool, percent: int, packed: np.ndarray) -> Iterator[pa.RecordBatch]:
    common = np.unpackbits(packed).view(bool)
    for whole in batches:
        for at in range(0, whole.num_rows, 500):
            ids, counts, low, high, keys = [], [], [], [], []
            for doc, text in _texts(whole.slice(at, 500)):
                items = shingles(text, size, lower)
                ids.append(doc)
                counts.append(len(items))
                low.append(np.bitwise_xor.reduce(mix(items + np.uint64(11))).view(np.int64) if len(items) else 0)
                high.append(np.add.reduce(mix(items + np.uint64(13))).view(np.int64) if len(items) else 0)
                keys.append(block_keys(items, percent, common) if len(items) else items)
            columns = [pa.array(x, pa.int64()) for x in (ids, counts, low, high)]
            yield pa.record_batch([*columns, _lists(keys)], ["doc_id", "n_shingles", "low", "high", "keys"])


def _counted(batches: Iterator[pa.RecordBatch], size: int, lower: bool) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(COUNTERS, np.int32)
    for whole in batches:
        for _, text in _texts(whole):
            np.add.at(counts, _counter(shingles(text, size, lower)), 1)
    parts = counts.reshape(-1, COUNTERS_IN_PART)
    yield pa.record_batch([pa.array(range(len(parts)), pa.int32()), pa.array([zlib.compress(x, 1) for x in parts])], ["part", "counts"])


def _reached(table: pa.Table, least: int) -> pa.Table:
    counts = np.zeros(COUNTERS_IN_PART, np.int64)
    for part in table.column("counts"):
        counts += np.frombuffer(zlib.decompress(part.as_py()), np.int32)
    common = np.packbits(counts >= max(least, COMMON_TIMES * counts.mean()))
    return pa.table({"part": table.column("part")[:1], "common": pa.array([common.tobytes()])})


def common_shingles(texts: DataFrame, size: int, lower: bool) -> np.ndarray:
    """Which counters hold shingles that very many documents share, as packed bits, by a count over all documents."""
    least = COMMON_IN * (texts.count() // COMMON_OF + 1)
    counts = texts.mapInArrow(lambda x: _counted(x, size, lower), "part int, counts binary").groupBy("part")
    parts = counts.applyInArrow(lambda x: _reached(x, least), "part int, common binary").collect()
    common = np.zeros((COUNTERS // COUNTERS_IN_PART, COUNTERS_IN_PART // 8), np.uint8)
    for part, bits in parts:
        common[part] = np.frombuffer(bits, np.uint8)
    return common.ravel()


def _parities(sets: list[np.ndarray], bits: int) -> np.ndarray:
    """One row of +1 and -1 per set: the parity of its shingles at each of ``bits`` places."""
    rows = np.empty((len(sets), bits), np.float32)
    for row, items in zip(rows, sets, strict=True):
        row[:] = 1 - 2 * (np.bincount((items % np.uint64(bits)).astype(np.int64), minlength=bits) & 1)
    return rows


def links_between(ids: list[int], sets: list[np.ndarray], left: list[int], right: list[int], percent: int) -> list[tuple[int, int]]:
    """Links between the sets at ``left`` and at ``right`` that connect all that are linked there."""
    sizes = np.array([len(x) for x in sets], np.int64)
    bits = 1 << min(14, max(10, int(sizes.max()).bit_length()))
    parity = _parities([sets[i] for i in left], bits)
    others = parity if left == right else _parities([sets[i] for i in right], bits)
    apart = (bits - parity @ others.T) / 2
    del parity, others
    a, b = sizes[left][:, None], sizes[right][None, :]
    near = (apart * (100 + percent) <= (a + b) * (100 - percent)) & (100 * np.minimum(a, b) >= percent * np.maximum(a, b))
    root = list(range(len(ids)))

    def top(x: int) -> int:
        while root[x] != x:
            root[x] = root[root[x]]
            x = root[x]
        return x

    found = []
    for i, j in np.argwhere(near).tolist():
        x, y = left[i], right[j]
        if top(x) != top(y):
            common = len(np.intersect1d(sets[x], sets[y], assume_unique=True))
            if 100 * common >= percent * (len(sets[x]) + len(sets[y]) - common):
                root[top(x)] = top(y)
                found.append((ids[x], ids[y]))
    return found


def _compared(table: pa.Table, size: int, lower: bool, percent: int) -> pa.Table:
    ids, block = table.column("doc_id").to_pylist(), np.array(table.column("block"))
    sets = [shingles(x.as_py(), size, lower) for x in table.column("text").cast(pa.large_binary())]
    low, high = table.column("low")[0].as_py(), table.column("high")[0].as_py()
    found = links_between(ids, sets, np.flatnonzero(block == low).tolist(), np.flatnonzero(block == high).tolist(), percent)
    return pa.table({"a": pa.array([x for x, _ in found], pa.int64()), "b": pa.array([y for _, y in found], pa.int64())})


def comparisons(members: DataFrame, percent: int) -> DataFrame:
    """Which documents are compared where: (doc_id, block) for each comparison (family, band, low, high).

    ``members`` has a unique doc_id, family and n_shingles. Every pair of a family whose sizes allow it to be
    similar meets in some comparison, between the documents of block ``low`` and those of block ``high``.
    """
    spark, n, items = members.sparkSession, F.count("*"), F.sum("n_shingles")
    parts = F.greatest(F.ceil(n / BLOCK_DOCUMENTS), F.ceil(items / BLOCK_SHINGLES))
    whole = members.groupBy("family").agg(parts.alias("parts"))
    # Sizes of similar sets lie in one step or in neighbouring ones; the hundredth more absorbs rounding.
    step = F.floor(F.log("n_shingles") / F.log(F.lit(101 / percent)))
    stepped = members.join(whole, "family").withColumn("step", F.when(F.col("parts") > 1, step).otherwise(0))
    steps = F.when(F.col("parts") > 1, F.array("step", F.col("step") - 1)).otherwise(F.array("step"))
    banded = stepped.withColumn("band", F.explode(steps)).drop("parts")
    # Without a set of its own lower step, a band only repeats the next one.
    bands_of = banded.groupBy("family", "band").agg(n.alias("n"), items.alias("items"), parts.alias("parts"), F.min("step").alias("lowest"))
    bands_of = saved(spark, bands_of.where("lowest = band").drop("lowest"), "bands")
    # Small ones share a comparison, which their sketches keep apart.
    alone = (F.col("n") > BLOCK_DOCUMENTS // 2) | (F.col("items") > BLOCK_SHINGLES // 2)
    few = bands_of.where(~alone).agg(F.sum("n"), F.sum("items")).first()
    shared = max((few[0] or 0) // BLOCK_DOCUMENTS, (few[1] or 0) // BLOCK_SHINGLES) + 1
    dealt = banded.select("doc_id", "family", "band").join(bands_of, ["family", "band"])
    dealt = dealt.withColumn("block", F.pmod(F.xxhash64("doc_id"), "parts"))
    dealt = dealt.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))
    return dealt.select(
        "doc_id", "block",
        F.when(alone, F.col("family")).alias("family"),
        F.when(alone, F.col("band")).otherwise(F.pmod(F.xxhash64("family", "band"), F.lit(shared))).alias("band"),
        F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"),
    )


def similar_documents(documents: DataFrame, shingle_words: int = 5, percent: int = 80, lower: bool = False) -> DataFrame:
    """Groups documents that link to each other: rows (doc_id, n_shingles, component_id).

    Two documents link when ``100 * |intersection| >= percent * |union|`` for their sets of distinct
    ``shingle_words``-word shingles of the whole text; ``lower`` folds A-Z first. ``component_id`` is the
    smallest doc_id reachable by links. A text with fewer words is one shingle as a whole. Null, empty and
    blank texts have no shingles and link with nothing. Only the columns doc_id and text are read, so other
    columns of any name do no harm; an empty table gives an empty result. Rows that repeat a doc_id are
    returned as often and count as one document.
    """
    spark = documents.sparkSession
    texts = documents.select("doc_id", "text")
    common = common_shingles(texts, shingle_words, lower)
    schema = "doc_id long, n_shingles long, low long, high long, keys array<long>"
    sketched = texts.mapInArrow(lambda x: _sketched(x, shingle_words, lower, percent, common), schema)
    same = ["n_shingles", "low", "high"]
    with ExitStack() as until_met:
        with saved_for_now(spark, sketched, "sketches") as sketches:
            sets = saved(spark, sketches.drop("keys"), "sets")
            # A class of equal sets takes part once, as its first document.
            firsts = sketches.where("n_shingles > 0").groupBy(*same).agg(F.min("doc_id").alias("first"), F.first("keys").alias("keys"))
            keyed = until_met.enter_context(saved_for_now(spark, firsts, "keyed-classes"))
        classes = saved(spark, keyed.drop("keys"), "classes")
        # What is joined here grows with the documents, so it is never broadcast.
        keys = keyed.select("first", F.explode("keys").alias("key"))
        repeated = keys.groupBy("key").count().where("count > 1").select("key")
        met = saved(spark, keys.join(repeated.hint("merge"), "key"), "shared-keys")

    hubs = met.groupBy("key").agg(F.min("first").alias("hub"), F.max("first").alias("last")).where("hub <> last")
    families = connected_groups(spark, met.join(hubs.hint("merge"), "key").select(F.col("first").alias("a"), F.col("hub").alias("b")))
    families = saved(spark, families.toDF("doc_id", "family"), "families")

    members = families.join(sets.select("doc_id", "n_shingles"), "doc_id").dropDuplicates(["doc_id"])
    compared = texts.join(comparisons(saved(spark, members, "members"), percent).hint("merge"), "doc_id")
    compared = compared.groupBy("family", "band", "low", "high")
    links = compared.applyInArrow(lambda x: _compared(x, shingle_words, lower, percent), "a long, b long")
    groups = connected_groups(spark, links)

    labelled = classes.join(groups, classes["first"] == groups["node"], "left").select(*same, F.coalesce("group", "first").alias("component_id"))
    out = sets.join(labelled, same, "left")
    return out.select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
