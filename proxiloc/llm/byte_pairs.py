"""Byte-level BPE encoding and decoding with a public vocabulary, as recursive DuckDB queries per partition.

Texts are cut into pieces by the vocabulary's split pattern. The distinct pieces of a block of documents
that no block before it had start as lists of byte tokens. Each turn of the recursion joins the neighbouring
tokens with the merge table and contracts each piece's leftmost pair of lowest rank, until no pair of any
piece can be merged. The tokens of a document are those of its pieces in turn. Ordered aggregation decodes
them: it puts the bytes of a document's tokens in a row.
"""

from __future__ import annotations

import base64
import heapq
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import duckdb
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

#: The split pattern of the public rank files.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Characters of text that are encoded at a time, beyond a single longer document.
BLOCK_CHARS = 500_000
#: Longer pieces are merged by a queue, as each turn of the recursion reads a piece from start to end.
LONG_PIECE = 400
#: Once a process holds the tokens of so many distinct pieces, it starts anew with the next block.
HELD_PIECES = 500_000

#: Every pair of tokens that joins to a token, with the id of that token, which is its rank.
MERGES = """
CREATE TABLE merges AS
SELECT a.id AS one, b.id AS other, t.id AS merged
FROM (SELECT id, hex, unnest(range(2, length(hex), 2)) AS cut FROM ranks) t
JOIN ranks a ON a.hex = substr(t.hex, 1, t.cut)
JOIN ranks b ON b.hex = substr(t.hex, t.cut + 1)
"""

#: From table pieces (piece, tokens): each piece's tokens after the last possible merge.
CONTRACTED = """
WITH RECURSIVE turns AS (
    SELECT piece, tokens FROM pieces
    UNION ALL
    SELECT piece, tokens[:best % 1024 - 1] || [best // 1024] || tokens[best % 1024 + 2:]
    FROM turns JOIN (
        SELECT piece, min(merged * 1024 + place) AS best
        FROM (
            SELECT piece, unnest(range(1, len(tokens))) AS place, unnest(tokens[:-2]) AS first, unnest(tokens[2:]) AS second
            FROM turns
        ) pairs
        JOIN merges ON one = first AND other = second
        GROUP BY piece
    ) lowest USING (piece)
)
SELECT piece, arg_min(tokens, len(tokens)) AS tokens FROM turns GROUP BY piece
"""

#: From table tokens (document, place, id): each document's bytes in order, as hexadecimal digits.
DECODED = """
SELECT document, string_agg(hex, '' ORDER BY place) AS hex
FROM tokens JOIN ranks USING (id) GROUP BY document
"""


def read_ranks(path: str) -> bytes:
    """The content of a rank file: on each line a token in base64 and its rank. A vocabulary has a fixed size."""
    with open(path, "rb") as file:
        return file.read()


class Vocabulary:
    """A vocabulary and its merge table in an in-memory database, with the tokens of the pieces met so far."""

    def __init__(self, ranks: bytes):
        pairs = [line.split() for line in ranks.splitlines() if line.strip()]
        self.ids = {base64.b64decode(token): int(rank) for token, rank in pairs}
        self.db = duckdb.connect(config={"threads": 1, "memory_limit": "300MB"})
        self.put("given", {"id": pa.array(self.ids.values(), pa.int64()), "hex": pa.array([x.hex() for x in self.ids])})
        self.db.execute("CREATE TABLE ranks AS SELECT * FROM given")
        self.db.execute(MERGES)
        self.bytes = np.array([self.ids[bytes([x])] for x in range(256)])
        self.forget()

    def put(self, name: str, columns: dict) -> None:
        self.db.register(name, pa.table(columns))

    def forget(self) -> None:
        """Drops the pieces encoded so far."""
        self.known: dict[str, int] = {}
        self.tokens, self.ends = np.zeros(0, np.int32), np.zeros(1, np.int64)

    def merged_by_queue(self, piece: bytes) -> list[int]:
        """The tokens of one long piece: pairs wait in a queue by rank and place."""
        parts = [piece[i : i + 1] for i in range(len(piece))]
        after, before = list(range(1, len(parts) + 1)), list(range(-1, len(parts) - 1))
        queue: list[tuple[int, int, bytes, bytes]] = []

        def offer(i: int) -> None:
            if i >= 0 and after[i] < len(parts):
                rank = self.ids.get(parts[i] + parts[after[i]])
                if rank is not None:
                    heapq.heappush(queue, (rank, i, parts[i], parts[after[i]]))

        for i in range(len(parts)):
            offer(i)
        while queue:
            _, i, one, other = heapq.heappop(queue)
            j = after[i]
            if parts[i] != one or j >= len(parts) or parts[j] != other:
                continue
            parts[i], parts[j], after[i] = one + other, b"", after[j]
            if after[i] < len(parts):
                before[after[i]] = i
            offer(before[i])
            offer(i)
        return [self.ids[x] for x in parts if x]

    def merge(self, pieces: dict[int, bytes]) -> None:
        """Adds the tokens of the pieces numbered next to those of the pieces before."""
        whole, short = {}, {}
        for piece, raw in pieces.items():
            if raw in self.ids:
                whole[piece] = [self.ids[raw]]
            elif len(raw) > LONG_PIECE:
                whole[piece] = self.merged_by_queue(raw)
            else:
                short[piece] = raw
        ends = np.cumsum([0, *map(len, short.values())]).astype(np.int32)
        starts = pa.ListArray.from_arrays(ends, self.bytes[np.frombuffer(b"".join(short.values()), np.uint8)])
        self.put("pieces", {"piece": pa.array(short, pa.int64()), "tokens": starts})
        self.put("others", {"piece": pa.array(whole, pa.int64()), "tokens": pa.array(whole.values(), pa.list_(pa.int64()))})
        merged = self.db.sql(f"SELECT tokens FROM (SELECT * FROM others UNION ALL ({CONTRACTED})) ORDER BY piece").to_arrow_table()
        tokens = merged.column("tokens").combine_chunks()
        self.tokens = np.append(self.tokens, np.asarray(tokens.flatten()).astype(np.int32))
        self.ends = np.append(self.ends, self.ends[-1] + np.cumsum(np.asarray(tokens.value_lengths()), dtype=np.int64))

    def encode(self, texts: list[str | None]) -> list[np.ndarray]:
        """The token ids of each text; none for a null or empty one."""
        found = [regex.findall(PATTERN, text or "") for text in texts]
        lengths = [len(x) for x in found]
        if len(self.known) > HELD_PIECES:
            self.forget()
        pieces = pa.array(chain.from_iterable(found), pa.large_string(), size=sum(lengths)).dictionary_encode()
        distinct, before = pieces.dictionary.to_pylist(), len(self.known)
        numbers = np.fromiter((self.known.setdefault(x, len(self.known)) for x in distinct), np.int64)
        new = {int(n): x.encode() for n, x in zip(numbers, distinct, strict=True) if n >= before}
        if new:
            self.merge(new)
        places = numbers[np.asarray(pieces.indices)]
        starts, counts = self.ends[places], self.ends[places + 1] - self.ends[places]
        after = np.cumsum(np.append(0, counts))
        ids = self.tokens[np.repeat(starts - after[:-1], counts) + np.arange(after[-1])]
        return np.split(ids, after[np.cumsum(lengths, dtype=np.int64)])[: len(texts)]

    def decode(self, ids: list[np.ndarray]) -> list[bytes]:
        """The bytes that the token ids of each document stand for."""
        joined = np.concatenate([*ids, np.zeros(0, np.int32)]).astype(np.int64)
        unknown = joined[~np.isin(joined, np.fromiter(self.ids.values(), np.int64))]
        if len(unknown):
            raise ValueError(f"not in the vocabulary: token {unknown[0]}")
        self.put("tokens", {"document": np.repeat(np.arange(len(ids)), [len(x) for x in ids]), "place": np.arange(len(joined)), "id": joined})
        out = [b""] * len(ids)
        for document, digits in self.db.execute(DECODED).fetchall():
            out[document] = bytes.fromhex(digits)
        return out


@lru_cache(maxsize=1)
def vocabulary_of(ranks: bytes) -> Vocabulary:
    """The vocabulary of this process, which the tasks that it runs one after the other share."""
    return Vocabulary(ranks)


def _blocks(batches: Iterator[pa.RecordBatch], column: str, most: int) -> Iterator[pa.RecordBatch]:
    """Runs of rows with about ``most`` characters or tokens each."""
    for batch in batches:
        values = batch.column(column)
        size = np.array([len(x.as_py() or "") if pa.types.is_string(values.type) or pa.types.is_large_string(values.type) else len(x.values or ()) for x in values])
        part = np.cumsum(size) // most
        cuts = np.flatnonzero(np.diff(part, prepend=-1, append=-1)) if len(size) else []
        for start, end in zip(cuts[:-1], cuts[1:], strict=True):
            yield batch.slice(start, end - start)


def _lists(arrays: list[np.ndarray]) -> pa.Array:
    return pa.ListArray.from_arrays(np.cumsum([0, *map(len, arrays)]).astype(np.int32), np.concatenate([*arrays, np.zeros(0, np.int32)]))


def _with(batch: pa.RecordBatch, name: str, values: pa.Array) -> pa.RecordBatch:
    return pa.record_batch([*batch.columns, values], [*batch.schema.names, name])


def _encoded(batches: Iterator[pa.RecordBatch], vocabulary: Vocabulary, text: str, ids: str) -> Iterator[pa.RecordBatch]:
    for batch in _blocks(batches, text, BLOCK_CHARS):
        yield _with(batch, ids, _lists(vocabulary.encode(batch.column(text).to_pylist())))


def _decoded(batches: Iterator[pa.RecordBatch], vocabulary: Vocabulary, ids: str, decoded: str) -> Iterator[pa.RecordBatch]:
    for batch in _blocks(batches, ids, BLOCK_CHARS):
        lists = [np.asarray(x.values) if x.is_valid else np.zeros(0, np.int32) for x in batch.column(ids)]
        yield _with(batch, decoded, pa.array(vocabulary.decode(lists), pa.binary()))


def _schema(df: DataFrame, name: str, kind: str) -> str:
    return ", ".join([*(f"`{x.name}` {x.dataType.simpleString()}" for x in df.schema), f"`{name}` {kind}"])


def encode(df: DataFrame, ranks_path: str, text: str = "text", ids: str = "ids") -> DataFrame:
    """Adds column ``ids``: the token ids of the whole text, without special tokens.

    Null and empty texts have no tokens. Other columns pass through; one named as the new one gives way to it.
    """
    df, ranks = df.drop(ids), read_ranks(ranks_path)
    return df.mapInArrow(lambda x: _encoded(x, vocabulary_of(ranks), text, ids), _schema(df, ids, "array<int>"))


def decode(df: DataFrame, ranks_path: str, ids: str = "ids", decoded: str = "decoded") -> DataFrame:
    """Adds column ``decoded``: the bytes that the token ids stand for; none for null. An unknown id is an error."""
    df, ranks = df.drop(decoded), read_ranks(ranks_path)
    return df.mapInArrow(lambda x: _decoded(x, vocabulary_of(ranks), ids, decoded), _schema(df, decoded, "binary"))


def encode_and_decode(df: DataFrame, ranks_path: str, text: str = "text", ids: str = "ids", decoded: str = "decoded") -> DataFrame:
    """Adds the columns of ``encode`` and ``decode`` in one pass, to store tokens with a check of their bytes."""
    df, ranks = df.drop(ids, decoded), read_ranks(ranks_path)

    def both(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = vocabulary_of(ranks)
        return _decoded(_encoded(batches, vocabulary, text, ids), vocabulary, ids, decoded)

    return df.mapInArrow(both, f"{_schema(df, ids, 'array<int>')}, {_schema(df, decoded, 'binary').rpartition(', ')[2]}")
