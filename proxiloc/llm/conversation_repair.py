"""Repairs the turns of conversations with the cheapest edits.

A sound conversation is empty, or holds turns of user and assistant in turn, starting with the user and
ending with the assistant, after one system turn at most. Only the first letter of a role counts here.

Each row has one fault at most: blank text, a repeat of a role and text seen before, or a text that doesn't
end with ``.``, ``!`` or ``?`` (truncated). The edits are:

==========  ====  ==========================================================================
edit        cost
==========  ====  ==========================================================================
K (keep)    0
R (rerole)  2     the turn becomes one of user or assistant
D (delete)  3     the only edit for blank and repeated rows
I (insert)  2     a turn of user or assistant without text
==========  ====  ==========================================================================

A truncated row that stays costs 1 more. Positions and last roles span a lattice whose edges are the edits.
Two searches by cost run through it, one from each end, until no cheaper or equally cheap path can cross
between them. Of all cheapest paths, the one whose letters come first in order is taken.

Null roles and texts count as empty, rows without a turn come first, and rows of one turn are ordered by role
and a digest of their text. Rows with a null conv_id form one conversation. Other columns are left out.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush
from itertools import islice, pairwise
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField, StructType

from proxiloc.llm.tables import saved

#: Rows of a conversation whose edits are searched at once; longer ones are joined from such pieces.
PIECE_ROWS = 512

WHITE_SPACE = " \t\n\x0b\f\r"
#: Last letter of the conversation so far, and the first letters of roles that may follow it.
FOLLOWERS = {"": "su", "s": "u", "u": "a", "a": "u"}
COMPLETE = ("", "a")
NEW_ROLES = {"u": "user", "a": "assistant"}
INSERTS = [(state, 2, "I", role) for state in FOLLOWERS for role in FOLLOWERS[state] if role in NEW_ROLES]

PLAN = (
    "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, "
    "codes string, parts array<struct<place: long, rows: long>>"
)
BATCH_ROWS = 10_000


class Repair(NamedTuple):
    """What :func:`repair_conversations` found and made."""

    report: DataFrame  #: conv_id, gaps, blank, duplicate, truncated, illegal, cost, audit
    turns: DataFrame  #: conv_id, step, role, text; a conversation's turns in the order of step


@lru_cache(maxsize=4096)
def row_edits(code: str) -> list[tuple[str, int, str, str]]:
    """The edits of a row as (last role before, cost, letter, last role after).

    ``code`` is the first letter of its role and its fault: b, d, t or a hyphen.
    """
    role, fault = code
    edits = [(state, 3, "D", state) for state in FOLLOWERS]
    if fault in "bd":
        return edits
    extra = int(fault == "t")
    for state, followers in FOLLOWERS.items():
        for new in followers:
            if new == role:
                edits.append((state, extra, "K", new))
            elif new in NEW_ROLES:
                edits.append((state, 2 + extra, "R", new))
    return edits


def cheapest_path(steps: list[list], start: str, ends: Iterable[str]) -> tuple[int, str] | None:
    """The cost and letters of the cheapest path through ``steps``, the first in order if several are.

    Each step lists its edges as (state, cost, letters, next state); inserts are possible between steps.
    Labels leave a heap by cost, then by distance from its end, so each is final when it leaves: edges
    without cost lead further away, and only edges with a cost stay at a position.
    """
    last = len(steps)
    heaps = [[(0, 0, "", start)], [(0, 0, "", end) for end in ends]]
    heapify(heaps[1])
    settled: list[dict] = [{}, {}]
    best: tuple[float, str] = (float("inf"), "")
    while heaps[0] and heaps[1] and heaps[0][0][0] + heaps[1][0][0] <= best[0]:
        back = heaps[1][0][0] < heaps[0][0][0]
        cost, gone, letters, state = heappop(heaps[back])
        place = last - gone if back else gone
        if (place, state) in settled[back]:
            continue
        settled[back][place, state] = cost, letters
        if (place, state) in settled[not back]:
            rest, others = settled[not back][place, state]
            best = min(best, (cost + rest, others + letters if back else letters + others))
        edges = [(0, edge) for edge in INSERTS]
        if gone < last:
            edges += [(1, edge) for edge in steps[place - 1 if back else place]]
        for moved, (before, price, letter, after) in edges:
            here, there = (after, before) if back else (before, after)
            if here != state:
                continue
            path = letter + letters if back else letters + letter
            neighbour = (place - moved if back else place + moved, there)
            if neighbour in settled[not back]:
                rest, others = settled[not back][neighbour]
                best = min(best, (cost + price + rest, others + path if back else path + others))
            if neighbour not in settled[back]:
                heappush(heaps[back], (cost + price, gone + moved, path, there))
    return None if best[0] == float("inf") else (int(best[0]), best[1])


def cheapest_edits(codes: list[str]) -> tuple[int, str]:
    """The cost and letters of the cheapest repair of a conversation, given as the codes of its rows."""
    pieces = [codes[i : i + PIECE_ROWS] for i in range(0, len(codes), PIECE_ROWS)]
    steps = [row_edits(code) for code in codes]
    if len(pieces) > 1:
        # The cheapest ways through each piece become the edges of a much shorter lattice.
        steps = []
        for i, piece in enumerate(pieces):
            rows = [row_edits(code) for code in piece]
            starts, ends = FOLLOWERS if i else [""], FOLLOWERS if i < len(pieces) - 1 else COMPLETE
            ways = [(a, cheapest_path(rows, a, [b]), b) for a in starts for b in ends]
            steps.append([(a, *way, b) for a, way, b in ways if way])
    return cheapest_path(steps, "", COMPLETE)


def plan_repair(parts: list[dict]) -> dict:
    """Counts, cost and edits of one conversation from its parts in order.

    A part holds consecutive rows: ``place`` of the first, their ``codes``, and the number, first and last
    of their turns.
    """
    codes = "".join(part["codes"] for part in parts)
    roles, faults = codes[::2], codes[1::2]
    known = [part for part in parts if part["turns"]]
    turns = sum(part["turns"] for part in known) - sum(a["last"] == b["first"] for a, b in pairwise(known))
    cost, audit = cheapest_edits([codes[i : i + 2] for i in range(0, len(codes), 2)])
    return {
        "gaps": known[-1]["last"] - known[0]["first"] + 1 - turns if known else 0,
        "blank": faults.count("b"),
        "duplicate": faults.count("d"),
        "truncated": faults.count("t"),
        "illegal": sum(a + b not in ("su", "ua", "au") for a, b in pairwise(roles)),
        "cost": cost,
        "audit": audit,
        "codes": codes,
        "parts": [{"place": part["place"], "rows": len(part["codes"]) // 2} for part in parts],
    }


def repaired_turns(plan: dict) -> Iterator[dict]:
    """The turns that a plan leaves: the row each takes its text from, and its role if that is new."""
    rows = (part["place"] + i for part in plan["parts"] for i in range(part["rows"]))
    roles, last = iter(plan["codes"][::2]), ""
    for step, letter in enumerate(plan["audit"]):
        row = None if letter == "I" else next(rows)
        role = None if letter == "I" else next(roles)
        if letter == "D":
            continue
        last = role if letter == "K" else "a" if last == "u" else "u"
        yield {"step": step, "new_role": None if letter == "K" else NEW_ROLES[last], "row": row}


def _plans(batches: Iterator[pa.RecordBatch], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        plans = [{"conv_id": row["conv_id"], **plan_repair(row["parts"])} for row in batch.to_pylist()]
        yield pa.RecordBatch.from_pylist(plans, schema)


def _turns(batches: Iterator[pa.RecordBatch], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        turns = ({"conv_id": plan["conv_id"], **turn} for plan in batch.to_pylist() for turn in repaired_turns(plan))
        while some := list(islice(turns, BATCH_ROWS)):
            yield pa.RecordBatch.from_pylist(some, schema)


def _map(df: DataFrame, function, schema: str) -> DataFrame:
    ids = df.schema["conv_id"].dataType
    result = StructType([StructField("conv_id", ids), *StructType.fromDDL(schema)])
    arrow = to_arrow_schema(result)
    return df.mapInArrow(lambda batches: function(batches, arrow), result)


def _rows_in_order(spark: SparkSession, conversations: DataFrame) -> DataFrame:
    """All rows in order, numbered by ``place``. A long conversation spreads over several tasks."""
    text = F.coalesce("text", F.lit(""))
    rows = conversations.select("conv_id", F.col("turn").cast("long"), F.coalesce("role", F.lit("")).alias("role"), text.alias("text"))
    order = [F.col("conv_id"), F.col("turn"), F.col("role"), F.xxhash64("text")]
    ending = F.substring(F.rtrim("text", F.lit(WHITE_SPACE)), -1, 1)
    fault = F.when(ending == "", "b").when(ending.isin(".", "!", "?"), "-").otherwise("t")
    rows = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    rows = rows.select("*", F.monotonically_increasing_id().alias("place"), fault.alias("fault"), F.md5("text").alias("digest"))
    return saved(spark, rows, "turns")


def _coded(rows: DataFrame) -> DataFrame:
    """The code of each row's role and fault. Repeats are found by one small record for each repeated text."""
    repeats = rows.where("fault <> 'b'").groupBy("conv_id", "role", "digest").agg(F.min("place").alias("first"), F.count("*").alias("n"))
    repeats = repeats.where("n > 1").toDF("conv", "as_role", "as_digest", "first", "n")
    same = F.col("conv_id").eqNullSafe(F.col("conv")) & (F.col("role") == F.col("as_role")) & (F.col("digest") == F.col("as_digest"))
    role = F.rpad(F.substring("role", 1, 1), 1, " ")
    fault = F.when(F.col("place") > F.col("first"), "d").otherwise(F.col("fault"))
    return rows.join(repeats, same, "left").select("conv_id", "turn", "place", F.concat(role, fault).alias("code"))


def repair_conversations(spark: SparkSession, conversations: DataFrame) -> Repair:
    """Repairs all ``conversations`` (conv_id, turn, role, text) at the least cost.

    Texts stay in their rows: the search for edits reads two characters a row, and the turns it leaves take
    their texts by a join. An empty table gives an empty report and no turns.
    """
    rows = _rows_in_order(spark, conversations)
    turns = F.collect_set("turn")
    codes = F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("place", "code"))), lambda row: row["code"]), "")
    parts = _coded(rows).groupBy("conv_id", F.floor(F.col("place") / PIECE_ROWS).alias("part")).agg(
        F.min("place").alias("place"), codes.alias("codes"), F.size(turns).alias("turns"), F.min("turn").alias("first"), F.max("turn").alias("last")
    )
    parts = parts.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct("place", "codes", "turns", "first", "last"))).alias("parts"))
    plans = saved(spark, _map(parts, _plans, PLAN), "repair_plans")
    left = _map(plans.select("conv_id", "audit", "codes", "parts"), _turns, "step long, new_role string, row long")
    texts = rows.select(F.col("place").alias("row"), "role", "text")
    repaired = left.join(texts, "row", "left").select(
        "conv_id", "step", F.coalesce("new_role", "role").alias("role"), F.coalesce("text", F.lit("")).alias("text")
    )
    return Repair(plans.drop("codes", "parts"), repaired)
