"""The cheapest repair of conversations against a relaxation of all edits, on made-up turns."""

from __future__ import annotations

import random

import pytest

from proxiloc.llm import conversation_repair
from proxiloc.llm.conversation_repair import cheapest_edits, repair_conversations

FOLLOW = {"": "su", "s": "u", "u": "a", "a": "u"}
SCHEMA = "conv_id long, turn long, role string, text string, place long, fault string"


def relaxed(codes: list[str]) -> tuple[int, str]:
    """The least (cost, letters) of every position and last role, improved until nothing changes."""
    best, open_nodes = {(0, ""): (0, "")}, [(0, "")]
    while open_nodes:
        row, last = node = open_nodes.pop()
        cost, letters = best[node]
        edges = [((row, new), (cost + 2, letters + "I")) for new in FOLLOW[last] if new != "s"]
        if row < len(codes):
            role, fault = codes[row]
            edges.append(((row + 1, last), (cost + 3, letters + "D")))
            if fault not in "bd":
                more = cost + (fault == "t")
                edges += [((row + 1, new), (more, letters + "K")) for new in FOLLOW[last] if new == role]
                edges += [((row + 1, new), (more + 2, letters + "R")) for new in FOLLOW[last] if new != "s"]
        for target, found in edges:
            if target not in best or found < best[target]:
                best[target] = found
                open_nodes.append(target)
    return min(best[len(codes), end] for end in ("", "a") if (len(codes), end) in best)


@pytest.mark.parametrize("piece", [1, 3, 512])
def test_edits_are_the_cheapest_and_first_in_order(monkeypatch, piece):
    monkeypatch.setattr(conversation_repair, "PIECE_ROWS", piece)
    draw = random.Random(piece)
    for _ in range(400):
        codes = [draw.choice("suat ") + draw.choice("--bdt") for _ in range(draw.randint(0, 9))]
        assert cheapest_edits(codes) == relaxed(codes)


def test_repair_of_odd_conversations(spark):
    # Made-up turns: sound, empty, repeated, without roles or numbers, and without a conversation.
    rows = [
        (1, 0, "system", "Be kind."), (1, 1, "user", "Hi!"), (1, 2, "assistant", "Hello."),
        (2, 4, "user", "What?"), (2, 4, "user", "What?"), (2, 9, "assistant", " \t"),
        (3, None, None, "So it is."), (3, None, "assistant", None),
        (None, 1, "assistant", "It rains"), (None, 1, "assistant", "It rains"),
    ]
    repair = repair_conversations(spark, spark.createDataFrame([(*r, 7, "x") for r in rows], SCHEMA).repartition(3))
    report = {r["conv_id"]: tuple(r)[1:] for r in repair.report.collect()}
    assert report == {
        1: (0, 0, 0, 0, 0, 0, "KKK"),
        2: (4, 1, 1, 0, 1, 8, "KDDI"),
        3: (0, 1, 0, 0, 1, 6, "DD"),
        None: (0, 0, 1, 1, 1, 6, "DD"),
    }
    turns = sorted((r["conv_id"], r["step"], r["role"], r["text"]) for r in repair.turns.collect())
    assert [turn[2:] for turn in turns if turn[0] == 2] == [("user", "What?"), ("assistant", "")]
    assert len([turn for turn in turns if turn[0] == 1]) == 3


def test_long_conversation_and_empty_table(spark):
    rows = [(5, i, "user" if i % 2 == 0 else "assistant", f"Turn {i}.", 0, "") for i in range(3000)]
    repair = repair_conversations(spark, spark.createDataFrame(rows, SCHEMA).repartition(7))
    assert repair.report.collect()[0]["audit"] == "K" * 3000
    assert [r["text"] for r in repair.turns.orderBy("step").collect()] == [r[3] for r in rows]
    empty = repair_conversations(spark, spark.createDataFrame([], SCHEMA))
    assert empty.report.isEmpty() and empty.turns.isEmpty()
