"""Removal of common lines against a plain count, on made-up texts."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pytest

from proxiloc.llm import common_lines
from proxiloc.llm.common_lines import build_index, look_up, without_common_lines

SCHEMA = "doc_id long, text string, line string, copies long, shard long"
SPACES = " \t\x0b\f\r"


def line_key(line: str) -> str:
    return line.strip(SPACES).translate({i: i + 32 for i in range(65, 91)})


def test_index_gives_each_key_its_own_place_and_refuses_others():
    draw = np.random.default_rng(5)
    keys = draw.integers(0, 2**63, (5000, 2)).astype(np.uint64)
    keys[:50, 0] = keys[0, 0]  # equal first halves must be told apart too
    counts = np.arange(1, 5001)
    index = build_index(keys, counts)
    assert len(index["counts"]) == 4 * len(keys)
    assert (look_up(index, keys) == counts).all()
    assert not look_up(index, draw.integers(0, 2**63, (20_000, 2)).astype(np.uint64)).any()
    empty = build_index(keys[:0], counts[:0])
    assert not look_up(empty, keys).any()


@pytest.mark.parametrize(("min_documents", "min_chars", "size"), [(3, 1, 100_000), (3, 4, 5), (1, 1, 3)])
def test_common_lines_equal_a_count(spark, monkeypatch, min_documents, min_chars, size):
    monkeypatch.setattr(common_lines, "SHARD_KEYS", size)
    monkeypatch.setattr(common_lines, "SHARD_LOOKUPS", size)
    texts = [None, "", "\n", "Home", " home\t\nÉtat\n\nétat", "HOME\nÉtat\n  État", "a\r\nÉtat\na", "x" * 50_000 + "\nhome"]
    texts += [f"Home\nline {i % 7}\nown {i}\n{'ÀÉ' * (i % 3)}\n" for i in range(60)] + ["All rights reserved"] * 40
    rows = [(None if i % 9 == 0 else i // 2, text, "l", 5, 6) for i, text in enumerate(texts)]
    documents = Counter()
    for text in texts:
        documents.update({line_key(x) for x in (text or "").split("\n")})
    expected = Counter()
    for doc_id, text, *_ in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(line_key(x)) < min_chars or documents[line_key(x)] < min_documents]
        expected[doc_id, len(lines), len(lines) - len(kept), "\n".join(kept)] += 1
    found = without_common_lines(spark, spark.createDataFrame(rows, SCHEMA).repartition(4), min_documents, min_chars)
    assert found.columns == ["doc_id", "n_lines", "n_dropped", "kept_text"]
    assert Counter(map(tuple, found.collect())) == expected


def test_no_documents(spark):
    assert without_common_lines(spark, spark.createDataFrame([], SCHEMA)).isEmpty()
