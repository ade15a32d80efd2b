"""Ranked search against scoring every pair, on made-up texts."""

from __future__ import annotations

import math
import re
from collections import Counter

import numpy as np
import pytest

from proxiloc.llm import lexical_search
from proxiloc.llm.lexical_search import Best, search_documents, search_tree

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
DOCUMENTS = "doc_id long, text string, item long, score double, n long"


def terms(text: str | None) -> list[str]:
    return TERM.findall((text or "").translate({i: i + 32 for i in range(65, 91)}))


def ranked(documents: list[tuple], items: list[tuple], limit: int) -> Counter:
    texts = [(doc_id, Counter(found), len(found)) for doc_id, text in documents if (found := terms(text))]
    total, holding = sum(n for *_, n in texts), Counter(term for _, counts, _ in texts for term in counts)
    result = Counter()
    for item_id, text in items:
        scores = []
        for doc_id, counts, n in texts:
            length, score = 25 + 75 * n * len(texts) // total, 0
            for term in terms(text):
                weight = math.floor(1000 * math.log((2 * len(texts) + 2) / (2 * holding[term] + 1)))
                score += weight * (10**9 * counts[term] // (1000 * counts[term] + 8 * length))
            if score:
                scores.append((-score, doc_id is None, doc_id or 0))
        for rank, (score, unnamed, doc_id) in enumerate(sorted(scores)[:limit], 1):
            result[item_id, rank, None if unnamed else doc_id, -score] += 1
    return result


@pytest.mark.parametrize(("limit", "cells", "leaf", "block"), [(10, 4_000_000, 64, 256), (3, 900, 2, 4)])
def test_search_equals_scoring_every_pair(spark, monkeypatch, limit, cells, leaf, block):
    monkeypatch.setattr(lexical_search, "TREE_CELLS", cells)
    monkeypatch.setattr(lexical_search, "LEAF_DOCUMENTS", leaf)
    monkeypatch.setattr(lexical_search, "BLOCK_ITEMS", block)
    draw = np.random.default_rng(2)
    words = ["Été", "été", "日本", "don't", "A1", "a1", "x_y", *(f"w{i}" for i in range(80))]
    texts = [" ".join(draw.choice(words, n)) for n in draw.integers(1, 60, 150)] + ["same words here"] * 15
    texts += [None, "", "!?", "w1 " * 5000, "other"]
    documents = [(None if i % 40 == 3 else i - i % 7 % 2, text) for i, text in enumerate(texts)]
    items = [(i % 9 or None, text) for i, text in enumerate([*texts[:8], "same here here", None, "", "unseen", "other", texts[9]])]
    frame = spark.createDataFrame([(*row, 1, 0.5, 2) for row in documents], DOCUMENTS).repartition(3)
    found = search_documents(frame, spark.createDataFrame(items, "item_id long, text string"), limit)
    assert Counter(map(tuple, found.collect())) == ranked(documents, items, limit)


def test_far_balls_stay_closed(monkeypatch):
    scored = []
    monkeypatch.setattr(Best, "offer", lambda self, scores, ids, offer=Best.offer: (scored.append(len(ids)), offer(self, scores, ids)))
    impacts = np.zeros((4096, 40), np.int64)
    impacts[np.arange(4096), np.arange(4096) % 40] = 500_000 + np.arange(4096)
    search_tree(impacts, list(range(4096)), [(np.array([7]), np.array([3000]))], np.ones(40), [best := Best(5)])
    assert [-row[0] for row in best.found] == sorted(3000 * impacts[:, 7], reverse=True)[:5]
    assert sum(scored) < len(impacts) / 2


def test_no_documents_or_items(spark):
    documents, items = spark.createDataFrame([], DOCUMENTS), spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert search_documents(documents, items).isEmpty()
    assert search_documents(items.withColumnRenamed("item_id", "doc_id"), items.limit(0)).isEmpty()
