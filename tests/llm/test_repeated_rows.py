"""Passages that repeat among rows with one doc_id, on made-up texts."""

from __future__ import annotations

from proxiloc.llm.repeated_passages import without_repeated_passages


def test_rows_that_share_a_doc_id(spark):
    passage, short = " ".join(f"w{i}" for i in range(30)), "only a few words"
    rows = [(7, passage), (7, passage), (7, f"{short} {passage}"), (7, None), (7, short), (7, short), (8, passage), (None, passage), (None, passage)]
    found = without_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string").repartition(3)).collect()
    assert len(found) == len(rows)
    kept = sorted((r["doc_id"] or 0, r["n_words"], r["n_removed"]) for r in found)
    # The passage stays once under 7, in whichever text comes first, and where there is no doc_id.
    assert kept[:2] == [(0, 30, 0)] * 2 and kept[-1] == (8, 30, 30)
    assert sum(n - gone for doc, n, gone in kept if doc == 7) == 30 + 4 * 3
