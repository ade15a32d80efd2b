"""History reports compared with brute-force computations over the whole table."""

from __future__ import annotations

from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest
from conftest import data_dir, normalise

from proxiloc.plans import batch


def _history(folder):
    rows = pq.read_table(f"{data_dir(folder)}/location_history.parquet").to_pylist()
    return [(r["adv_addr"], r["sniffer_addr"], normalise(r["datetime"])) for r in rows]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_updates(spark, folder):
    rows = _history(folder)
    by_beacon = defaultdict(lambda: defaultdict(set))
    for adv, sniffer, t in rows:
        by_beacon[adv][t].add(sniffer)
    got = {(r.adv_addr, normalise(r.datetime)): r for r in batch.history_updates(spark, data_dir(folder)).collect()}
    expected_keys = set()
    for adv, times in by_beacon.items():
        ordered = sorted(times)
        for prev, t in zip(ordered, ordered[1:]):
            expected_keys.add((adv, t))
            row = got[(adv, t)]
            assert row.old_sniffer_addr in times[prev]
            assert row.new_sniffer_addr in times[t]
            assert row.changed == (row.old_sniffer_addr != row.new_sniffer_addr)
    assert set(got) == expected_keys
    # A time carrying several sniffers is represented by the same one on both sides.
    for (adv, t), row in got.items():
        nxt = [r for (a, u), r in got.items() if a == adv and u > t]
        if nxt:
            following = min(nxt, key=lambda r: normalise(r.datetime))
            assert following.old_sniffer_addr == row.new_sniffer_addr


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_current_from_history(spark, folder):
    rows = _history(folder)
    latest = {}
    for adv, sniffer, t in rows:
        if adv not in latest or t > latest[adv][0]:
            latest[adv] = (t, {sniffer})
        elif t == latest[adv][0]:
            latest[adv][1].add(sniffer)
    got = batch.current_from_history(spark, data_dir(folder)).collect()
    assert len(got) == len(latest)
    for r in got:
        t, sniffers = latest[r.adv_addr]
        assert normalise(r.datetime) == t and r.sniffer_addr in sniffers


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_dedup_copies_sum_to_input(spark, folder):
    rows = _history(folder)
    got = batch.history_dedup(spark, data_dir(folder)).collect()
    assert Counter({(r.adv_addr, r.sniffer_addr, normalise(r.datetime)): r.copies for r in got}) == Counter(rows)
