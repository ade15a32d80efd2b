"""Paths of beacons compared with a plain search over every sniffer of every window."""

from __future__ import annotations

import datetime as dt
import itertools
import random
from collections import defaultdict

import pytest
from conftest import data_dir, normalise

from proxiloc.operators.paths import beacon_paths, best_path
from proxiloc.plans import batch

T0 = dt.datetime(2026, 5, 4, 8, tzinfo=dt.timezone.utc)
SCHEMA = "adv_addr string, sniffer_addr string, window_start timestamp, score double"


def _highest(steps, cost):
    """The highest total over the steps, each a dict of scores by sniffer."""
    totals = dict(steps[0])
    for step in steps[1:]:
        totals = {x: score + max(t - cost * (x != y) for y, t in totals.items()) for x, score in step.items()}
    return max(totals.values())


def _check(scores, found, cost=6.0):
    """``scores`` and ``found`` hold times in epoch microseconds."""
    heard = defaultdict(lambda: defaultdict(dict))
    for adv, sniffer, start, score in scores:
        heard[adv][start][sniffer] = score
    rows = {(r[0], r[1] - 9_999_000): r[2:] for r in found}
    assert len(rows) == len(found) == sum(map(len, heard.values()))
    for adv, windows in heard.items():
        stretches = []
        for start in sorted(windows):
            if not stretches or start - stretches[-1][-1] >= 180_000_000:
                stretches.append([])
            stretches[-1].append(start)
        for stretch in stretches:
            path = [rows[adv, start] for start in stretch]
            assert all(windows[start][sniffer] == pytest.approx(score) for start, (sniffer, score, *_) in zip(stretch, path))
            assert {x[2] for x in path} == {stretch[0]}
            changes = sum(a[0] != b[0] for a, b in itertools.pairwise(path))
            best = _highest([windows[start] for start in stretch], cost)
            assert {round(x[3], 6) for x in path} == {round(path[0][3], 6)}
            assert path[0][3] == pytest.approx(best) == pytest.approx(sum(x[1] for x in path) - cost * changes)


def _rows(df):
    return [tuple(map(normalise, r)) for r in df.collect()]


def test_one_noisy_window_does_not_move_a_beacon(spark):
    rows = [("x", s, T0 + dt.timedelta(seconds=10 * i), v) for i, near in enumerate([-50, -50, -58, -50, -80, -80, -80]) for s, v in (("a", float(near)), ("b", -54.0))]
    found = sorted(beacon_paths(spark.createDataFrame(rows, SCHEMA)).collect(), key=lambda r: r.datetime)
    assert [r.sniffer_addr for r in found] == list("aaaabbb")
    assert {r.total for r in found} == {-50.0 * 3 - 58 - 54 * 3 - 6}


@pytest.mark.parametrize("spread", [1, 4, 12])
def test_random_scores_reach_the_highest_total(spark, spread):
    draw = random.Random(spread)
    rows = []
    for beacon in range(30):
        time = T0
        for _ in range(draw.choice([1, 2, 40])):
            time += dt.timedelta(seconds=draw.choice([10] * 12 + [170, 180]))
            heard = draw.sample("abcde", draw.choice([1, 3, 4, 5]))
            rows += [(str(beacon), s, time, -60.0 - draw.randrange(2 * spread) / 2) for s in heard]
    _check([tuple(map(normalise, r)) for r in rows], _rows(beacon_paths(spark.createDataFrame(rows, SCHEMA))))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_paths_of_the_tables(spark, folder):
    scores = batch.mean_rssi(spark, data_dir(folder)).select("adv_addr", "sniffer_addr", "window_start", "score")
    _check(_rows(scores), _rows(batch.beacon_paths(spark, data_dir(folder))))


def test_no_scores_and_no_cost(spark):
    assert beacon_paths(spark.createDataFrame([], SCHEMA)).collect() == []
    rows = [("x", s, T0 + dt.timedelta(seconds=10 * i), v) for i, s, v in [(0, "a", -1.0), (0, "b", -2.0), (1, "a", -2.0), (1, "b", -1.0)]]
    assert {r.total for r in beacon_paths(spark.createDataFrame(rows, SCHEMA), change_cost=0.0).collect()} == {-2.0}
    with pytest.raises(ValueError):
        beacon_paths(spark.createDataFrame([], SCHEMA), change_cost=-1.0)


def test_the_sniffers_around_a_gap_count():
    steps = [[("a", -50.0), ("b", -48.0)], [("a", -50.0), ("b", -48.0)]]
    assert [x for x, _ in best_path(steps, "a", "a", 6.0)] == ["a", "a"]
    assert [x for x, _ in best_path(steps, "a", None, 3.0)] == ["b", "b"]
    assert [x for x, _ in best_path(steps, None, None, 6.0)] == ["b", "b"]
