"""Scoring, windows and the nearest sniffer on hand-made readings."""

from __future__ import annotations

import datetime as dt

import pytest
from conftest import UTC, normalise

from proxiloc.operators import readings as ops
from proxiloc.operators import scoring
from proxiloc.sources.tables import READINGS_SCHEMA

T0 = dt.datetime(2024, 1, 1, tzinfo=UTC)
B = "18:7a:93:00:00:01"
S1, S2 = "b8:27:eb:00:00:01", "b8:27:eb:00:00:02"


def _readings(spark, rows):
    return spark.createDataFrame(
        [(rssi, B, "acme", s, T0 + dt.timedelta(seconds=t), None) for s, rssi, t in rows], READINGS_SCHEMA
    )


def _samples(s1, s2):
    return [(S1, v, 1) for v in s1] + [(S2, v, 2) for v in s2]


# (S1 samples, S2 samples, winner by mean, by median, by the original median)
CASES = {
    "basic": ([-60, -62], [-70, -50, -75], S1, S1, S2),
    "outlier": ([-50, -50, -50, -98], [-58, -58], S2, S1, S1),
    "odd count": ([-50, -52], [-80, -90, -85], S1, S1, S2),
    "fraction": ([-60, -61], [-60, -60], S2, S2, S2),
    "tie": ([-60], [-60], S1, S1, S1),
}


@pytest.mark.parametrize("name", list(CASES))
def test_winner_per_method(spark, name):
    s1, s2, mean, median, as_written = CASES[name]
    df = _readings(spark, _samples(s1, s2))
    assert scoring.nearest_sniffer(df, "mean").first().sniffer_addr == mean
    assert scoring.nearest_sniffer(df, "median").first().sniffer_addr == median
    assert scoring.nearest_sniffer_as_written_median(df).first().sniffer_addr == as_written


def test_scores(spark):
    df = _readings(spark, _samples([-60, -62], [-70, -50, -75]))
    mean = {r.sniffer_addr: r.score for r in scoring.sniffer_scores(df, "mean").collect()}
    median = {r.sniffer_addr: r.score for r in scoring.sniffer_scores(df, "median").collect()}
    written = {r.sniffer_addr: r.score for r in scoring.sniffer_scores(df, "median_as_written").collect()}
    assert mean == {S1: -61.0, S2: -65.0}
    assert median == {S1: -61.0, S2: -70.0}
    assert written == {S1: -61.0, S2: -25.0}


def test_unknown_method_fails_before_reading(spark):
    with pytest.raises(ValueError):
        scoring.nearest_sniffer(spark.range(1), "max")


def test_window_edges(spark):
    df = _readings(spark, [(S1, -60, 0), (S1, -60, 9.999), (S1, -60, 10), (S1, -60, -0.001)])
    ms = sorted(normalise(r.stamp) // 1000 for r in ops.stamp_windows(df).collect())
    base = round(T0.timestamp() * 1000)
    assert ms == [base - 1, base + 9999, base + 9999, base + 19999]
    out = scoring.nearest_sniffer(df).collect()
    assert len(out) == 3


def test_filter_is_literal(spark):
    rows = [
        (-60, "18:7A:93:00:00:01", "c", S1, T0, None),
        (-60, " 18:7a:93:00:00:01", "c", S1, T0, None),
        (-60, "18:7a:93", "c", S1, T0, None),
        (-60, B, "c", "dc:a6:32:00:00:01", T0, None),
        (-60, B, "c", S1, T0, None),
    ]
    df = spark.createDataFrame(rows, READINGS_SCHEMA)
    assert ops.filter_devices(df).count() == 1


def test_lateness_rule(spark):
    end = T0 + dt.timedelta(seconds=10)
    rows = [
        (-60, B, "c", S1, T0, end + dt.timedelta(seconds=9.999)),
        (-60, B, "c", S1, T0, end + dt.timedelta(seconds=10)),
        (-60, B, "c", S1, T0, None),
    ]
    df = spark.createDataFrame(rows, READINGS_SCHEMA)
    assert ops.drop_late(df).count() == 2
    assert ops.late_readings(df).count() == 1


def test_flagship_plan_stays_in_the_jvm(spark, sf001):
    from proxiloc.plans import batch

    plan = batch.nearest_sniffer(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "ArrowEval" not in plan
    assert "StringStartsWith" in plan
    assert "SinglePartition" not in plan
    # Both aggregations combine on the map side before their shuffles.
    assert "partial_avg" in plan and "partial_min" in plan
