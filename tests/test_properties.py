"""Properties: Spark's scoring equals a brute-force scorer; order and partitioning do not matter."""

from __future__ import annotations

import datetime as dt
import statistics
from collections import defaultdict

from conftest import UTC, normalise
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from proxiloc.operators import readings as ops
from proxiloc.operators import scoring
from proxiloc.sources.tables import READINGS_SCHEMA

T0 = dt.datetime(2024, 1, 1, tzinfo=UTC)
BEACONS = ["18:7a:93:00:00:01", "18:7a:93:00:00:02", "18:7A:93:00:00:03", "00:11:22:00:00:04"]
SNIFFERS = ["b8:27:eb:00:00:01", "b8:27:eb:00:00:02", "b8:27:eb:00:00:03", "dc:a6:32:00:00:01"]

reading = st.tuples(
    st.sampled_from(BEACONS),
    st.sampled_from(SNIFFERS),
    st.integers(min_value=-100, max_value=0),
    st.integers(min_value=-25_000, max_value=40_000),  # milliseconds from T0, some before it
    st.one_of(st.none(), st.integers(min_value=-5_000, max_value=60_000)),  # publish offset
)


def brute_nearest(rows, method, size_ms=10_000):
    groups = defaultdict(lambda: defaultdict(list))
    for adv, sniffer, rssi, ms, _ in rows:
        if adv.startswith("18:7a:93:") and sniffer.startswith("b8:27:eb:"):
            t = round(T0.timestamp() * 1000) + ms
            groups[(adv, t - t % size_ms)][sniffer].append(float(rssi))
    out = set()
    for (adv, start), per in groups.items():
        score = {s: (sum(v) / len(v) if method == "mean" else statistics.median(v)) for s, v in per.items()}
        best = max(score.values())
        winner = min(s for s, v in score.items() if v == best)
        out.add((adv, winner, (start + size_ms - 1) * 1000))
    return out


def _frame(spark, rows):
    data = [
        (rssi, adv, "acme", sniffer, T0 + dt.timedelta(milliseconds=ms),
         None if p is None else T0 + dt.timedelta(milliseconds=ms + p))
        for adv, sniffer, rssi, ms, p in rows
    ]
    return spark.createDataFrame(data, READINGS_SCHEMA)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=st.lists(reading, min_size=1, max_size=40), method=st.sampled_from(["mean", "median"]))
def test_nearest_matches_brute_force(spark, rows, method):
    df = _frame(spark, rows)
    got = {tuple(normalise(v) for v in r) for r in scoring.nearest_sniffer(df, method).collect()}
    assert got == brute_nearest(rows, method)
    shuffled = df.repartition(5).orderBy("rssi")
    again = {tuple(normalise(v) for v in r) for r in scoring.nearest_sniffer(shuffled, method).collect()}
    assert again == got


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=st.lists(reading, min_size=1, max_size=40))
def test_late_and_kept_partition_the_filtered_rows(spark, rows):
    df = ops.filter_devices(_frame(spark, rows))
    kept, late = ops.drop_late(df).count(), ops.late_readings(df).count()
    assert kept + late == df.count()
    expected_late = 0
    for adv, sniffer, rssi, ms, p in rows:
        if adv.startswith("18:7a:93:") and sniffer.startswith("b8:27:eb:") and p is not None:
            t = round(T0.timestamp() * 1000) + ms
            end = t - t % 10_000 + 10_000
            expected_late += (t + p) >= end + 10_000
    assert late == expected_late
