"""Reports on places and movement, on hand-made histories with the rows written out."""

from __future__ import annotations

import datetime as dt
import json

from proxiloc.operators import decode, places

T0 = dt.datetime(2026, 5, 4, 7, 59, 30, tzinfo=dt.timezone.utc)
A, B = "b8:27:eb:00:00:01", "b8:27:eb:00:00:02"
X, Y = "18:7a:93:00:00:01", "18:7a:93:00:00:02"


def _at(seconds):
    return (T0 + dt.timedelta(seconds=seconds)).replace(tzinfo=None)


def _history(spark, rows):
    made = [(x, s, T0 + dt.timedelta(seconds=t + 9.999)) for x, s, t in rows]
    return spark.createDataFrame(made, "adv_addr string, sniffer_addr string, datetime timestamp")


def test_stays_run_across_hours_and_end_at_gaps(spark):
    rows = [(X, A, t) for t in (0, 10, 20, 30, 40, 40)] + [(X, A, 60), (X, B, 20), (Y, A, 70)]
    got = {tuple(r) for r in places.location_dwell(_history(spark, rows)).collect()}
    assert got == {(X, A, _at(0), _at(50), 5), (X, A, _at(60), _at(70), 1), (X, B, _at(20), _at(30), 1), (Y, A, _at(70), _at(80), 1)}


def test_occupancy_names_the_first_fullest_window(spark):
    rows = [(X, A, 0), (X, A, 0), (Y, A, 10), (X, A, 10), (X, A, 20), (Y, A, 20), (Y, B, 30)]
    got = {tuple(r) for r in places.sniffer_occupancy(_history(spark, rows)).collect()}
    assert got == {(A, _at(-3570), 2, 2, _at(10)), (B, _at(30), 1, 1, _at(30))}


def test_flows_count_moves_by_hour_of_arrival(spark):
    rows = [(X, A, 0), (X, B, 20), (X, A, 40), (X, B, 100), (Y, A, 0), (Y, B, 10), (Y, B, 0)]
    got = {tuple(r) for r in places.movement_flows(_history(spark, rows)).collect()}
    assert got == {(A, B, _at(-3570), 2, 2, 15.0), (B, A, _at(30), 1, 1, 20.0), (A, B, _at(30), 1, 1, 60.0)}


def test_coverage_has_zeros_for_silent_hours(spark):
    rows = [(-50, X, A, 0), (-60, X, B, 0), (-60, Y, B, 5), (-40, X, A, 40)]
    made = [(r, x, "v", s, T0 + dt.timedelta(seconds=t), None) for r, x, s, t in rows]
    readings = spark.createDataFrame(made, "rssi int, adv_addr string, adv_constructor string, sniffer_addr string, datetime timestamp, publish_ts timestamp")
    got = {tuple(r) for r in places.sniffer_coverage(readings).collect()}
    assert got == {(A, _at(-3570), 1, 1), (B, _at(-3570), 2, 1), (A, _at(30), 1, 1), (B, _at(30), 0, 0)}


def test_repeated_nested_keys_are_read_and_words_are_no_numbers(spark):
    # Made-up payloads.
    base = {"rssi": -50, "adv_addr": X, "sniffer_addr": A, "datetime": 1.5}
    nested = json.dumps(base)[:-1] + ', "adv_constructor": {"a": 1, "a": 2}}'
    texts = [nested] + [json.dumps({**base, "adv_constructor": "v", "rssi": x}) for x in ("NaN", "Infinity", " -61.5 ", "1e1")]
    rows = [(str(i), T0, bytearray(x.encode())) for i, x in enumerate(texts)]
    messages = spark.createDataFrame(rows, "message_id string, publish_ts timestamp, payload binary")
    lenient = {r["message_id"]: r["adv_constructor"] for r in decode.decode_readings(messages).collect()}
    reasons = {r["message_id"]: r["reason"] for r in decode.classify_payloads(messages, strict=True).collect()}
    assert lenient["0"] == ""
    assert reasons == {"0": None, "1": "not_numeric", "2": "rssi_out_of_range", "3": None, "4": None}
