"""Decoding raw payloads: hand-made cases and a brute-force comparison on whole tables."""

from __future__ import annotations

import datetime as dt
import json

import pyarrow.parquet as pq
import pytest
from brute import classify
from conftest import UTC, data_dir, normalise
from pyspark.sql import functions as F

from proxiloc.operators import decode
from proxiloc.sources.tables import MESSAGES_SCHEMA

T0 = dt.datetime(2024, 1, 1, tzinfo=UTC)

# A sample payload; each case below changes it in one way. All values are
# made up for the test.
BASE = {
    "rssi": -60,
    "adv_addr": "18:7a:93:00:00:01",
    "adv_constructor": "acme",
    "sniffer_addr": "b8:27:eb:00:00:01",
    "datetime": 1704067201.5,
}


def _payload(**change) -> bytes:
    body = dict(BASE)
    for key, value in change.items():
        if value is KeyError:
            body.pop(key)
        else:
            body[key] = value
    return json.dumps(body).encode()


CASES = [
    ("extra key", _payload(tx_power=-60), None, -60, 1704067201500),
    ("trailing text", _payload() + b" trailing", None, -60, 1704067201500),
    ("fraction", _payload(rssi=-60.9), None, -60, 1704067201500),
    ("quoted int", _payload(rssi="-60"), None, -60, 1704067201500),
    ("quoted fraction", _payload(rssi="-60.9"), None, -60, 1704067201500),
    ("null rssi", _payload(rssi=None), None, 0, 1704067201500),
    ("text rssi", _payload(rssi="abc"), None, 0, 1704067201500),
    ("list rssi", _payload(rssi=[1]), None, 0, 1704067201500),
    ("true rssi", _payload(rssi=True), None, 1, 1704067201500),
    ("twice", b'{"rssi": 0, "rssi": -55, "adv_addr": "a", "adv_constructor": "c", "sniffer_addr": "s", "datetime": 1}',
     None, -55, 1000),
    ("beyond 32 bits", _payload(rssi=4294967297), "rssi_out_of_range", None, None),
    ("missing key", _payload(sniffer_addr=KeyError), "missing_key", None, None),
    ("empty", b"", "not_json_object", None, None),
    ("cut short", b'{"rssi": -', "not_json_object", None, None),
    ("single quoted", b"{'rssi': -60}", "not_json_object", None, None),
    ("null", b"null", "not_json_object", None, None),
    ("array", b"[" + _payload() + b"]", "not_json_object", None, None),
    ("log line", b"sniffer b8:27:eb:00:00:01: scan restarted", "not_json_object", None, None),
    ("sub-ms", _payload(datetime=1704067209.9996), None, -60, 1704067209999),
    ("1.001", _payload(datetime=1.001), None, -60, 1000),
    ("null time", _payload(datetime=None), None, -60, 0),
    ("1e300", _payload(datetime=1e300), "datetime_out_of_range", None, None),
    ("milliseconds", _payload(datetime=1777852809999), "datetime_out_of_range", None, None),
]


@pytest.fixture(scope="module")
def cases_df(spark):
    rows = [(str(i), T0, payload) for i, (_, payload, *_rest) in enumerate(CASES)]
    return spark.createDataFrame(rows, MESSAGES_SCHEMA)


def test_hand_cases(cases_df):
    got = {r.message_id: r for r in decode.classify_payloads(cases_df).collect()}
    for i, (name, _, reason, rssi, ms) in enumerate(CASES):
        row = got[str(i)]
        assert row.reason == reason, name
        if reason is None:
            assert row.rssi == rssi, name
            assert normalise(row.datetime) == ms * 1000, name


def test_text_fields(spark):
    payload = _payload(adv_addr=None, adv_constructor={"x": 1}) 
    bad_bytes = _payload().replace(b"acme", b"t\xe4gwerk")
    df = spark.createDataFrame([("a", T0, payload), ("b", T0, bad_bytes)], MESSAGES_SCHEMA)
    rows = {r.message_id: r for r in decode.decode_readings(df).collect()}
    assert rows["a"].adv_addr == "null"
    assert rows["a"].adv_constructor == ""
    assert rows["b"].adv_constructor == "t�gwerk"


def test_strict_rejects_invented_values(spark):
    df = spark.createDataFrame(
        [("a", T0, _payload(rssi=None)), ("b", T0, _payload(datetime="x")), ("c", T0, _payload(rssi="-61.5"))],
        MESSAGES_SCHEMA,
    )
    reasons = {r.message_id: r.reason for r in decode.classify_payloads(df, strict=True).collect()}
    assert reasons == {"a": "not_numeric", "b": "not_numeric", "c": None}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("strict", [False, True])
def test_matches_brute_force(spark, folder, strict):
    path = f"{data_dir(folder)}/beacon_messages.parquet"
    table = pq.read_table(path, columns=["message_id", "payload"]).to_pylist()
    expected = {}
    for row in table:
        expected.setdefault(row["message_id"], classify(row["payload"], strict))
    df = spark.read.schema(MESSAGES_SCHEMA).parquet(path)
    got = decode.classify_payloads(df, strict=strict).select(
        "message_id", "reason", "rssi", "adv_addr", "adv_constructor", "sniffer_addr",
        F.unix_millis("datetime").alias("ms"),
    )
    mismatches = []
    for r in got.collect():
        e = expected[r.message_id]
        g = (r.reason, r.rssi, r.adv_addr, r.adv_constructor, r.sniffer_addr, r.ms)
        if e[0] is not None:
            g, e = g[:1], e[:1]
        if g != e:
            mismatches.append((r.message_id, g, e))
    assert not mismatches, mismatches[:5]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_accepted_plus_rejected_is_input(spark, folder):
    df = spark.read.schema(MESSAGES_SCHEMA).parquet(f"{data_dir(folder)}/beacon_messages.parquet")
    n = df.count()
    assert decode.decode_readings(df).count() + decode.rejected_payloads(df).count() == n
    strict = decode.decode_readings(df, strict=True)
    assert strict.count() + decode.rejected_payloads(df, strict=True).count() == n
    assert strict.exceptAll(decode.decode_readings(df)).count() == 0
    by_reason = decode.rejects_by_reason(df).agg(F.sum("n")).first()[0]
    assert by_reason + decode.decode_readings(df).count() == n


def test_payload_text_repairs_bytes(spark):
    df = spark.createDataFrame([("a", T0, b"ok \xc3\xa4 \xe4\xf6"), ("b", T0, b"")], MESSAGES_SCHEMA)
    got = {r.message_id: r.text for r in decode.payload_texts(df).collect()}
    assert got == {"a": "ok ä ��", "b": ""}
