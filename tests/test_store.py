"""The current-location store: an upsert sequence by hand and brute-force checks."""

from __future__ import annotations

import datetime as dt

import pyarrow.parquet as pq
import pytest
from brute import stored_ms
from conftest import UTC, data_dir, normalise

from proxiloc.functions.codecs import LOCATION_JSON_FORMAT
from proxiloc.operators import store
from proxiloc.plans import batch, jobs
from proxiloc.sources.tables import LOCATIONS_SCHEMA, STORE_SCHEMA

T0 = dt.datetime(2024, 1, 1, tzinfo=UTC)
T0_MS = round(T0.timestamp() * 1000)
B = "18:7a:93:00:00:01"
S1, S2, S3 = (f"b8:27:eb:00:00:0{i}" for i in (1, 2, 3))


def _json(sniffer, adv, ms):
    return LOCATION_JSON_FORMAT % (sniffer, adv, ms / 1000.0)


def test_upsert_sequence(spark):
    """One beacon, one incoming location per write, the clock at each location's time."""
    steps = [
        (S1, 9_999, "insert", S1, 9_999),
        (S2, 29_999, "replace", S2, 29_999),
        (S3, 19_999, "ignore", S2, 29_999),
        (S1, 29_999, "ignore", S2, 29_999),
        (S2, 39_999, "replace", S2, 39_999),
        (S3, 220_000, "insert after expiry", S3, 220_000),
    ]
    current = spark.createDataFrame([], STORE_SCHEMA)
    for sniffer, offset, _, want_sniffer, want_offset in steps:
        incoming = spark.createDataFrame(
            [(B, sniffer, T0 + dt.timedelta(milliseconds=offset))], LOCATIONS_SCHEMA
        )
        before = current
        current = spark.createDataFrame(store.publish_current(incoming, before).collect(), STORE_SCHEMA)
        row = current.first()
        assert row.value == _json(want_sniffer, B, T0_MS + want_offset)
        updates = store.location_updates(incoming, before).collect()
        if offset in (29_999,) and sniffer == S2 or offset == 39_999:
            assert [(u.old_sniffer_addr, u.new_sniffer_addr) for u in updates] in ([(S1, S2)], [(S2, S2)])
    assert current.first().expire_at == T0_MS + 220_000 + 1 + 180_000


def _store_rows(folder):
    return pq.read_table(f"{data_dir(folder)}/current_locations.parquet").to_pylist()


def _newest(folder):
    rows = pq.read_table(f"{data_dir(folder)}/location_history.parquet").to_pylist()
    newest = {}
    for r in rows:
        t = normalise(r["datetime"]) // 1000
        if r["adv_addr"] not in newest or t > newest[r["adv_addr"]][0]:
            newest[r["adv_addr"]] = (t, {r["sniffer_addr"]})
        elif t == newest[r["adv_addr"]][0]:
            newest[r["adv_addr"]][1].add(r["sniffer_addr"])
    return newest


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_problems_match_brute_force(spark, folder):
    expected = {r["key"]: stored_ms(r["value"]) for r in _store_rows(folder)}
    problems = {r.key: r.reason for r in batch.current_store_problems(spark, data_dir(folder)).collect()}
    assert problems == {k: v for k, v in expected.items() if isinstance(v, str)}
    decoded = {r.key: r for r in batch.decode_locations(spark, data_dir(folder)).collect()}
    for key, ms in expected.items():
        assert decoded[key].readable == (not isinstance(ms, str))
        if not isinstance(ms, str):
            assert normalise(decoded[key].datetime) == ms * 1000


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_publish_matches_brute_force(spark, folder):
    stored = {r["key"]: r for r in _store_rows(folder)}
    newest = _newest(folder)
    got = {r.key: r for r in jobs.publish_current(spark, data_dir(folder)).collect()}
    assert set(got) == set(stored) | set(newest)
    for key in got:
        old = stored.get(key)
        if key not in newest:
            assert (got[key].value, got[key].expire_at) == (old["value"], old["expire_at"])
            continue
        t, sniffers = newest[key]
        clock = t + 1
        old_ms = stored_ms(old["value"]) if old else None
        wins = (
            old is None
            or (old["expire_at"] is not None and old["expire_at"] <= clock)
            or (isinstance(old_ms, int) and old_ms < t)
        )
        if wins:
            assert got[key].value in {_json(s, key, t) for s in sniffers}
            assert got[key].expire_at == clock + 180_000
        else:
            assert (got[key].value, got[key].expire_at) == (old["value"], old["expire_at"])


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_lookup_upsert_and_updates(spark, folder):
    stored = {r["key"]: r for r in _store_rows(folder)}
    newest = _newest(folder)
    lookup = {r.adv_addr: r.status for r in batch.lookup_current(spark, data_dir(folder)).collect()}
    upserted = {r.key: r.value for r in jobs.upsert_latest(spark, data_dir(folder)).collect()}
    updates = {r.adv_addr: r for r in batch.location_updates(spark, data_dir(folder)).collect()}
    for key, (t, sniffers) in newest.items():
        old = stored.get(key)
        old_ms = stored_ms(old["value"]) if old else None
        status = "absent" if old is None else "unreadable" if isinstance(old_ms, str) else "older" if old_ms < t else "not_older"
        assert lookup[key] == status
        if status in ("absent", "older"):
            assert upserted[key] in {_json(s, key, t) for s in sniffers}
        else:
            assert upserted[key] == old["value"]
        assert (key in updates) == (status == "older")
    for key in set(stored) - set(newest):
        assert upserted[key] == stored[key]["value"]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_expire_current(spark, folder):
    rows = _store_rows(folder)
    readable = [stored_ms(r["value"]) for r in rows]
    as_of = max(ms for ms in readable if isinstance(ms, int))
    expected = {r["key"] for r in rows if r["expire_at"] is None or r["expire_at"] > as_of}
    assert {r.key for r in batch.expire_current(spark, data_dir(folder)).collect()} == expected


def test_publish_is_idempotent(spark, sf001):
    history = spark.read.schema(LOCATIONS_SCHEMA).parquet(f"{sf001}/location_history.parquet")
    initial = spark.read.schema(STORE_SCHEMA).parquet(f"{sf001}/current_locations.parquet")
    once = spark.createDataFrame(store.publish_current(history, initial).collect(), STORE_SCHEMA)
    twice = store.publish_current(history, once)
    assert sorted(once.collect()) == sorted(twice.collect())


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_value_conflicts(spark, folder):
    import json as _json

    expected = set()
    for r in _store_rows(folder):
        ms = stored_ms(r["value"])
        if isinstance(ms, int):
            obj, _ = _json.JSONDecoder().raw_decode(r["value"].lstrip())
            named = obj["adv_addr"] if isinstance(obj["adv_addr"], str) else None
            if named is not None and named != r["key"]:
                expected.add(r["key"])
    assert {r.key for r in batch.store_value_conflicts(spark, data_dir(folder)).collect()} == expected


def test_strict_reject_counts(spark, sf001):
    from proxiloc.operators import decode
    from proxiloc.sources.tables import read_table

    counts = {r.reason: r.n for r in batch.rejects_by_reason_strict(spark, sf001).collect()}
    messages = read_table(spark, sf001, "beacon_messages")
    assert sum(counts.values()) == decode.rejected_payloads(messages, strict=True).count()
    assert "not_numeric" in counts
