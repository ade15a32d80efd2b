"""Results written out by hand, for operators that whole tables alone would not prove right."""

from __future__ import annotations

import datetime as dt

import pytest
from conftest import spark_rows
from pyspark.sql import functions as F

from proxiloc.operators import decode, history, monitoring, places, readings, scoring, store
from proxiloc.sinks.history import append_history, merge_history_files, read_history, write_dated
from proxiloc.sources.tables import LOCATIONS_SCHEMA, MESSAGES_SCHEMA, READINGS_SCHEMA, STORE_SCHEMA, as_messages, read_payloads

B, C = "18:7a:93:00:00:01", "18:7a:93:00:00:02"
S, T = "b8:27:eb:00:00:01", "b8:27:eb:00:00:02"


def at(seconds: float, day: int = 4) -> dt.datetime:
    return dt.datetime(2026, 5, day, 8) + dt.timedelta(milliseconds=round(seconds * 1000))


def payload(seconds: float, **other) -> bytes:
    """A made-up message, its numbers written as given."""
    fields = {"rssi": -60, "adv_addr": f'"{B}"', "adv_constructor": '"v"', "sniffer_addr": f'"{S}"'} | other
    epoch = (at(seconds) - dt.datetime(1970, 1, 1)).total_seconds()
    return ("{" + ", ".join(f'"{k}": {v}' for k, v in fields.items()) + f', "datetime": {epoch:.3f}}}').encode()


@pytest.fixture(scope="module")
def messages(spark):
    rows = [("1", at(3), payload(1)), ("2", at(0), payload(5.5)), ("3", at(20), payload(-3, rssi=-50)), ("3", at(20), payload(-3, rssi=-50)), ("4", at(1), b"{}")]
    return spark.createDataFrame(rows, MESSAGES_SCHEMA)


def test_payloads_are_read_as_they_are(spark, messages, scratch):
    messages.write.parquet(f"{scratch}/feed")
    found = read_payloads(spark, f"{scratch}/feed")
    assert found.columns == ["message_id", "publish_ts", "payload"]
    assert sorted(found.collect())[0] == ("1", at(3), payload(1))
    assert found.count() == 5


def test_messages_of_other_sources(spark, scratch):
    queue = spark.createDataFrame([("t", 2, 7, at(1), b"{}")], "topic string, partition int, offset long, timestamp timestamp, value binary")
    assert as_messages(queue).collect() == [("t-2-7", at(1), b"{}")]
    spark.createDataFrame([("a line",)], "value string").write.text(f"{scratch}/lines")
    stream = as_messages(spark.readStream.format("text").load(f"{scratch}/lines"))
    query = stream.writeStream.format("parquet").option("checkpointLocation", f"{scratch}/ck").option("path", f"{scratch}/out")
    query.trigger(availableNow=True).start().awaitTermination()
    assert spark.read.schema(MESSAGES_SCHEMA).parquet(f"{scratch}/out").collect() == [(None, None, b"a line")]


def test_event_time_is_the_readings_own(messages):
    found = decode.assign_event_time(decode.decode_readings(messages))
    late = ("3", at(20), at(-3), 23_000)
    assert sorted(map(tuple, found.collect())) == [("1", at(3), at(1), 2_000), ("2", at(0), at(5.5), -5_500), late, late]


def test_late_messages(messages):
    found = readings.late_messages(decode.decode_readings(messages)).collect()
    assert list(map(tuple, found)) == [("3", at(20), B, S, at(-3), at(0))] * 2


def test_numbers_in_text_fields_keep_their_digits(spark):
    digits = "123456789012345678901234567890123456789012"
    rows = [("1", at(0), payload(0, adv_addr="1.0", adv_constructor=digits, sniffer_addr="true"))]
    found = decode.coerce_fields(spark.createDataFrame(rows, MESSAGES_SCHEMA)).collect()
    assert [tuple(row)[:5] for row in found] == [("1", -60, "1.0", digits, "true")]


@pytest.fixture(scope="module")
def heard(spark):
    rows = [(-60, B, S, 1), (-70, B, S, 2), (-60, B, S, 9.999), (-50, B, T, 3), (-40, B, T, 10), (-80, C, S, 5)]
    return spark.createDataFrame([(r, b, "v", s, at(t), None) for r, b, s, t in rows], READINGS_SCHEMA)


def test_groups_and_samples(heard):
    groups = scoring.group_by_beacon(heard).select("adv_addr", "window_start", "n_readings", "n_sniffers")
    assert sorted(map(tuple, groups.collect())) == [(B, at(0), 4, 2), (B, at(10), 1, 1), (C, at(0), 1, 1)]
    samples = scoring.samples_by_sniffer(heard).select("adv_addr", "sniffer_addr", "window_start", F.sort_array("samples"), "n")
    by_hand = [(B, S, at(0), [-70.0, -60.0, -60.0]), (B, T, at(0), [-50.0]), (B, T, at(10), [-40.0]), (C, S, at(0), [-80.0])]
    assert sorted(map(tuple, samples.collect())) == [(*row, len(row[3])) for row in by_hand]
    ordered = scoring.sorted_samples(heard).select("adv_addr", "sniffer_addr", "window_start", "samples")
    assert sorted(map(tuple, ordered.collect())) == by_hand


def test_margin_to_the_runner_up(heard):
    found = monitoring.nearest_sniffer_margin(heard).where(F.col("adv_addr") == B).collect()
    assert sorted(map(tuple, found)) == [
        (B, at(9.999), T, -50.0, 1, S, -190 / 3, -50 + 190 / 3, 2),
        (B, at(19.999), T, -40.0, 1, None, None, None, 1),
    ]


@pytest.fixture(scope="module")
def locations(spark):
    rows = [(B, S, at(9.999)), (B, S, at(9.999)), (C, 'a"b\\', dt.datetime(1969, 12, 31, 23, 59, 59, 999_000))]
    return spark.createDataFrame(rows, LOCATIONS_SCHEMA)


def test_history_layout_seconds_and_pairs(locations):
    seconds = 1777881609.999
    rows = history.history_rows(locations).withColumn("date", F.col("date").cast("string")).distinct().collect()
    assert sorted(row["date"] for row in rows) == ["1969-12-31", "2026-05-04"]
    assert sorted(row["seconds"] for row in history.with_seconds(locations).collect()) == [-0.001, seconds, seconds]
    one = (B, f'{{"sniffer_addr": "{S}", "adv_addr": "{B}", "datetime": {seconds:.6f}}}')
    other = (C, '{"sniffer_addr": "a\\"b\\\\", "adv_addr": "' + C + '", "datetime": -0.001000}')
    assert sorted(map(tuple, history.current_pairs(locations).collect())) == [one, one, other]


def test_repair_of_each_kind_of_row(spark):
    archive = spark.createDataFrame([(B, S, at(0)), (B, S, at(10)), (B, S, at(20))], LOCATIONS_SCHEMA)
    stored = [(B, S, at(10)), (B, S, at(10)), (B, S, at(20)), (B, T, at(20)), (C, S, at(0)), (C, T, at(0)), (C, S, at(0))]
    repaired = history.repair_history(archive, spark.createDataFrame(stored, LOCATIONS_SCHEMA))
    expected = [(B, S, at(0), "added"), (B, S, at(10), "confirmed"), (B, S, at(20), "corrected"), (C, S, at(0), "kept"), (C, T, at(0), "kept")]
    assert sorted(map(tuple, repaired.collect())) == expected
    again = history.repair_history(archive, repaired).groupBy("action").count().collect()
    assert sorted(map(tuple, again)) == [("confirmed", 3), ("kept", 2)]


def test_merged_history_files(spark, scratch):
    rows = [(f"{B}{i % 50}", S, at(i * 10, 4 + i % 2)) for i in range(2000)] * 2
    table = spark.createDataFrame(rows, LOCATIONS_SCHEMA)
    for i in range(3):
        append_history(table.repartition(5), f"{scratch}/old", i)
    merged = merge_history_files(spark, f"{scratch}/old", f"{scratch}/new").collect()
    assert sorted(tuple(row)[1:] for row in merged) == [(6000, 1), (6000, 1)]
    assert spark_rows(spark.read.parquet(f"{scratch}/new").drop("date")) == spark_rows(read_history(spark, f"{scratch}/old"))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # which would join parts as small as these
    try:
        some = merge_history_files(spark, f"{scratch}/old", f"{scratch}/some", ["2026-05-05"], file_bytes=5_000).collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert len(some) == 1 and some[0]["n_rows"] == 6000 and 1 < some[0]["n_files"] <= 20
    write_dated(table, f"{scratch}/dated")
    assert spark_rows(spark.read.parquet(f"{scratch}/dated").drop("date")) == spark_rows(table)


def test_actions_at_an_outside_service(spark):
    new = f'{{"sniffer_addr": "{S}", "adv_addr": "%s", "datetime": 1777881600.000000}}'
    old, same = '{"sniffer_addr": "x", "adv_addr": "y", "datetime": 1.5}', '{"sniffer_addr": "x", "adv_addr": "y", "datetime": 1777881600}'
    stored = [("b", old, None), ("c", same, None), ("d", "no JSON", None), ("e", "no JSON", 5), ("f", old, None)]
    incoming = spark.createDataFrame([(key, S, at(0)) for key in "abcde"], LOCATIONS_SCHEMA)
    found = store.publish_actions(incoming, spark.createDataFrame(stored, STORE_SCHEMA)).collect()
    until = 1777881600001 + 180_000
    assert sorted(map(tuple, found)) == [
        ("a", "inserted", new % "a", until),
        ("b", "replaced", new % "b", until),
        ("c", "kept", same, None),
        ("d", "blocked", "no JSON", None),
        ("e", "replaced", new % "e", until),
    ]


def test_clocks_are_corrected_by_the_least_delayed_tenth(spark):
    """One clock an hour fast; one right but with held-back readings; one 10 minutes slow, which is let pass."""
    rows = [("fast", i, 3600 - i % 3) for i in range(20)] + [("held", i, -7200 if i > 2 else -1) for i in range(20)] + [("slow", 1, -600)]
    schema = "message_id string, publish_ts timestamp, rssi int, adv_addr string, adv_constructor string, sniffer_addr string, datetime timestamp"
    made = spark.createDataFrame([(str(i), at(i), -1, B, "v", s, at(i + ahead)) for s, i, ahead in rows], schema)
    found = monitoring.correct_clocks(made)
    expected = {("fast", -3_600_000), ("held", 0), ("slow", 0)}
    assert {(row["sniffer_addr"], row["correction_ms"]) for row in found.collect()} == expected
    first = found.where("sniffer_addr = 'fast' and message_id = '4'").first()
    assert (first["publish_ts"], first["datetime"]) == (at(4), at(3)) and found.count() == len(rows)


def test_contacts_count_each_window_once(spark):
    rows = [(B, S, 1), (C, S, 2), (B, T, 3), (C, T, 4), (B, S, 11), (C, S, 12), (B, T, 21), (C, S, 22), (B, T, 31), (C, T, 32), (C, T, 33)]
    found = places.beacon_contacts(spark.createDataFrame([(b, s, at(t)) for b, s, t in rows], LOCATIONS_SCHEMA))
    assert [tuple(row) for row in found.collect()] == [(B, C, dt.date(2026, 5, 4), 30, 20)]


def test_shared_addresses_are_heard_too_widely(spark):
    sniffers = [f"b8:27:eb:00:00:{i:02}" for i in range(20)]
    rows = [(f"18:7a:93:00:01:{i:02}", sniffers[i % 3], 5 * i) for i in range(9)] + [(B, s, 7) for s in sniffers]
    heard = spark.createDataFrame([(-60, b, "v", s, at(t), None) for b, s, t in rows], READINGS_SCHEMA)
    located = spark.createDataFrame([(B, S, at(1)), (B, T, at(2)), (B, S, at(4000))], LOCATIONS_SCHEMA)
    found = [row.asDict() for row in places.shared_addresses(heard, located).collect()]
    assert found == [{"adv_addr": B, "n_hours": 1, "sniffers_heard_by": 20.0, "most_in_an_hour": 20, "typical": 1.0, "places": 1.5}]
