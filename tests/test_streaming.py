"""Streams against batch, multi-file sequences, and restarts from a checkpoint."""

from __future__ import annotations

import datetime as dt
import json
import os
import time
from collections import Counter

import pytest
from conftest import UTC, data_dir, spark_rows
from pyspark.sql import functions as F

from proxiloc.operators import decode, readings, scoring, store
from proxiloc.plans import jobs, streams
from proxiloc.sinks.current import CurrentTable, KeyValueService
from proxiloc.sinks.history import read_history
from proxiloc.sources.tables import LOCATIONS_SCHEMA, MESSAGES_SCHEMA, READINGS_SCHEMA, read_parquet_stream, read_table
from proxiloc.streaming import jobs as stream_jobs
from proxiloc.streaming.nearest import nearest_sniffer_by_publish_time
from proxiloc.streaming.runner import UNTIL_END, await_all, write_end_marker

T0 = dt.datetime(2024, 1, 1, tzinfo=UTC)
B, Z = "18:7a:93:00:00:01", "18:7a:93:00:00:09"
S1, S2, S3 = (f"b8:27:eb:00:00:0{i}" for i in (1, 2, 3))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_publish_time_stream_equals_batch(spark, folder):
    where = data_dir(folder)
    expected = scoring.nearest_sniffer(readings.drop_late(read_table(spark, where, "sniffer_readings")))
    assert spark_rows(streams.nearest_sniffer_stream(spark, where)) == spark_rows(expected)


def test_publish_time_stream_median_equals_batch(spark, sf001):
    expected = scoring.nearest_sniffer(readings.drop_late(read_table(spark, sf001, "sniffer_readings")), "median")
    assert spark_rows(streams.nearest_sniffer_stream_median(spark, sf001)) == spark_rows(expected)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_main_stream_equals_batch(spark, folder):
    where = data_dir(folder)
    decoded = readings.filter_devices(decode.decode_readings(read_table(spark, where, "beacon_messages")))
    expected = scoring.nearest_sniffer(readings.drop_late(decoded))
    assert spark_rows(streams.beacon_location_stream(spark, where)) == spark_rows(expected)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_store_stream_equals_batch(spark, folder):
    where = data_dir(folder)
    assert spark_rows(streams.current_location_stream(spark, where)) == spark_rows(jobs.publish_current(spark, where))


def _write_files(spark, folder, files, schema=READINGS_SCHEMA):
    """One Parquet file per micro-batch, with increasing modification times."""
    os.makedirs(folder, exist_ok=True)
    for i, rows in enumerate(files):
        part = f"{folder}/part-{i:03d}"
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(part)
        for name in os.listdir(part):
            if name.endswith(".parquet"):
                os.rename(f"{part}/{name}", f"{folder}/{i:03d}.parquet")
                stamp = time.time() + i
                os.utime(f"{folder}/{i:03d}.parquet", (stamp, stamp))


def _row(sniffer, rssi, seconds, published=None, beacon=B):
    t = T0 + dt.timedelta(seconds=seconds)
    p = t + dt.timedelta(seconds=1) if published is None else T0 + dt.timedelta(seconds=published)
    return (rssi, beacon, "acme", sniffer, t, p)


def _event_time_run(spark, scratch, files, **options):
    _write_files(spark, f"{scratch}/in", files)
    source = read_parquet_stream(spark, f"{scratch}/in", READINGS_SCHEMA, 1)
    q = stream_jobs.start_event_time_stream(
        source, f"{scratch}/out", f"{scratch}/ck", delay="0 seconds", available_now=True, **options
    )
    await_all(q)
    rows = spark.read.schema(LOCATIONS_SCHEMA).parquet(f"{scratch}/out").collect()
    return sorted((r.sniffer_addr, r.datetime) for r in rows if r.adv_addr == B)


def _stamp(seconds):
    return (T0 + dt.timedelta(seconds=seconds)).replace(tzinfo=None)


A = [_row(S1, -60, 1), _row(S2, -70, 2)]
BB = [_row(S2, -50, 12)]
C = [_row(S1, -80, 25)]
LATE = [_row(S3, -10, 3)]
SENTINEL = [_row(S1, -70, 99, beacon=Z)]


def test_event_time_drops_rows_behind_the_watermark(spark, scratch):
    got = _event_time_run(spark, scratch, [A, BB, C, LATE, SENTINEL])
    assert got == sorted([(S1, _stamp(9.999)), (S2, _stamp(19.999)), (S1, _stamp(29.999))])


def test_event_time_counts_a_row_late_by_one_batch(spark, scratch):
    got = _event_time_run(spark, scratch, [A, BB, LATE, C, SENTINEL])
    assert got == sorted([(S3, _stamp(9.999)), (S2, _stamp(19.999)), (S1, _stamp(29.999))])


def test_event_time_leaves_the_last_window_open_without_a_sentinel(spark, scratch):
    got = _event_time_run(spark, scratch, [A, BB, C, LATE])
    assert got == sorted([(S1, _stamp(9.999)), (S2, _stamp(19.999))])


def test_publish_time_stream_closes_and_restarts(spark, scratch):
    """Windows close when publish time passes them; late rows never count; a restart repeats nothing."""
    files = [
        [_row(S1, -60, 1), _row(S2, -70, 2)],
        [_row(S2, -50, 12)],
        [_row(S3, -10, 3, published=25)],
        [_row(S1, -80, 25)],
    ]
    _write_files(spark, f"{scratch}/in", files)
    ck, out = f"{scratch}/ck", f"{scratch}/out"

    def run(closing=False):
        await_all(
            stream_jobs.start_nearest_sniffer_stream(
                read_parquet_stream(spark, f"{scratch}/in", READINGS_SCHEMA, 1), out, ck, available_now=True, closing=closing
            )
        )

    run()
    run()
    write_end_marker(spark, ck)
    with pytest.raises(RuntimeError):
        run()
    run(closing=True)
    run(closing=True)
    got = sorted((r.sniffer_addr, r.datetime) for r in spark.read.schema(LOCATIONS_SCHEMA).parquet(out).collect())
    stamp = lambda s: (T0 + dt.timedelta(seconds=s)).replace(tzinfo=None)
    assert got == sorted([(S1, stamp(9.999)), (S2, stamp(19.999)), (S1, stamp(29.999))])


def test_clock_lead_guard_keeps_the_watermark_honest(spark, scratch):
    """A reading from a clock an hour fast would close every window; the guard sets it aside."""
    fast = [_row(S3, -40, 3600 + 5, published=6)]
    other = [_row(S1, -70, 5, beacon=Z)]
    counted = [_row(S2, -40, 7)]
    files = [A, fast, other, counted, SENTINEL]
    guarded = _event_time_run(spark, f"{scratch}/guarded", files, max_clock_lead="1 minute")
    unguarded = _event_time_run(spark, f"{scratch}/unguarded", files)
    # Without the guard the fast reading moves the watermark an hour ahead and
    # the (S2, -40) reading two batches later is dropped; with it, it counts.
    assert guarded == [(S2, _stamp(9.999))]
    assert (S1, _stamp(9.999)) in unguarded


def _split_messages(spark, folder, data, parts):
    """The messages in publish order, one file per part, oldest first."""
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    os.makedirs(folder, exist_ok=True)
    ordered = data.withColumn("_part", F.ntile(parts).over(Window.orderBy("publish_ts", "message_id")))
    for i in range(1, parts + 1):
        part = f"{folder}/tmp-{i}"
        ordered.where(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(part)
        for name in os.listdir(part):
            if name.endswith(".parquet"):
                os.rename(f"{part}/{name}", f"{folder}/{i:03d}.parquet")
                stamp = time.time() + i
                os.utime(f"{folder}/{i:03d}.parquet", (stamp, stamp))


def recording_client(folder):
    """What opens a key-value client for tests: one file per key, so that all worker processes see it."""

    class FileClient:
        def get_many(self, keys):
            found = {}
            for key in keys:
                if os.path.exists(f"{folder}/{key}"):
                    with open(f"{folder}/{key}", encoding="utf-8") as file:
                        found[key] = tuple(json.load(file))
            return found

        def set_many(self, rows):
            for key, value, expire_at in rows:
                with open(f"{folder}/{key}", "w", encoding="utf-8") as file:
                    json.dump([value, expire_at], file)
                with open(f"{folder}.log", "a", encoding="utf-8") as log:
                    log.write(f"{key}\n")

        def close(self):
            pass

    os.makedirs(folder)
    return lambda: FileClient()


def _main_job(spark, messages, store0, work, staged, current):
    """Run the main job over three files, at once or with restarts in between, to the end of its input."""
    src = f"{work}/src"

    def once(closing=False):
        source = read_parquet_stream(spark, src, MESSAGES_SCHEMA, 1)
        await_all(*stream_jobs.start_beacon_location_stream(
            source, f"{work}/history", current, f"{work}/rejects", f"{work}/ck", available_now=True, closing=closing))

    _split_messages(spark, f"{work}/all", messages, 3)
    os.makedirs(src, exist_ok=True)
    for i in range(1, 4):
        os.rename(f"{work}/all/{i:03d}.parquet", f"{src}/{i:03d}.parquet")
        if staged:
            once()
            once()  # a restart with nothing new changes nothing
    if not staged:
        once()
    write_end_marker(spark, f"{work}/ck")
    once(closing=True)
    return spark_rows(read_history(spark, f"{work}/history"))


def test_main_stream_restart_repeats_and_loses_nothing(spark, sf0001, scratch):
    """With a table and with an outside service, restarts give what one run gives, and what the merge rule says."""
    messages = read_table(spark, sf0001, "beacon_messages")
    store0 = read_table(spark, sf0001, "current_locations")
    table = CurrentTable(spark, f"{scratch}/table").start(store0)
    whole = _main_job(spark, messages, store0, f"{scratch}/whole", False, table)
    folder = f"{scratch}/service"
    connect = recording_client(folder)
    connect().set_many([tuple(row) for row in store0.collect()])
    service = KeyValueService(connect, problems_path=f"{scratch}/problems")
    staged = _main_job(spark, messages, store0, f"{scratch}/staged", True, service)
    assert max(whole.values()) == 1
    assert staged == whole
    expected = spark_rows(store.publish_current(read_history(spark, f"{scratch}/whole/history"), store0))
    assert spark_rows(table.rows()) == expected
    assert Counter((key, *row) for key, row in connect().get_many(os.listdir(folder)).items()) == expected
    # Offering everything again writes nothing.
    with open(f"{folder}.log", encoding="utf-8") as log:
        writes = log.read()
    service.offer(read_history(spark, f"{scratch}/staged/history"), "again")
    with open(f"{folder}.log", encoding="utf-8") as log:
        assert log.read() == writes
    rejects = spark.read.parquet(f"{scratch}/staged/rejects")
    assert spark_rows(rejects) == spark_rows(decode.rejected_payloads(messages))


def test_arrival_order_makes_no_reading_late(spark, scratch):
    """Readings dealt over files in any order give the result of one batch."""
    table = read_table(spark, data_dir("odd"), "sniffer_readings")
    rows = table.collect()
    _write_files(spark, f"{scratch}/in", [rows[3::5], rows[::5], rows[4::5], rows[1::5], rows[2::5]])
    ck, out = f"{scratch}/ck", f"{scratch}/out"
    for closing in (False, True):
        if closing:
            write_end_marker(spark, ck)
        source = read_parquet_stream(spark, f"{scratch}/in", READINGS_SCHEMA, 1)
        await_all(stream_jobs.start_nearest_sniffer_stream(source, out, ck, "median", disorder=UNTIL_END, available_now=True, closing=closing))
    expected = scoring.nearest_sniffer(readings.drop_late(table), "median")
    assert spark_rows(spark.read.schema(LOCATIONS_SCHEMA).parquet(out)) == spark_rows(expected)


def test_windows_before_1970_and_after_2262_close_too(spark, scratch):
    moments = [dt.datetime(1900, 1, 1, 0, 0, 5), dt.datetime(9999, 12, 31, 23, 59, 55)]
    _write_files(spark, f"{scratch}/in", [[(-60, B, "", S1, moment, None)] for moment in moments])
    for closing in (False, True):
        if closing:
            write_end_marker(spark, f"{scratch}/ck")
        source = read_parquet_stream(spark, f"{scratch}/in", READINGS_SCHEMA, 1)
        await_all(stream_jobs.start_nearest_sniffer_stream(source, f"{scratch}/out", f"{scratch}/ck", available_now=True, closing=closing))
    found = spark.read.schema(LOCATIONS_SCHEMA).parquet(f"{scratch}/out").select("adv_addr", F.date_format("datetime", "y-MM-dd HH:mm:ss.SSS"))
    assert sorted(row[1] for row in found.collect()) == ["1900-01-01 00:00:09.999", "9999-12-31 23:59:59.999"]


def test_stream_plan_stays_in_the_jvm(spark, sf0001):
    source = read_parquet_stream(spark, f"{sf0001}/sniffer_readings.parquet", READINGS_SCHEMA)
    plan = nearest_sniffer_by_publish_time(source)._jdf.queryExecution().toString()
    assert "Python" not in plan and "Pandas" not in plan and "Arrow" not in plan


def test_archive_keeps_each_message_once_over_restarts(spark, scratch):
    # Made-up payloads: equal ones under two ids, an empty one, and copies within and between files.
    day = [dt.datetime(2024, 1, d) for d in (1, 2)]
    a, b, c = ("a", day[0], b"{}"), ("b", day[1], b"{}"), ("c", day[0], b"")
    _write_files(spark, f"{scratch}/in", [[a, a, b], [b, c], [a]], MESSAGES_SCHEMA)
    for _ in range(2):
        source = read_parquet_stream(spark, f"{scratch}/in", MESSAGES_SCHEMA, 1)
        await_all(stream_jobs.start_archive_stream(source, f"{scratch}/archive", f"{scratch}/ck", available_now=True))
    archive = spark.read.parquet(f"{scratch}/archive").select("message_id", "publish_ts", "payload", F.col("date").cast("string"))
    assert sorted(map(tuple, archive.collect())) == [
        ("a", day[0], b"{}", "2024-01-01"),
        ("b", day[1], b"{}", "2024-01-02"),
        ("c", day[0], b"", "2024-01-01"),
    ]


def test_visits_are_joined_by_late_rows_and_reported_once(spark, scratch):
    def at(seconds, sniffer=S1, beacon=B):
        return (beacon, sniffer, T0 + dt.timedelta(seconds=seconds))

    # The row at 170 comes last and joins 0 and 340; 520 is exactly 180 seconds later, a visit of its own.
    files = [[at(0), at(0, S3), at(340, S3), at(340, S2)], [at(0), at(520), at(5, beacon=Z)], [at(170)]]
    _write_files(spark, f"{scratch}/in", files, LOCATIONS_SCHEMA)
    for closing in (False, False, True, True):
        if closing:
            write_end_marker(spark, f"{scratch}/ck")
        source = read_parquet_stream(spark, f"{scratch}/in", LOCATIONS_SCHEMA, 1)
        await_all(stream_jobs.start_beacon_visits_stream(source, f"{scratch}/out", f"{scratch}/ck", available_now=True, closing=closing))
    found = spark.read.schema(streams.VISITS_SCHEMA).parquet(f"{scratch}/out").collect()
    stamp = _stamp
    assert sorted(map(tuple, found)) == [
        (B, stamp(0), stamp(340), stamp(520.001), S1, S2, 3),
        (B, stamp(520), stamp(520), stamp(700.001), S1, S1, 1),
        (Z, stamp(5), stamp(5), stamp(185.001), S1, S1, 1),
    ]


def test_event_time_stream_over_one_batch_equals_batch(spark, sf001):
    """Read as one micro-batch and closed by the marker, nothing is behind the watermark."""
    expected = scoring.nearest_sniffer(read_table(spark, sf001, "sniffer_readings"))
    assert spark_rows(streams.nearest_sniffer_event_watermark(spark, sf001)) == spark_rows(expected)


def test_location_updates_of_a_stream(spark, scratch):
    """Each replacement gives one line, over restarts; keys without a location give none."""
    table = CurrentTable(spark, f"{scratch}/table").start(spark.createDataFrame([], "key STRING, value STRING, expire_at BIGINT"))
    rows = [[(B, S1, T0)], [(B, S2, T0 + dt.timedelta(seconds=10)), (Z, S1, T0)], [(B, S3, T0)]]
    _write_files(spark, f"{scratch}/in", rows, LOCATIONS_SCHEMA)
    for _ in range(2):
        source = read_parquet_stream(spark, f"{scratch}/in", LOCATIONS_SCHEMA, 1)
        await_all(stream_jobs.start_current_location_stream(source, table, f"{scratch}/ck", f"{scratch}/updates", available_now=True))
    found = spark.read.schema(streams.UPDATES_SCHEMA).parquet(f"{scratch}/updates").drop("batch").collect()
    assert list(map(tuple, found)) == [(B, _stamp(10), S1, S2)]
