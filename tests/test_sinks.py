"""Sinks: replays add no copies, writers keep each other's rows, both sinks stay in step."""

from __future__ import annotations

import os

from conftest import spark_rows
from pyspark.sql import functions as F

from proxiloc.operators import decode, scoring, store
from proxiloc.plans import jobs
from proxiloc.sinks import history as hist
from proxiloc.sinks.current import CurrentTable
from proxiloc.sources.tables import read_table


def test_append_history_replay_adds_no_copy(spark, sf001, scratch):
    path = f"{scratch}/history"
    old = read_table(spark, sf001, "location_history")
    new = scoring.nearest_sniffer(read_table(spark, sf001, "sniffer_readings"))
    hist.append_history(old, path, "initial")
    hist.append_history(new, path, 7)
    once = spark_rows(hist.read_history(spark, path))
    hist.append_history(new, path, 7)
    assert spark_rows(hist.read_history(spark, path)) == once
    assert sum(once.values()) == old.count() + new.count()
    initial = hist.read_history(spark, path, with_batch=True).where(F.col("batch") == "initial")
    assert spark_rows(initial.drop("date", "batch")) == spark_rows(old)


def test_history_is_partitioned_by_date(spark, sf001, scratch):
    path = f"{scratch}/history"
    hist.append_history(read_table(spark, sf001, "location_history"), path, "initial")
    assert any(name.startswith("date=") for name in os.listdir(path))
    plan = hist.read_history(spark, path).where(F.col("date") == "2026-05-05")._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "2026-05-05" in plan


def test_two_writers_of_one_table_keep_each_others_rows(spark, sf001, scratch):
    """Batches of two writers, interleaved and repeated in any order, give what one merge of all rows gives."""
    initial, history = read_table(spark, sf001, "current_locations"), read_table(spark, sf001, "location_history")
    one = CurrentTable(spark, f"{scratch}/current").start(initial)
    other = CurrentTable(spark, f"{scratch}/current").start(initial.limit(0))  # it exists, so this changes nothing
    parts = {name: history.where(F.pmod(F.xxhash64("adv_addr", "datetime"), F.lit(4)) == i) for i, name in enumerate(["a-0", "b-0", "a-1", "b-1"])}
    for writer, name in [(one, "a-1"), (other, "b-0"), (one, "a-0"), (other, "b-1"), (one, "a-1"), (other, "b-0")]:
        writer.offer(parts[name], name)
    assert spark_rows(one.rows()) == spark_rows(store.publish_current(history, initial))
    without = store.publish_current(history.join(parts["a-0"], history.columns, "left_anti"), initial)
    assert spark_rows(one.rows(without="a-0")) == spark_rows(without)
    some = initial.select("key").limit(5)
    assert spark_rows(one.rows(keys=some)) == spark_rows(one.rows().join(some, "key", "left_semi"))
    assert spark_rows(one.problems()) == spark_rows(store.current_store_problems(initial))


def test_fan_out_replay_changes_neither_sink(spark, sf001, scratch):
    current = CurrentTable(spark, f"{scratch}/current").start(read_table(spark, sf001, "current_locations"))
    locations = scoring.nearest_sniffer(read_table(spark, sf001, "sniffer_readings"))
    seen = []
    for _ in range(2):
        jobs.fan_out(locations, f"{scratch}/history", current, "b1")
        seen.append((spark_rows(hist.read_history(spark, f"{scratch}/history")), spark_rows(current.rows())))
    assert seen[0] == seen[1]
    assert seen[0][0] == spark_rows(locations)


def test_backfill_equals_scoring_the_decoded_messages(spark, sf001, scratch):
    messages, initial = read_table(spark, sf001, "beacon_messages"), read_table(spark, sf001, "current_locations")
    current = CurrentTable(spark, f"{scratch}/current").start(initial)
    expected = scoring.nearest_sniffer(decode.decode_readings(messages))
    for _ in range(2):  # a rerun replaces its rows
        jobs.backfill(messages, f"{scratch}/history", current, f"{scratch}/rejects", "archive")
        assert spark_rows(hist.read_history(spark, f"{scratch}/history")) == spark_rows(expected)
    assert spark_rows(current.rows()) == spark_rows(store.publish_current(expected, initial))
    rejects = spark.read.parquet(f"{scratch}/rejects")
    assert spark_rows(rejects.drop("batch")) == spark_rows(decode.rejected_payloads(messages))
