"""Operators of the keyed current-location store.

The store holds one row per beacon key: ``key``, ``value`` (a location as
JSON text) and ``expire_at`` (epoch milliseconds, NULL for never). Merging
incoming locations is one aggregation of the newest location per beacon and
one full outer join with the store, keyed by beacon; nothing is looked up
row by row and nothing is collected to the driver.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from proxiloc.constants import (
    CURRENT_TTL_MS,
    LOCATION_KEYS,
    STORE_DATETIME_RANGE,
    STORE_MISSING_FIELD,
    STORE_NOT_OBJECT,
)
from proxiloc.functions.codecs import encode_location
from proxiloc.functions.json_values import (
    accept_repeated_keys,
    evaluate_once,
    is_object,
    lenient_double,
    lenient_text,
    millis_in_range,
    millis_to_timestamp,
    number_text,
    parse_object,
    seconds_to_millis,
)
from proxiloc.operators.history import latest_per_beacon


def decode_store(store: DataFrame) -> DataFrame:
    """Store rows with the stored location read back and a ``problem`` label.

    Adds ``adv_addr``, ``sniffer_addr``, ``datetime`` (NULL unless readable),
    ``expires_at`` and ``readable``; ``problem`` names why a value cannot be
    read: it is not a JSON object, it lacks a field, or its time lies outside
    years 1 to 9999.
    """
    j = F.col("_loc")
    parsed = accept_repeated_keys(store).select("*", parse_object(F.col("value"), LOCATION_KEYS).alias("_loc"))
    has_fields = j["sniffer_addr"].isNotNull() & j["adv_addr"].isNotNull() & j["datetime"].isNotNull()
    ms = seconds_to_millis(lenient_double(j["datetime"]))
    problem = (
        F.when(~is_object(j), F.lit(STORE_NOT_OBJECT))
        .when(~has_fields, F.lit(STORE_MISSING_FIELD))
        .when(~millis_in_range(ms), F.lit(STORE_DATETIME_RANGE))
    )
    decoded = parsed.select(
        "key",
        "value",
        "expire_at",
        problem.alias("problem"),
        lenient_text(j["adv_addr"], number_text(F.col("value"), "adv_addr")).alias("_adv"),
        lenient_text(j["sniffer_addr"], number_text(F.col("value"), "sniffer_addr")).alias("_sniffer"),
        ms.alias("_ms"),
    )
    decoded = evaluate_once(decoded)
    readable = F.col("problem").isNull()
    return decoded.select(
        "key",
        "value",
        "expire_at",
        "problem",
        F.when(readable, F.col("_adv")).alias("adv_addr"),
        F.when(readable, F.col("_sniffer")).alias("sniffer_addr"),
        F.when(readable, F.timestamp_millis(F.col("_ms").cast("long"))).alias("datetime"),
        millis_to_timestamp(F.col("expire_at")).alias("expires_at"),
        readable.alias("readable"),
    )


def decode_locations(store: DataFrame) -> DataFrame:
    """Stored locations as typed rows, with ``readable`` flagging values that cannot be read."""
    return decode_store(store).select(
        "key", "adv_addr", "sniffer_addr", "datetime", "expires_at", "readable"
    )


def current_store_problems(store: DataFrame) -> DataFrame:
    """Stored values that cannot be read, and so block their keys, with the reason."""
    return (
        decode_store(store)
        .where(~F.col("readable"))
        .select("key", "value", F.col("problem").alias("reason"))
    )


def store_value_conflicts(store: DataFrame) -> DataFrame:
    """Readable stored locations whose value names another beacon than their key."""
    return (
        decode_store(store)
        .where(F.col("readable") & (F.col("adv_addr") != F.col("key")))
        .select("key", "value", F.col("adv_addr").alias("value_adv_addr"), "sniffer_addr", "datetime")
    )


def _matched(incoming: DataFrame, store: DataFrame, how: str) -> DataFrame:
    """Newest incoming location per beacon joined with the decoded store on the key.

    For ``left`` and ``inner`` joins only the stored rows whose key arrives
    are decoded: the store is first reduced by a semi-join on the incoming
    keys, so a batch touching few beacons never parses the whole store.
    """
    newest = latest_per_beacon(incoming).select(
        F.col("adv_addr").alias("_in_key"),
        F.col("sniffer_addr").alias("in_sniffer"),
        F.col("datetime").alias("in_datetime"),
    )
    if how in ("left", "inner"):
        store = store.join(newest.select(F.col("_in_key").alias("key")), "key", "left_semi")
    stored = decode_store(store).select(
        F.col("key").alias("_st_key"),
        F.col("value").alias("st_value"),
        F.col("expire_at").alias("st_expire_at"),
        F.col("readable").alias("st_readable"),
        F.col("sniffer_addr").alias("st_sniffer"),
        F.col("datetime").alias("st_datetime"),
    )
    joined = newest.join(stored, newest["_in_key"] == stored["_st_key"], how)
    return joined.select("*", F.coalesce("_in_key", "_st_key").alias("key"))


def _older(stored: Column, incoming: Column) -> Column:
    return F.coalesce(F.col("st_readable") & (stored < incoming), F.lit(False))


def lookup_current(incoming: DataFrame, store: DataFrame) -> DataFrame:
    """Stored location of each incoming beacon, classified against its newest time.

    ``status`` is ``absent`` (no such key), ``unreadable``, ``older`` (stored
    time strictly before the incoming one) or ``not_older``. Expiry is not
    considered.
    """
    m = _matched(incoming, store, "left")
    status = (
        F.when(F.col("_st_key").isNull(), F.lit("absent"))
        .when(~F.col("st_readable"), F.lit("unreadable"))
        .when(F.col("st_datetime") < F.col("in_datetime"), F.lit("older"))
        .otherwise(F.lit("not_older"))
    )
    return m.select(
        F.col("_in_key").alias("adv_addr"),
        F.col("in_datetime").alias("datetime"),
        F.col("st_sniffer").alias("stored_sniffer_addr"),
        F.col("st_datetime").alias("stored_datetime"),
        status.alias("status"),
    )


def _new_value() -> Column:
    return encode_location(F.col("in_sniffer"), F.col("_in_key"), F.col("in_datetime"))


def upsert_latest(incoming: DataFrame, store: DataFrame) -> DataFrame:
    """Merge incoming locations into the store, expiry ignored.

    A key takes the newest incoming location when it is absent or holds a
    readable location with a strictly earlier time; otherwise its value stays
    byte for byte. Applying the same rows twice gives the same store.
    """
    m = _matched(incoming, store, "full")
    wins = F.col("_in_key").isNotNull() & (
        F.col("_st_key").isNull() | _older(F.col("st_datetime"), F.col("in_datetime"))
    )
    return m.select("key", F.when(wins, _new_value()).otherwise(F.col("st_value")).alias("value"))


def publish_current(incoming: DataFrame, store: DataFrame, ttl_ms: int = CURRENT_TTL_MS) -> DataFrame:
    """Write each beacon's newest location into the store with its expiry.

    The write clock is the incoming time plus 1 ms. A key takes the newest
    location, with ``expire_at = clock + ttl_ms``, when it is absent, has
    expired at the clock (``expire_at <= clock``), or holds a readable
    location with a strictly earlier time. Otherwise the stored row stays as
    it was, unreadable values included. ``ttl_ms=None`` writes no expiry.
    """
    m = _matched(incoming, store, "full")
    wins, new_expiry = _publish_wins(ttl_ms)
    return m.select(
        "key",
        F.when(wins, _new_value()).otherwise(F.col("st_value")).alias("value"),
        F.when(wins, new_expiry).otherwise(F.col("st_expire_at")).cast("long").alias("expire_at"),
    )


def _publish_wins(ttl_ms: int | None) -> tuple[Column, Column]:
    clock = F.unix_millis(F.col("in_datetime")) + F.lit(1)
    expired = F.coalesce(F.col("st_expire_at") <= clock, F.lit(False))
    wins = F.col("_in_key").isNotNull() & (
        F.col("_st_key").isNull() | expired | _older(F.col("st_datetime"), F.col("in_datetime"))
    )
    new_expiry = (clock + F.lit(ttl_ms)) if ttl_ms is not None else F.lit(None).cast("long")
    return wins, new_expiry.cast("long")


def publish_changes(
    incoming: DataFrame, store: DataFrame, ttl_ms: int | None = CURRENT_TTL_MS
) -> DataFrame:
    """Only the store rows that :func:`publish_current` inserts or replaces.

    Keys without incoming rows are not read at all, so this is what a job sends to an outside service.
    """
    wins, new_expiry = _publish_wins(ttl_ms)
    return (
        _matched(incoming, store, "left")
        .where(wins)
        .select("key", _new_value().alias("value"), new_expiry.alias("expire_at"))
    )


def publish_actions(
    incoming: DataFrame, store: DataFrame, ttl_ms: int | None = CURRENT_TTL_MS
) -> DataFrame:
    """What :func:`publish_current` does to each incoming key: ``key, action, value, expire_at``.

    ``action`` is ``inserted``, ``replaced``, ``blocked`` (an unreadable value stays) or ``kept`` (a location as
    new stays); value and expiry are those stored afterwards.
    """
    wins, new_expiry = _publish_wins(ttl_ms)
    action = (
        F.when(F.col("_st_key").isNull(), F.lit("inserted"))
        .when(wins, F.lit("replaced"))
        .when(~F.col("st_readable"), F.lit("blocked"))
        .otherwise(F.lit("kept"))
    )
    return _matched(incoming, store, "left").select(
        "key",
        action.alias("action"),
        F.when(wins, _new_value()).otherwise(F.col("st_value")).alias("value"),
        F.when(wins, new_expiry).otherwise(F.col("st_expire_at")).alias("expire_at"),
    )


def location_updates(incoming: DataFrame, store: DataFrame) -> DataFrame:
    """Change feed of the upsert: every replacement of a readable, strictly older location.

    Reported even when the sniffer stays the same; inserts, equal or later
    stored times and unreadable values give no row. Expiry is ignored.
    """
    m = _matched(incoming, store, "inner")
    return m.where(_older(F.col("st_datetime"), F.col("in_datetime"))).select(
        F.col("_in_key").alias("adv_addr"),
        F.col("in_datetime").alias("datetime"),
        F.col("st_sniffer").alias("old_sniffer_addr"),
        F.col("in_sniffer").alias("new_sniffer_addr"),
    )


def expire_current(store: DataFrame, as_of: _dt.datetime | Column | None = None) -> DataFrame:
    """Live rows of the store at clock ``as_of``: ``expire_at`` NULL or strictly after it.

    ``as_of`` defaults to the latest time among readable stored values, which
    Spark evaluates as a scalar subquery, not on the driver.
    """
    if as_of is None:
        latest = decode_store(store).where(F.col("readable")).select(F.max("datetime"))
        as_of_col = latest.scalar()
    elif isinstance(as_of, Column):
        as_of_col = as_of
    else:
        as_of_col = F.lit(as_of).cast("timestamp")
    live = F.col("expire_at").isNull() | (F.col("expire_at") > F.unix_millis(as_of_col))
    return store.where(live).select("key", "value", "expire_at")
