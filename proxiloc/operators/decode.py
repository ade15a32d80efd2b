"""Decoding of raw payloads into typed readings, with every rejection reported.

One pass over the messages parses each payload once and yields both the
accepted readings and the rejected payloads with a reason, so a bad payload
never fails the job and ``accepted + rejected == input`` always holds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from proxiloc.constants import (
    READING_KEYS,
    REASON_DATETIME_RANGE,
    REASON_MISSING_KEY,
    REASON_NOT_NUMERIC,
    REASON_NOT_OBJECT,
    REASON_RSSI_RANGE,
)
from proxiloc.functions.codecs import payload_text
from proxiloc.functions.json_values import (
    accept_repeated_keys,
    evaluate_once,
    int_from_double,
    is_numeric_value,
    is_object,
    json_kind,
    lenient_double,
    lenient_text,
    millis_to_timestamp_checked,
    number_text,
    parse_object,
    seconds_to_millis,
    seconds_to_timestamp,
)

READING_COLUMNS = (
    "message_id",
    "publish_ts",
    "rssi",
    "adv_addr",
    "adv_constructor",
    "sniffer_addr",
    "datetime",
)


def payload_texts(messages: DataFrame) -> DataFrame:
    """One row per message: ``message_id``, ``publish_ts`` and the payload as ``text``."""
    return messages.select("message_id", "publish_ts", payload_text(F.col("payload")).alias("text"))


def _fields(messages: DataFrame) -> DataFrame:
    """Messages parsed once, with the lenient coercions of the five reading fields.

    The work is staged in projections so that each costly expression (the
    parse, the JSON kind of each value, the coerced doubles) is evaluated
    once per row; Catalyst does not inline a projection whose costly
    expressions the next one reads several times.
    """
    j, text = F.col("_json"), payload_text(F.col("payload"))
    parsed = accept_repeated_keys(messages).select("*", parse_object(text, READING_KEYS).alias("_json"))
    kinds = parsed.select("*", *[json_kind(j[k]).alias(f"_kind_{k}") for k in READING_KEYS])
    kind = {k: F.col(f"_kind_{k}") for k in READING_KEYS}
    values = kinds.select(
        "*",
        is_object(j).alias("_is_object"),
        lenient_double(j["rssi"], kind["rssi"]).alias("_rssi_double"),
        lenient_text(j["adv_addr"], number_text(text, "adv_addr"), kind["adv_addr"]).alias("_adv_addr"),
        lenient_text(j["adv_constructor"], number_text(text, "adv_constructor"), kind["adv_constructor"]).alias("_adv_constructor"),
        lenient_text(j["sniffer_addr"], number_text(text, "sniffer_addr"), kind["sniffer_addr"]).alias("_sniffer_addr"),
        lenient_double(j["datetime"], kind["datetime"]).alias("_seconds"),
        _all_present(j).alias("_has_keys"),
        (
            is_numeric_value(j["rssi"], kind["rssi"]) & is_numeric_value(j["datetime"], kind["datetime"])
        ).alias("_numeric"),
    )
    staged = values.select(
        "*",
        int_from_double(F.col("_rssi_double")).alias("_rssi"),
        seconds_to_millis(F.col("_seconds")).alias("_ms"),
    ).drop("_json")
    return evaluate_once(staged)


def _all_present(j: Column) -> Column:
    cond = F.lit(True)
    for key in READING_KEYS:
        cond = cond & j[key].isNotNull()
    return cond


def coerce_fields(messages: DataFrame) -> DataFrame:
    """The five reading fields of every message whose text begins with a JSON object.

    Each field takes its key's last occurrence and the lenient coercions of
    :mod:`proxiloc.functions.json_values`; a missing key gives NULL. The
    datetime is kept as fractional epoch ``seconds``.
    """
    f = _fields(messages)
    return f.where(F.col("_is_object")).select(
        "message_id",
        F.col("_rssi").alias("rssi"),
        F.col("_adv_addr").alias("adv_addr"),
        F.col("_adv_constructor").alias("adv_constructor"),
        F.col("_sniffer_addr").alias("sniffer_addr"),
        F.col("_seconds").alias("seconds"),
    )


def seconds_to_timestamps(messages: DataFrame) -> DataFrame:
    """Payload seconds next to the millisecond timestamp they convert to.

    One row per message with a non-NULL coerced ``seconds``; ``datetime`` is
    NULL when the milliseconds fall outside years 1 to 9999.
    """
    c = coerce_fields(messages)
    return c.where(F.col("seconds").isNotNull()).select(
        "message_id", "seconds", seconds_to_timestamp(F.col("seconds")).alias("datetime")
    )


def classify_payloads(
    messages: DataFrame, strict: bool = False, keep: tuple[str, ...] = ()
) -> DataFrame:
    """Every message with its decoded reading and a rejection ``reason``.

    ``reason`` is NULL for an accepted message. Checks apply in order and the
    first failing one names the reason: the text does not begin with a JSON
    object; a key is missing; the RSSI is outside the 32-bit range; the time
    is outside years 1 to 9999. With ``strict=True`` a message whose RSSI or
    datetime is not a number or numeric text is rejected as well. Columns
    named in ``keep`` are carried through unchanged.
    """
    f = _fields(messages)
    f = f.select("*", millis_to_timestamp_checked(F.col("_ms")).alias("_datetime"))
    dt = F.col("_datetime")
    reason = (
        F.when(~F.col("_is_object"), F.lit(REASON_NOT_OBJECT))
        .when(~F.col("_has_keys"), F.lit(REASON_MISSING_KEY))
        .when(F.col("_rssi").isNull(), F.lit(REASON_RSSI_RANGE))
        .when(dt.isNull(), F.lit(REASON_DATETIME_RANGE))
    )
    if strict:
        reason = reason.when(~F.col("_numeric"), F.lit(REASON_NOT_NUMERIC))
    return f.select(
        "message_id",
        "publish_ts",
        F.col("_rssi").alias("rssi"),
        F.col("_adv_addr").alias("adv_addr"),
        F.col("_adv_constructor").alias("adv_constructor"),
        F.col("_sniffer_addr").alias("sniffer_addr"),
        dt.alias("datetime"),
        reason.alias("reason"),
        F.col("payload"),
        *keep,
    )


def accepted(classified: DataFrame) -> DataFrame:
    """Accepted readings of :func:`classify_payloads` in the reading layout."""
    return classified.where(F.col("reason").isNull()).select(*READING_COLUMNS)


def rejected(classified: DataFrame) -> DataFrame:
    """Rejected messages of :func:`classify_payloads`: the payload as text and the reason."""
    return classified.where(F.col("reason").isNotNull()).select(
        "message_id",
        "publish_ts",
        payload_text(F.col("payload")).alias("payload"),
        "reason",
    )


def decode_readings(messages: DataFrame, strict: bool = False) -> DataFrame:
    """Typed readings of every accepted message; repeated messages stay repeated."""
    return accepted(classify_payloads(messages, strict=strict))


def rejected_payloads(messages: DataFrame, strict: bool = False) -> DataFrame:
    """Every message the decoder drops, with its payload text and the reason."""
    return rejected(classify_payloads(messages, strict=strict))


def rejects_by_reason(messages: DataFrame, strict: bool = False) -> DataFrame:
    """Count of rejected messages per reason, for monitoring the feed."""
    return (
        classify_payloads(messages, strict=strict)
        .where(F.col("reason").isNotNull())
        .groupBy("reason")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def assign_event_time(readings: DataFrame) -> DataFrame:
    """Readings with their own time as event time and the publish lag in ms.

    ``publish_lag_ms`` is ``publish_ts - datetime`` in whole milliseconds,
    negative when a reading claims a time after its publication. No reading
    is dropped or shifted for its lag.
    """
    return readings.select(
        "message_id",
        "publish_ts",
        "datetime",
        (F.unix_millis("publish_ts") - F.unix_millis("datetime")).alias("publish_lag_ms"),
    )
