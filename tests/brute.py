"""Brute-force, row-at-a-time versions of the decoders, used only to check them.

These follow the stated rules directly with Python's ``json`` module, one
payload at a time, so the Spark expressions can be compared against an
independent implementation.
"""

from __future__ import annotations

import json
import math

INT_MIN, INT_MAX = -(2**31), 2**31 - 1
MIN_MS, MAX_MS = -62_135_596_800_000, 253_402_300_799_999
KEYS = ("rssi", "adv_addr", "adv_constructor", "sniffer_addr", "datetime")
_MISSING = object()


def _reject(token):
    raise ValueError(token)


def parse_first_object(text: str):
    """The first JSON value of ``text`` if it is an object, else None."""
    try:
        value, _ = json.JSONDecoder(parse_constant=_reject).raw_decode(text.lstrip(" \t\r\n"))
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def _text_number(s: str):
    s = s.strip()
    if not s or "_" in s or not all(c.isascii() for c in s):
        return None
    try:
        return float(s)
    except ValueError:
        return None


def lenient_double(v):
    if v is _MISSING:
        return None
    if v is None or isinstance(v, (list, dict)):
        return 0.0
    if isinstance(v, bool):
        return 1.0 if v else 0.0
    if isinstance(v, (int, float)):
        return float(v)
    n = _text_number(v)
    return 0.0 if n is None else n


def trunc(x: float) -> float:
    if math.isnan(x):
        return 0.0
    if math.isinf(x):
        return x
    return float(math.trunc(x))


def lenient_int(v):
    d = lenient_double(v)
    if d is None:
        return None
    t = trunc(d)
    return int(t) if INT_MIN <= t <= INT_MAX else None


def lenient_text(v):
    if v is _MISSING:
        return None
    if v is None:
        return "null"
    if isinstance(v, str):
        return v
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, (list, dict)):
        return ""
    return json.dumps(v)


def numeric(v) -> bool:
    if isinstance(v, bool) or v is None or v is _MISSING or isinstance(v, (list, dict)):
        return False
    if isinstance(v, (int, float)):
        return True
    return _text_number(v) is not None


def seconds_to_ms(seconds):
    if seconds is None:
        return None
    t = trunc(seconds * 1000.0)
    return int(t) if MIN_MS <= t <= MAX_MS else None


def classify(payload: bytes, strict: bool = False):
    """(reason, rssi, adv, constructor, sniffer, ms) of one raw payload."""
    text = payload.decode("utf-8", "replace")
    obj = parse_first_object(text)
    if obj is None:
        return ("not_json_object", None, None, None, None, None)
    vals = {k: obj.get(k, _MISSING) for k in KEYS}
    rssi = lenient_int(vals["rssi"])
    ms = seconds_to_ms(lenient_double(vals["datetime"]))
    fields = (
        rssi,
        lenient_text(vals["adv_addr"]),
        lenient_text(vals["adv_constructor"]),
        lenient_text(vals["sniffer_addr"]),
        ms,
    )
    if any(v is _MISSING for v in vals.values()):
        reason = "missing_key"
    elif rssi is None:
        reason = "rssi_out_of_range"
    elif ms is None:
        reason = "datetime_out_of_range"
    elif strict and not (numeric(vals["rssi"]) and numeric(vals["datetime"])):
        reason = "not_numeric"
    else:
        reason = None
    return (reason, *fields)


def stored_ms(value: str):
    """Milliseconds of a stored location value, or a problem label."""
    obj = parse_first_object(value)
    if obj is None:
        return "not_json_object"
    if not {"sniffer_addr", "adv_addr", "datetime"} <= obj.keys():
        return "missing_field"
    ms = seconds_to_ms(lenient_double(obj["datetime"]))
    return "datetime_out_of_range" if ms is None else ms
