"""Column expressions: lenient JSON values, codecs and window arithmetic."""

from proxiloc.functions.codecs import encode_location, payload_text
from proxiloc.functions.json_values import (
    lenient_double,
    lenient_int,
    lenient_text,
    seconds_to_timestamp,
    timestamp_to_seconds,
)
from proxiloc.functions.windows import (
    interval_micros,
    stamp_from_start,
    utc_date,
    window_end,
    window_stamp,
    window_start,
)

__all__ = [
    "encode_location",
    "interval_micros",
    "lenient_double",
    "lenient_int",
    "lenient_text",
    "payload_text",
    "seconds_to_timestamp",
    "stamp_from_start",
    "timestamp_to_seconds",
    "utc_date",
    "window_end",
    "window_stamp",
    "window_start",
]
