"""Column codecs for payloads and stored locations."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from proxiloc.functions.json_values import timestamp_to_seconds

# Text of a stored location: keys in this order, one space after each colon
# and comma, and the epoch seconds with a point and exactly six decimals.
LOCATION_JSON_FORMAT = '{"sniffer_addr": "%s", "adv_addr": "%s", "datetime": %.6f}'


def payload_text(payload: Column) -> Column:
    """Decode payload bytes as UTF-8 without ever failing.

    Each maximal invalid byte sequence becomes one U+FFFD; valid text,
    non-ASCII letters included, passes unchanged.
    """
    return F.make_valid_utf8(payload.cast("string"))


def json_string_body(text: Column) -> Column:
    """Escape backslashes and double quotes so text fits inside a JSON string."""
    return F.replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), F.lit('"'), F.lit('\\"'))


def encode_location(sniffer_addr: Column, adv_addr: Column, datetime: Column) -> Column:
    """Render a location as the JSON text the current-location store holds.

    ``format_string`` formats with a fixed locale, so the decimal separator is
    always a point.
    """
    return F.format_string(
        LOCATION_JSON_FORMAT,
        json_string_body(sniffer_addr),
        json_string_body(adv_addr),
        timestamp_to_seconds(datetime),
    )
