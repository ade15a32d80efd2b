"""Lenient reading of JSON objects into typed columns, entirely JVM-side.

A JSON object is parsed once with ``from_json`` into a struct whose fields
are VARIANT values. A VARIANT keeps the JSON type of each value, so the
lenient coercions the feed relies on are plain ``CASE`` expressions:

* a key that is absent gives a SQL NULL field, while a JSON ``null`` gives a
  variant whose type is ``VOID``; the two are told apart;
* the parser reads only the first JSON value of the text and ignores what
  follows it, and the last occurrence of a repeated key wins;
* single quotes, ``NaN`` and other non-standard JSON are rejected, so only
  strict JSON objects count as readable.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from proxiloc.constants import MAX_EPOCH_MS, MIN_EPOCH_MS

CORRUPT_FIELD = "_corrupt_record"

# Options that make Spark's JSON reader accept only strict JSON.
STRICT_JSON_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": CORRUPT_FIELD,
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "allowNumericLeadingZeros": "false",
    "allowUnquotedFieldNames": "false",
    "allowComments": "false",
    "allowUnquotedControlChars": "false",
    "allowBackslashEscapingAnyCharacter": "false",
}

# Text that reads as a number; words like NaN or Infinity do not.
NUMBER = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"

INT_MIN = -(2**31)
INT_MAX = 2**31 - 1


def parse_object(text: Column, keys: Iterable[str]) -> Column:
    """Parse ``text`` into a struct of VARIANT fields, one per key.

    The struct also carries ``_corrupt_record``, which is set when the text
    does not begin with a well-formed JSON object.
    """
    ddl = ", ".join(f"`{k}` VARIANT" for k in keys) + f", `{CORRUPT_FIELD}` STRING"
    return F.from_json(text, ddl, STRICT_JSON_OPTIONS)


def accept_repeated_keys(df: DataFrame) -> DataFrame:
    """Let the session parse JSON whose nested objects repeat a key; the last value wins there too.

    The VARIANT parser otherwise takes such text for malformed. Returns ``df``.
    """
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    return df


def is_object(parsed: Column) -> Column:
    """True when the parsed text began with a well-formed JSON object."""
    return parsed.isNotNull() & parsed[CORRUPT_FIELD].isNull()


def json_kind(value: Column) -> Column:
    """The JSON type of a VARIANT value as Spark names it (``STRING``, ``VOID``...)."""
    return F.schema_of_variant(value)


def _is_number(kind: Column) -> Column:
    return kind.isin("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT") | kind.startswith(
        "DECIMAL"
    )


def lenient_double(value: Column, kind: Column | None = None) -> Column:
    """Read a JSON value as a double the way a lenient JSON tree reader does.

    Numbers keep their value, text that reads as a number gives that number,
    ``true`` gives 1 and ``false`` 0; JSON null, other text, lists and objects
    give 0. A missing key (SQL NULL) stays NULL. ``kind`` may pass the value's
    :func:`json_kind` computed once in an earlier projection.
    """
    kind = json_kind(value) if kind is None else kind
    as_text = F.trim(F.try_variant_get(value, "$", "string"))
    return (
        F.when(value.isNull(), F.lit(None).cast("double"))
        .when(_is_number(kind), F.try_variant_get(value, "$", "double"))
        .when(kind == "STRING", F.coalesce(as_text.try_cast("double"), F.lit(0.0)))
        .when(kind == "BOOLEAN", F.when(F.try_variant_get(value, "$", "boolean"), 1.0).otherwise(0.0))
        .otherwise(F.lit(0.0))
    )


def truncate_toward_zero(x: Column) -> Column:
    """Drop the fraction of a double, rounding toward zero; NaN gives 0."""
    return F.when(F.isnan(x), F.lit(0.0)).when(x < 0, F.ceil(x)).otherwise(F.floor(x)).cast("double")


def lenient_int(value: Column) -> Column:
    """Read a JSON value as a 32-bit integer, truncating toward zero.

    Same rules as :func:`lenient_double`; a result outside the 32-bit signed
    range gives NULL.
    """
    return int_from_double(lenient_double(value))


def int_from_double(d: Column) -> Column:
    """A double truncated toward zero as a 32-bit integer; NULL outside that range.

    ``d`` is referenced several times, so pass a column computed in an
    earlier projection rather than a large expression.
    """
    t = truncate_toward_zero(d)
    return F.when(t.between(INT_MIN, INT_MAX), t.cast("int"))


def number_text(text: Column, key: str) -> Column:
    """The number that the JSON object ``text`` holds under ``key``, exactly as written there.

    This parses the text once more, so use it only in the branch of a ``CASE`` that few rows take.
    """
    return F.from_json(text, f"`{key}` STRING", STRICT_JSON_OPTIONS)[key]


def lenient_text(value: Column, number: Column, kind: Column | None = None) -> Column:
    """Read a JSON value as text.

    Strings are kept as they are, JSON null gives the text ``null``, numbers
    (through ``number``, see :func:`number_text`) and booleans give their JSON
    text, objects and lists the empty string. A missing key stays NULL.
    """
    kind = json_kind(value) if kind is None else kind
    return (
        F.when(value.isNull(), F.lit(None).cast("string"))
        .when(kind == "STRING", F.try_variant_get(value, "$", "string"))
        .when(kind == "VOID", F.lit("null"))
        .when(kind.startswith("OBJECT") | kind.startswith("ARRAY"), F.lit(""))
        .when(_is_number(kind), number)
        .otherwise(F.to_json(value))
    )


def is_numeric_value(value: Column, kind: Column | None = None) -> Column:
    """True for a JSON number or for text that reads as a number."""
    kind = json_kind(value) if kind is None else kind
    as_text = F.trim(F.try_variant_get(value, "$", "string"))
    return (
        F.when(value.isNull(), F.lit(False))
        .when(_is_number(kind), F.lit(True))
        .when(kind == "STRING", as_text.rlike(NUMBER))
        .otherwise(F.lit(False))
    )


def seconds_to_millis(seconds: Column) -> Column:
    """Epoch seconds (double) to whole epoch milliseconds, as a double.

    The seconds are multiplied by 1000 in double precision and truncated
    toward zero, so 1.001 gives 1000 and 1704067209.9996 gives 1704067209999.
    """
    return truncate_toward_zero(seconds * F.lit(1000.0))


def millis_in_range(millis: Column) -> Column:
    """True when whole epoch milliseconds lie within years 1 to 9999."""
    return millis.between(MIN_EPOCH_MS, MAX_EPOCH_MS)


def seconds_to_timestamp(seconds: Column) -> Column:
    """Epoch seconds to a millisecond timestamp; NULL outside years 1 to 9999."""
    return millis_to_timestamp_checked(seconds_to_millis(seconds))


def millis_to_timestamp_checked(ms: Column) -> Column:
    """Whole epoch milliseconds held in a double to a timestamp; NULL outside years 1 to 9999."""
    return F.when(millis_in_range(ms), F.timestamp_millis(ms.cast("long")))


def timestamp_to_seconds(ts: Column) -> Column:
    """A timestamp as fractional epoch seconds, from its whole milliseconds."""
    return F.unix_millis(ts) / F.lit(1000.0)


def millis_to_timestamp(millis: Column) -> Column:
    """Epoch milliseconds (BIGINT) to a timestamp; NULL when unrepresentable."""
    return F.when(millis_in_range(millis), F.timestamp_millis(millis))


def evaluate_once(df: DataFrame) -> DataFrame:
    """Keep filters on ``df``'s computed columns from being pushed below it.

    Catalyst pushes a filter through a projection by substituting the
    projected expressions into the filter, so a filter on a decoded field
    would parse every payload again inside the filter. A one-row ``inline``
    generator between the two is a boundary no predicate crosses, so each
    payload is parsed exactly once.
    """
    return df.select(F.inline(F.array(F.struct(*[F.col(f"`{c}`") for c in df.columns]))))
