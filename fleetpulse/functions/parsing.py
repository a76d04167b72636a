"""Column expressions that parse raw telemetry text.

Positions arrive as JSON text whose coordinates may be JSON numbers or strings
holding numbers; times arrive as epoch-second text that may be padded or broken.
Everything here is a built-in Spark expression, so it stays inside whole-stage
code generation.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# A finite decimal number: optional sign, digits with an optional fraction (or a
# bare fraction), optional exponent.
DECIMAL_NUMBER_PATTERN = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?\z"

# Whole epoch seconds: ASCII digits only.
EPOCH_DIGITS_PATTERN = r"^[0-9]+\z"

# Epoch-second text: ASCII digits, white space around them allowed.
PADDED_EPOCH_PATTERN = r"^\s*[0-9]+\s*\z"

# The white-space characters stripped around a time text.
EDGE_WHITESPACE = " \t\n\r\f\u000b"

# The last second that a timestamp, kept in microseconds, can hold.
LAST_SECOND = (2**63 - 1) // 1_000_000

# The canonical position text, {"latitude": "<decimal>", "longitude": "<decimal>"}. Text
# of exactly this shape is one JSON object with two valid coordinates, so it can
# skip the full checks. Up to 15 digits before the point make no infinite number.
CANONICAL_POSITION_PATTERN = (
    r'^[{]"latitude": "-?[0-9]{1,15}([.][0-9]+)?", "longitude": "-?[0-9]{1,15}([.][0-9]+)?"[}]\z'
)


_POSITION_STRUCT = "struct<latitude string, longitude string>"


def position_object(text: Column) -> Column:
    """The position's ``latitude`` and ``longitude`` values as text.

    Null unless ``text`` is exactly one JSON object (white space around it is
    allowed). Missing keys and JSON nulls give null fields; JSON numbers keep
    their numeric text and other JSON values their JSON text. Text of the
    canonical shape is split on its quotes instead of parsed, which gives the
    same two values for a fraction of the cost.
    """
    parts = F.split(text, '"')
    fast = F.struct(parts[3].alias("latitude"), parts[7].alias("longitude"))
    return F.when(canonical_position(text), fast).otherwise(
        F.try_variant_get(F.try_parse_json(text), "$", _POSITION_STRUCT))


def canonical_position(text: Column) -> Column:
    """True when the text has the canonical position shape (and so is certainly valid)."""
    return F.coalesce(text.rlike(CANONICAL_POSITION_PATTERN), F.lit(False))


def coordinate_value(field_text: Column) -> Column:
    """A coordinate as a double; null unless the text is a finite decimal number."""
    value = F.when(field_text.rlike(DECIMAL_NUMBER_PATTERN), field_text.try_cast("double"))
    return F.when(F.abs(value) < F.lit(float("inf")), value)


def coordinate_fault(field_text: Column) -> Column:
    """True when a present, non-null coordinate is not a finite decimal number."""
    return field_text.isNotNull() & coordinate_value(field_text).isNull()


def strip_edges(text: Column) -> Column:
    """The text without surrounding white space (spaces, tabs, newlines); no regular expression."""
    return F.btrim(text, F.lit(EDGE_WHITESPACE))


def epoch_text_seconds(text: Column) -> Column:
    """Epoch seconds from padded digit text; null when it is anything else or beyond a timestamp.

    One pattern test, then a plain trim and cast: this expression is also what
    the optimizer copies into filters on ``ts``, so it is kept cheap.
    """
    return F.when(text.rlike(PADDED_EPOCH_PATTERN), holdable_seconds(strip_edges(text).try_cast("bigint")))


def epoch_text_fault(text: Column) -> Column:
    """True when a non-null time text, stripped, is not only ASCII digits."""
    return text.isNotNull() & ~F.coalesce(text.rlike(PADDED_EPOCH_PATTERN), F.lit(False))


def holdable_seconds(seconds: Column) -> Column:
    """The seconds if a timestamp can hold them, else null."""
    return F.when(F.abs(seconds) <= F.lit(LAST_SECOND), seconds)


def seconds_to_timestamp(seconds: Column) -> Column:
    """Epoch seconds to a timestamp, independent of the session time zone."""
    return F.timestamp_seconds(seconds)
