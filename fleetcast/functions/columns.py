"""Column expressions shared by the jobs. All are built-in Spark expressions, so they
stay inside whole-stage code generation."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Safe band of the aggregate metric: a forecast inside [LOW, HIGH] raises no alert.
SAFE_LOW = -200.0
SAFE_HIGH = 450.0

# A plain decimal number: optional sign, digits with an optional fraction, optional exponent.
DECIMAL_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"

# A time zone suffix already present on a timestamp text (after the seconds).
_ZONE_SUFFIX = r":[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}(:?[0-9]{2})?)$"


def quoted(name: str) -> Column:
    """Column by its raw name; channel names hold dots and brackets."""
    return F.col("`" + name.replace("`", "``") + "`")


def trimmed(text: Column) -> Column:
    """Text without surrounding spaces, tabs and line breaks."""
    return F.btrim(text, F.lit(" \t\n\r\f\x0b"))


def nan_if_null(value: Column) -> Column:
    """Doubles that come back from Python as null for NaN, as NaN again."""
    return F.coalesce(value, F.lit(float("nan")))


def decimal_value(text: Column) -> Column:
    """Trimmed text read as a double; null when null, empty or not a decimal number.
    ``NaN``, ``Infinity`` and type suffixes such as ``1d`` are not decimal numbers."""
    t = trimmed(text)
    return F.when(t.rlike(DECIMAL_PATTERN), t.cast("double"))


def strict_decimal_value(text: Column) -> Column:
    """Like :func:`decimal_value`, but unreadable non-empty text fails the job."""
    t = trimmed(text)
    return (
        F.when(t.isNull() | (t == ""), F.lit(None).cast("double"))
        .when(t.rlike(DECIMAL_PATTERN), t.cast("double"))
        .otherwise(F.raise_error(F.concat(F.lit("unreadable tag value: "), t)).cast("double"))
    )


def utc_time(text: Column) -> Column:
    """Timestamp text read as a UTC time, whatever the session time zone; null when it is
    not a valid date-time. Microseconds are kept."""
    # Texts without a zone (the usual case) parse once with "Z" appended; only texts
    # that fail are checked for a zone of their own, so the pattern runs on few rows.
    t = trimmed(text)
    # A time alone would be read as a time of today.
    t = F.when(F.instr(t, "-").between(1, 8), t)
    plain = F.try_to_timestamp(F.concat(t, F.lit("Z")))
    return F.coalesce(plain, F.when(t.rlike(_ZONE_SUFFIX), F.try_to_timestamp(t)))


def zero_if_missing(c: Column) -> Column:
    """Null and NaN become 0.0."""
    return F.coalesce(F.nanvl(c.cast("double"), F.lit(0.0)), F.lit(0.0))


def row_total(columns: Iterable[str]) -> Column:
    """Left-to-right sum of the given columns, null and NaN counting 0."""
    cols = [zero_if_missing(quoted(c)) for c in columns]
    if not cols:
        return F.lit(0.0)
    total = cols[0]
    for c in cols[1:]:
        total = total + c
    return total


def outside_band(value: Column, low: float = SAFE_LOW, high: float = SAFE_HIGH) -> Column:
    """Alert flag: true when the value is NaN or outside [low, high]; false when null.
    Spark orders NaN above every number, so ``> high`` covers it."""
    return F.coalesce((value < F.lit(low)) | (value > F.lit(high)) | F.isnan(value), F.lit(False))


def active(speed: Column) -> Column:
    """A row is active unless its speed is exactly 0; null and NaN count as active."""
    return ~F.coalesce(speed == F.lit(0.0), F.lit(False))


def truncated_long(value: Column) -> Column:
    """Double truncated toward zero as bigint; null when NaN, infinite or out of range."""
    return F.when(~F.isnan(value) & (F.abs(value) < F.lit(9.223372036854775807e18)), value.cast("long"))


def utc_day(ts: Column) -> Column:
    """Calendar day of a time in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / F.lit(86400)).cast("int"))


def utc_hour(ts: Column) -> Column:
    """Time truncated to the hour in UTC, whatever the session time zone."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(ts) / F.lit(3600)) * F.lit(3600))


def float_columns(schema) -> list[str]:
    """Names of the float and double columns of a schema, in order: the channels of a
    frame whose channel list is not given."""
    from pyspark.sql import types as T

    return [f.name for f in schema.fields if isinstance(f.dataType, (T.FloatType, T.DoubleType))]
