"""String conversions that return null for invalid values and are stricter than Spark's casts."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    concat_ws,
    date_from_unix_date,
    lit,
    lower,
    nullif,
    pmod,
    regexp_replace,
    rint,
    timestamp_micros,
    trim,
    unix_micros,
    when,
)

_YEAR = r"(?!0000)\d{4}"
_ISO_DATE = rf"{_YEAR}-\d\d-\d\d"
_ISO_INSTANT = rf"{_ISO_DATE}T\d\d:\d\d(:\d\d(\.\d+)?)?(Z|[+-]\d\d(:?\d\d)?)"
MICROS_PER_HOUR = 3_600_000_000


def _full_match(text: Column, pattern: str) -> Column:
    return text.rlike(rf"\A{pattern}\z")


def iso_date(text: Column) -> Column:
    """Parse a valid calendar date in yyyy-MM-dd format."""
    return when(_full_match(text, _ISO_DATE), text.try_cast("date"))


def compact_date(text: Column) -> Column:
    """Parse a valid calendar date in yyyyMMdd format (exactly eight digits)."""
    iso_text = concat_ws("-", text.substr(1, 4), text.substr(5, 2), text.substr(7, 2))
    return when(_full_match(text, rf"{_YEAR}\d{{4}}"), iso_text.try_cast("date"))


def iso_instant(text: Column) -> Column:
    """Parse a valid ISO 8601 timestamp. The time zone is required; seconds are optional."""
    with_seconds = regexp_replace(text, r"(T\d\d:\d\d)(?!:)", "$1:00")
    return when(_full_match(text, _ISO_INSTANT), with_seconds.try_cast("timestamp"))


def digits(text: Column) -> Column:
    """Parse a 32-bit integer from digits with an optional minus sign."""
    return when(_full_match(text, r"-?\d+"), text.try_cast("int"))


def amount(text: Column) -> Column:
    """Parse a monetary amount with an optional minus sign and up to two digits after the decimal point."""
    return when(_full_match(text, r"-?\d+(\.\d{1,2})?"), text.try_cast("decimal(12,2)"))


def number(text: Column) -> Column:
    """Parse a double in decimal or scientific notation, NaN or infinity. Java's ``1f`` and ``0x1p3`` are rejected."""
    pattern = r" *([+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?|NaN|-?Infinity) *"
    return when(_full_match(text, pattern), text.try_cast("double"))


def truth_value(text: Column) -> Column:
    """Parse ``true`` or ``false`` as a boolean, ignoring case."""
    return when(folded(text).isin("true", "false"), text.try_cast("boolean"))


def whole_number(text: Column) -> Column:
    """Parse a 32-bit integer from numeric text such as ``3`` or ``3.0``. Fractions are rejected, not truncated."""
    value = number(text)
    return when(value == rint(value), value.try_cast("int"))


def folded(text: Column) -> Column:
    """Normalize a label for grouping by trimming spaces and lowercasing. Return null if the result is empty."""
    return nullif(lower(trim(text)), lit(""))


def is_blank(text: Column) -> Column:
    """Check whether a string is empty or contains only whitespace."""
    return ~text.rlike(r"\S")


def period_number(instant: Column, period_micros: int) -> Column:
    """Return the number of whole periods of `period_micros` from the Unix epoch to a timestamp, rounded down."""
    epoch_micros = unix_micros(instant)
    return call_function(
        "div", epoch_micros - pmod(epoch_micros, period_micros), lit(period_micros)
    )


def utc_hour(instant: Column) -> Column:
    """Truncate a timestamp to its UTC hour, regardless of the session time zone."""
    return timestamp_micros(period_number(instant, MICROS_PER_HOUR) * MICROS_PER_HOUR)


def utc_date(instant: Column) -> Column:
    """Return a timestamp's UTC date, regardless of the session time zone."""
    return date_from_unix_date(period_number(instant, 24 * MICROS_PER_HOUR).cast("int"))
