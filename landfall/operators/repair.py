"""Recovery of readings from quarantined messages by correcting known producer errors."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    get_json_object,
    lit,
    posexplode,
    regexp_extract,
    struct,
    try_validate_utf8,
    when,
)
from pyspark.sql.types import StringType, StructField, StructType

from landfall.functions.conversions import number, whole_number
from landfall.functions.json_text import parse_object, parse_object_array
from landfall.operators.payloads import is_empty
from landfall.schemas import POSITION_COLUMNS, READING_SCHEMA

_STRING_READING_SCHEMA = StructType(
    [StructField(name, StringType()) for name in READING_SCHEMA.names]
)


def _parse_finite_number(text: Column) -> Column:
    """Parse a number, returning null for ``Infinity``, which is not a valid sensor value."""
    return when(~text.contains("Infinity"), number(text))


def _parse_location(text: Column) -> Column:
    """Parse a location from a JSON object or a ``lat;lon`` string."""

    def parse_coordinate(key: str, group_index: int) -> Column:
        delimited_value = regexp_extract(text, r"\A([^;]*);([^;]*)\z", group_index)
        return _parse_finite_number(
            coalesce(get_json_object(text, f"$.{key}"), delimited_value)
        ).alias(key)

    return struct(parse_coordinate("lat", 1), parse_coordinate("lon", 2))


def repair_messages(quarantined: DataFrame) -> DataFrame:
    """Return the recoverable readings with their partition and offset, a `record_no` and the `repair` applied.

    * ``retyped``: quoted numbers and string-encoded locations are converted
    * ``unwrapped``: a JSON array is exploded into one reading per object, numbered from 0
    * ``completed``: truncated JSON is closed at its last comma, so a partially written number is never accepted

    Messages with no recoverable values are dropped.
    """
    text = try_validate_utf8(col("msg_value").cast("string"))
    intact_prefix = regexp_extract(text, r"(?s)\A(.*),", 1)
    parse_attempts = [
        parse_object(candidate, _STRING_READING_SCHEMA)
        for candidate in (text, *_complete_truncated_json(intact_prefix))
    ]
    records = coalesce(
        parse_object_array(text, _STRING_READING_SCHEMA),
        array(coalesce(*parse_attempts)),
    )
    repair_type = (
        when(col("status") == "wrong_type", "retyped")
        .when(text.rlike(r"\A\s*\["), "unwrapped")
        .otherwise("completed")
    )
    exploded = quarantined.filter(
        col("status").isin("wrong_type", "not_object")
    ).select(
        *POSITION_COLUMNS,
        posexplode(records).alias("record_no", "record"),
        repair_type.alias("repair"),
    )
    record = col("record")
    readings = exploded.select(
        *POSITION_COLUMNS,
        "record_no",
        "repair",
        whole_number(record["device_id"]).alias("device_id"),
        _parse_finite_number(record["temperature"]).alias("temperature"),
        _parse_finite_number(record["humidity"]).alias("humidity"),
        record["timestamp"].alias("timestamp"),
        _parse_location(record["location"]).alias("location"),
    )
    return readings.filter(~is_empty())


def _complete_truncated_json(text: Column) -> list[Column]:
    """Return two candidate completions: for JSON truncated at the top level, and inside `location`."""
    return [concat(text, lit("}")), concat(text, lit("}}"))]
