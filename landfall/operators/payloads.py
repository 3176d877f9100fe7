"""Conversion of topic messages to typed rows, and of rows to payloads."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, octet_length, when
from pyspark.sql.types import StructType

from landfall.functions.columns import all_null, leaves
from landfall.operators.rows import (
    decode_value,
    expand_struct,
    flatten_structs,
    parse_json,
    with_parsed_payload,
)
from landfall.schemas import READING_SCHEMA


def parse_messages(
    messages: DataFrame, schema: StructType = READING_SCHEMA, keep: Sequence[str] = ()
) -> DataFrame:
    """Parse each message into a row with the envelope columns in `keep`, followed by the payload fields.

    Missing or mistyped fields are null. All payload fields are null unless the payload is a complete JSON object.
    """
    return expand_struct(
        parse_json(decode_value(messages), schema).select(*keep, "data")
    )


def parse_device_readings(messages: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Return the readings with a non-null `device_id`, with `lat` and `lon` flattened into top-level columns."""
    return flatten_structs(parse_messages(messages, keep=keep)).filter(
        col("device_id").isNotNull()
    )


def is_empty(schema: StructType = READING_SCHEMA) -> Column:
    """Return whether all of the schema's leaf fields are null in a parsed row."""
    return all_null(leaves(schema))


def validate_messages(
    messages: DataFrame, schema: StructType = READING_SCHEMA
) -> DataFrame:
    """Add the parsed payload fields and a validation `status`, set to the first of these that applies.

    * ``no_value``: a tombstone or an empty payload
    * ``not_object``: not a single complete JSON object in UTF-8
    * ``wrong_type``: a field's value does not match its declared type
    * ``no_fields``: all declared fields are null
    * ``ok``
    """
    record = col("payload.value")
    parsed = with_parsed_payload(
        messages, "payload", col("msg_value").cast("string"), schema
    )
    status = (
        when(coalesce(octet_length("msg_value"), lit(0)) == 0, "no_value")
        .when(record.isNull(), "not_object")
        .when(col("payload.mistyped"), "wrong_type")
        .when(all_null(leaves(schema, record)), "no_fields")
        .otherwise("ok")
    )
    return parsed.select(*messages.columns, "payload.value.*", status.alias("status"))


def outbox_to_payloads(outbox: DataFrame) -> DataFrame:
    """Rename outbox columns to match the sensor payload schema."""
    return outbox.withColumnRenamed("day_text", "timestamp")
