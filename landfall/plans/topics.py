"""Batch jobs that ingest from or publish to a topic."""

import datetime as dt
import hashlib
import json
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, octet_length
from pyspark.sql.types import StructType

from landfall.operators.payloads import validate_messages, parse_messages
from landfall.operators.repair import repair_messages
from landfall.operators.rows import to_json_rows
from landfall.operators.topic_health import reconcile_landed_rows
from landfall.runtime import storage
from landfall.runtime.reporting import job
from landfall.schemas import MESSAGE_SCHEMA, POSITION_COLUMNS, READING_SCHEMA
from landfall.sinks.dated import DatedDataset, RunDate
from landfall.sinks.files import (
    JSON_LINES_MICROS,
    JSON_ARRAYS,
    PARQUET,
    Layout,
    read_files,
    write_files,
)
from landfall.sinks.incremental import IncrementalDataset
from landfall.sinks.screened import ScreenedOutput
from landfall.sinks.stored_table import StoredTable
from landfall.sources.topics import Place, Topic, offsets_from_json


@job
def backfill_topic(
    spark: SparkSession,
    topic: Topic,
    target: str,
    run_date: RunDate,
    layout: Layout = JSON_ARRAYS,
    schema: StructType = READING_SCHEMA,
) -> DataFrame:
    """Write the parsed payloads of all retained messages to the `run_date` snapshot and read it back.

    Offsets are not saved, so every run reads the whole topic. Unparseable payloads are written as ``{}``.
    """
    storage.require_reachable(spark, target=target)
    dataset = DatedDataset(spark, target)
    dataset.write(parse_messages(topic.read(spark), schema), run_date, layout)
    return dataset.read(run_date)


@job
def archive_topic(
    spark: SparkSession,
    topic: Topic,
    target: str,
    run_date: RunDate,
    schema: StructType = READING_SCHEMA,
) -> DataFrame:
    """Archive a whole topic to Parquet with each message's raw bytes and parsed payload, and read it back."""
    storage.require_reachable(spark, target=target)
    dataset = DatedDataset(spark, target)
    dataset.write(
        parse_messages(topic.read(spark), schema, keep=MESSAGE_SCHEMA.names),
        run_date,
        PARQUET,
    )
    return dataset.read(run_date)


def _format_bound(bound: Place, unbounded_label: str) -> str:
    if bound is None:
        return unbounded_label
    if isinstance(bound, Mapping):
        return (
            "offsets"
            + hashlib.sha256(json.dumps(sorted(bound.items())).encode()).hexdigest()[
                :16
            ]
        )
    return (
        bound.astimezone(dt.timezone.utc)
        .strftime("%Y%m%dT%H%M%S.%f")
        .removesuffix(".000000")
        + "Z"
    )


@job
def replay_range(
    spark: SparkSession,
    topic: Topic,
    start: Place,
    end: Place,
    target: str,
    schema: StructType = READING_SCHEMA,
) -> DataFrame:
    """Re-ingest messages from `start` (inclusive) to `end` (exclusive) and read the output back.

    The output directory is named after the bounds, so replaying the same range overwrites it. Adjacent ranges
    have no overlaps or gaps.
    """
    storage.require_reachable(spark, target=target)
    range_path = storage.join(
        target,
        f"range={_format_bound(start, 'earliest')}-{_format_bound(end, 'latest')}",
    )
    readings_df = parse_messages(
        topic.read(spark, start, end), schema, keep=[*POSITION_COLUMNS, "msg_ts"]
    )
    with storage.replacing(spark, range_path) as staging_path:
        write_files(readings_df, staging_path, JSON_LINES_MICROS)
    return read_files(spark, [range_path], JSON_LINES_MICROS.format, readings_df.schema)


@job
def load_new_messages(
    spark: SparkSession,
    topic: Topic,
    target: str,
    run_date: RunDate,
    until: dt.datetime | None = None,
    layout: Layout = JSON_LINES_MICROS,
    schema: StructType = READING_SCHEMA,
) -> IncrementalDataset:
    """Append messages from the last saved offsets up to `until`, or up to the topic's latest offsets."""
    storage.require_reachable(spark, target=target)
    dataset = IncrementalDataset(spark, target, layout)
    start_offsets, end_offsets = topic.span(
        spark, offsets_from_json(dataset.mark), until
    )
    readings_df = parse_messages(
        topic.read(spark, start_offsets, end_offsets), schema, keep=POSITION_COLUMNS
    )
    dataset.append(readings_df, run_date, lambda _: {**start_offsets, **end_offsets})
    return dataset


@job
def screen_messages(
    spark: SparkSession,
    topic: Topic,
    target: str,
    run_date: RunDate,
    schema: StructType = READING_SCHEMA,
) -> ScreenedOutput:
    """Write a topic's valid readings, and quarantine invalid messages with their reason and raw bytes."""
    storage.require_reachable(spark, target=target)
    validated_df = validate_messages(topic.read(spark), schema).withColumn(
        "value_bytes", octet_length("msg_value")
    )
    metadata_columns = [*POSITION_COLUMNS, "msg_ts", "value_bytes", "status"]
    return ScreenedOutput(spark, target, run_date).write(
        validated_df,
        passed=col("status") == "ok",
        accepted_columns=[*metadata_columns, *schema.names],
        quarantined_columns=[*metadata_columns, "msg_key", "msg_value"],
    )


@job
def repair_quarantine(
    spark: SparkSession, screened: ScreenedOutput, target: str, run_date: RunDate
) -> DataFrame:
    """Write and return the readings recovered from quarantined messages. The quarantine is not modified."""
    storage.require_reachable(spark, target=target)
    dataset = DatedDataset(spark, target)
    dataset.write(repair_messages(screened.quarantined()), run_date, PARQUET)
    return dataset.read(run_date)


@job
def repair_landing(spark: SparkSession, topic: Topic, target: str) -> StoredTable:
    """Reconcile the readings table at `target` with its source topic; see `reconcile_landed_rows`.

    The table is replaced atomically, so a failed repair loses no data and can be retried.
    """
    storage.require_reachable(spark, target=target)
    table = StoredTable(spark, target)
    readings_df = parse_messages(topic.read(spark), keep=POSITION_COLUMNS).selectExpr(
        *POSITION_COLUMNS,
        "CAST(device_id AS BIGINT) AS device_id",
        "temperature",
        "humidity",
        "timestamp AS day_text",
    )
    table.replace(reconcile_landed_rows(readings_df, table.read()), table.mark)
    return table


@job
def publish_rows(rows: DataFrame, topic: Topic) -> None:
    """Publish each row as a UTF-8 JSON message with no key, omitting null fields."""
    topic.publish(to_json_rows(rows))
