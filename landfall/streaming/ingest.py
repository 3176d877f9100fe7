"""Stateless, shuffle-free streaming jobs that write to the data lake or publish to a topic."""

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, date_format, lit
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from landfall.functions.conversions import utc_date
from landfall.operators.payloads import parse_messages
from landfall.operators.rows import tag_source, to_json_rows
from landfall.plans.topics import load_new_messages
from landfall.runtime import storage
from landfall.runtime.reporting import job, require_settings
from landfall.schemas import POSITION_COLUMNS, READING_SCHEMA, RAW_SALES_SCHEMA
from landfall.sinks.dated import RunDate, run_date_text
from landfall.sinks.files import JSON_LINES_MICROS, PARQUET, Layout
from landfall.sinks.incremental import IncrementalDataset
from landfall.sinks.streams import Trigger, every, read_stream_output, stream_to_files
from landfall.sources.files import UNLIMITED_FILE_AGE, stream_csv
from landfall.sources.topics import StreamStart, Topic, offsets_from_json

# File layout and default trigger for each sink. Parquet uses a longer trigger interval to avoid small files.
DUAL_SINKS = {"json": (JSON_LINES_MICROS, None), "parquet": (PARQUET, every(30))}


@job
def ingest_topic(
    spark: SparkSession,
    topic: Topic,
    target: str,
    checkpoint: str,
    run_date: RunDate | None = None,
    start: StreamStart = "latest",
    keep: Sequence[str] = (),
    layout: Layout = JSON_LINES_MICROS,
    schema: StructType = READING_SCHEMA,
    trigger: Trigger = None,
) -> StreamingQuery:
    """Continuously append a topic's parsed payloads to ``<target>/run_date=yyyyMMdd``.

    :param run_date: partition value for all rows written by this run. If omitted, messages are partitioned by the
        UTC date of their timestamp, so partitions roll over at midnight and a replayed batch goes to the same ones.
    :param start: starting position for the first run; the default skips the backlog. Restarts use the checkpoint.
    :param keep: message envelope columns to write alongside the payload.
    """
    storage.require_reachable(spark, target=target, checkpoint=checkpoint)
    date_col = (
        date_format(utc_date(col("msg_ts")), "yyyyMMdd")
        if run_date is None
        else lit(run_date_text(run_date))
    )
    messages = topic.stream(spark, checkpoint, start).withColumn("run_date", date_col)
    readings = parse_messages(messages, schema, keep=[*keep, "run_date"])
    return stream_to_files(
        readings, target, checkpoint, layout, partition_by=["run_date"], trigger=trigger
    )


@job
def ingest_topic_twice(
    spark: SparkSession,
    topic: Topic,
    target: str,
    checkpoint: str,
    outputs: Sequence[str] = tuple(DUAL_SINKS),
    run_date: RunDate | None = None,
    start: StreamStart = "latest",
    trigger: Trigger = None,
) -> dict[str, StreamingQuery]:
    """Ingest a topic into ``<target>/json`` and ``<target>/parquet``, each with its own checkpoint.

    Pass a single sink in `outputs` to restart it independently. Starting offsets are resolved once and shared, so
    both sinks receive the same messages even if they are first started at different times.
    """
    storage.require_reachable(spark, target=target, checkpoint=checkpoint)
    start = topic.first_start(spark, checkpoint, start)
    queries = {}
    for sink_name in outputs:
        layout, default_trigger = DUAL_SINKS[sink_name]
        paths = storage.join(target, sink_name), storage.join(checkpoint, sink_name)
        sink_trigger = trigger or default_trigger
        queries[sink_name] = ingest_topic(
            spark, topic, *paths, run_date, start, layout=layout, trigger=sink_trigger
        )
    return queries


@job
def backfill_then_stream(
    spark: SparkSession,
    topic: Topic,
    target: str,
    checkpoint: str,
    run_date: RunDate,
    handover: dt.datetime | None = None,
    trigger: Trigger = None,
) -> StreamingQuery:
    """Backfill a topic's history into ``<target>/backfill``, then stream later messages into ``<target>/stream``.

    The stream starts from the offsets saved by the backfill, so no messages are skipped or duplicated.
    The backfill ends at `handover`, or at the topic's latest offsets, and is not repeated on restart.
    """
    storage.require_reachable(spark, target=target, checkpoint=checkpoint)
    backfill = IncrementalDataset(spark, storage.join(target, "backfill"))
    if backfill.mark is None:
        backfill = load_new_messages(
            spark, topic, backfill.path, run_date, until=handover
        )
    stream_path = storage.join(target, "stream")
    offsets = offsets_from_json(backfill.mark)
    return ingest_topic(
        spark,
        topic,
        stream_path,
        checkpoint,
        start=offsets,
        keep=POSITION_COLUMNS,
        trigger=trigger,
    )


def read_backfill_and_stream(spark: SparkSession, target: str) -> DataFrame:
    """Union both outputs of `backfill_then_stream`, adding a `route` column that identifies each row's source."""
    backfill_df = (
        IncrementalDataset(spark, storage.join(target, "backfill"))
        .read()
        .drop("run_no")
    )
    stream_df = read_stream_output(spark, storage.join(target, "stream"))
    return tag_source(backfill_df, "backfill", "route").unionByName(
        tag_source(stream_df, "stream", "route")
    )


@job
def ingest_csv_drops(
    spark: SparkSession,
    folder: str,
    target: str,
    checkpoint: str,
    schema: StructType = RAW_SALES_SCHEMA,
    layout: Layout = JSON_LINES_MICROS,
    trigger: Trigger = None,
    remember_for: dt.timedelta = UNLIMITED_FILE_AGE,
) -> StreamingQuery:
    """Ingest each new CSV file in a folder once, tagging its rows with the file name; see `file_stream_reader`."""
    storage.require_reachable(spark, target=target, checkpoint=checkpoint)
    return stream_to_files(
        stream_csv(spark, folder, schema, remember_for),
        target,
        checkpoint,
        layout,
        trigger=trigger,
    )


@job
def publish_stream(
    rows: DataFrame, topic: Topic, checkpoint: str, trigger: Trigger = None
) -> StreamingQuery:
    """Publish each row of a stream as a UTF-8 JSON message with no key, omitting null fields."""
    require_settings(checkpoint=checkpoint)
    return topic.publish_stream(to_json_rows(rows), checkpoint, trigger)
