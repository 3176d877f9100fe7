"""Commands that run a streaming query until it is stopped, fails or, optionally, has processed all available data."""

import datetime as dt

from pyspark.sql.streaming import StreamingQuery

from landfall.cli.options import (
    DATED_TARGET_OPTIONS,
    STREAMING_OPTIONS,
    TOPIC_OPTIONS,
    CommandRegistry,
    payload_schema,
    run_date,
    trigger,
)
from landfall.operators.hourly import DEVICE_METRICS, INGEST_HEALTH_METRICS
from landfall.operators.payloads import outbox_to_payloads
from landfall.schemas import OUTBOX_SCHEMA, POSITION_COLUMNS
from landfall.sinks.files import Layout
from landfall.sources.files import file_stream_reader
from landfall.streaming import cutoff, filters, ingest, live_tables

COMMANDS = CommandRegistry()

_TOPIC_STREAM_OPTIONS = (*TOPIC_OPTIONS, "first-start", "target", *STREAMING_OPTIONS)
_LIVE_TABLE_OPTIONS = (*_TOPIC_STREAM_OPTIONS, "buckets", "keep-minutes")
_START_LATEST_OVERRIDE = {"default": "latest"}
_RUN_DATE_OVERRIDE = {
    "help": "yyyyMMdd; by default each message goes under the UTC date on which it was sent"
}


def _await_all(*queries: StreamingQuery) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    try:
        while not all([query.awaitTermination(timeout=1) for query in queries]):
            pass
    finally:
        for query in queries:
            query.stop()


def _run_topic_stream(start_query, spark, args, **settings) -> None:
    settings |= {"start": args.first_start, "trigger": trigger(args)}
    _await_all(start_query(spark, args.topic, args.target, args.checkpoint, **settings))


def _run_live_table_stream(start_query, spark, args, **settings) -> None:
    bucket_settings = {"buckets": args.buckets} if args.buckets else {}
    _run_topic_stream(
        start_query,
        spark,
        args,
        keep_for=dt.timedelta(minutes=args.keep_minutes),
        **bucket_settings,
        **settings,
    )


@COMMANDS.add(
    *_TOPIC_STREAM_OPTIONS,
    "payload-schema",
    "run-date",
    "format",
    "keep-positions",
    first_start=_START_LATEST_OVERRIDE,
    run_date=_RUN_DATE_OVERRIDE,
    format={"choices": ("json", "parquet")},
)
def stream_topic(spark, args):
    """Stream a topic and append its parsed messages to the lake."""
    layout = Layout(args.format, microseconds=True)
    schema = payload_schema(args)
    metadata_columns = POSITION_COLUMNS if args.keep_positions else ()
    _run_topic_stream(
        ingest.ingest_topic,
        spark,
        args,
        run_date=args.run_date,
        keep=metadata_columns,
        layout=layout,
        schema=schema,
    )


@COMMANDS.add(
    *_TOPIC_STREAM_OPTIONS,
    "outputs",
    "run-date",
    first_start=_START_LATEST_OVERRIDE,
    run_date=_RUN_DATE_OVERRIDE,
)
def stream_topic_twice(spark, args):
    """Stream a topic to JSON Lines and Parquet sinks that can be restarted independently."""
    queries = ingest.ingest_topic_twice(
        spark,
        args.topic,
        args.target,
        args.checkpoint,
        args.outputs,
        args.run_date,
        args.first_start,
        trigger(args),
    )
    _await_all(*queries.values())


@COMMANDS.add(
    *TOPIC_OPTIONS,
    "until",
    *DATED_TARGET_OPTIONS,
    *STREAMING_OPTIONS,
    until={"help": "hand over at this instant instead of the topic's end"},
)
def backfill_then_stream(spark, args):
    """Backfill a topic, then stream from the exact offsets where the backfill ended."""
    paths = args.target, args.checkpoint
    _await_all(
        ingest.backfill_then_stream(
            spark, args.topic, *paths, run_date(args), args.until, trigger(args)
        )
    )


@COMMANDS.add("source", "remember-days", "target", *STREAMING_OPTIONS)
def stream_csv(spark, args):
    """Watch a directory and ingest each new sales CSV file once."""
    settings = {
        "trigger": trigger(args),
        "remember_for": dt.timedelta(days=args.remember_days),
    }
    _await_all(
        ingest.ingest_csv_drops(
            spark, args.source, args.target, args.checkpoint, **settings
        )
    )


@COMMANDS.add("source", *TOPIC_OPTIONS, *STREAMING_OPTIONS)
def stream_publish(spark, args):
    """Publish readings from Parquet files as they arrive in an outbox directory."""
    outbox_df = file_stream_reader(spark, OUTBOX_SCHEMA).parquet(args.source)
    _await_all(
        ingest.publish_stream(
            outbox_to_payloads(outbox_df), args.topic, args.checkpoint, trigger(args)
        )
    )


@COMMANDS.add(*_TOPIC_STREAM_OPTIONS)
def drop_resends(spark, args):
    """Ingest a topic's readings, dropping duplicates caused by producer retries."""
    _run_topic_stream(filters.drop_resends, spark, args)


@COMMANDS.add(*_TOPIC_STREAM_OPTIONS)
def alert_on_ranges(spark, args):
    """Append an alert for every out-of-range sensor value."""
    _run_topic_stream(filters.alert_on_ranges, spark, args)


@COMMANDS.add(*_LIVE_TABLE_OPTIONS)
def track_health(spark, args):
    """Maintain hourly counts of messages, bytes and invalid payloads per partition."""
    _run_live_table_stream(
        live_tables.track_hours, spark, args, figures=INGEST_HEALTH_METRICS
    )


@COMMANDS.add(*_LIVE_TABLE_OPTIONS)
def track_hours(spark, args):
    """Maintain hourly metrics per device, updating them when late messages arrive."""
    _run_live_table_stream(live_tables.track_hours, spark, args, figures=DEVICE_METRICS)


@COMMANDS.add(*_LIVE_TABLE_OPTIONS)
def track_latest(spark, args):
    """Maintain the latest reading for each device."""
    _run_live_table_stream(live_tables.track_latest_readings, spark, args)


@COMMANDS.add(
    *_LIVE_TABLE_OPTIONS,
    "hours",
    hours={"default": 3, "help": "the silence that ends a session (default: 3)"},
)
def track_sessions(spark, args):
    """Maintain activity sessions for each device."""
    _run_live_table_stream(
        live_tables.track_sessions, spark, args, silence=dt.timedelta(hours=args.hours)
    )


@COMMANDS.add(
    *_LIVE_TABLE_OPTIONS,
    "hours",
    hours={"default": 2, "help": "how late a message may be (default: 2)"},
)
def close_hours(spark, args):
    """Maintain and finalize hourly metrics per device, routing messages past the allowed lateness to a side output."""
    _run_live_table_stream(
        cutoff.close_hours, spark, args, delay=dt.timedelta(hours=args.hours)
    )
