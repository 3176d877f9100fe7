"""Hourly device windows finalized by a watermark, with a side output for late data."""

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    current_timestamp,
    unix_millis,
    when,
)
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from landfall.functions.conversions import utc_hour
from landfall.operators.hourly import DEVICE_METRICS, with_means
from landfall.operators.payloads import parse_device_readings
from landfall.runtime import storage
from landfall.runtime.frames import cached
from landfall.runtime.reporting import job
from landfall.schemas import MESSAGE_SCHEMA
from landfall.sinks.stored_table import SUPERSEDED_RETENTION, StoredTable
from landfall.sinks.streams import Trigger, stream_to_table
from landfall.sources.topics import StreamStart, Topic
from landfall.streaming.live_tables import HourlyTable

# How far ahead a producer's clock may run. Greater skew would advance the watermark and close every window early.
CLOCK_SKEW_TOLERANCE = dt.timedelta(minutes=10)
_HOUR_MILLIS = 3_600_000
_DIVERTED_SCHEMA = (
    StructType([*MESSAGE_SCHEMA])
    .add("device_id", "integer")
    .add("reason", "string")
    .add("batch", "long")
)


@job
def close_hours(
    spark: SparkSession,
    topic: Topic,
    target: str,
    checkpoint: str,
    delay: dt.timedelta = dt.timedelta(hours=2),
    start: StreamStart = "earliest",
    trigger: Trigger = None,
    buckets: int = 1,
    keep_for: dt.timedelta = SUPERSEDED_RETENTION,
) -> StreamingQuery:
    """Maintain hourly device metrics in ``<target>/windows``, closing a window once event time is `delay` past its end.

    The only state is a single watermark, stored with the table. Each micro-batch is read once and split on it. Messages
    for closed windows go to ``<target>/diverted`` as ``late``, and future-dated messages as ``ahead``. The rest are
    merged into the open windows, so every message with a device ID is either aggregated or diverted exactly once.
    """
    storage.require_reachable(spark, target=target, checkpoint=checkpoint)
    messages = topic.stream(spark, checkpoint, start)
    hourly_table = HourlyTable(
        messages, storage.join(target, "windows"), DEVICE_METRICS, buckets, keep_for
    )
    storage.make_folder(spark, storage.join(target, "diverted"))

    def merge_batch(batch_df: DataFrame, commit_metadata: dict) -> None:
        watermark = _read_watermark(hourly_table.stored)
        reason = when(col("ahead"), "ahead").when(
            _is_closed(utc_hour(col("msg_ts")), watermark), "late"
        )
        with cached(batch_df), cached(
            hourly_table.per_message(batch_df.filter(reason.isNull()))
        ) as accepted_df:
            rejected_df = batch_df.withColumn("reason", reason).filter(
                "reason IS NOT NULL"
            )
            diverted_df = parse_device_readings(
                rejected_df, keep=rejected_df.columns
            ).select(*MESSAGE_SCHEMA.names, "device_id", "reason")
            with storage.replacing(
                spark,
                storage.join(target, "diverted", f"batch={commit_metadata['batch']}"),
            ) as output_path:
                diverted_df.write.parquet(output_path)
            max_event_time_ms = (
                accepted_df.agg(unix_millis(F.max("msg_ts"))).first()[0] or 0
            )
            batch_watermark = max_event_time_ms - delay // dt.timedelta(milliseconds=1)
            hourly_table.merge(
                accepted_df,
                commit_metadata | {"watermark": max(watermark, batch_watermark)},
            )

    flagged_df = messages.withColumn(
        "ahead", col("msg_ts") > current_timestamp() + CLOCK_SKEW_TOLERANCE
    )
    return stream_to_table(
        flagged_df, hourly_table.stored, merge_batch, checkpoint, trigger
    )


def _read_watermark(table: StoredTable) -> int:
    """Return the table's watermark in epoch milliseconds."""
    return (table.mark or {}).get("watermark", 0)


def _is_closed(hour_start: Column, watermark: int) -> Column:
    return unix_millis(hour_start) + _HOUR_MILLIS <= watermark


def read_windows(spark: SparkSession, target: str) -> DataFrame:
    """Read the hourly metrics written by `close_hours`. Windows marked `closed` are final."""
    table = StoredTable(spark, storage.join(target, "windows"))
    return with_means(
        table.read().withColumn(
            "closed", _is_closed(col("hour_start"), _read_watermark(table))
        ),
        "closed",
    )


def read_diverted(spark: SparkSession, target: str) -> DataFrame:
    """Read the raw messages that `close_hours` excluded from its metrics, with their `device_id` and `reason`."""
    last_committed_batch = (
        StoredTable(spark, storage.join(target, "windows")).mark or {}
    ).get("batch", -1)
    return (
        spark.read.schema(_DIVERTED_SCHEMA)
        .parquet(storage.join(target, "diverted"))
        .filter(col("batch") <= last_committed_batch)
    )


def read_cutoff_report(spark: SparkSession, target: str) -> DataFrame:
    """Return each device's hourly metrics with the count of `diverted` messages excluded from them."""
    diverted_by_hour = read_diverted(spark, target).groupBy(
        "device_id", utc_hour(col("msg_ts")).alias("hour_start")
    )
    diverted_by_hour = diverted_by_hour.agg(
        count("*").alias("diverted"), bool_or(col("reason") == "late").alias("passed")
    )
    report_df = read_windows(spark, target).join(
        diverted_by_hour, ["device_id", "hour_start"], "full"
    )
    return (
        report_df.withColumn("closed", coalesce("closed", "passed"))
        .drop("passed")
        .fillna(0, ["messages", "diverted"])
    )
