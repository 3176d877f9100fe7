"""Streaming jobs that incrementally update a stored table without dropping late data.

Without a watermark, Spark's state store would retain all history, so the stored table serves as the state instead.
Each micro-batch is aggregated and merged with the matching stored rows, and only affected partitions are rewritten.
More `buckets` mean smaller partitions and cheaper small batches; the bucket count is fixed on the first run.
"""

import datetime as dt
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, timestamp_micros, unix_micros
from pyspark.sql.streaming import StreamingQuery

from landfall.functions.conversions import utc_hour
from landfall.operators.hourly import HourlyMetrics
from landfall.operators.latest import latest_per_key
from landfall.operators.payloads import parse_device_readings
from landfall.operators.sessions import aggregate_activity_spans, merge_sessions
from landfall.operators.skew import MAX_BROADCAST_KEYS
from landfall.runtime import storage
from landfall.runtime.frames import (
    cached,
    collect_control_rows,
    collect_distinct_values,
)
from landfall.runtime.reporting import job
from landfall.schemas import POSITION_COLUMNS, READING_VALUE_COLUMNS
from landfall.sinks.stored_table import SUPERSEDED_RETENTION, PartitionSpec, StoredTable
from landfall.sinks.streams import Trigger, stream_to_table
from landfall.sources.topics import StreamStart, Topic

HOURS_PER_PART = 6


def _broadcast_if_small(rows: DataFrame, count: int) -> DataFrame:
    return broadcast(rows) if count <= MAX_BROADCAST_KEYS else rows


def _split_by_key_match(
    stored_df: DataFrame, keys_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split `stored_df` into rows with and without a matching key in `keys_df`. Null keys never match.

    EXISTS and NOT EXISTS reuse a single scan and shuffle of `stored_df`. A semi join and an anti join do not,
    because Spark adds a null-key filter to only one of them.
    """
    stored_df = stored_df.alias("stored")
    subquery = keys_df.alias("keys")
    for key_col in keys_df.columns:
        subquery = subquery.filter(
            col(f"keys.{key_col}") == col(f"stored.{key_col}").outer()
        )
    return stored_df.filter(subquery.exists()), stored_df.filter(~subquery.exists())


def merge_by_key(
    table: StoredTable,
    batch: DataFrame,
    key: Sequence[str],
    aggregate: Callable[[DataFrame], DataFrame],
    mark: dict,
) -> None:
    """Upsert a batch into a table with one row per `key`. `aggregate` reduces each key's rows to a single row."""
    with cached(aggregate(batch)) as updates_df:
        row_counts = dict(
            collect_control_rows(
                updates_df.groupBy(table.division.part()).count(), "parts"
            )
        )
        stored_df = table.read(row_counts)
        keys_df = _broadcast_if_small(updates_df.select(*key), sum(row_counts.values()))
        matched_df, unmatched_df = _split_by_key_match(stored_df, keys_df)
        # Rows in new partitions have no stored rows to merge with, so they skip the second aggregation.
        in_existing_partition = table.division.part().isin(
            sorted(row_counts.keys() & table.parts.keys())
        )
        merged_df = aggregate(
            matched_df.unionByName(updates_df.filter(in_existing_partition))
        )
        table.replace(
            merged_df.unionByName(updates_df.filter(~in_existing_partition)),
            mark,
            row_counts,
            unmatched_df,
        )


class HourlyTable:
    """A stored table of metrics (`figures`) per key and `hour_start`, the UTC hour of the message timestamp."""

    def __init__(
        self,
        messages: DataFrame,
        path: str,
        figures: HourlyMetrics,
        buckets: int,
        keep_for: dt.timedelta,
    ):
        self._figures = figures
        self._key = [figures.key, "hour_start"]
        spec = PartitionSpec(figures.key, buckets, "hour_start", HOURS_PER_PART)
        self.stored = StoredTable(messages.sparkSession, path, spec, keep_for)
        self.stored.create(self.totalled(self.per_message(messages)).schema)

    def per_message(self, messages: DataFrame) -> DataFrame:
        return self._figures.per_message(messages).withColumn(
            "hour_start", utc_hour(col("msg_ts"))
        )

    def totalled(self, values: DataFrame) -> DataFrame:
        return values.groupBy(*self._key).agg(*self._figures.totals())

    def merge(self, values: DataFrame, mark: dict) -> None:
        merge_by_key(self.stored, values, self._key, self.totalled, mark)


@job
def track_hours(
    spark: SparkSession,
    topic: Topic,
    target: str,
    checkpoint: str,
    figures: HourlyMetrics,
    start: StreamStart = "earliest",
    trigger: Trigger = None,
    buckets: int = 1,
    keep_for: dt.timedelta = SUPERSEDED_RETENTION,
) -> StreamingQuery:
    """Maintain metrics per key and UTC message hour, partitioned by `HOURS_PER_PART`-hour period and key bucket."""
    storage.require_reachable(spark, target=target, checkpoint=checkpoint)
    messages = topic.stream(spark, checkpoint, start)
    table = HourlyTable(messages, target, figures, buckets, keep_for)
    return stream_to_table(
        table.per_message(messages), table.stored, table.merge, checkpoint, trigger
    )


@job
def track_latest_readings(
    spark: SparkSession,
    topic: Topic,
    target: str,
    checkpoint: str,
    start: StreamStart = "earliest",
    trigger: Trigger = None,
    buckets: int = 16,
    keep_for: dt.timedelta = SUPERSEDED_RETENTION,
) -> StreamingQuery:
    """Maintain the latest reading per device by message timestamp. Late data never overwrites a newer reading."""
    storage.require_reachable(spark, target=target, checkpoint=checkpoint)
    key_cols = ["device_id"]
    order_by = ["msg_ts", *POSITION_COLUMNS]
    readings = parse_device_readings(
        topic.stream(spark, checkpoint, start), keep=order_by
    ).select(*READING_VALUE_COLUMNS, *order_by)
    table = StoredTable(
        spark, target, PartitionSpec("device_id", buckets), keep_for
    ).create(readings.schema)

    def merge_batch(batch: DataFrame, mark: dict) -> None:
        merge_by_key(
            table,
            batch,
            key_cols,
            lambda rows: latest_per_key(rows, key_cols, order_by),
            mark,
        )

    return stream_to_table(readings, table, merge_batch, checkpoint, trigger)


@job
def track_sessions(
    spark: SparkSession,
    topic: Topic,
    target: str,
    checkpoint: str,
    silence: dt.timedelta = dt.timedelta(hours=3),
    start: StreamStart = "earliest",
    trigger: Trigger = None,
    buckets: int = 2,
    keep_for: dt.timedelta = SUPERSEDED_RETENTION,
) -> StreamingQuery:
    """Maintain sessions per device, closing a session after an inactivity gap longer than `silence`.

    Sessions are partitioned by device bucket and the day of `open_until`, the latest timestamp that could still
    extend the session. Each batch scans only its own buckets from its earliest day onward, and reopens only sessions
    within `silence` of its messages. A late message can therefore merge two sessions without changing any others.
    """
    storage.require_reachable(spark, target=target, checkpoint=checkpoint)
    events = parse_device_readings(
        topic.stream(spark, checkpoint, start), keep=["msg_ts"]
    ).select("device_id", "msg_ts")
    spec = PartitionSpec("device_id", buckets, "open_until")
    open_until = timestamp_micros(
        unix_micros("session_end") + silence // dt.timedelta(microseconds=1)
    )
    overlaps = expr(
        "device_id = device AND session_start <= reach AND since <= open_until"
    )

    def build_spans(rows: DataFrame) -> DataFrame:
        return aggregate_activity_spans(
            rows, "device_id", "msg_ts", silence
        ).withColumn("open_until", open_until)

    table = StoredTable(spark, target, spec, keep_for).create(
        build_spans(events).schema
    )

    def list_partitions_since(min_days: dict[int, int]) -> list[str]:
        partitions = {name: tuple(map(int, name.split("_"))) for name in table.parts}
        return [
            name
            for name, (day, bucket) in partitions.items()
            if bucket in min_days and day >= min_days[bucket]
        ]

    def merge_batch(batch: DataFrame, mark: dict) -> None:
        with cached(build_spans(batch)) as updates_df:
            stats_df = updates_df.groupBy(spec.bucket()).agg(
                spec.period(F.min("session_start")), F.count("*")
            )
            bucket_stats = collect_control_rows(stats_df, "buckets")
            spans_df = updates_df.selectExpr(
                "device_id AS device", "session_start AS since", "open_until AS reach"
            )
            spans_df = _broadcast_if_small(
                spans_df, sum(count for *_, count in bucket_stats)
            )
            candidates_df = table.read(
                list_partitions_since({bucket: day for bucket, day, _ in bucket_stats})
            )
            with cached(
                candidates_df.join(spans_df, overlaps, "left_semi")
            ) as reopened_df:
                merged_df = merge_sessions(
                    reopened_df.unionByName(updates_df), "device_id", silence
                )
                merged_df = merged_df.withColumn("open_until", open_until)
                partitions = collect_distinct_values(
                    merged_df.unionByName(reopened_df).select(
                        spec.part().alias("part")
                    ),
                    "part",
                )
                table.replace(
                    merged_df,
                    mark,
                    partitions,
                    carried=table.read(partitions).join(
                        spans_df, overlaps, "left_anti"
                    ),
                )

    return stream_to_table(events, table, merge_batch, checkpoint, trigger)
