"""Append-only streaming jobs that deduplicate a topic's readings or alert on out-of-range values."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from landfall.functions.columns import sha256_digest
from landfall.operators.devices import range_alerts
from landfall.operators.payloads import parse_messages
from landfall.operators.rows import decode_value
from landfall.runtime import storage
from landfall.runtime.reporting import job
from landfall.runtime.session import ROCKSDB_STATE_SETTINGS, overriding
from landfall.sinks.files import PARQUET
from landfall.sinks.streams import Trigger, stream_to_files
from landfall.sources.topics import StreamStart, Topic


def _deduplicate_within_batches(messages: DataFrame) -> DataFrame:
    """Deduplicate payloads within each Arrow batch.

    Streaming deduplication shuffles every row, so a producer stuck in a retry loop would overload one task.
    This reduces duplicates before the shuffle, like partial aggregation in a batch job.
    """

    def deduplicate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch([batch.column(0).unique()], names=["msg_value"])

    return messages.select("msg_value").mapInArrow(deduplicate, "msg_value binary")


@job
def drop_resends(
    spark: SparkSession,
    topic: Topic,
    target: str,
    checkpoint: str,
    start: StreamStart = "earliest",
    trigger: Trigger = None,
) -> StreamingQuery:
    """Append each distinct `payload` with a device ID exactly once, no matter how often or how late it is resent.

    Spark's state store retains a 32-byte digest per payload indefinitely. State is always stored on disk in RocksDB,
    so a micro-batch pays only for its own lookups, regardless of total state size.
    """
    storage.require_reachable(spark, target=target, checkpoint=checkpoint)
    payloads = _deduplicate_within_batches(topic.stream(spark, checkpoint, start))
    deduplicated_df = payloads.withColumn(
        "digest", sha256_digest(col("msg_value"))
    ).dropDuplicates(["digest"])
    readings = parse_messages(
        decode_value(deduplicated_df, alias="payload"), keep=["payload"]
    )
    with overriding(spark, ROCKSDB_STATE_SETTINGS):
        return stream_to_files(
            readings.filter("device_id IS NOT NULL"),
            target,
            checkpoint,
            PARQUET,
            trigger=trigger,
        )


@job
def alert_on_ranges(
    spark: SparkSession,
    topic: Topic,
    target: str,
    checkpoint: str,
    start: StreamStart = "earliest",
    trigger: Trigger = None,
) -> StreamingQuery:
    """Append an alert for every value outside its sensor's valid range."""
    storage.require_reachable(spark, target=target, checkpoint=checkpoint)
    return stream_to_files(
        range_alerts(topic.stream(spark, checkpoint, start)),
        target,
        checkpoint,
        trigger=trigger,
    )
