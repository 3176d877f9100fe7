"""Topics backed by Parquet files."""

import datetime as dt
import json
import math
from dataclasses import dataclass
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    current_timestamp,
    from_json,
    get,
    lit,
    spark_partition_id,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from landfall.functions.columns import row_index_in_partition
from landfall.runtime import storage
from landfall.runtime.frames import collect_control_rows, join_control_table
from landfall.runtime.reporting import require_settings
from landfall.schemas import MESSAGE_SCHEMA
from landfall.sinks.streams import Trigger, read_query_id, stream_writer
from landfall.sources.files import file_stream_reader
from landfall.sources.topics.base import Offsets, Place, StreamStart, Topic

# Maximum range terms in the predicate pushed down for Parquet row group pruning. Adjacent partitions share a term.
PUSHED_TERMS = 32
_LOWEST_OFFSET = -(2**63)
_HIGHEST_OFFSET = 2**63 - 1


@dataclass(frozen=True)
class FileTopic(Topic):
    """A topic stored as the Parquet dataset ``<folder>/<name>.parquet``, for archives or lakes without a broker.

    Streams pick up messages as their files appear. Only one job may publish at a time.
    """

    folder: str
    name: str

    def __post_init__(self):
        require_settings(folder=self.folder, topic=self.name)

    @property
    def path(self) -> str:
        return storage.join(self.folder, f"{self.name}.parquet")

    def create(self, spark: SparkSession) -> "FileTopic":
        """Create the topic directory so it can be read before any message is published."""
        storage.make_folder(spark, self.path)
        return self

    def offsets_at(
        self, spark: SparkSession, instant: dt.datetime | None = None
    ) -> dict[int, int]:
        return _offsets_for_timestamp(self.read(spark), instant)

    def read(
        self, spark: SparkSession, start: Place = None, end: Place = None
    ) -> DataFrame:
        messages = (
            spark.read.schema(MESSAGE_SCHEMA)
            .option("recursiveFileLookup", True)
            .parquet(self.path)
        )
        if end is None and not isinstance(start, dt.datetime):
            return _filter_by_offsets(messages, start or {})
        return _filter_by_offsets(messages, *self.span(spark, start, end))

    def stream(
        self, spark: SparkSession, checkpoint: str, start: StreamStart = "latest"
    ) -> DataFrame:
        offsets = self.first_start(spark, checkpoint, start)
        return _filter_by_offsets(
            file_stream_reader(spark, MESSAGE_SCHEMA)
            .option("ignoreMissingFiles", True)
            .parquet(self.path),
            offsets,
        )

    def append(self, messages: DataFrame) -> None:
        """Append messages that already have partitions and offsets, e.g. when mirroring another topic."""
        messages.select(*MESSAGE_SCHEMA.names).write.mode("append").parquet(self.path)

    def publish(self, payloads: DataFrame) -> None:
        spark = payloads.sparkSession
        self.append(self._positioned(payloads, self.create(spark).offsets_at(spark)))

    def publish_stream(
        self, payloads: DataFrame, checkpoint: str, trigger: Trigger = None
    ) -> StreamingQuery:
        """Publish micro-batches idempotently: each gets its own directory, and completed ones are skipped on replay."""
        spark = payloads.sparkSession
        end_offsets = self.create(spark).offsets_at(spark)

        def publish_batch(batch_df: DataFrame, batch_id: int) -> None:
            batch_path = storage.join(
                self.path, f"{read_query_id(spark, checkpoint)}-{batch_id}"
            )
            if not storage.exists(spark, storage.join(batch_path, "_SUCCESS")):
                with storage.replacing(spark, batch_path) as output_path:
                    self._positioned(batch_df, end_offsets).write.parquet(output_path)
                end_offsets.update(
                    _offsets_for_timestamp(
                        spark.read.schema(MESSAGE_SCHEMA).parquet(batch_path)
                    )
                )

        return (
            stream_writer(payloads, checkpoint, trigger)
            .foreachBatch(publish_batch)
            .start()
        )

    def _positioned(self, payloads: DataFrame, end_offsets: Offsets) -> DataFrame:
        """Assign partitions and offsets. Messages have no key, so each task appends to its own partition without a shuffle."""
        base_offsets = [
            end_offsets.get(partition, 0)
            for partition in range(max(end_offsets, default=-1) + 1)
        ]
        next_offset = get(
            from_json(lit(json.dumps(base_offsets)), "array<long>"),
            spark_partition_id(),
        )
        return payloads.select(
            lit(self.name).alias("topic"),
            spark_partition_id().alias("msg_partition"),
            (coalesce(next_offset, lit(0)) + row_index_in_partition()).alias(
                "msg_offset"
            ),
            lit(None).cast("binary").alias("msg_key"),
            col("value").cast("binary").alias("msg_value"),
            current_timestamp().alias("msg_ts"),
            lit(0).alias("ts_type"),
        )


def _offsets_for_timestamp(
    messages: DataFrame, instant: dt.datetime | None = None
) -> dict[int, int]:
    offset = F.max("msg_offset") + 1
    if instant is not None:
        offset = coalesce(
            F.min(when(col("msg_ts") >= instant, col("msg_offset"))), offset
        )
    return dict(
        collect_control_rows(
            messages.groupBy("msg_partition").agg(offset), "topic partitions"
        )
    )


def _between_sql(column: str, low: int, high: int) -> str:
    """Build a SQL predicate for an inclusive range, using as few comparisons as possible."""
    lower_predicate = "true" if low == _LOWEST_OFFSET else f"{column} >= {low:d}"
    upper_predicate = "true" if high == _HIGHEST_OFFSET else f"{column} <= {high:d}"
    return (
        f"{column} = {low:d}"
        if low == high
        else f"{lower_predicate} AND {upper_predicate}"
    )


def _offset_ranges_predicate(
    ranges: list[tuple[int, int, int]], and_unlisted: bool
) -> str:
    """Build a predicate covering each (partition, min offset, max offset), plus all other partitions if `and_unlisted`.

    Spark evaluates it on every scanned row in a single generated method, which the JVM will not JIT-compile above
    8,000 bytes. Partitions are therefore grouped into ranges, keeping its size bounded for any partition count.
    """
    partitions = sorted(partition for partition, _, _ in ranges)
    bounds = [
        (partition, partition, low, high)
        for partition, low, high in ranges
        if low <= high
    ]
    terms = []
    if and_unlisted:
        gaps = [
            (before + 1, after - 1)
            for before, after in pairwise(partitions)
            if after - before > 1
        ]
        bounds += [(*gap, _LOWEST_OFFSET, _HIGHEST_OFFSET) for gap in gaps]
        terms.append(
            f"msg_partition NOT BETWEEN {partitions[0]:d} AND {partitions[-1]:d}"
        )
    bounds.sort()
    chunk_size = math.ceil(len(bounds) / PUSHED_TERMS) or 1
    for i in range(0, len(bounds), chunk_size):
        min_partitions, max_partitions, min_offsets, max_offsets = zip(
            *bounds[i : i + chunk_size]
        )
        partition_predicate = _between_sql(
            "msg_partition", min(min_partitions), max(max_partitions)
        )
        terms.append(
            f"{partition_predicate} AND {_between_sql('msg_offset', min(min_offsets), max(max_offsets))}"
        )
    # These nulls match no term. Excluding them once avoids a separate null check in every term.
    not_null_predicate = "msg_partition IS NOT NULL" + (
        "" if and_unlisted else " AND msg_offset IS NOT NULL"
    )
    return f"({' OR '.join(terms) or 'false'}) AND {not_null_predicate}"


def _filter_by_offsets(
    messages: DataFrame, start: Offsets, end: Offsets | None = None
) -> DataFrame:
    """Keep messages at or after `start`. If `end` is given, keep only its partitions, up to its offsets (exclusive)."""
    if not (start if end is None else end):
        return messages.filter(lit(end is None))
    ranges = [
        (
            partition,
            start.get(partition, _LOWEST_OFFSET),
            _HIGHEST_OFFSET if end is None else end[partition] - 1,
        )
        for partition in sorted(start if end is None else end)
    ]
    pruned_df = messages.filter(
        _offset_ranges_predicate(ranges, and_unlisted=end is None)
    )
    partitions, min_offsets, max_offsets = zip(*ranges)
    bounds = {
        "msg_partition": pa.array(partitions, pa.int32()),
        "low": min_offsets,
        "high": max_offsets,
    }
    joined_df = join_control_table(
        pruned_df, "msg_partition", "left" if end is None else "inner", **bounds
    )
    return joined_df.filter("low IS NULL OR msg_offset BETWEEN low AND high").select(
        *MESSAGE_SCHEMA.names
    )
