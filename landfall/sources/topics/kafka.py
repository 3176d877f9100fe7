"""Topics backed by Kafka."""

import datetime as dt
import json
from collections.abc import Mapping
from dataclasses import dataclass, field

from py4j.java_gateway import JavaClass
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from landfall.runtime.reporting import (
    MissingSetting,
    register_secrets,
    require_settings,
    extract_secrets,
)
from landfall.schemas import MESSAGE_SCHEMA
from landfall.sinks.streams import Trigger, stream_writer
from landfall.sources.topics.base import Offsets, Place, StreamStart, Topic

# The connector's sentinel for a partition's earliest offset, and its columns in `MESSAGE_SCHEMA` order.
_KAFKA_EARLIEST = -2
_KAFKA_COLUMNS = (
    "topic",
    "partition",
    "offset",
    "key",
    "value",
    "timestamp",
    "timestampType",
)
_BYTES_DESERIALIZER = "org.apache.kafka.common.serialization.ByteArrayDeserializer"


def _epoch_millis(instant: dt.datetime) -> int:
    return (
        instant.astimezone() - dt.datetime.fromtimestamp(0, dt.timezone.utc)
    ) // dt.timedelta(milliseconds=1)


@dataclass(frozen=True)
class KafkaTopic(Topic):
    """A live topic, accessed through Spark's Kafka connector. Publishing has at-least-once semantics.

    :param options: additional connector options, such as ``kafka.security.protocol``.
    :param max_batch_messages: caps the micro-batch size so a lagging stream does not process its entire backlog at once.
    :param max_task_messages: caps the messages per task, splitting large partitions across tasks.
    """

    servers: str
    name: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    max_batch_messages: int = 100_000_000
    max_task_messages: int = 1_000_000

    def __post_init__(self):
        require_settings(servers=self.servers, topic=self.name)
        register_secrets(*extract_secrets(self.servers, self.options))

    def offsets_at(
        self, spark: SparkSession, instant: dt.datetime | None = None
    ) -> dict[int, int]:
        consumer = self._consumer(spark)
        try:
            partitions = self._partitions(spark, consumer)
            offsets = {
                tp.partition(): end_offset
                for tp, end_offset in consumer.endOffsets(partitions).items()
            }
            if instant is not None:
                timestamp_offsets = consumer.offsetsForTimes(
                    {tp: _epoch_millis(instant) for tp in partitions}
                )
                offsets |= {
                    tp.partition(): entry.offset()
                    for tp, entry in timestamp_offsets.items()
                    if entry is not None
                }
            return offsets
        finally:
            consumer.close()

    def read(
        self, spark: SparkSession, start: Place = None, end: Place = None
    ) -> DataFrame:
        if start is None and end is None:
            source_options = {
                "subscribe": self.name,
                "startingOffsets": "earliest",
                "endingOffsets": "latest",
            }
        else:
            start, end = self.span(spark, start, end)
            source_options = {
                "assign": json.dumps({self.name: sorted(end)}),
                "startingOffsets": self._as_json(
                    {
                        partition: start.get(partition, _KAFKA_EARLIEST)
                        for partition in end
                    }
                ),
                "endingOffsets": self._as_json(end),
            }
        return self._load(spark.read, source_options)

    def stream(
        self, spark: SparkSession, checkpoint: str, start: StreamStart = "latest"
    ) -> DataFrame:
        if not isinstance(start, str):
            start = self._as_json(
                {
                    partition: start.get(partition, _KAFKA_EARLIEST)
                    for partition in self.offsets_at(spark)
                }
            )
        source_options = {
            "subscribe": self.name,
            "startingOffsets": start,
            "failOnDataLoss": "false",
            "maxOffsetsPerTrigger": str(self.max_batch_messages),
        }
        return self._load(spark.readStream, source_options)

    def publish(self, payloads: DataFrame) -> None:
        payloads.select("value").write.format("kafka").options(
            **self._sink_options()
        ).mode("append").save()

    def publish_stream(
        self, payloads: DataFrame, checkpoint: str, trigger: Trigger = None
    ) -> StreamingQuery:
        writer = stream_writer(payloads.select("value"), checkpoint, trigger)
        return writer.format("kafka").options(**self._sink_options()).start()

    def _client_options(self) -> dict[str, str]:
        return {**self.options, "kafka.bootstrap.servers": self.servers}

    def _sink_options(self) -> dict[str, str]:
        return self._client_options() | {"topic": self.name}

    def _as_json(self, offsets: Offsets) -> str:
        return json.dumps({self.name: dict(offsets)})

    def _load(self, reader, source_options: dict[str, str]) -> DataFrame:
        options = {
            "maxRecordsPerPartition": str(self.max_task_messages),
            **source_options,
            **self._client_options(),
        }
        return (
            reader.format("kafka")
            .options(**options)
            .load()
            .select(*_KAFKA_COLUMNS)
            .toDF(*MESSAGE_SCHEMA.names)
        )

    def _consumer(self, spark: SparkSession):
        consumer_config = {
            "key.deserializer": _BYTES_DESERIALIZER,
            "value.deserializer": _BYTES_DESERIALIZER,
        }
        for key, value in self._client_options().items():
            if key.startswith("kafka."):
                consumer_config[key.removeprefix("kafka.")] = value
        consumer_class = getattr(
            spark._jvm, "org.apache.kafka.clients.consumer.KafkaConsumer"
        )
        if not isinstance(consumer_class, JavaClass):
            raise MissingSetting(
                "Spark was started without the package spark-sql-kafka-0-10"
            )
        return consumer_class(consumer_config)

    def _partitions(self, spark: SparkSession, consumer) -> list:
        topic_partition_class = getattr(
            spark._jvm, "org.apache.kafka.common.TopicPartition"
        )
        return [
            topic_partition_class(self.name, info.partition())
            for info in consumer.partitionsFor(self.name)
        ]
