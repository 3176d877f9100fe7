"""Tests for the options passed to the Kafka, MongoDB and S3 connectors. No live services are used; all credentials are fake."""

import json
from types import SimpleNamespace
from unittest.mock import Mock

import pytest
from pyspark.sql import DataFrameReader, DataFrameWriter
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter
from pyspark.sql.types import StructType

from landfall.plans.documents import merge_collections
from landfall.plans.topics import backfill_topic, publish_rows
from landfall.runtime.reporting import MissingSetting
from landfall.runtime.session import clone_session
from landfall.schemas import MESSAGE_SCHEMA
from landfall.sinks.object_store import ObjectStore
from landfall.sources.documents import open_document_store
from landfall.sources.topics import KafkaTopic, open_topic
from landfall.streaming.ingest import ingest_topic, publish_stream
from tests.building import hours_after_start, rows, table

KAFKA_RECORD_SCHEMA = "key binary, value binary, topic string, partition int, offset long, timestamp timestamp, timestampType int"


@pytest.fixture
def connector(monkeypatch):
    """Stub Kafka and MongoDB I/O, recording each call's options and returning `connector.answer` for reads."""
    connector = SimpleNamespace(uses=[], answer=None)

    def patch_builder(builder: type, action: str) -> None:
        real_format = builder.format
        real_options = builder.options
        real_action = getattr(builder, action)

        def mock_format(self, name):
            self.asked = {"format": name} if name in ("kafka", "mongodb") else None
            return real_format(self, name)

        def mock_options(self, **options):
            if getattr(self, "asked", None):
                self.asked |= options
            return real_options(self, **options)

        def mock_action(self, *args, **kwargs):
            if not getattr(self, "asked", None):
                return real_action(self, *args, **kwargs)
            connector.uses.append(self.asked)
            return connector.answer

        for name, replacement in (
            ("format", mock_format),
            ("options", mock_options),
            (action, mock_action),
        ):
            monkeypatch.setattr(builder, name, replacement)

    patch_builder(DataFrameReader, "load")
    patch_builder(DataStreamReader, "load")
    patch_builder(DataFrameWriter, "save")
    patch_builder(DataStreamWriter, "start")
    return connector


@pytest.fixture
def kafka(spark, connector, monkeypatch) -> KafkaTopic:
    """Mock a topic with end offsets 10 and 20. Timestamp lookups return offset 4 for partition 0 and None for partition 1."""
    partition_0 = Mock(partition=lambda: 0)
    partition_1 = Mock(partition=lambda: 1)
    connector.consumer = Mock()
    connector.consumer.endOffsets.return_value = {partition_0: 10, partition_1: 20}
    connector.consumer.offsetsForTimes.return_value = {
        partition_0: Mock(offset=lambda: 4),
        partition_1: None,
    }
    monkeypatch.setattr(KafkaTopic, "_consumer", lambda *_: connector.consumer)
    monkeypatch.setattr(
        KafkaTopic, "_partitions", lambda *_: [partition_0, partition_1]
    )
    connector.answer = table(
        spark,
        KAFKA_RECORD_SCHEMA,
        [(b"k", b'{"device_id": 7}', "readings", 1, 5, hours_after_start(0), 0)],
    )
    return open_topic(
        "kafka://one:9092,two:9092", "readings", {"kafka.security.protocol": "SSL"}
    )


def test_backfill_reads_kafka_topic_from_earliest_to_latest(
    spark, kafka, connector, target
):
    assert rows(backfill_topic(spark, kafka, target, "20250308"), "device_id") == [(7,)]
    assert connector.uses == [
        {
            "format": "kafka",
            "kafka.bootstrap.servers": "one:9092,two:9092",
            "kafka.security.protocol": "SSL",
            "subscribe": "readings",
            "startingOffsets": "earliest",
            "endingOffsets": "latest",
            "maxRecordsPerPartition": "1000000",
        }
    ]
    assert rows(kafka.read(spark), *MESSAGE_SCHEMA.names) == [
        ("readings", 1, 5, b"k", b'{"device_id": 7}', hours_after_start(0), 0)
    ]


def test_kafka_range_read_sets_start_and_end_offsets_for_all_partitions(
    spark, kafka, connector
):
    kafka.read(spark, {0: 2}, hours_after_start(1))
    (options,) = connector.uses
    requested_range = {
        key: json.loads(options[key])["readings"]
        for key in ("assign", "startingOffsets", "endingOffsets")
    }
    assert requested_range == {
        "assign": [0, 1],
        "startingOffsets": {"0": 2, "1": -2},
        "endingOffsets": {"0": 4, "1": 20},
    }
    assert set(connector.consumer.offsetsForTimes.call_args.args[0].values()) == {
        1_740_790_800_000
    }
    connector.consumer.close.assert_called_once()


def test_kafka_stream_defaults_to_latest_offsets_and_tolerates_data_loss(
    spark, kafka, connector, checkpoint
):
    kafka.stream(spark, checkpoint)
    kafka.stream(spark, checkpoint, {1: 7})
    default_options, offset_options = connector.uses
    assert (default_options["startingOffsets"], default_options["failOnDataLoss"]) == (
        "latest",
        "false",
    )
    assert json.loads(offset_options["startingOffsets"]) == {
        "readings": {"0": -2, "1": 7}
    }


def test_error_names_missing_kafka_package(spark):
    with pytest.raises(MissingSetting, match="spark-sql-kafka"):
        open_topic("kafka://broker.example:9092", "readings").offsets_at(spark)


def test_kafka_publish_sets_bootstrap_servers_and_topic(
    spark, kafka, connector, checkpoint
):
    publish_rows(spark.range(1), kafka)
    publish_stream(spark.readStream.format("rate").load(), kafka, checkpoint)
    assert [
        (options["topic"], options["kafka.bootstrap.servers"])
        for options in connector.uses
    ] == [("readings", "one:9092,two:9092")] * 2


def test_mongodb_merge_infers_schema_from_all_documents(spark, connector, target):
    common_docs = [
        (f"a{n}", '{"_id": {"$oid": "a1"}, "name": "Mill"}') for n in range(2000)
    ]
    rare_doc = ("b", '{"permit": {"since": {"$date": "2024-08-30T09:15:00Z"}}}')
    connector.answer = table(
        spark, StructType.fromDDL("_id string, doc string"), [*common_docs, rare_doc]
    )
    options = {"aggregation.pipeline": '{"$match": {"live": true}}'}
    store = open_document_store(
        "mongodb://app:made-up-password@db.example", "shop", options
    )
    merged_df = merge_collections(
        spark, store, ["plants", "products"], target, "20250308"
    )
    assert merged_df.filter("name = 'Mill'").count() == 4000
    assert rows(merged_df.filter("_id = 'b'"), "source", "permit.since") == [
        ("plants", "2024-08-30T09:15:00Z"),
        ("products", "2024-08-30T09:15:00Z"),
    ]
    expected_pipeline = '[{"$match": {"live": true}}, {"$project": {"doc": "$$ROOT"}}]'
    assert {
        (call["database"], call["collection"], call["aggregation.pipeline"])
        for call in connector.uses
    } == {
        ("shop", "plants", expected_pipeline),
        ("shop", "products", expected_pipeline),
    }


@pytest.mark.parametrize(
    "lake",
    ["{file}", "{file}/below", "s3a://app:made-up-secret@bucket/raw", "nowhere://lake"],
)
def test_unreachable_target_fails_job_before_reading(
    spark, connector, kafka, tmp_path, lake
):
    (tmp_path / "file").touch()
    lake, store = lake.format(file=tmp_path / "file"), open_document_store(
        "mongodb://db.example", "shop"
    )
    for run_job in (
        lambda: merge_collections(spark, store, ["plants"], lake, "20250308"),
        lambda: backfill_topic(spark, kafka, lake, "20250308"),
        lambda: ingest_topic(spark, kafka, lake, str(tmp_path / "checkpoint")),
    ):
        with pytest.raises(MissingSetting, match="cannot be reached") as exc_info:
            run_job()
        assert "made-up" not in str(exc_info.value)
    assert (connector.uses, list(tmp_path.iterdir())) == ([], [tmp_path / "file"])


def test_object_store_settings():
    store = ObjectStore("http://store.example:9000", "made-up-access", "made-up-secret")
    assert store.session_settings().items() >= {
        ("spark.hadoop.fs.s3a.endpoint", "http://store.example:9000"),
        ("spark.hadoop.fs.s3a.path.style.access", "true"),
        ("spark.hadoop.fs.s3a.connection.ssl.enabled", "false"),
        ("spark.hadoop.fs.s3a.access.key", "made-up-access"),
        ("spark.hadoop.fs.s3a.secret.key", "made-up-secret"),
        ("spark.hadoop.fs.s3a.multipart.size", "104857600"),
        ("spark.hadoop.fs.s3a.multipart.threshold", "104857600"),
    }
    assert "made-up" not in f"{store} {store.loggable_settings()}"
    bucket_store = ObjectStore(
        "store.example", "made-up-access", "made-up-secret", bucket="lake"
    )
    assert (
        bucket_store.hadoop_settings()["fs.s3a.bucket.lake.connection.ssl.enabled"]
        == "true"
    )
    with pytest.raises(MissingSetting, match="secret_key"):
        ObjectStore("store.example", "made-up-access", None)


def test_connect_applies_all_settings_without_logging_credentials(spark, caplog):
    session = clone_session(spark, {})
    with caplog.at_level("INFO", "landfall"):
        ObjectStore(
            "https://store.example", "made-up-access", "made-up-secret"
        ).connect(session)
    hadoop_conf = session._jsparkSession.sessionState().newHadoopConf()
    expected = {
        "endpoint": "https://store.example",
        "path.style.access": "true",
        "connection.ssl.enabled": "true",
        "aws.credentials.provider": "org.apache.hadoop.fs.s3a.SimpleAWSCredentialsProvider",
        "access.key": "made-up-access",
        "secret.key": "made-up-secret",
        "attempts.maximum": "5",
        "connection.establish.timeout": "5000",
        "connection.timeout": "10000",
        "fast.upload.buffer": "bytebuffer",
        "multipart.size": "104857600",
        "multipart.threshold": "104857600",
    }
    assert {key: hadoop_conf.get(f"fs.s3a.{key}") for key in expected} == expected
    assert "store.example" in caplog.text and "made-up" not in caplog.text
