"""Tests for streaming jobs that append to files or topics, including stop and restart behaviour."""

import os
import time
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from landfall.operators.rows import flatten_structs
from landfall.queries.exports import open_sensor_topic
from landfall.queries.topics import TOPIC_BACKFILL_SQL
from landfall.runtime.reporting import JobFailed
from landfall.schemas import POSITION_COLUMNS, READING_VALUE_COLUMNS, SALES_TYPES
from landfall.sinks.streams import AVAILABLE_NOW, read_stream_output
from landfall.sources.topics import FileTopic
from landfall.streaming import ingest
from landfall.streaming.filters import alert_on_ranges, drop_resends
from tests.building import (
    arrow_table,
    hours_after_start,
    json_lines,
    make_message,
    rows,
    send_messages,
    values,
)
from tests.comparing import assert_matches_sql
from tests.streaming import run_available_now, delete_last_commit


def make_reading(offset: int, hours: float = 0, partition: int = 0) -> tuple:
    return make_message(offset, {"device_id": offset}, hours, partition)


def test_skips_backlog_only_on_first_start(spark, tmp_path, target, checkpoint):
    topic = send_messages(tmp_path, [make_reading(1), make_reading(2, partition=1)])
    query = ingest.ingest_topic(spark, topic, target, checkpoint, "20250308")
    try:
        send_messages(
            tmp_path,
            [make_message(3, {"device_id": 3, "location": {"lat": 1}}, hours=-99)],
        )
        query.processAllAvailable()
        assert query.isActive
    finally:
        query.stop()
    assert json_lines(target) == [{"device_id": 3, "location": {"lat": 1.0}}]

    send_messages(
        tmp_path, [make_reading(4, partition=1), make_reading(0, partition=9)]
    )
    run_available_now(ingest.ingest_topic, spark, topic, target, checkpoint, "20250309")
    assert rows(read_stream_output(spark, target), "device_id", "run_date") == [
        (0, "20250309"),
        (3, "20250308"),
        (4, "20250309"),
    ]


def test_skips_backlog_per_partition_with_uneven_end_offsets(
    spark, tmp_path, target, checkpoint
):
    end_offsets = {partition: partition * 37 % 101 for partition in range(160)}
    backlog = [
        make_reading(end_offset - 1, partition=partition)
        for partition, end_offset in end_offsets.items()
        if end_offset
    ]
    for batch in (
        backlog,
        [
            make_reading(end_offset, partition=partition)
            for partition, end_offset in end_offsets.items()
        ],
    ):
        run_available_now(
            ingest.ingest_topic,
            spark,
            send_messages(tmp_path, batch),
            target,
            checkpoint,
            keep=POSITION_COLUMNS,
        )
    assert rows(read_stream_output(spark, target), *POSITION_COLUMNS) == list(
        end_offsets.items()
    )


def test_stream_output_matches_backfill(spark, data_dir, target, checkpoint):
    run_available_now(
        ingest.ingest_topic,
        spark,
        open_sensor_topic(data_dir),
        target,
        checkpoint,
        "20250308",
        start="earliest",
    )
    output_df = flatten_structs(read_stream_output(spark, target)).select(
        *READING_VALUE_COLUMNS, "run_date"
    )
    assert_matches_sql(output_df, data_dir, TOPIC_BACKFILL_SQL)


def test_output_without_batches_reads_as_empty(spark, tmp_path, target, checkpoint):
    run_available_now(
        ingest.ingest_topic, spark, send_messages(tmp_path), target, checkpoint
    )
    assert read_stream_output(spark, target).count() == 0


def test_date_partitions_roll_over_and_batch_replay_is_idempotent(
    spark, tmp_path, target, checkpoint
):
    for batch in (
        [make_reading(1, 23.9), make_reading(2, 24)],
        [make_reading(3, 50), make_reading(4, 1)],
    ):
        run_available_now(
            ingest.ingest_topic,
            spark,
            send_messages(tmp_path, batch),
            target,
            checkpoint,
            start="earliest",
        )
        delete_last_commit(checkpoint)
    expected = [(1, "20250301"), (2, "20250302"), (3, "20250303"), (4, "20250301")]
    assert rows(read_stream_output(spark, target), "device_id", "run_date") == expected
    assert len(json_lines(Path(target, "run_date=20250301"))) == 2


def test_restart_tolerates_deleted_source_messages(spark, tmp_path, target, checkpoint):
    topic = send_messages(tmp_path, [make_reading(1)])
    run_available_now(
        ingest.ingest_topic, spark, topic, target, checkpoint, start="earliest"
    )
    delete_last_commit(checkpoint)
    for path in (
        *Path(topic.path).iterdir(),
        *Path(target, "_spark_metadata").iterdir(),
    ):
        path.unlink()
    run_available_now(
        ingest.ingest_topic,
        spark,
        send_messages(tmp_path, [make_reading(9)]),
        target,
        checkpoint,
    )
    assert values(read_stream_output(spark, target), "device_id") == [9]


def test_rejects_mismatched_output_and_checkpoint(spark, tmp_path, target, checkpoint):
    topic = send_messages(tmp_path, [make_reading(1)])
    run_available_now(
        ingest.ingest_topic, spark, topic, target, checkpoint, start="earliest"
    )
    with pytest.raises(JobFailed, match="another output"):
        ingest.ingest_topic(spark, topic, f"{target}-next-day", checkpoint)
    with pytest.raises(JobFailed, match="another checkpoint"):
        ingest.ingest_topic(spark, topic, target, f"{checkpoint}-fresh")
    run_available_now(
        ingest.ingest_topic, spark, topic, f"{target}-other", f"{checkpoint}-other"
    )
    with pytest.raises(JobFailed, match="another checkpoint"):
        ingest.ingest_topic(spark, topic, target, f"{checkpoint}-other")


def test_dual_sinks_contain_same_rows_when_one_starts_later(
    spark, tmp_path, target, checkpoint
):
    runs = [
        ([make_reading(0)], ["json"]),
        ([make_reading(1)], ["json"]),
        ([make_reading(2)], ["json", "parquet"]),
    ]
    for batch, output_formats in runs:
        topic = send_messages(tmp_path, batch)
        queries = ingest.ingest_topic_twice(
            spark, topic, target, checkpoint, output_formats, trigger=AVAILABLE_NOW
        )
        for query in queries.values():
            query.awaitTermination()
    for output_format in ("json", "parquet"):
        assert values(
            spark.read.format(output_format).load(f"{target}/{output_format}"),
            "device_id",
        ) == [1, 2]


def test_stream_resumes_from_backfill_end_offsets(spark, tmp_path, target, checkpoint):
    first_batch = [
        make_reading(1, 0),
        make_reading(2, 5),
        make_reading(3, 0),
        make_reading(1, 0, partition=1),
    ]
    for batch in (
        first_batch,
        [make_reading(2, 0, partition=1), make_reading(7, 0, partition=2)],
    ):
        run_available_now(
            ingest.backfill_then_stream,
            spark,
            send_messages(tmp_path, batch),
            target,
            checkpoint,
            "20250308",
            hours_after_start(1),
        )
    assert rows(
        ingest.read_backfill_and_stream(spark, target), *POSITION_COLUMNS, "route"
    ) == [
        *[(0, 1, "backfill"), (0, 2, "stream"), (0, 3, "stream")],
        *[(1, 1, "backfill"), (1, 2, "stream"), (2, 7, "stream")],
    ]


def test_ingests_each_csv_file_once_regardless_of_age(
    spark, tmp_path, target, checkpoint
):
    input_dir = tmp_path / "drops"
    input_dir.mkdir()
    for name, age_days in (("first.csv", 0), ("same + old 100%.csv", 400)):
        (input_dir / name).write_text(",".join(SALES_TYPES) + "\n2024-03-18, Fuse\n")
        os.utime(input_dir / name, (time.time() - age_days * 86_400,) * 2)
        run_available_now(
            ingest.ingest_csv_drops, spark, str(input_dir), target, checkpoint
        )
    assert rows(
        read_stream_output(spark, target), "file_name", "product", "region"
    ) == [
        ("first.csv", " Fuse", None),
        ("same + old 100%.csv", " Fuse", None),
    ]


def test_publish_stream_sends_each_row_once_with_unique_partition_offset(
    spark, tmp_path, checkpoint
):
    outbox = tmp_path / "outbox"
    topic = FileTopic(str(tmp_path), "outgoing")
    outbox.mkdir()
    for run_index in range(2):
        for file_index in range(2):
            pq.write_table(
                arrow_table("n int", [(run_index,), (None,)]),
                outbox / f"{run_index}-{file_index}.parquet",
            )
        stream_df = (
            spark.readStream.schema("n int")
            .option("maxFilesPerTrigger", 1)
            .parquet(str(outbox))
        )
        run_available_now(ingest.publish_stream, stream_df, topic, checkpoint)
        delete_last_commit(checkpoint)
    assert (
        values(topic.read(spark), "msg_value")
        == [b'{"n":0}'] * 2 + [b'{"n":1}'] * 2 + [b"{}"] * 4
    )
    assert len(set(rows(topic.read(spark), *POSITION_COLUMNS))) == 8


def test_deduplicates_payloads_across_partitions_batches_and_restarts(
    spark, tmp_path, target, checkpoint
):
    payload = '{"device_id": 1}'
    compact_payload = '{"device_id":1}'
    duplicates = [
        make_message(offset, payload, partition=offset % 3) for offset in range(50)
    ]
    batches = [
        [*duplicates, make_message(50, "{}"), make_message(51, None)],
        [make_message(60, payload, hours=9999), make_message(61, compact_payload)],
        [make_message(70, payload), make_message(71, compact_payload)],
    ]
    for batch in batches:
        run_available_now(
            drop_resends, spark, send_messages(tmp_path, batch), target, checkpoint
        )
    assert rows(read_stream_output(spark, target), "payload", "device_id") == [
        (payload, 1),
        (compact_payload, 1),
    ]


def test_alerts_only_on_out_of_range_values(spark, tmp_path, target, checkpoint):
    boundary_payload = {
        "temperature": 20,
        "humidity": 80,
        "location": {"lat": -90, "lon": None},
    }
    out_of_range_payload = {
        "temperature": float("nan"),
        "humidity": 49.9,
        "location": {"lon": 180.1},
    }
    for batch in (
        [make_message(0, boundary_payload), make_message(1, out_of_range_payload)],
        [make_message(2, {"device_id": 5, "temperature": -999})],
    ):
        run_available_now(
            alert_on_ranges, spark, send_messages(tmp_path, batch), target, checkpoint
        )
    assert rows(
        read_stream_output(spark, target),
        "msg_offset",
        "field",
        "device_id",
        "problem",
        "observed",
    ) == [
        (1, "humidity", None, "low", 49.9),
        (1, "lon", None, "high", 180.1),
        (1, "temperature", None, "nan", None),
        (2, "temperature", 5, "low", -999.0),
    ]
