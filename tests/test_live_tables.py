"""Tests for streaming jobs that maintain stored tables."""

import datetime as dt
import os
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from landfall.operators.hourly import DEVICE_METRICS, INGEST_HEALTH_METRICS, with_means
from landfall.queries import streams
from landfall.runtime.session import overriding
from landfall.sinks.stored_table import StoredTable
from landfall.streaming import live_tables
from landfall.streaming.cutoff import (
    close_hours,
    read_cutoff_report,
    read_diverted,
    read_windows,
)
from landfall.streaming.live_tables import (
    track_hours,
    track_latest_readings,
    track_sessions,
)
from tests.building import (
    hours_after_start,
    make_message,
    executed_plan,
    rows,
    send_messages,
)
from tests.comparing import assert_matches_sql, run_sql
from tests.streaming import run_available_now, delete_last_commit

LIVE_TABLE_CASES = {
    "health": (
        track_hours,
        {"figures": INGEST_HEALTH_METRICS},
        lambda df: df,
        streams.STREAM_INGEST_HEALTH_SQL,
    ),
    "hours": (
        track_hours,
        {"figures": DEVICE_METRICS},
        with_means,
        streams.STREAM_DEVICE_HOURLY_SQL,
    ),
    "latest": (
        track_latest_readings,
        {},
        lambda df: df,
        streams.STREAM_DEVICE_LATEST_SQL,
    ),
    "sessions": (
        track_sessions,
        {},
        lambda df: df.drop("open_until"),
        streams.STREAM_DEVICE_SESSIONS_SQL,
    ),
}


def make_readings(*hours: float, device: int = 1) -> list[tuple]:
    return [
        make_message(offset, {"device_id": device, "temperature": 20}, hour)
        for offset, hour in enumerate(hours)
    ]


@pytest.mark.parametrize("name", LIVE_TABLE_CASES)
def test_result_is_independent_of_arrival_order_restarts_and_replays(
    spark, data_dir, tmp_path, target, checkpoint, name
):
    start_job, job_kwargs, transform, sql = LIVE_TABLE_CASES[name]
    messages = pq.read_table(os.path.join(data_dir, "iot_messages.parquet"))
    for batch_indices in np.split(
        np.random.default_rng(5).permutation(len(messages)), [len(messages) // 2, -3]
    ):
        run_available_now(
            start_job,
            spark,
            send_messages(tmp_path, messages.take(batch_indices)),
            target,
            checkpoint,
            **job_kwargs,
        )
        delete_last_commit(checkpoint)
    assert_matches_sql(transform(StoredTable(spark, target).read()), data_dir, sql)


@pytest.mark.parametrize("name", ["hours", "latest", "sessions"])
def test_late_message_rewrites_only_affected_partition(
    spark, tmp_path, target, checkpoint, name
):
    start_job, job_kwargs, *_ = LIVE_TABLE_CASES[name]

    def ingest_and_get_partitions(batch):
        run_available_now(
            start_job,
            spark,
            send_messages(tmp_path, batch),
            target,
            checkpoint,
            buckets=4,
            **job_kwargs,
        )
        return StoredTable(spark, target).parts

    before = ingest_and_get_partitions(
        [
            message
            for device in range(12)
            for message in make_readings(1, 25, 49, device=device)
        ]
    )
    row_count = StoredTable(spark, target).read().count()
    after = ingest_and_get_partitions(make_readings(1.5))
    assert after.keys() == before.keys() and len(after) >= 4
    assert len(after.items() - before.items()) == 1
    assert StoredTable(spark, target).read().count() == row_count


def test_batch_too_large_to_broadcast_scans_stored_rows_once(
    spark, tmp_path, target, checkpoint, monkeypatch
):
    scan_counts = []
    original_replace = StoredTable.replace

    def count_scans_and_replace(table, merged, mark, parts, carried):
        output_df = merged.unionByName(carried)
        output_df.collect()
        scan_counts.append(
            executed_plan(output_df)
            .split("\n+- == Initial Plan ==")[0]
            .count("FileScan")
        )
        original_replace(table, merged, mark, parts, carried)

    monkeypatch.setattr(StoredTable, "replace", count_scans_and_replace)
    monkeypatch.setattr(live_tables, "MAX_BROADCAST_KEYS", 0)
    with overriding(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        for batch in (make_readings(1, 2), make_readings(1, 25)):
            run_available_now(
                track_hours,
                spark,
                send_messages(tmp_path, batch),
                target,
                checkpoint,
                DEVICE_METRICS,
            )
    assert scan_counts == [0, 1]
    assert rows(StoredTable(spark, target).read(), "hour_start", "messages") == [
        (hours_after_start(1), 2),
        (hours_after_start(2), 1),
        (hours_after_start(25), 1),
    ]


@pytest.mark.parametrize("broadcast_keys", [0, 100], ids=["shuffled", "broadcast"])
def test_merge_counts_duplicates_and_preserves_null_keys(
    spark, tmp_path, target, checkpoint, monkeypatch, broadcast_keys
):
    monkeypatch.setattr(live_tables, "MAX_BROADCAST_KEYS", broadcast_keys)
    null_ts_message = (*make_message(7, {"device_id": 1})[:5], None, 0)
    batches = [
        [*make_readings(1, 2), null_ts_message],
        [make_message(8, None), make_message(9, "")],
        [*make_readings(1, 3, 25) * 2, null_ts_message],
    ]
    with overriding(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        for batch in batches:
            run_available_now(
                track_hours,
                spark,
                send_messages(tmp_path, batch),
                target,
                checkpoint,
                DEVICE_METRICS,
            )
    expected = [
        (None, 1),
        (None, 1),
        (hours_after_start(1), 3),
        (hours_after_start(2), 1),
        (hours_after_start(3), 2),
        (hours_after_start(25), 2),
    ]
    assert rows(StoredTable(spark, target).read(), "hour_start", "messages") == expected


def test_table_rejects_new_checkpoint_to_prevent_double_counting(
    spark, tmp_path, target, checkpoint
):
    topic = send_messages(tmp_path, make_readings(1))
    run_available_now(track_latest_readings, spark, topic, target, checkpoint)
    with pytest.raises(StreamingQueryException, match="another checkpoint"):
        run_available_now(
            track_latest_readings, spark, topic, target, f"{checkpoint}-fresh"
        )


def test_latest_reading_keeps_entire_row_and_breaks_ties_by_highest_position(
    spark, tmp_path, target, checkpoint
):
    batches = [
        [
            make_message(9, {"device_id": 1, "humidity": 1}, 5),
            make_message(2, {"device_id": 1}, 5, partition=1),
        ],
        [
            make_message(10, {"device_id": 1, "humidity": 3}, 4),
            make_message(11, None, 6, key=b"1"),
        ],
    ]
    for batch in batches:
        run_available_now(
            track_latest_readings,
            spark,
            send_messages(tmp_path, batch),
            target,
            checkpoint,
        )
    assert rows(
        StoredTable(spark, target).read(), "device_id", "humidity", "msg_offset"
    ) == [(1, None, 2)]


def test_late_message_merges_two_sessions_across_midnight(
    spark, tmp_path, target, checkpoint
):
    def ingest_and_get_sessions(batch):
        run_available_now(
            track_sessions, spark, send_messages(tmp_path, batch), target, checkpoint
        )
        return rows(
            StoredTable(spark, target).read(),
            "session_start",
            "session_end",
            "messages",
        )

    initial_sessions = [
        (hours_after_start(18), hours_after_start(21), 3),
        (hours_after_start(27), hours_after_start(27), 1),
        (hours_after_start(30.001), hours_after_start(30.001), 1),
    ]
    assert (
        ingest_and_get_sessions(make_readings(18, 21, 21, 27, 30.001))
        == initial_sessions
    )
    assert ingest_and_get_sessions([make_message(9, None)]) == initial_sessions
    assert ingest_and_get_sessions(make_readings(24)) == [
        (hours_after_start(18), hours_after_start(27), 5),
        initial_sessions[2],
    ]


def test_closed_windows_are_immutable_and_late_or_future_messages_are_diverted(
    spark, tmp_path, target, checkpoint, monkeypatch
):
    def ingest_batch(batch):
        return run_available_now(
            close_hours,
            spark,
            send_messages(tmp_path, batch),
            target,
            checkpoint,
            dt.timedelta(hours=2),
        )

    ingest_batch(make_readings(0.5, 1.5, 2.5, 4.25))
    assert rows(read_windows(spark, target), "hour_start", "closed") == [
        (hours_after_start(0), True),
        (hours_after_start(1), True),
        (hours_after_start(2), False),
        (hours_after_start(4), False),
    ]

    century_hours = 24 * 365 * 100
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(StoredTable, "replace", None)
        ingest_batch(make_readings(1.99, 2.0, century_hours))
    assert read_diverted(spark, target).count() == 0
    ingest_batch([])
    query = ingest_batch([*make_readings(0.1, device=2), make_message(5, None)])

    assert rows(read_diverted(spark, target), "msg_ts", "reason") == [
        (hours_after_start(0.1), "late"),
        (hours_after_start(1.99), "late"),
        (hours_after_start(century_hours), "ahead"),
    ]
    assert rows(
        read_cutoff_report(spark, target),
        "device_id",
        "hour_start",
        "messages",
        "diverted",
        "closed",
    ) == [
        (1, hours_after_start(0), 1, 0, True),
        (1, hours_after_start(1), 1, 1, True),
        (1, hours_after_start(2), 2, 0, False),
        (1, hours_after_start(4), 1, 0, False),
        (1, hours_after_start(century_hours), 0, 1, False),
        (2, hours_after_start(0), 0, 1, True),
    ]
    assert query.lastProgress["stateOperators"] == []
    assert [source["numInputRows"] for source in query.lastProgress["sources"]] == [2]


def test_every_message_is_either_counted_or_diverted(
    spark, data_dir, tmp_path, target, checkpoint
):
    messages = pq.read_table(os.path.join(data_dir, "iot_messages.parquet")).sort_by(
        "msg_ts"
    )
    delays = np.random.default_rng(7).exponential(len(messages) / 20, len(messages))
    for batch_indices in np.array_split(
        np.argsort(np.arange(len(messages)) + delays), 3
    ):
        run_available_now(
            close_hours,
            spark,
            send_messages(tmp_path, messages.take(batch_indices)),
            target,
            checkpoint,
        )
        delete_last_commit(checkpoint)

    report = rows(
        read_cutoff_report(spark, target),
        "device_id",
        "hour_start",
        "messages",
        "diverted",
    )
    actual_counts = Counter(
        {
            (device, hour.replace(tzinfo=None)): counted + diverted
            for device, hour, counted, diverted in report
        }
    )
    expected_rows = run_sql(data_dir, streams.STREAM_DEVICE_HOURLY_SQL).to_pylist()
    assert actual_counts == Counter(
        {
            (row["device_id"], row["hour_start"]): row["messages"]
            for row in expected_rows
        }
    )
    assert 0 < sum(diverted for *_, diverted in report) < actual_counts.total() / 4
