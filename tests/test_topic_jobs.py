"""Tests for batch jobs on topics. The malformed payloads are synthetic test data."""

import json
import random
import re
from collections import Counter
from itertools import pairwise

import pytest

from landfall.operators.topic_health import (
    find_landing_discrepancies,
    offset_gaps,
    profile_payload_fields,
)
from landfall.plans import topics as jobs
from landfall.runtime.reporting import JobFailed
from landfall.runtime.session import overriding
from landfall.schemas import MESSAGE_SCHEMA, POSITION_COLUMNS, READING_SCHEMA
from landfall.sinks.files import Layout
from landfall.sinks.journal import CommitLog
from landfall.sinks.stored_table import StoredTable
from landfall.sources import topics
from tests.building import (
    hours_after_start,
    data_files,
    json_lines,
    make_message,
    messages,
    executed_plan,
    rows,
    send_messages,
    table,
    values,
)

LARGE_OFFSET = 2**40
# Partition 0 has a late message at offset 12. Partition 1 ends before hour 1, and partition 2 starts after it.
HOURS_BY_POSITION = {
    (0, 10): 0,
    (0, 11): 2,
    (0, 12): 0.5,
    (0, 15): 4,
    (1, LARGE_OFFSET): 0,
    (1, LARGE_OFFSET + 1): 0.9,
    (2, 0): 3,
}
MULTI_PARTITION_MESSAGES = [
    make_message(offset, {"device_id": 1}, hours, partition)
    for (partition, offset), hours in HOURS_BY_POSITION.items()
]


def test_backfill_can_write_nested_records_as_single_json_array(
    spark, tmp_path, target
):
    reading = {"device_id": 1, "location": {"lat": 2.5}}
    topic = send_messages(
        tmp_path,
        [
            make_message(0, reading | {"humidity": None}),
            make_message(1, reading),
            make_message(2, "junk"),
        ],
    )
    for _ in range(2):
        landed_df = jobs.backfill_topic(
            spark, topic, target, "20250308", Layout("json_array", num_files=1)
        )
    (output_file,) = data_files(target)
    assert sorted(json.loads(output_file.read_text()), key=len) == [
        {},
        reading,
        reading,
    ]
    assert rows(landed_df, "device_id", "run_date") == [
        (None, "20250308"),
        (1, "20250308"),
        (1, "20250308"),
    ]


def test_backfill_writes_empty_array_for_empty_topic(spark, tmp_path, target):
    assert (
        jobs.backfill_topic(spark, send_messages(tmp_path), target, "20250308").count()
        == 0
    )
    assert [json.loads(path.read_text()) for path in data_files(target)] == [[]]


def test_archive_preserves_messages_byte_for_byte(spark, tmp_path, target):
    sent_messages = [
        make_message(0, b"\x9f\xc0\x00", key=b"\xff"),
        make_message(1, None, key=b"42"),
        make_message(2, b""),
    ]
    assert (
        rows(
            jobs.archive_topic(
                spark, send_messages(tmp_path, sent_messages), target, "20250308"
            ),
            *MESSAGE_SCHEMA.names
        )
        == sent_messages
    )


def test_timestamp_resolves_to_first_offset_at_or_after_it(spark, tmp_path):
    topic = send_messages(tmp_path, MULTI_PARTITION_MESSAGES)
    assert topic.offsets_at(spark, hours_after_start(2)) == {
        0: 11,
        1: LARGE_OFFSET + 2,
        2: 0,
    }
    assert topic.offsets_at(spark) == {0: 16, 1: LARGE_OFFSET + 2, 2: 1}


@pytest.mark.parametrize(
    "pushed_terms", [64, 1], ids=["a term each", "one term for all"]
)
def test_range_read_filters_by_offset_only(spark, tmp_path, monkeypatch, pushed_terms):
    monkeypatch.setattr(topics.files, "PUSHED_TERMS", pushed_terms)
    topic = send_messages(tmp_path, MULTI_PARTITION_MESSAGES)

    def read_positions(start, end):
        return rows(topic.read(spark, start, end), *POSITION_COLUMNS)

    assert read_positions(None, hours_after_start(1)) == [
        (0, 10),
        (1, LARGE_OFFSET),
        (1, LARGE_OFFSET + 1),
    ]
    assert read_positions(hours_after_start(1), hours_after_start(3)) == [
        (0, 11),
        (0, 12),
    ]
    assert read_positions(hours_after_start(3), None) == [(0, 15), (2, 0)]
    assert read_positions(hours_after_start(3), hours_after_start(1)) == []
    assert read_positions({0: 12}, {0: 99, 2: 1}) == [(0, 12), (0, 15), (2, 0)]
    assert read_positions({0: 15, 1: LARGE_OFFSET + 1}, None) == [
        (0, 15),
        (1, LARGE_OFFSET + 1),
        (2, 0),
    ]


def test_offset_filter_is_pushed_down_to_parquet_scan(spark, tmp_path):
    assert "PushedFilters: [Or(And(" in executed_plan(
        send_messages(tmp_path, MULTI_PARTITION_MESSAGES).read(
            spark, {0: 12}, {0: 99, 2: 1}
        )
    )


@pytest.mark.parametrize("end", [None, dict.fromkeys(range(200), 9000)])
def test_offset_filter_is_pushed_down_with_200_partitions(spark, tmp_path, end):
    start = {partition: 1000 + partition for partition in range(200)}
    topic = send_messages(
        tmp_path,
        [
            make_message(start[partition] - delta, None, partition=partition)
            for partition in start
            for delta in (0, 1)
        ],
    )
    with overriding(spark, {"spark.sql.maxMetadataStringLength": "100000"}):
        pushed_filters = (
            executed_plan(topic.read(spark, start, end))
            .split("PushedFilters: ")[1]
            .split("ReadSchema")[0]
        )
    assert (
        "GreaterThanOrEqual(msg_offset,1000)" in pushed_filters
        and "GreaterThanOrEqual(msg_offset,1196)" in pushed_filters
    )
    assert rows(topic.read(spark, start, end), *POSITION_COLUMNS) == list(start.items())


@pytest.mark.parametrize(
    "partitions", [range(160), range(0, 3000, 3)], ids=["160", "1000 with gaps"]
)
@pytest.mark.parametrize("bounded", [False, True])
def test_offset_filter_codegen_stays_below_jit_method_size_limit(
    spark, tmp_path, capsys, partitions, bounded
):
    start = {partition: 1000 + partition for partition in partitions}
    end = {partition: 9000 + partition for partition in partitions} if bounded else None
    with overriding(spark, {"spark.sql.adaptive.enabled": "false"}):
        send_messages(tmp_path, MULTI_PARTITION_MESSAGES).read(
            spark, start, end
        ).explain("codegen")
    assert (
        max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)))
        < 8000
    )


@pytest.mark.parametrize("pushed_terms", [32, 2, 1])
def test_range_read_handles_unlisted_partitions_nulls_and_duplicates(
    spark, tmp_path, monkeypatch, pushed_terms
):
    monkeypatch.setattr(topics.files, "PUSHED_TERMS", pushed_terms)
    positions = [
        (partition, offset)
        for partition in (None, *range(8))
        for offset in (None, 3, 5, 5, 7)
    ]
    topic = send_messages(
        tmp_path,
        [
            make_message(offset, None, partition=partition)
            for partition, offset in positions
        ],
    )
    start = {1: 5, 2: 8, 5: 7, 6: 4}
    end = {0: 4, 1: 6, 2: 8, 5: 9}

    unlisted_counts = Counter(
        position for position in positions if position[0] in (0, 3, 4, 7)
    )
    in_range_counts = Counter([(1, 5), (1, 5), (1, 7), (5, 7), (6, 5), (6, 5), (6, 7)])
    assert (
        Counter(rows(topic.read(spark, start), *POSITION_COLUMNS))
        == unlisted_counts + in_range_counts
    )
    assert rows(topic.read(spark, start, end), *POSITION_COLUMNS) == [
        (0, 3),
        (1, 5),
        (1, 5),
        (5, 7),
    ]
    assert rows(topic.read(spark, start, start)) == []


def test_failed_replay_preserves_existing_output(spark, tmp_path, target):
    topic = send_messages(tmp_path, MULTI_PARTITION_MESSAGES)
    jobs.replay_range(spark, topic, None, None, target)
    original_records = json_lines(target)
    # Write a corrupt Parquet file to make the replay fail.
    (tmp_path / "sensors.parquet" / "damaged.parquet").write_text("not Parquet")
    with pytest.raises(RuntimeError, match="replay_range failed"):
        jobs.replay_range(spark, topic, None, None, target)
    assert json_lines(target) == original_records != []


def test_repair_landing_reconciles_table_with_topic(spark, tmp_path, target):
    topic = send_messages(
        tmp_path,
        [
            *(
                make_message(offset, '{"device_id": 1, "humidity": NaN}')
                for offset in range(4)
            ),
            make_message(4, None),
        ],
    )
    schema = """
        msg_partition int, msg_offset long, landed_at timestamp,
        device_id long, temperature double, humidity double, day_text string"""
    row_specs = [
        (1, 0, 1),
        (2, 0, 1),
        (2, 1, 1),
        (3, 0, None),
        (3, 1, 1),
        (4, 0, 1),
        (9, 1, 8),
        (9, 0, 7),
    ]
    landed_rows = [
        (0, offset, hours_after_start(hour), device_id, None, float("nan"))
        for offset, hour, device_id in row_specs
    ]
    StoredTable(spark, target).replace(table(spark, schema, landed_rows))
    repaired_rows = rows(
        jobs.repair_landing(spark, topic, target).read(),
        "msg_offset",
        "device_id",
        "copies",
        "action",
    )
    assert repaired_rows == [
        (0, 1, 0, "added"),
        (1, 1, 1, "kept"),
        (2, 1, 2, "deduplicated"),
        (3, 1, 2, "corrected"),
        (4, None, 1, "corrected"),
        (9, 8, 2, "unretained"),
    ]
    assert rows(
        jobs.repair_landing(spark, topic, target).read(), "msg_offset", "device_id"
    ) == [row[:2] for row in repaired_rows]


def test_replay_overwrites_only_requested_range(spark, tmp_path, target):
    topic = send_messages(tmp_path, MULTI_PARTITION_MESSAGES)
    for start, end in [
        (hours_after_start(1), hours_after_start(3)),
        ({}, {2: 1}),
        (hours_after_start(1), hours_after_start(3)),
        ({}, {2: 1}),
    ]:
        jobs.replay_range(spark, topic, start, end, target)
    assert sorted(record["msg_offset"] for record in json_lines(target)) == [0, 11, 12]


def test_incremental_load_is_exactly_once_despite_commit_failure(
    spark, tmp_path, target, monkeypatch
):
    topic = send_messages(tmp_path, MULTI_PARTITION_MESSAGES)
    jobs.load_new_messages(spark, topic, target, "20250301", until=hours_after_start(1))
    with monkeypatch.context() as patch, pytest.raises(JobFailed):
        patch.setattr(CommitLog, "append", None)
        jobs.load_new_messages(spark, topic, target, "20250302")
    jobs.load_new_messages(spark, topic, target, "20250303")
    jobs.load_new_messages(spark, topic, target, "20250304", until=hours_after_start(0))
    send_messages(
        tmp_path,
        [make_message(16, "new"), make_message(7, "new partition", partition=3)],
    )
    landed_df = jobs.load_new_messages(spark, topic, target, "20250305").read()
    assert rows(landed_df, "run_no", *POSITION_COLUMNS) == [
        *[(1, 0, 10), (1, 1, LARGE_OFFSET), (1, 1, LARGE_OFFSET + 1)],
        *[(2, 0, 11), (2, 0, 12), (2, 0, 15), (2, 2, 0)],
        *[(4, 0, 16), (4, 3, 7)],
    ]
    assert len(json_lines(target)) == 9


def test_quarantine_records_offset_reason_and_raw_bytes(spark, tmp_path, target):
    topic = send_messages(
        tmp_path,
        [
            make_message(0, {"device_id": 1}),
            make_message(1, b"\xff{"),
            make_message(2, None, key=b"1"),
        ],
    )
    output = jobs.screen_messages(spark, topic, target, "20250308")
    assert rows(output.accepted(), "msg_offset", "device_id") == [(0, 1)]
    assert rows(
        output.quarantined(), "msg_offset", "status", "msg_key", "msg_value"
    ) == [
        (1, "not_object", None, b"\xff{"),
        (2, "no_value", b"1", None),
    ]


def test_repair_quarantine_fixes_known_errors_and_discards_truncated_numbers(
    spark, tmp_path, target
):
    payloads = [
        '{"device_id": "7", "temperature": "21.5", "location": "1.5;-2"}',
        '[{"device_id": 1}, {"device_id": 2.0}]',
        '{"device_id": 3, "temperature": 2',
        '{"device_id": 4.5, "location": {"lat": 8, "lon": 12',
        *[
            '{"device_id": 5}',
            '{"device_id": 12',
            '{"temperature": "warm"}',
            "reset, again",
            b"\xff,",
            None,
        ],
    ]
    topic = send_messages(
        tmp_path,
        [make_message(offset, payload) for offset, payload in enumerate(payloads)],
    )
    screened_output = jobs.screen_messages(
        spark, topic, str(tmp_path / "screened"), "20250308"
    )
    repaired_df = jobs.repair_quarantine(spark, screened_output, target, "20250308")
    assert rows(
        repaired_df,
        "msg_offset",
        "record_no",
        "repair",
        "device_id",
        "temperature",
        "location.*",
    ) == [
        (0, 0, "retyped", 7, 21.5, 1.5, -2.0),
        (1, 0, "unwrapped", 1, None, None, None),
        (1, 1, "unwrapped", 2, None, None, None),
        (2, 0, "completed", 3, None, None, None),
        (3, 0, "completed", None, None, 8.0, None),
    ]


def test_landing_audit_distinguishes_missing_duplicate_and_expired_offsets(spark):
    messages_df = messages(
        spark, [make_message(offset, None) for offset in (5, 6, 8, 9, 10, 11)]
    )
    landed_df = table(
        spark,
        "msg_partition int, msg_offset long",
        [(0, offset) for offset in (1, 2, 2, 9, 11, 11, 11)],
    )
    assert rows(
        find_landing_discrepancies(messages_df, landed_df, offsets_per_block=10).drop(
            "msg_partition"
        )
    ) == [
        ("missing", 5, 8, 3),
        ("missing", 10, 10, 1),
        ("repeated", 2, 2, 1),
        ("repeated", 11, 11, 1),
    ]


def test_publish_writes_keyless_json_at_contiguous_offsets(spark, tmp_path):
    topic = topics.open_topic(str(tmp_path), "outgoing")
    schema = "device_id long, temperature double, location struct<lat: double, lon: double>, timestamp string"
    source_df = table(
        spark,
        schema,
        [
            (LARGE_OFFSET, 1e-300 / 3, {"lat": 1.0}, '"\\\t点'),
            (None, float("nan")),
            (None,),
        ],
    )
    for _ in range(2):
        jobs.publish_rows(source_df.repartition(9), topic)
    published_df = topic.read(spark)
    full_payload = {
        "device_id": LARGE_OFFSET,
        "temperature": 1e-300 / 3,
        "location": {"lat": 1.0},
        "timestamp": '"\\\t点',
    }
    payloads = sorted(map(json.loads, values(published_df, "msg_value")), key=len)
    assert payloads == [
        {},
        {},
        {"temperature": "NaN"},
        {"temperature": "NaN"},
        full_payload,
        full_payload,
    ]
    assert set(rows(published_df, "topic", "msg_key")) == {("outgoing", None)}
    end_offsets = topic.offsets_at(spark)
    assert rows(published_df, *POSITION_COLUMNS) == [
        (partition, offset)
        for partition in sorted(end_offsets)
        for offset in range(end_offsets[partition])
    ]


def test_publish_uses_one_task_per_input_partition(spark, tmp_path):
    topic = topics.open_topic(str(tmp_path), "outgoing")
    jobs.publish_rows(spark.range(40, numPartitions=20), topic)
    assert topic.offsets_at(spark) == dict.fromkeys(range(20), 2)


@pytest.mark.parametrize("offsets_per_block", [1, 7, 2**16])
def test_detects_offset_gaps_within_and_between_blocks(spark, offsets_per_block):
    rng = random.Random(3)
    offsets_by_partition = {
        0: sorted(rng.sample(range(400), 150)),
        1: [5],
        2: [3, 4, LARGE_OFFSET, LARGE_OFFSET + 1, LARGE_OFFSET + 3],
    }
    hours = {
        (partition, offset): rng.randrange(99)
        for partition, offsets in offsets_by_partition.items()
        for offset in offsets
    }
    messages_df = messages(
        spark,
        [
            make_message(offset, None, hour, partition)
            for (partition, offset), hour in hours.items()
        ],
    )
    assert rows(offset_gaps(messages_df, offsets_per_block)) == [
        (
            partition,
            low + 1,
            high - 1,
            high - low - 1,
            hours_after_start(hours[partition, low]),
            hours_after_start(hours[partition, high]),
        )
        for partition, offsets in offsets_by_partition.items()
        for low, high in pairwise(offsets)
        if high - low > 1
    ]


def test_payload_profile_lists_each_path_and_type_with_time_range(spark):
    payloads = [
        '{"temperature": NaN, "location": {"alt": 3}, "log": [{"hidden": 1}]}',
        '{"temperature": 2, "Temperature": null}',
        '{"temperature": 2e0}',
        '{"cut": 1',
        b'{"latin": "\xe9"}',
    ]
    messages_df = messages(
        spark,
        [make_message(hour, payload, hour) for hour, payload in enumerate(payloads)],
    )
    assert rows(profile_payload_fields(messages_df, READING_SCHEMA)) == [
        ("Temperature", "null", 1, hours_after_start(1), hours_after_start(1), False),
        ("location", "object", 1, hours_after_start(0), hours_after_start(0), True),
        (
            "location.alt",
            "integer",
            1,
            hours_after_start(0),
            hours_after_start(0),
            False,
        ),
        ("log", "array", 1, hours_after_start(0), hours_after_start(0), False),
        ("temperature", "double", 2, hours_after_start(0), hours_after_start(2), True),
        ("temperature", "integer", 1, hours_after_start(1), hours_after_start(1), True),
    ]
