import datetime as dt
import json
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.sql.functions import col, lit

from landfall.runtime import storage
from landfall.runtime.session import overriding
from landfall.sinks import json_arrays
from landfall.sinks.dated import DatedDataset, run_date_text
from landfall.sinks.files import FORMATS, JSON_ARRAYS, PARQUET, Layout, write_files
from landfall.sinks.incremental import IncrementalDataset
from landfall.sinks.journal import CommitLog
from landfall.sinks.screened import ScreenedOutput
from landfall.sinks.stored_table import PartitionSpec, StoredTable
from tests.building import (
    hours_after_start,
    data_files,
    inject_failure,
    json_lines,
    rows,
    table,
    values,
)

MONDAY, TUESDAY, WEDNESDAY = (dt.date(2025, 3, day) for day in (3, 4, 5))


@pytest.mark.parametrize("file_format", FORMATS)
def test_every_format_round_trips_all_types(spark, target, file_format):
    schema = """
        n long, text string, instant timestamp, local timestamp_ntz, day date, price decimal(20,2), ratio double,
        raw binary, tags array<string>, sizes map<string,int>, place struct<lat: double>, `never set` int"""
    timestamp = hours_after_start(0) + dt.timedelta(microseconds=123_456)
    scalar_values = (
        timestamp,
        timestamp.replace(tzinfo=None),
        MONDAY,
        Decimal("123456789012345678.90"),
        1e-300 / 3,
        b"\x00\xff",
    )
    source_df = table(
        spark,
        schema,
        [
            (
                2**63 - 1,
                ' "点検",\\\r\n ]',
                *scalar_values,
                ["a", None],
                {"w": 1},
                {"lat": None},
            ),
            (1, ""),
            (None,),
        ],
    )
    dataset = DatedDataset(spark, target)
    assert (
        dataset.write(source_df, MONDAY, Layout(file_format, microseconds=True)).rows
        == 3
    )
    result_df = dataset.read(MONDAY).drop("run_date")
    assert result_df.schema == source_df.schema
    assert rows(result_df) == rows(source_df)


def test_json_omits_nulls_and_truncates_to_milliseconds_by_default(spark, target):
    source_df = table(
        spark,
        "at timestamp, gone int",
        [(hours_after_start(0) + dt.timedelta(microseconds=999_999), None)],
    )
    write_files(source_df, target)
    assert json_lines(target) == [{"at": "2025-03-01T00:00:00.999Z"}]


@pytest.mark.parametrize(
    ("count", "num_files", "files"),
    [(25, None, 3), (25, 1, 1), (1, None, None), (2, 5, None)],
)
def test_array_files_are_valid_json_regardless_of_batching(
    spark, target, count, num_files, files
):
    small_batch_conf = {
        "spark.sql.execution.arrow.maxRecordsPerBatch": "4",
        "spark.sql.files.maxRecordsPerFile": "2",
    }
    with overriding(spark, small_batch_conf):
        write_files(
            spark.range(count, numPartitions=3), target, Layout("json_array", num_files)
        )
    arrays = [json.loads(path.read_text()) for path in data_files(target)]
    assert sorted(record["id"] for array in arrays for record in array) == list(
        range(count)
    )
    assert files in (None, len(arrays))


@pytest.mark.parametrize(
    ("count", "num_files", "sizes"),
    [(12, None, [6, 6]), (13, None, [6, 6, 1]), (13, 1, [13])],
)
@pytest.mark.parametrize("batch_size", ["3", "4", "100"])
def test_task_starts_new_array_file_at_record_limit(
    spark, target, monkeypatch, count, num_files, sizes, batch_size
):
    monkeypatch.setattr(json_arrays, "RECORDS_PER_FILE", 6)
    with overriding(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": batch_size}
    ):
        write_files(
            spark.range(count, numPartitions=1), target, Layout("json_array", num_files)
        )
    arrays = [json.loads(path.read_text()) for path in data_files(target)]
    assert list(map(len, arrays)) == sizes
    assert sorted(record["id"] for array in arrays for record in array) == list(
        range(count)
    )


@pytest.mark.parametrize("condition", ["false", "id < 0"])
def test_empty_input_writes_single_empty_array(spark, target, condition):
    dataset = DatedDataset(spark, target)
    dataset.write(spark.range(9).filter(condition), MONDAY, JSON_ARRAYS)
    assert [json.loads(path.read_text()) for path in data_files(target)] == [[]]
    assert dataset.read(MONDAY).count() == 0


@pytest.mark.parametrize("text", ["2025-03-08", "20250230", "../../up", "", "2025038"])
def test_rejects_invalid_run_dates(text):
    with pytest.raises(ValueError):
        run_date_text(text)


def test_rerun_overwrites_only_its_date_partition_even_with_empty_input(spark, target):
    dataset = DatedDataset(spark, target)
    for day in (MONDAY, TUESDAY, WEDNESDAY):
        dataset.write(spark.range(2), day)
    dataset.write(spark.range(5, 6), WEDNESDAY)
    dataset.write(spark.range(0), MONDAY)
    assert rows(dataset.read_all()) == [
        (0, "20250304"),
        (1, "20250304"),
        (5, "20250305"),
    ]
    assert [snapshot.rows for snapshot in dataset.snapshots()] == [0, 2, 1]


def test_write_many_overwrites_only_dates_present_in_input(spark, target):
    dataset = DatedDataset(spark, target)
    dataset.write_many(
        table(spark, "id long, day date", [(1, MONDAY), (2, TUESDAY)]), "day"
    )
    dataset.write_many(
        table(spark, "id long, day date", [(3, TUESDAY), (4, WEDNESDAY)]), "day"
    )
    assert rows(dataset.read_all()) == [
        (1, "20250303"),
        (3, "20250304"),
        (4, "20250305"),
    ]
    with pytest.raises(ValueError, match="no day"):
        dataset.write_many(table(spark, "id long, day date", [(5, None)]), "day")


def test_read_as_of_scans_only_effective_snapshot_and_skips_incomplete_writes(
    spark, target
):
    dataset = DatedDataset(spark, target, spark.range(0).schema)
    dataset.write(spark.range(2), MONDAY)
    with pytest.raises(Exception, match="not true"):
        dataset.write(inject_failure(spark.range(9), col("id") == 7), TUESDAY)
    dataset.write(spark.range(0), WEDNESDAY)

    as_of_df = dataset.read_as_of(TUESDAY)
    assert rows(as_of_df) == [(0, "20250303"), (1, "20250303")]
    assert all("run_date=20250303" in path for path in as_of_df.inputFiles())
    assert dataset.read_as_of("20991231").count() == 0
    before_first_snapshot_df = dataset.read_as_of("20250302")
    assert (before_first_snapshot_df.columns, before_first_snapshot_df.count()) == (
        ["id", "run_date"],
        0,
    )


def test_read_all_handles_schema_drift_and_mixed_formats(spark, target):
    dataset = DatedDataset(spark, target)
    dataset.write(table(spark, "id int, size int", [(1, 5)]), MONDAY)
    dataset.write(
        table(spark, "id int, size string, note string", [(2, "large", "new")]),
        TUESDAY,
        PARQUET,
    )
    assert rows(dataset.read_all(), "run_date", "size", "note") == [
        ("20250303", "5", None),
        ("20250304", "large", "new"),
    ]


def test_preserves_source_run_date_column(spark, target):
    dataset = DatedDataset(spark, target)
    dataset.write(table(spark, "id int, run_date date", [(1, WEDNESDAY)]), MONDAY)
    assert json_lines(target) == [{"id": 1, "run_date": "2025-03-05"}]
    assert rows(dataset.read(MONDAY), "source_run_date", "run_date") == [
        (WEDNESDAY, "20250303")
    ]


def test_commit_log_finds_latest_entry_and_rejects_concurrent_writer(spark, target):
    for length in range(10):
        commit_log = CommitLog(spark, target)
        assert (commit_log.length, commit_log.latest) == (
            length,
            {"n": length} if length else None,
        )
        concurrent_writer = CommitLog(spark, target)
        commit_log.append({"n": length + 1})
    with pytest.raises(FileExistsError):
        concurrent_writer.append({"n": "rival"})


def test_increment_without_committed_watermark_is_ignored_and_overwritten(
    spark, target
):
    def raise_connection_error(_written_df):
        raise OSError("lost the connection")

    IncrementalDataset(spark, target).append(spark.range(1), MONDAY, lambda _: 0)
    with pytest.raises(OSError):
        IncrementalDataset(spark, target).append(
            spark.range(1, 3), TUESDAY, raise_connection_error
        )
    dataset = IncrementalDataset(spark, target)
    assert (dataset.mark, values(dataset.read(), "id")) == (0, [0])

    dataset.append(spark.range(1, 3), WEDNESDAY, lambda written_df: written_df.count())
    assert dataset.mark == 2
    assert rows(dataset.read()) == [
        (0, 1, "20250303"),
        (1, 2, "20250305"),
        (2, 2, "20250305"),
    ]
    assert len(json_lines(target)) == 3


def test_failed_merge_leaves_previous_state_readable(spark, target):
    StoredTable(spark, target).replace(spark.range(2), mark="first")
    with pytest.raises(Exception, match="not true"):
        StoredTable(spark, target).replace(
            inject_failure(spark.range(9), col("id") == 7), mark="second"
        )
    reopened_table = StoredTable(spark, target)
    assert (reopened_table.mark, values(reopened_table.read(), "id")) == (
        "first",
        [0, 1],
    )


def test_partitioned_table_rewrites_only_specified_partitions(spark, target):
    def make_hourly_df(*id_hour_pairs):
        return table(
            spark,
            "id int, time timestamp",
            [(row_id, hours_after_start(hour)) for row_id, hour in id_hour_pairs],
        )

    stored_table = StoredTable(spark, target, PartitionSpec("id", time="time"))
    stored_table.replace(make_hourly_df((1, 0), (2, 24)))
    first_partition, second_partition = sorted(stored_table.parts)
    first_partition_files = stored_table.read([first_partition]).inputFiles()
    stored_table.replace(make_hourly_df((3, 48)), parts=[second_partition])
    assert rows(StoredTable(spark, target).read()) == [
        (1, hours_after_start(0)),
        (3, hours_after_start(48)),
    ]
    assert stored_table.read([first_partition]).inputFiles() == first_partition_files
    with pytest.raises(ValueError, match=first_partition):
        stored_table.replace(make_hourly_df((4, 1)), parts=[second_partition])
    with pytest.raises(ValueError, match="divided otherwise"):
        StoredTable(spark, target, PartitionSpec("id", buckets=2)).replace(
            make_hourly_df((4, 1)), parts=[first_partition]
        )


@pytest.mark.parametrize(("minutes", "left"), [(0, [1, 12, 13]), (60, range(1, 14))])
def test_long_running_writer_removes_only_its_own_expired_versions(
    spark, target, minutes, left
):
    StoredTable(spark, target).replace(spark.range(1))
    stored_table = StoredTable(spark, target, keep_for=dt.timedelta(minutes=minutes))
    for row_count in range(2, 14):
        stored_table.replace(spark.range(row_count, numPartitions=1))
    assert {path.name.split("-")[0] for path in Path(target).glob("state*")} == {
        f"state{n}" for n in left
    }
    assert stored_table.read().count() == 13


@pytest.mark.parametrize("file_format", FORMATS)
def test_failed_rerun_preserves_previous_snapshot(spark, target, file_format):
    dataset = DatedDataset(spark, target)
    dataset.write(spark.range(1), MONDAY)
    dataset.write(spark.range(2), TUESDAY, Layout(file_format))
    files_before = data_files(target)
    with pytest.raises(Exception, match="not true"):
        dataset.write(
            inject_failure(spark.range(9), col("id") == 7), TUESDAY, Layout(file_format)
        )
    assert rows(dataset.read_as_of(TUESDAY)) == [(0, "20250304"), (1, "20250304")]
    assert data_files(target) == files_before


def test_rerun_moves_previous_snapshot_to_hidden_directory(spark, target):
    for row_count in (3, 1):
        DatedDataset(spark, target).write(spark.range(row_count), MONDAY)
    (backup_dir,) = storage.list_replaced_folders(spark, target)
    assert len(json_lines(backup_dir)) == 3
    assert spark.read.json(target).count() == 1


def test_failed_rerun_preserves_accepted_and_quarantined_rows(spark, target):
    output = ScreenedOutput(spark, target, MONDAY).write(
        spark.range(2), col("id") == 0, ["id"], ["id"]
    )
    with pytest.raises(Exception, match="not true"):
        output.write(
            inject_failure(spark.range(9), col("id") == 7), lit(True), ["id"], ["id"]
        )
    assert (rows(output.accepted()), rows(output.quarantined())) == ([(0,)], [(1,)])


def test_rows_are_accepted_or_quarantined_and_rerun_overwrites_both_outputs(
    spark, target
):
    def write_validated_rows(*records):
        validated_df = table(spark, "id int, sound boolean", records).withColumn(
            "raw", lit("text")
        )
        return ScreenedOutput(spark, target, MONDAY).write(
            validated_df, col("sound"), ["id"], ["id", "raw"]
        )

    output = write_validated_rows((1, True), (2, False), (3, None))
    assert (rows(output.accepted()), rows(output.quarantined())) == (
        [(1,)],
        [(2, "text"), (3, "text")],
    )
    with overriding(spark, {"spark.sql.sources.partitionOverwriteMode": "dynamic"}):
        output = write_validated_rows((4, True))
    assert (rows(output.accepted()), rows(output.quarantined())) == ([(4,)], [])
