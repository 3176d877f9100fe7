"""End-to-end tests that chain CLI commands on a small data lake. Credentials and malformed records are synthetic."""

import datetime as dt
import shlex

import pytest

from landfall.cli import COMMANDS, main
from landfall.schemas import SALES_TYPES
from landfall.sinks.dated import DatedDataset
from landfall.sinks.screened import ScreenedOutput
from landfall.sinks.stored_table import StoredTable
from landfall.sinks.streams import read_stream_output
from landfall.sources.topics import FileTopic
from tests.building import (
    hours_after_start,
    data_files,
    export_table,
    export_documents,
    json_lines,
    make_message,
    rows,
    send_messages,
    values,
)

PEOPLE_SCHEMA = "id long, email string, phone string, country string"
DATABASE_ARGS = "--database {here} --table people"
TOPIC_ARGS = "--messages {here} --topic sensors"
DATED_ARGS = "--target {here}/out --run-date 20250308"
STREAM_ARGS = "--target {here}/out --checkpoint {here}/checkpoint --until-caught-up"


@pytest.fixture
def run(spark, tmp_path, capsys):
    """Create a small source of each type and return a function that runs a command and returns its stdout."""
    export_table(
        tmp_path,
        "people",
        PEOPLE_SCHEMA,
        [(1, "a@post.example", "5", "Sud"), (2, "b@post.example", "5", None)],
    )
    export_documents(tmp_path, "things", [{"sku": "A", "name": "Fuse"}, {"name": 7}])
    reading = {"device_id": 1, "temperature": 35.0, "timestamp": "20250301"}
    send_messages(
        tmp_path,
        [
            make_message(0, reading),
            make_message(1, reading, 1),
            make_message(5, "junk", 2),
        ],
    )
    (tmp_path / "csv").mkdir()
    lines = [",".join(SALES_TYPES), "2024-03-18,Fuse,Parts,2,1.50,3,K1,Coast", "bad"]
    (tmp_path / "csv" / "march.csv").write_text("\n".join(lines))

    def run_command(command: str, expected_status: int = 0) -> str:
        assert (
            main([arg.replace("{here}", str(tmp_path)) for arg in shlex.split(command)])
            == expected_status
        )
        return capsys.readouterr().out.replace(" ", "")

    return run_command


@pytest.fixture
def out(tmp_path) -> str:
    return str(tmp_path / "out")


@pytest.mark.parametrize("command", COMMANDS, ids=lambda command: command.name)
def test_every_command_prints_help(command, capsys):
    with pytest.raises(SystemExit) as exc_info:
        main([command.name, "--help"])
    assert exc_info.value.code == 0
    assert command.summary.split()[0] in capsys.readouterr().out


def test_missing_setting_or_job_failure_exits_with_status_1(run, monkeypatch, caplog):
    monkeypatch.setenv("CRM_URL", "jdbc:mysql://db.example/crm?password=make-believe")
    monkeypatch.delenv("LANDFALL_DB_PASSWORD", raising=False)
    command = (
        f"snapshot-table --database env:CRM_URL --user app --table people {DATED_ARGS}"
    )
    run(command, expected_status=1)
    assert "missing settings: password" in caplog.text

    monkeypatch.setenv("LANDFALL_DB_PASSWORD", "make-believe")
    run(command, expected_status=1)
    assert "snapshot_table failed" in caplog.text
    assert "make-believe" not in caplog.text


def test_snapshot_to_history_workflow(spark, run, tmp_path, out):
    snapshot_command = f"snapshot-table {DATABASE_ARGS} --split-column id --balance-on {{here}}/out --target {{here}}/out"
    run(f"{snapshot_command} --run-date 20250301 --files 1")
    export_table(tmp_path, "people", PEOPLE_SCHEMA, [(1, "a@post.example", "6", "Sud")])
    assert "|update|phone|" in run(
        f"diff-table {DATABASE_ARGS} --key id --source {{here}}/out"
    )
    run(f"{snapshot_command} --run-date 20250308 --format parquet")

    assert "b@post.example" in run("read-as-of --source {here}/out --run-date 20250307")
    assert "|email|1|1|0|" in run(
        f"reconcile-table {DATABASE_ARGS} --source {{here}}/out --run-date 20250308"
    )
    assert "|20250301|country|2|1|1|0|3|" in run(
        "profile-snapshots --source {here}/out"
    )
    run("upsert-snapshots --source {here}/out --key id --target {here}/current")
    assert "|2|b@post.example|5|NULL|2025-03-01|2025-03-01|true|" in run(
        "read-table --source {here}/current"
    )
    (superseded,) = run("list-superseded --source {here}/current").split()
    assert "/state1-" in superseded
    run("write-history --source {here}/out --key id --target {here}/history")
    assert values(StoredTable(spark, tmp_path / "history").read(), "valid_to") == [
        None,
        *[dt.date(2025, 3, 8)] * 2,
    ]


def test_other_table_commands(spark, run, tmp_path):
    snapshot_command = (
        f"snapshot-database --database {{here}} --tables people {DATED_ARGS}"
    )
    for command in (snapshot_command, f"{snapshot_command} --split-columns people=id"):
        assert "|people|country|2|1|20250308|" in run(command)
    assert "/_superseded/run_date=20250308-" in run(
        "list-superseded --source {here}/out/people"
    )
    for _ in range(2):
        run(f"load-new-rows {DATABASE_ARGS} --key id --target {{here}}/new")
    assert len(json_lines(tmp_path / "new")) == 2
    run(f"publish-table {DATABASE_ARGS} --messages {{here}} --topic outgoing")
    assert FileTopic(str(tmp_path), "outgoing").read(spark).count() == 2
    assert "|2|1|2|" in run(f"group-duplicates {DATABASE_ARGS}")
    assert "|sud|1|0|" in run(
        f"country-coverage {DATABASE_ARGS} --exports {{here}} --collection things"
    )


def test_document_commands(spark, run, tmp_path, out):
    collection_args = "--exports {here} --collection things"
    run(
        "merge-collections --documents {here} --collections things --target {here}/merged"
    )
    assert len(json_lines(tmp_path / "merged")) == 2
    run(
        f"""validate-collection {collection_args} --declared '{{"name": "string"}}' {DATED_ARGS}"""
    )
    assert values(
        ScreenedOutput(spark, out, "20250308").quarantined(), "object_id"
    ) == ["id1"]
    run(f"upsert-catalog {collection_args} --target {{here}}/catalog")
    assert values(StoredTable(spark, tmp_path / "catalog").read(), "sku") == ["A"]
    assert "|name|2|integer,string|string|" in run(
        f"report-collection --name fields {collection_args}"
    )


def test_topic_commands(spark, run, tmp_path, out):
    run(f"archive-topic {TOPIC_ARGS} {DATED_ARGS} --payload-schema 'device_id long'")
    assert values(DatedDataset(spark, out).read_all(), "device_id") == [None, 1, 1]
    run(
        f"""replay-range {TOPIC_ARGS} --start '{{"0": 1}}' --end {hours_after_start(2).isoformat()} --target {{here}}/range"""
    )
    assert [record["msg_offset"] for record in json_lines(tmp_path / "range")] == [1]
    run(
        f"load-new-messages {TOPIC_ARGS} --until 2025-03-01T01:30 --target {{here}}/new"
    )
    assert len(json_lines(tmp_path / "new")) == 2
    run(f"screen-messages {TOPIC_ARGS} --target {{here}}/screened --run-date 20250308")
    assert values(
        ScreenedOutput(spark, tmp_path / "screened", "20250308").quarantined(),
        "msg_offset",
    ) == [5]
    run(
        "repair-quarantine --source {here}/screened --target {here}/repaired --run-date 20250308"
    )
    assert DatedDataset(spark, tmp_path / "repaired").snapshot("20250308").rows == 0
    assert "|0|missing|5|5|1|" in run(
        f"audit-landing {TOPIC_ARGS} --source {{here}}/new"
    )
    run(f"report-topic --name offset-gaps {TOPIC_ARGS} --target {{here}}/gaps")
    assert values(DatedDataset(spark, tmp_path / "gaps").read_all(), "missing") == [3]


@pytest.mark.parametrize(
    ("name", "line"),
    [
        ("payload-fields", "|temperature|double|2|"),
        ("filled-humidity", "|35.0|NULL|65.0|"),
        ("regions", "|cluster|"),
    ],
)
def test_topic_reports(run, name, line):
    assert line in run(f"report-topic --name {name} {TOPIC_ARGS}")


def test_lake_commands_read_ingestion_output(spark, run, tmp_path, out):
    run(
        f"backfill-topic {TOPIC_ARGS} --target {{here}}/lake/backfills --run-date 20250302 --files 1"
    )
    run(
        f"stream-topic {TOPIC_ARGS} --first-start earliest {STREAM_ARGS.replace('/out', '/lake/live')}"
    )
    assert "|2025-03-02|array|" in run("audit-lake --source {here}/lake")
    run(f"merge-lake --source {{here}}/lake {DATED_ARGS}")
    assert rows(
        DatedDataset(spark, out).read_all(), "backfill_copies", "stream_copies"
    ) == [(2, 2)]
    run("compact-lake --source {here}/lake --target {here}/compacted")
    assert len(data_files(tmp_path / "compacted")) == 2
    run("replay-lake --source {here}/lake/live --messages {here} --topic again")
    assert FileTopic(str(tmp_path), "again").read(spark).count() == 2


def test_audit_landing_requires_message_positions(run, caplog):
    run(f"backfill-topic {TOPIC_ARGS} --target {{here}}/bare")
    run(f"audit-landing {TOPIC_ARGS} --source {{here}}/bare", expected_status=1)
    assert "without a position" in caplog.text
    run(
        f"""stream-topic {TOPIC_ARGS} --first-start '{{"0": 1}}' --keep-positions {STREAM_ARGS}"""
    )
    assert "|0|missing|0|0|1|" in run(
        f"audit-landing {TOPIC_ARGS} --source {{here}}/out"
    )


@pytest.mark.parametrize(("choice", "files"), [("", 1), ("--file-per-task", 2)])
def test_merge_collections_writes_single_file_by_default(
    run, tmp_path, out, choice, files
):
    export_documents(tmp_path, "others", [{"n": 1}])
    run(
        f"merge-collections --documents {{here}} --collections things others {DATED_ARGS} {choice}"
    )
    assert len(data_files(out)) == files


def test_csv_commands(run, tmp_path):
    assert "|Fuse|Parts|2|1.50|" in run(
        "preview-csv --source {here}/csv/march.csv --rows 1"
    )
    run("land-csv --source {here}/csv --target {here}/raw")
    assert len(json_lines(tmp_path / "raw")) == 2
    assert "|march.csv|true|2|1|1|" in run("check-sales-files --source {here}/csv")
    run(f"load-sales --source {{here}}/csv {DATED_ARGS}")
    assert "|category|2024-03|coast|parts|1|2|3.00|" in run(
        "total-sales --source {here}/out --run-date 20250308"
    )


def test_runs_built_in_query_on_exports(run, data_dir):
    assert "|slice_no|" in run(
        f"run-on-exports --name table_range_scan --exports {shlex.quote(data_dir)}"
    )


def test_load_all_sources(run):
    source_args = f"{DATABASE_ARGS} --documents {{here}} --collections things {TOPIC_ARGS} --source {{here}}/csv"
    assert "|readings|20250308|3|3|1|" in run(f"load-all {source_args} {DATED_ARGS}")


@pytest.mark.parametrize(
    ("command", "folder", "count"),
    [
        (f"stream-topic {TOPIC_ARGS} --format parquet", "", 0),
        (f"stream-topic-twice {TOPIC_ARGS} --first-start earliest", "/parquet", 3),
        (f"backfill-then-stream {TOPIC_ARGS} --until 2025-03-01T00:30", "/stream", 2),
        (f"drop-resends {TOPIC_ARGS}", "", 1),
        (f"""alert-on-ranges {TOPIC_ARGS} --first-start '{{"0": 1}}'""", "", 1),
        ("stream-csv --source {here}/csv --remember-days 30", "", 2),
    ],
)
def test_streams_to_file_sinks(spark, run, out, command, folder, count):
    run(f"{command} {STREAM_ARGS}")
    assert read_stream_output(spark, out + folder).count() == count


@pytest.mark.parametrize(
    ("command", "folder", "count"),
    [
        ("track-health", "", 3),
        ("track-hours", "", 2),
        ("track-latest --buckets 3 --keep-minutes 5", "", 1),
        ("track-sessions --hours 0.5", "", 2),
        ("close-hours", "/windows", 2),
    ],
)
def test_streams_to_table_sinks(spark, run, out, command, folder, count):
    run(f"{command} {TOPIC_ARGS} {STREAM_ARGS}")
    assert StoredTable(spark, out + folder).read().count() == count


def test_streams_outbox_to_topic(spark, run, tmp_path):
    (tmp_path / "outbox").mkdir()
    export_table(tmp_path / "outbox", "first", "day_text string", [("20250301",)])
    run(
        "stream-publish --source {here}/outbox --messages {here} --topic out --checkpoint {here}/c --until-caught-up"
    )
    assert values(FileTopic(str(tmp_path), "out").read(spark), "msg_value") == [
        b'{"timestamp":"20250301"}'
    ]
