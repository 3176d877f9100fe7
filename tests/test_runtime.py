"""Tests for failure reporting and shared storage. All credentials are fake."""

import traceback
from unittest.mock import Mock

import pytest

from landfall.plans.tables import snapshot_table
from landfall.runtime import frames, storage
from landfall.runtime.reporting import JobFailed, MissingSetting, job, mask_secrets
from landfall.runtime.workspace import (
    materialize,
    new_workspace_path,
    get_workspace_root,
    temporary_workspaces,
)
from landfall.sources.documents import open_document_store
from landfall.sources.tables import open_database
from landfall.sources.topics import open_topic


@pytest.mark.parametrize(
    ("text", "masked"),
    [
        (
            "mongodb://app:made%40up@db.example/shop?tls=true",
            "mongodb://app:***@db.example/shop?tls=true",
        ),
        (
            "jdbc:mysql://db.example:3306/crm?Password=invented&x=1",
            "jdbc:mysql://db.example:3306/crm?Password=***&x=1",
        ),
        (
            'required username="app" password="two words";',
            'required username="app" password="***";',
        ),
        ("fs.s3a.secret.key=fictional", "fs.s3a.secret.key=***"),
    ],
)
def test_masks_credential_patterns(text, masked):
    assert mask_secrets(text) == masked


def test_failure_is_logged_and_raised_without_credentials(caplog):
    secrets = ["pretend one", "pretend@two", "pretend-three"]
    sources = [
        open_database("jdbc:mysql://db.example/crm", "app", secrets[0]),
        open_document_store("mongodb://app:pretend%40two@db.example", "shop"),
        open_topic(
            "kafka://broker.example:9092",
            "readings",
            {"kafka.ssl.key.password": secrets[2]},
        ),
    ]

    @job
    def connect():
        raise ConnectionError(f"refused: {secrets}")

    with pytest.raises(
        JobFailed, match="connect failed: ConnectionError: refused"
    ) as exc_info:
        connect()
    assert "refused" in caplog.text
    assert (
        "pretend"
        not in f"{caplog.text} {traceback.format_exception(exc_info.value)} {sources}"
    )


def test_connector_error_containing_url_does_not_leak_credentials(
    spark, target, caplog
):
    database = open_database(
        "jdbc:derby:memory:absent;password=imaginary", "app", "imaginary"
    )
    with pytest.raises(JobFailed) as exc_info:
        snapshot_table(spark, database, "people", target, "20250308")
    assert "snapshot_table failed" in caplog.text
    assert "imaginary" not in f"{caplog.text} {exc_info.value}"


def test_materialize_writes_under_workspace_root(spark):
    materialized_df, row_count = materialize(spark.range(5), "numbers")
    assert row_count == 5
    assert all(
        path.count(get_workspace_root(spark).removeprefix("file:"))
        for path in materialized_df.inputFiles()
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_never_falls_back_to_local_directory(master):
    session = Mock(
        conf=Mock(get=lambda *_: None),
        sparkContext=Mock(master=master, getCheckpointDir=lambda: None),
    )
    with pytest.raises(MissingSetting, match="spark.checkpoint.dir"):
        get_workspace_root(session)


def test_collect_distinct_values_raises_above_row_limit(spark, monkeypatch):
    monkeypatch.setattr(frames, "MAX_CONTROL_ROWS", 3)
    assert frames.collect_distinct_values(spark.range(3), "id") == [0, 1, 2]
    with pytest.raises(ValueError, match="more than 3 values of id"):
        frames.collect_distinct_values(spark.range(4), "id")


def test_folder_name_prevents_path_traversal():
    names = ["crm.people", "../up", "_hidden"]
    assert list(map(storage.folder_name, names)) == [
        "crm.people",
        "%2E.%2Fup",
        "%5Fhidden",
    ]


def test_temporary_workspaces_removes_only_paths_created_in_context(spark):
    persistent_df, _ = materialize(spark.range(2), "lasting")
    with temporary_workspaces():
        temp_path = new_workspace_path(spark, "passing")
        spark.range(1).write.parquet(temp_path)
    assert not storage.exists(spark, temp_path)
    assert persistent_df.count() == 2
