from dataclasses import replace
from pathlib import Path

import pytest

from landfall.plans.full_load import Sources, load_all_sources
from landfall.runtime.reporting import JobFailed, MissingSetting
from landfall.sources.documents import ExportedCollections
from landfall.sources.tables import ExportedDatabase
from landfall.sources.topics import FileTopic
from tests.building import (
    data_files,
    export_table,
    export_documents,
    make_message,
    rows,
    send_messages,
)


@pytest.fixture
def sources(spark, tmp_path) -> Sources:
    (tmp_path / "sales.csv").write_text("a,b\n1,2\n\n,\n1,2\n")
    # The second payload is intentionally malformed.
    topic = send_messages(
        tmp_path,
        [
            make_message(0, {"device_id": 1}),
            make_message(1, "junk"),
            make_message(2, {"location": {}}),
        ],
    )
    return Sources(
        ExportedDatabase(export_table(tmp_path, "people", "id long", [])),
        "people",
        ExportedCollections(export_documents(tmp_path, "things", [{}, {"n": 1}])),
        ["things"],
        topic,
        str(tmp_path / "sales.csv"),
    )


@pytest.mark.parametrize(
    "fault", [{"collections": []}, {"csv_path": "/no/such/folder"}]
)
def test_invalid_setting_fails_load_before_any_write(spark, sources, target, fault):
    with pytest.raises(MissingSetting):
        load_all_sources(spark, replace(sources, **fault), target, "20250308")
    assert not Path(target).exists()


def test_resumed_load_retries_only_failed_sources_then_writes_manifest(
    spark, sources, target
):
    with pytest.raises(JobFailed):
        load_all_sources(
            spark,
            replace(sources, topic=FileTopic("/no/such/folder", "gone")),
            target,
            "20250308",
        )
    assert sorted(path.name for path in Path(target).iterdir()) == [
        "collections",
        "people",
        "sales",
    ]
    files_before_resume = set(data_files(target))

    for _ in range(2):
        assert rows(load_all_sources(spark, sources, target, "20250308")) == [
            ("collections", "20250308", 2, 2, 0),
            ("people", "20250308", 0, 0, 0),
            ("readings", "20250308", 3, 3, 2),
            ("sales", "20250308", 3, 3, 1),
        ]
    assert files_before_resume < set(data_files(target))
