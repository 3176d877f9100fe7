"""Tests that task retries, such as after executor loss, do not drop, duplicate or miscount rows."""

import json

import pytest
from pyspark import TaskContext

from landfall.plans.topics import publish_rows
from landfall.runtime.session import overriding
from landfall.runtime.workspace import materialize
from landfall.schemas import POSITION_COLUMNS
from landfall.sinks.dated import DatedDataset
from landfall.sinks.files import FORMATS, Layout
from landfall.sources.topics import FileTopic
from tests.building import data_files, rows, values

COUNT = 300


@pytest.fixture
def shaky(spark):
    """Yield a DataFrame of IDs whose tasks each fail on their first attempt, after emitting all their rows."""

    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("the executor is gone")

    with overriding(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        yield spark.range(COUNT, numPartitions=3).mapInArrow(
            fail_first_attempt, "id long"
        )


@pytest.mark.parametrize("file_format", FORMATS)
def test_snapshot_writes_and_counts_each_row_exactly_once(
    spark, shaky, target, file_format
):
    dataset = DatedDataset(spark, target)
    assert dataset.write(shaky, "20250308", Layout(file_format)).rows == COUNT
    assert values(dataset.read("20250308"), "id") == list(range(COUNT))
    assert [path.suffix for path in data_files(target)] == [
        ".parquet" if file_format == "parquet" else ".json"
    ] * 3


def test_materialized_table_is_not_recomputed(shaky):
    materialized_df, count = materialize(shaky, "numbers")
    assert (count, values(materialized_df, "id")) == (COUNT, list(range(COUNT)))
    assert materialized_df.inputFiles()


def test_published_messages_have_unique_offsets_per_partition(spark, shaky, tmp_path):
    topic = FileTopic(str(tmp_path), "outgoing")
    publish_rows(shaky, topic)
    assert sorted(
        json.loads(payload)["id"] for payload in values(topic.read(spark), "msg_value")
    ) == list(range(COUNT))
    assert len(set(rows(topic.read(spark), *POSITION_COLUMNS))) == COUNT
