"""Tests for the physical plan properties that determine how the jobs scale."""

import pytest

from landfall.operators import devices
from landfall.operators.documents import to_catalog_rows, validate_documents
from landfall.operators.payloads import validate_messages, parse_messages
from landfall.operators.regions import latest_positions
from landfall.operators.snapshots import version_history
from landfall.operators.topic_health import offset_gaps
from landfall.plans.documents import read_merged_collections
from landfall.queries.exports import (
    COLLECTIONS,
    RUN_DATE,
    read_table,
    open_sensor_topic,
)
from landfall.schemas import DECLARED_FIELDS
from landfall.sources.documents import ExportedCollections
from tests.building import executed_plan


def _count_plan_operations(df) -> dict[str, int]:
    """Count file scans, per-row JSON parses and shuffles in the physical plan.

    Parses are detected by their JSON wrapper. The fallback parse for rare, ambiguous values
    has no wrapper, so it is not counted.
    """
    plan = executed_plan(df)
    shuffles = plan.count("Exchange") - plan.count("BroadcastExchange")
    return {
        "scans": plan.count("FileScan"),
        "parses": plan.count('{"text":'),
        "shuffles": shuffles,
    }


@pytest.mark.parametrize(
    ("operator", "shuffles"),
    [
        (parse_messages, 0),
        (
            lambda df: parse_messages(df).filter("device_id = 42 AND location.lat > 0"),
            0,
        ),
        (lambda df: validate_messages(df).filter("status = 'ok'"), 0),
        (devices.range_alerts, 0),
        (devices.usual_bands, 1),
        (latest_positions, 1),
        (devices.daily_summary, 2),
        (devices.lateness, 2),
        (devices.active_devices, 2),
    ],
)
def test_topic_is_scanned_and_parsed_once(spark, data_dir, operator, shuffles):
    assert _count_plan_operations(
        operator(open_sensor_topic(data_dir).read(spark))
    ) == {"scans": 1, "parses": 1, "shuffles": shuffles}


def test_topic_scan_prunes_unused_columns(spark, data_dir):
    messages_df = open_sensor_topic(data_dir).read(spark)
    assert "ReadSchema: struct<msg_value:binary>" in executed_plan(
        parse_messages(messages_df)
    )
    assert "msg_value" not in executed_plan(offset_gaps(messages_df))


def test_documents_are_parsed_once_and_not_shuffled(spark, data_dir):
    store = ExportedCollections(data_dir)
    products_df = store.documents(spark, "products")
    assert _count_plan_operations(
        read_merged_collections(spark, store, COLLECTIONS)
    ) == {"scans": 2, "parses": 2, "shuffles": 0}
    for result_df in (
        to_catalog_rows(products_df),
        validate_documents(products_df, DECLARED_FIELDS["products"]),
    ):
        assert _count_plan_operations(result_df) == {
            "scans": 1,
            "parses": 1,
            "shuffles": 0,
        }


def test_version_history_uses_single_shuffle(spark, data_dir):
    history_df = version_history(
        read_table(spark, data_dir, "broker_pulls"), "id", "pulled_on", [RUN_DATE]
    )
    assert _count_plan_operations(history_df) == {
        "scans": 1,
        "parses": 0,
        "shuffles": 1,
    }
