"""Tests for payload parsing, validation and serialisation. The malformed payloads are synthetic."""

import json

from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from landfall.operators.payloads import validate_messages, parse_messages
from landfall.operators.rows import (
    expand_struct,
    flatten_structs,
    preview,
    tag_source,
    to_json_rows,
)
from landfall.schemas import READING_SCHEMA
from tests.building import make_message, messages, rows, table, values

# Each case is (payload, expected parsed fields, expected status).
CASES = [
    ('{"humidity":60.5,  "device_id":7}', {"device_id": 7, "humidity": 60.5}, "ok"),
    ('\n{\n "device_id": 7\n}\n', {"device_id": 7}, "ok"),
    (
        '{"device_id": 7, "battery": [1], "Humidity": 3, "temperature": null}',
        {"device_id": 7},
        "ok",
    ),
    (
        '{"temperature": 2, "location": {"lat": -0.0}}',
        {"temperature": 2.0, "location": {"lat": 0.0}},
        "ok",
    ),
    (
        '{"temperature": NaN, "humidity": "NaN"}',
        {"temperature": "NaN", "humidity": "NaN"},
        "ok",
    ),
    ('{"timestamp": 20250301}', {"timestamp": "20250301"}, "ok"),
    ('{"timestamp": {"day": [1]}}', {"timestamp": '{"day":[1]}'}, "ok"),
    (
        '{"timestamp": 20250301.50, "note": "1 \\" 2"}',
        {"timestamp": "20250301.50"},
        "ok",
    ),
    (
        '{"timestamp": 2E+999, "humidity": NaN}',
        {"timestamp": "2E+999", "humidity": "NaN"},
        "ok",
    ),
    (
        '{"timestamp": "1.50", "location": {"lat": -1.5}}',
        {"timestamp": "1.50", "location": {"lat": -1.5}},
        "ok",
    ),
    (
        '{"temperature": 1e999, "timestamp": "Infinity"}',
        {"temperature": "Infinity", "timestamp": "Infinity"},
        "ok",
    ),
    (
        '{"temperature": "Infinity", "humidity": "-INF", "device_id": 1}',
        {"device_id": 1},
        "wrong_type",
    ),
    (
        '{"location": {"lat": "\\u0049nfinity", "lon": -1e999}}',
        {"location": {"lon": "-Infinity"}},
        "wrong_type",
    ),
    ('{"device_id":2}],"x":[1', {}, "not_object"),
    ('{"device_id":1}],"closed":true} junk', {}, "not_object"),
    ('{"device_id":1},"x":{}', {}, "not_object"),
    ('{"device_id":1},"text":{"device_id":2}', {}, "not_object"),
    ('{"device_id":1},"x":1', {}, "not_object"),
    ('{"device_id":1}},"x":{"y":1', {}, "not_object"),
    ('{"device_id":1}}} junk', {}, "not_object"),
    ('7,"x":{"device_id":1}', {}, "not_object"),
    ('{"device_id": 1, "device_id": 2}', {"device_id": 2}, "ok"),
    (
        '{"device_id": 1, "items": [], "closed": false, "trouble": "x"}',
        {"device_id": 1},
        "ok",
    ),
    ('{"device_id": "7", "humidity": 1}', {"humidity": 1.0}, "wrong_type"),
    ('{"device_id": 1.5, "humidity": 1}', {"humidity": 1.0}, "wrong_type"),
    ('{"device_id": 3000000000, "humidity": 1}', {"humidity": 1.0}, "wrong_type"),
    (
        '{"temperature": "23.7", "humidity": {"a": [1]}, "device_id": 1}',
        {"device_id": 1},
        "wrong_type",
    ),
    ('{"location": "1;2", "device_id": 1}', {"device_id": 1}, "wrong_type"),
    ('{"location": [{"lat": 1}], "device_id": 1}', {"device_id": 1}, "wrong_type"),
    (
        '{"location": {"lat": "no fix", "lon": 2}}',
        {"location": {"lon": 2.0}},
        "wrong_type",
    ),
    ('{"temperature": NaN, "location": NaN}', {"temperature": "NaN"}, "wrong_type"),
    ('{"temperature": ""}', {}, "wrong_type"),
    ("{}", {}, "no_fields"),
    ('{"location": {"alt": 3}, "device_id": null}', {"location": {}}, "no_fields"),
    ("watchdog reset", {}, "not_object"),
    ('{"device_id": 7, "location": {"lat": 1,', {}, "not_object"),
    ('{"device_id": 7, "location": {"lat": tru}}', {}, "not_object"),
    ('{"device_id": 7} and more', {}, "not_object"),
    ('{"device_id": 7},{"device_id": 8}', {}, "not_object"),
    ("{'device_id': 7}", {}, "not_object"),
    ('[{"device_id": 7}]', {}, "not_object"),
    ("null", {}, "not_object"),
    (" ", {}, "not_object"),
    (b'{"device_id": 7, "note": "\xff"}', {}, "not_object"),
    ("", {}, "no_value"),
    (None, {}, "no_value"),
]


def _make_case_messages(spark):
    return messages(
        spark, [make_message(offset, case[0]) for offset, case in enumerate(CASES)]
    ).repartition(2)


def test_parse_returns_one_row_per_message_with_parseable_fields(spark):
    parsed_df = parse_messages(_make_case_messages(spark), keep=["msg_offset"])
    assert parsed_df.drop("msg_offset").schema == READING_SCHEMA
    records_by_offset = {
        record.pop("msg_offset"): record
        for record in map(json.loads, values(to_json_rows(parsed_df), "value"))
    }
    assert records_by_offset == {offset: case[1] for offset, case in enumerate(CASES)}


def test_validation_assigns_first_matching_status(spark):
    statuses = rows(
        validate_messages(_make_case_messages(spark)), "msg_offset", "status"
    )
    assert statuses == [(offset, case[2]) for offset, case in enumerate(CASES)]


def test_parse_supports_custom_schema(spark):
    schema = StructType.fromDDL(
        "value decimal(4,1), data array<int>, labels map<string,string>"
    )
    messages_df = messages(
        spark, [make_message(0, {"value": 1.5, "data": [1, 2], "labels": {"a": "b"}})]
    )
    assert values(to_json_rows(parse_messages(messages_df, schema)), "value") == [
        '{"value":1.5,"data":[1,2],"labels":{"a":"b"}}'
    ]


def test_parse_preserves_numeric_types_and_formatting_in_arrays_and_maps(spark):
    schema = StructType.fromDDL("levels array<double>, labels map<string,string>")
    messages_df = messages(
        spark,
        [
            make_message(
                0,
                '{"levels": [1.5, "Infinity", null], "labels": {"a": 1.50, "b": "x"}}',
            )
        ],
    )
    assert rows(parse_messages(messages_df, schema)) == [
        ([1.5, None, None], [("a", "1.50"), ("b", "x")])
    ]


def test_expand_unnests_one_level_and_flatten_unnests_all_levels(spark):
    nested_df = table(
        spark,
        "data struct<a: int, b: struct<c: int>>, n int",
        [({"a": 1, "b": {"c": 2}}, 0), (None, 1)],
    )
    assert rows(expand_struct(nested_df)) == [(0, 1, {"c": 2}), (1, None, None)]
    assert rows(flatten_structs(nested_df)) == [(None, None, 1), (1, 2, 0)]


def test_tag_source_overwrites_existing_source_column(spark):
    assert rows(
        tag_source(table(spark, "source string, n int", [("own", 1)]), "products")
    ) == [("products", 1)]


def test_preview_respects_row_limit(spark):
    assert preview(spark.range(100)).count() == 20
    assert preview(spark.range(100).filter(col("id") < 3), 5).count() == 3
