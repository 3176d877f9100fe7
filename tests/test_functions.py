"""Tests for column functions. The malformed inputs are synthetic test data."""

import datetime as dt
import json
from collections import Counter
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.types import MapType, StringType, VariantType

from landfall.functions import conversions
from landfall.functions.columns import finite
from landfall.functions.csv_text import split_cells
from landfall.functions.json_text import (
    json_type_of,
    parse_object,
    parse_object_array,
    extract_json_fields,
)
from landfall.functions.json_tree import leaves_of, extract_json_shape
from landfall.schemas import READING_SCHEMA
from tests.building import hours_after_start, evaluate

UTC = dt.timezone.utc

CONVERSIONS = {
    conversions.iso_date: {
        "2024-02-29": dt.date(2024, 2, 29),
        "0001-01-01": dt.date(1, 1, 1),
        **dict.fromkeys(
            [
                "2025-02-29",
                "2024-2-9",
                "2024",
                "2024-02-29T00",
                "2024-02-29\n",
                "0000-01-01",
                "",
                None,
            ]
        ),
    },
    conversions.compact_date: {
        "20240229": dt.date(2024, 2, 29),
        "15821010": dt.date(1582, 10, 10),
        **dict.fromkeys(
            [
                "20250229",
                "20251301",
                "2025-03-01",
                "2025031",
                "202503011",
                " 20250301",
                "00000101",
                None,
            ]
        ),
    },
    conversions.iso_instant: {
        "2025-03-01T00:00:00Z": hours_after_start(0),
        "2025-03-01T02:30+02:00": hours_after_start(0.5),
        "2025-03-01T00:00:00.250Z": hours_after_start(0)
        + dt.timedelta(milliseconds=250),
        **dict.fromkeys(
            [
                "2025-02-30T00:00:00Z",
                "2025-03-01T25:00:00Z",
                "2025-03-01T00:00:00",
                "2025",
                "now",
                None,
            ]
        ),
    },
    conversions.digits: {
        "7": 7,
        "-007": -7,
        **dict.fromkeys(["+7", "7.0", "1e3", "2147483648", "٣", "a few", None]),
    },
    conversions.amount: {
        "7": Decimal("7.00"),
        "-7.5": Decimal("-7.50"),
        "9999999999.99": Decimal("9999999999.99"),
        **dict.fromkeys(["7.505", "7,50", ".5", "7.", "10000000000", None]),
    },
    conversions.whole_number: {
        "3": 3,
        "3.0": 3,
        **dict.fromkeys(["3.5", "NaN", "1e12", "lifetime", None]),
    },
    conversions.folded: {
        "  Île du Nord ": "île du nord",
        "ÖST": "öst",
        "  ": None,
        None: None,
    },
    split_cells: {
        "a,,b,": ["a", "", "b", ""],
        '1,"x, y",z': ["1", "x, y", "z"],
        '"say ""hi"", ok", "padded" ,""': ['say "hi", ok', "padded", ""],
        'a,"never closed, b': ["a", '"never closed, b'],
        '"' + "x," * 50_000 + '",end': ["x," * 50_000, "end"],
    },
}


@pytest.mark.parametrize(
    "function", CONVERSIONS, ids=lambda function: function.__name__
)
def test_conversion(spark, function):
    cases = CONVERSIONS[function]
    assert dict(zip(cases, evaluate(spark, function, list(cases)))) == cases


def test_utc_hour_and_date_truncate_timestamps_including_pre_epoch(spark):
    timestamps = [
        hours_after_start(23.99),
        dt.datetime(1969, 12, 31, 23, 59, 59, 999_999, UTC),
    ]
    assert evaluate(spark, conversions.utc_hour, timestamps, "timestamp") == [
        hours_after_start(23),
        dt.datetime(1969, 12, 31, 23, tzinfo=UTC),
    ]
    assert evaluate(spark, conversions.utc_date, timestamps, "timestamp") == [
        dt.date(2025, 3, 1),
        dt.date(1969, 12, 31),
    ]


def test_finite(spark):
    inputs = [-999.0, float("nan"), float("inf"), float("-inf"), None]
    assert evaluate(spark, finite, inputs, "double") == [-999.0, None, None, None, None]


def _is_json_object(text: str) -> bool:
    try:
        return isinstance(json.loads(text), dict)
    except ValueError:
        return False


@pytest.mark.parametrize(
    "shape",
    [READING_SCHEMA, MapType(StringType(), StringType())],
    ids=["struct", "map"],
)
def test_parse_object_agrees_with_python_on_validity_of_mutated_json(spark, shape):
    valid_json = '{"device_id": 12, "location": {"lat": 1.5, "lon": "x"}, "log": [1, {"a": null}], "timestamp": "20250301"}'
    positions = range(len(valid_json) + 1)
    texts = [valid_json[:pos] for pos in positions] + [
        valid_json[pos:] for pos in positions
    ]
    texts += [valid_json[:pos] + valid_json[pos + 1 :] for pos in positions]
    texts += [
        valid_json[:pos] + fragment + valid_json[pos:]
        for pos in positions
        for fragment in (*"{}[]\",:x0\\'", valid_json, '},{"a": 1}')
    ]
    valid_flags = evaluate(
        spark, lambda text: parse_object(text, shape).isNotNull(), texts
    )
    assert [
        text
        for text, is_valid in zip(texts, valid_flags)
        if is_valid != _is_json_object(text)
    ] == []


def test_parse_object_array_requires_well_formed_array_of_objects(spark):
    cases = {
        "[]": 0,
        '[\n{"device_id": "mistyped"},\n{}\n]\n': 2,
        **dict.fromkeys(["[{}, 5]", "[{}, null]", '[{}, "{}"]', "[[{}]]"]),
        **dict.fromkeys(["[{},]", "[{}", "[{}] x", "[{}][{}]", "[{}]}"]),
    }
    parsed = evaluate(
        spark, lambda text: parse_object_array(text, READING_SCHEMA), list(cases)
    )
    assert [records if records is None else len(records) for records in parsed] == list(
        cases.values()
    )


def test_json_type_is_inferred_from_literal_syntax(spark):
    cases = {
        "1": "integer",
        "12345678901234567890123": "integer",
        "1.0": "double",
        "1e2": "double",
        "NaN": "double",
        '"1"': "string",
        "true": "boolean",
        "[]": "array",
        "{}": "object",
        "null": "null",
    }
    texts = [f'{{"a": {{"b": {value}}}}}' for value in cases] + [
        '{"a": 5}',
        '{"A": {"b": 1}}',
        "broken",
    ]
    json_types = evaluate(
        spark,
        lambda text: json_type_of(
            extract_json_fields(text, {"a.b": VariantType()})["a"]["b"]
        ),
        texts,
    )
    assert json_types == [*cases.values(), "null", "null", "null"]


def test_json_shape_ignores_values_key_order_and_whitespace(spark):
    texts = [
        '{"a": 1, "b": [1, "x", {"c": null}]}',
        '{"b":["y",{"c":null},2,3],"a":99}',
        "[1]",
        None,
    ]
    first_shape, second_shape, *non_object_shapes = evaluate(
        spark, lambda text: extract_json_shape(text, enter_arrays=True), texts
    )
    assert first_shape == second_shape
    assert json.loads(first_shape) == {
        "a": ["integer"],
        "b": ["array"],
        "b[]": ["integer", "object", "string"],
        "b[].c": ["null"],
    }
    assert non_object_shapes == ["{}", "{}"]


def _expected_leaves(value, path):
    if isinstance(value, dict) and value:
        return [
            leaf
            for key, child in value.items()
            for leaf in _expected_leaves(child, f"{path}.{key}")
        ]
    if isinstance(value, list) and value:
        return [
            leaf
            for index, child in enumerate(value)
            for leaf in _expected_leaves(child, f"{path}[{index}]")
        ]
    if isinstance(value, bool):
        return [(path, "boolean", json.dumps(value), None)]
    if isinstance(value, (int, float)):
        return [(path, "number", None, float(value))]
    if isinstance(value, str):
        return [(path, "string", value, None)]
    return [
        (
            path,
            {"{}": "object", "[]": "array", "null": "null"}[json.dumps(value)],
            None,
            None,
        )
    ]


_SCALARS = (
    st.none()
    | st.booleans()
    | st.integers()
    | st.floats(allow_nan=False, allow_infinity=False)
    | st.text()
)
_VALUES = st.recursive(
    _SCALARS,
    lambda children: st.lists(children) | st.dictionaries(st.text(), children),
    max_leaves=8,
)


@settings(max_examples=8, deadline=None, derandomize=True, database=None)
@given(
    st.lists(st.dictionaries(st.text(), _VALUES, max_size=4), min_size=10, max_size=10)
)
def test_leaf_extraction_matches_recursive_reference_implementation(spark, documents):
    actual = evaluate(
        spark, leaves_of, [json.dumps(document) for document in documents]
    )
    expected = [
        [
            leaf
            for key, value in document.items()
            for leaf in _expected_leaves(value, key)
        ]
        for document in documents
    ]
    assert [
        Counter(tuple(leaf.values()) for leaf in leaves) for leaves in actual
    ] == list(map(Counter, expected))


def test_leaf_extraction_handles_deep_nesting_and_unpaired_surrogates(spark):
    nested_leaves, surrogate_leaves = evaluate(
        spark, leaves_of, ['{"a":' * 500 + "1" + "}" * 500, '{"a": "x\\ud800"}']
    )
    assert nested_leaves[0]["path"] == ".".join("a" * 500)
    assert surrogate_leaves[0]["text_value"] == "x?"
