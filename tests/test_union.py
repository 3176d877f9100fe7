from decimal import Decimal

import pytest
from pyspark.sql.types import DataType, StructType

from landfall.operators.union import (
    union_by_name,
    unite_types,
    disambiguate_field_names,
)
from tests.building import rows, table


@pytest.mark.parametrize(
    ("left", "right", "united"),
    [
        ("int", "bigint", "bigint"),
        ("int", "double", "double"),
        ("float", "decimal(5,2)", "double"),
        ("int", "decimal(5,2)", "decimal(12,2)"),
        ("decimal(38,0)", "decimal(5,2)", "double"),
        ("int", "string", "string"),
        ("boolean", "int", "string"),
        ("void", "date", "date"),
        ("struct<a:int>", "string", "string"),
        ("array<int>", "int", "string"),
        ("array<void>", "array<struct<a:int>>", "array<struct<a:int>>"),
        ("map<string,int>", "map<string,double>", "map<string,double>"),
    ],
)
def test_type_widening_is_commutative(spark, left, right, united):
    left, right, united = map(DataType.fromDDL, (left, right, united))
    assert unite_types(left, right) == unite_types(right, left) == united


def test_aligns_columns_by_name_and_preserves_duplicate_rows(spark):
    union_df = union_by_name(
        table(spark, "a int, b string", [(1, "x")] * 2),
        table(spark, "`c.d` int, a int", [(3, 2)]),
    )
    assert union_df.columns == ["a", "b", "c.d"]
    assert rows(union_df) == [(1, "x", None), (1, "x", None), (2, None, 3)]


def test_incompatible_types_fall_back_to_string(spark):
    typed_df = table(
        spark, "rating int, contact struct<desk: string>", [(3, {"desk": "north"})]
    )
    string_df = table(spark, "rating string, contact string", [("A", "by post")])
    assert rows(union_by_name(typed_df, string_df)) == [
        ("3", '{"desk":"north"}'),
        ("A", "by post"),
    ]


def test_merges_nested_struct_fields_and_preserves_null_structs(spark):
    left_df = table(
        spark,
        "n int, specs struct<units: int>, parts array<struct<a: int>>",
        [(1, {"units": 2}, [{"a": 1}, None]), (2, None, None)],
    )
    right_df = table(
        spark,
        "n int, specs struct<volts: string, units: double>, parts array<struct<b: int>>",
        [(3, {"volts": "12V", "units": 2.5}, [{"b": 2}])],
    )
    assert rows(union_by_name(left_df, right_df)) == [
        (1, {"units": 2.0, "volts": None}, [{"a": 1, "b": None}, None]),
        (2, None, None),
        (3, {"units": 2.5, "volts": "12V"}, [{"a": None, "b": 2}]),
    ]


def test_preserves_map_and_decimal_values(spark):
    left_df = table(
        spark,
        "price decimal(4,2), sizes map<string,int>",
        [(Decimal("9.90"), {"w": 1})],
    )
    right_df = table(spark, "price int, sizes map<string,double>", [(100, {"h": 0.5})])
    assert rows(union_by_name(left_df, right_df)) == [
        (Decimal("9.90"), [("w", 1.0)]),
        (Decimal("100.00"), [("h", 0.5)]),
    ]


def test_disambiguates_names_that_differ_only_in_case(spark):
    schema = (
        StructType()
        .add("Name", "string")
        .add("name", "string")
        .add("name_2", "string")
        .add("Unique", "string")
    )
    assert disambiguate_field_names(schema).names == [
        "Name_3",
        "name",
        "name_2",
        "Unique",
    ]
    union_df = union_by_name(
        table(spark, "Name string", [("upper",)]),
        table(spark, "name string", [("lower",)]),
    )
    assert rows(union_df, "name", "Name_2") == [(None, "upper"), ("lower", None)]
