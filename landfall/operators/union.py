"""Union DataFrames with different schemas.

Spark's built-in union rejects struct/string conflicts, and in ANSI mode fails mid-job on string/numeric conflicts.
This module aligns fields by name at every depth, widens numeric types, and resolves other conflicts to string.
"""

from collections.abc import Callable, Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    lit,
    struct,
    to_json,
    transform,
    transform_keys,
    transform_values,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    ByteType,
    DataType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    MapType,
    NullType,
    NumericType,
    ShortType,
    StringType,
    StructField,
    StructType,
)

from landfall.functions.columns import column

_INTEGER_DIGITS = {ByteType(): 3, ShortType(): 5, IntegerType(): 10, LongType(): 19}
_MAX_DECIMAL_DIGITS = 38


def _both_instances_of(type_class: type, left: DataType, right: DataType) -> bool:
    return isinstance(left, type_class) and isinstance(right, type_class)


def _field_types(schema: StructType) -> dict[str, DataType]:
    return {field.name: field.dataType for field in schema}


def _build_struct_type(field_types: dict[str, DataType]) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in field_types.items()]
    )


def _widen_numeric_types(left: DataType, right: DataType) -> DataType:
    if left in _INTEGER_DIGITS and right in _INTEGER_DIGITS:
        return max(left, right, key=_INTEGER_DIGITS.get)
    left, right = (
        DecimalType(_INTEGER_DIGITS[dtype]) if dtype in _INTEGER_DIGITS else dtype
        for dtype in (left, right)
    )
    if _both_instances_of(DecimalType, left, right):
        scale = max(left.scale, right.scale)
        precision = scale + max(
            left.precision - left.scale, right.precision - right.scale
        )
        if precision <= _MAX_DECIMAL_DIGITS:
            return DecimalType(precision, scale)
    return DoubleType()


def unite_types(left: DataType, right: DataType) -> DataType:
    """Return a common type for both inputs. Struct field order is preserved, with the left fields first."""
    if left == right or isinstance(right, NullType):
        return left
    if isinstance(left, NullType):
        return right
    if _both_instances_of(StructType, left, right):
        merged_types = _field_types(left)
        for field in right:
            merged_types[field.name] = unite_types(
                merged_types.get(field.name, NullType()), field.dataType
            )
        return _build_struct_type(merged_types)
    if _both_instances_of(ArrayType, left, right):
        return ArrayType(unite_types(left.elementType, right.elementType))
    if _both_instances_of(MapType, left, right):
        return MapType(
            unite_types(left.keyType, right.keyType),
            unite_types(left.valueType, right.valueType),
        )
    if _both_instances_of(NumericType, left, right):
        return _widen_numeric_types(left, right)
    return StringType()


def merge_schemas(schemas: Iterable[StructType]) -> StructType:
    return reduce(unite_types, schemas, StructType())


def transform_type(
    data_type: DataType, func: Callable[[DataType], DataType]
) -> DataType:
    """Apply `func` recursively to a type and its nested types, bottom-up."""
    if isinstance(data_type, StructType):
        data_type = _build_struct_type(
            {field.name: transform_type(field.dataType, func) for field in data_type}
        )
    elif isinstance(data_type, ArrayType):
        data_type = ArrayType(transform_type(data_type.elementType, func))
    elif isinstance(data_type, MapType):
        data_type = MapType(
            data_type.keyType, transform_type(data_type.valueType, func)
        )
    return func(data_type)


def _rename_case_collisions(data_type: DataType) -> DataType:
    if not isinstance(data_type, StructType):
        return data_type
    reserved_names = {name.lower() for name in data_type.names}
    used_names, new_names = set(), {}
    for name in sorted(data_type.names, key=lambda name: (name != name.lower(), name)):
        candidate, suffix = name, 1
        while candidate.lower() in used_names or (
            candidate != name and candidate.lower() in reserved_names
        ):
            suffix += 1
            candidate = f"{name}_{suffix}"
        used_names.add(candidate.lower())
        new_names[name] = candidate
    return _build_struct_type(
        {new_names[field.name]: field.dataType for field in data_type}
    )


def disambiguate_field_names(schema: StructType) -> StructType:
    """Rename fields that differ only by case, so that case-insensitive SQL engines can resolve them.

    Given ``name`` and ``Name``, the lowercase name is kept and the other becomes ``Name_2``.
    """
    return transform_type(schema, _rename_case_collisions)


def _conform_fields(
    get_field: Callable[[str], Column], source: StructType, target: StructType
) -> list[Column]:
    source_types = _field_types(source)
    return [
        (
            _conform_column(
                get_field(field.name), source_types[field.name], field.dataType
            )
            if field.name in source_types
            else lit(None).cast(field.dataType)
        ).alias(field.name)
        for field in target
    ]


def _conform_column(col: Column, source: DataType, target: DataType) -> Column:
    if source == target:
        return col
    if _both_instances_of(StructType, source, target):
        return when(
            col.isNotNull(), struct(*_conform_fields(col.getField, source, target))
        )
    if _both_instances_of(ArrayType, source, target):
        return transform(
            col,
            lambda element: _conform_column(
                element, source.elementType, target.elementType
            ),
        )
    if _both_instances_of(MapType, source, target):
        col = transform_keys(
            col, lambda key, _: _conform_column(key, source.keyType, target.keyType)
        )
        return transform_values(
            col,
            lambda _, value: _conform_column(value, source.valueType, target.valueType),
        )
    if isinstance(source, (StructType, ArrayType, MapType)):
        return to_json(col)
    return col.cast(target)


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Cast `df` to a schema merged from its own by `merge_schemas`, filling missing fields with null."""
    output_schema = disambiguate_field_names(schema)
    if df.schema.toNullable() == output_schema:
        return df
    columns = _conform_fields(column, df.schema, schema)
    return df.select(
        *[
            col.cast(field.dataType).alias(field.name)
            for col, field in zip(columns, output_schema)
        ]
    )


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames using their merged schema. Keeps duplicates and does not shuffle."""
    if not dfs:
        raise ValueError("nothing to unite")
    schema = merge_schemas(df.schema for df in dfs)
    return reduce(
        lambda left, right: left.union(right),
        (conform_to_schema(df, schema) for df in dfs),
    )
