"""Strict JSON parsing in a single pass.

Spark's parser stops after the first value and may keep fields parsed before a syntax error, so
``{"a": 1} junk`` would be accepted as valid. Here the text is wrapped in an envelope, as the first value of a map whose
second key is a random sentinel. The input cannot contain the sentinel, so the map has exactly those two keys only if
the text was one well-formed value. This distinguishes malformed JSON from a valid object with a mistyped field.
"""

import secrets
from collections.abc import Callable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    concat,
    forall,
    from_json,
    lit,
    map_keys,
    map_values,
    regexp_replace,
    schema_of_variant,
    struct,
    substr,
    transform_values,
    try_validate_utf8,
    when,
    zip_with,
)
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    FloatType,
    MapType,
    StringType,
    StructField,
    StructType,
    VariantType,
)

from landfall.functions.columns import bind

# Options for writing JSON independently of the session config, and for preserving full timestamp precision.
WRITE_OPTIONS = {"ignoreNullFields": "true", "timeZone": "UTC"}
EXACT_WRITE_OPTIONS = WRITE_OPTIONS | {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}
_PARSE_OPTIONS = {"allowSingleQuotes": "false", "columnNameOfCorruptRecord": "trouble"}

_SENTINEL = secrets.token_hex(8)
_FLOAT_TYPES = (DoubleType, FloatType)
# Captures everything up to the next number outside a string literal, then the number itself.
_NEXT_NUMBER = r'\G((?:[^"\d+IN-]++|"(?:[^"\\]++|\\.)*+")*+)([\w.+-]++)'
# Matches Spark's formatting of a floating-point number parsed into a string field.
_REFORMATTED_NUMBER = r'\A(-?\d++\.\d++(E-?\d++)?|"-?Infinity"|"NaN")\z'


def parse_json_envelope(text: Column, schema: DataType) -> Column:
    """Wrap text in the sentinel envelope and parse it. Read the result with `extract_payload`."""
    envelope_schema = (
        StructType()
        .add(_SENTINEL, MapType(StringType(), schema))
        .add("trouble", StringType())
    )
    wrapped = concat(
        lit(f'{{"{_SENTINEL}":{{"text":'),
        try_validate_utf8(text),
        lit(f',"{_SENTINEL}":null}}}}'),
    )
    return from_json(wrapped, envelope_schema, _PARSE_OPTIONS)


def _extract_value(frame: Column) -> Column:
    """Return the envelope's value, or null if the JSON is malformed.

    Inside a nested struct Spark treats a syntax error as a bad value, so corrupt records are validated again.
    """
    has_expected_keys = map_keys(frame[_SENTINEL]) == lit(["text", _SENTINEL])
    reparsed = from_json(frame["trouble"], "unused int, trouble string", _PARSE_OPTIONS)
    return when(
        has_expected_keys & reparsed["trouble"].isNull(), frame[_SENTINEL]["text"]
    )


def parse_object(text: Column, schema: DataType) -> Column:
    """Parse text with the given schema. Return null unless it is exactly one complete JSON object in valid UTF-8.

    Keys are case-sensitive, unknown keys are ignored, mistyped fields become null, and unquoted ``NaN`` is allowed.
    """
    return bind(parse_json_envelope(text, schema), _extract_value)


def null_if_any_item_null(items: Column) -> Column:
    """Return the array, or null if any of its items is null."""
    return bind(
        items, lambda array: when(forall(array, lambda item: item.isNotNull()), array)
    )


def parse_object_array(text: Column, schema: DataType) -> Column:
    """Parse a JSON array of objects. Return null if it is malformed or contains anything other than objects."""
    return null_if_any_item_null(parse_object(text, ArrayType(schema)))


def _count_leaves(
    value: Column, schema: DataType, types: tuple, predicate: Callable[[Column], Column]
) -> Column:
    """Count the leaf values, at any depth, that have one of the given types and satisfy the predicate."""
    if isinstance(schema, StructType):
        counts = [
            _count_leaves(value[field.name], field.dataType, types, predicate)
            for field in schema
        ]
        return sum(counts, lit(0))
    if isinstance(schema, MapType):
        return _count_leaves(
            map_values(value), ArrayType(schema.valueType), types, predicate
        )
    if isinstance(schema, ArrayType):
        total = aggregate(
            value,
            lit(0),
            lambda acc, x: acc + _count_leaves(x, schema.elementType, types, predicate),
        )
        return coalesce(total, lit(0))
    return (
        when(predicate(value), 1).otherwise(0) if isinstance(schema, types) else lit(0)
    )


def _restore_original_values(
    value: Column, tagged_json: Column, schema: DataType
) -> Column:
    """Correct a parsed value using `tagged_json`, its source JSON with each number as a sentinel-prefixed string."""
    if isinstance(schema, ArrayType):
        items = from_json(tagged_json, "array<string>")
        return zip_with(
            value,
            items,
            lambda item, text: _restore_original_values(item, text, schema.elementType),
        )
    if isinstance(schema, MapType):

        def restore_entries(texts: Column) -> Column:
            return transform_values(
                value,
                lambda key, item: _restore_original_values(
                    item, texts[key], schema.valueType
                ),
            )

        return bind(from_json(tagged_json, "map<string, string>"), restore_entries)
    if isinstance(schema, StructType):

        def restore_fields(texts: Column) -> Column:
            return struct(
                *(
                    _restore_original_values(
                        value[f.name], texts[f.name], f.dataType
                    ).alias(f.name)
                    for f in schema
                )
            )

        string_schema = StructType(
            [StructField(name, StringType()) for name in schema.names]
        )
        return when(
            value.isNotNull(),
            bind(from_json(tagged_json, string_schema), restore_fields),
        )
    if isinstance(schema, _FLOAT_TYPES):
        return when(~_is_infinite(value) | tagged_json.startswith(_SENTINEL), value)
    if isinstance(schema, StringType):
        return when(
            tagged_json.startswith(_SENTINEL),
            substr(tagged_json, lit(len(_SENTINEL) + 1)),
        ).otherwise(value)
    return value


def _is_infinite(number: Column) -> Column:
    return F.abs(number) == float("inf")


def extract_payload(frame: Column, text: Column, schema: DataType) -> Column:
    """Return a struct of the parsed `value` and a `mistyped` flag, set if a type mismatch made a field null.

    `frame` is the result of `parse_json_envelope` for `text`.

    This works around two quirks of Spark's parser: it accepts the string ``"Infinity"`` as a number, and reformats
    floating-point numbers parsed into string fields. Only records with such values are parsed again.
    """

    def count_infinities(value: Column) -> Column:
        return _count_leaves(value, schema, _FLOAT_TYPES, _is_infinite)

    def build_result(value: Column, mistyped: Column) -> Column:
        return struct(value.alias("value"), mistyped.alias("mistyped"))

    parsed = frame[_SENTINEL]["text"]
    validated = _extract_value(frame)
    is_corrupt = frame["trouble"].isNotNull()
    num_infinite = count_infinities(parsed)
    num_reformatted = _count_leaves(
        parsed, schema, (StringType,), lambda string: string.rlike(_REFORMATTED_NUMBER)
    )
    restored = _restore_original_values(
        validated, regexp_replace(text, _NEXT_NUMBER, f'$1"{_SENTINEL}$2"'), schema
    )
    corrected = bind(
        restored,
        lambda value: build_result(
            value, is_corrupt | (count_infinities(value) < num_infinite)
        ),
    )
    return when(num_infinite + num_reformatted > 0, corrected).otherwise(
        build_result(validated, is_corrupt)
    )


def parse_payload(text: Column, schema: DataType) -> Column:
    """Apply `parse_json_envelope` and `extract_payload` in one expression. Separate steps use codegen and are faster."""
    return bind(
        parse_json_envelope(text, schema),
        lambda frame: extract_payload(frame, text, schema),
    )


def parse_document(text: Column) -> Column:
    """Parse an arbitrary JSON object as a variant. Return null for any other input."""
    return when(text.rlike(r"^\s*\{"), parse_object(text, VariantType()))


def _schema_from_paths(paths: Mapping[str, DataType]) -> StructType:
    children: dict[str, dict[str, DataType]] = {}
    for path, data_type in paths.items():
        key, _, subpath = path.partition(".")
        children.setdefault(key, {})[subpath] = data_type
    if any("" in subpaths and len(subpaths) > 1 for subpaths in children.values()):
        raise ValueError("a path cannot be picked together with one inside it")
    return StructType(
        [
            StructField(
                key, subpaths[""] if "" in subpaths else _schema_from_paths(subpaths)
            )
            for key, subpaths in children.items()
        ]
    )


def extract_json_fields(text: Column, paths: Mapping[str, DataType]) -> Column:
    """Extract the given dotted paths from a JSON object as a nested struct. Other fields are skipped, not converted.

    A field is null if its key is missing or a parent is not an object. Extract it as a variant to inspect its type.
    """
    return parse_object(text, _schema_from_paths(paths))


def json_type_of(value: Column) -> Column:
    """Return a variant's JSON type: string, integer, double, boolean, object, array or null (also if missing)."""
    return bind(
        schema_of_variant(value),
        lambda type_name: (
            when(type_name == "STRING", "string")
            .when(type_name == "BIGINT", "integer")
            .when(type_name == "BOOLEAN", "boolean")
            .when(type_name.isNull() | (type_name == "VOID"), "null")
            .when(type_name.startswith("OBJECT"), "object")
            .when(type_name.startswith("ARRAY"), "array")
            .when(type_name.rlike(r"^DECIMAL\((19|[23]\d),0\)"), "integer")
            .otherwise("double")
        ),
    )


def string_or_null(value: Column) -> Column:
    """Return a variant's value if it is a JSON string, otherwise null."""
    return when(json_type_of(value) == "string", value.try_cast("string"))


def number_or_null(value: Column) -> Column:
    """Return a variant's value if it is a JSON number, otherwise null. Quoted numbers count as strings."""
    return when(json_type_of(value).isin("integer", "double"), value.try_cast("double"))
