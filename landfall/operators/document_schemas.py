"""Nested schema inference and parsing for JSON documents."""

import re
from collections.abc import Sequence
from functools import reduce
from operator import getitem

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    from_json,
    get_json_object,
    length,
    lit,
    map_from_arrays,
    rint,
    schema_of_variant_agg,
    to_json,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DecimalType,
    DoubleType,
    MapType,
    NullType,
    StringType,
    StructField,
    StructType,
    VariantType,
)

from landfall.functions.columns import bind, column
from landfall.functions.conversions import (
    iso_instant,
    number,
    truth_value,
    whole_number,
)
from landfall.functions.json_text import (
    json_type_of,
    parse_document,
    parse_object,
    extract_json_fields,
)
from landfall.operators.rows import with_column_once
from landfall.operators.union import transform_type, disambiguate_field_names

# Session config that prevents `infer_schemas` from skipping documents with duplicate keys.
ALLOW_DUPLICATE_KEYS_CONF = {"spark.sql.variant.allowDuplicateKeys": "true"}
JSON_TYPES_COLUMN = "_json_kinds"
# Enough for about 100,000 fields, far more than Spark's planner can handle in one table.
MAX_SCHEMA_CHARS = 2_000_000
_ID_FIELD = StructField("_id", StringType())
_QUOTED_NAME_OR_OBJECT = re.compile(r"(`[^`]*`)|\bOBJECT<")
_STRING_PARSERS = {
    "timestamp": iso_instant,
    "int": whole_number,
    "double": number,
    "boolean": truth_value,
    "array<string>": lambda text: from_json(text, "array<string>"),
}


def _decimal_to_double(data_type: DataType) -> DataType:
    if isinstance(data_type, VariantType):
        return StringType()
    return DoubleType() if isinstance(data_type, DecimalType) else data_type


def infer_schemas(
    documents: DataFrame, max_chars: int = MAX_SCHEMA_CHARS
) -> dict[str, StructType]:
    """Infer a schema per `collection` in a single aggregation, covering `_id` and every field of every `doc`.

    Mixed integer and fractional values widen to double, and other type conflicts fall back to string. A field that
    is always null keeps the null type, so its type can still be resolved from another collection.

    :raises ValueError: if a schema string exceeds `max_chars`, for example when documents use IDs as keys. Such a
        schema grows with the collection, so it is neither collected to the driver nor truncated.
    """
    schema = schema_of_variant_agg(parse_document(col("doc")))
    inferred = dict(
        documents.groupBy("collection")
        .agg(when(length(schema) <= max_chars, schema))
        .collect()
    )
    too_wide = sorted(collection for collection, ddl in inferred.items() if ddl is None)
    if too_wide:
        raise ValueError(
            f"too many distinct keys for a table in {', '.join(too_wide)}; flatten the documents instead"
        )
    return {
        collection: _parse_inferred_schema(ddl) for collection, ddl in inferred.items()
    }


def _parse_inferred_schema(ddl: str) -> StructType:
    if not ddl.startswith("OBJECT"):
        return StructType([_ID_FIELD])
    schema = DataType.fromDDL(
        _QUOTED_NAME_OR_OBJECT.sub(lambda match: match[1] or "STRUCT<", ddl)
    )
    return StructType(
        [
            _ID_FIELD,
            *[
                field
                for field in transform_type(schema, _decimal_to_double)
                if field.name != _ID_FIELD.name
            ],
        ]
    )


def to_writable_schema(schema: StructType) -> StructType:
    """Replace types that cannot be written to files (the null type and empty structs) with string."""
    unsupported_types = (NullType(), StructType())

    def to_writable_type(data_type: DataType) -> DataType:
        return StringType() if data_type in unsupported_types else data_type

    return StructType(
        [
            StructField(field.name, transform_type(field.dataType, to_writable_type))
            for field in schema
        ]
    )


def _kinds(paths: Sequence[str]) -> Column:
    def build_type_map(fields: Column) -> Column:
        json_types = [
            json_type_of(reduce(getitem, path.split("."), fields)) for path in paths
        ]
        return map_from_arrays(lit(list(paths)), array(*json_types))

    return bind(
        extract_json_fields(col("doc"), dict.fromkeys(paths, VariantType())),
        build_type_map,
    ).alias(JSON_TYPES_COLUMN)


def parse_documents(
    documents: DataFrame, schema: StructType, type_paths: Sequence[str] = ()
) -> DataFrame:
    """Parse documents into nested rows with `_id` first. Malformed documents keep their ID, with other fields null.

    String fields accept any value: strings are unchanged and anything else is kept as JSON text.

    :param type_paths: dotted paths whose original JSON type is recorded in the `JSON_TYPES_COLUMN` map. This
        distinguishes the number 12 from the string "12" even when a type conflict has widened both to string.
    """
    data_schema = to_writable_schema(
        StructType([field for field in schema if field.name != _ID_FIELD.name])
    )
    renamed_schema = StructType(
        disambiguate_field_names(StructType([_ID_FIELD, *data_schema])).fields[1:]
    )
    parsed = with_column_once(
        documents, "fields", parse_object(col("doc"), data_schema).cast(renamed_schema)
    )
    return parsed.select(
        col("object_id").alias(_ID_FIELD.name),
        "fields.*",
        *([_kinds(type_paths)] if type_paths else []),
    )


def _to_string(value: Column, data_type: DataType) -> Column:
    """Format a value as it would appear in a document. Integers widened to double drop the trailing ``.0``."""
    if isinstance(data_type, (StructType, ArrayType, MapType)):
        return to_json(value)
    if isinstance(data_type, DoubleType):
        return coalesce(
            when(value == rint(value), value.try_cast("long").cast("string")),
            value.cast("string"),
        )
    return value.cast("string")


def _string_at_path(
    keys: list[str], data_type: DataType, value: Column | None = None
) -> Column:
    if not keys:
        return _to_string(value, data_type)
    key = keys[0]
    if isinstance(data_type, StructType) and key in data_type.names:
        return _string_at_path(
            keys[1:],
            data_type[key].dataType,
            column(key) if value is None else value[key],
        )
    if isinstance(data_type, StringType):
        # An object that conflicted with another type is stored as a JSON string.
        return get_json_object(value, ".".join(["$", *keys]))
    return lit(None).cast("string")


def extract_typed_field(
    schema: StructType, path: str, target_type: str = "string"
) -> Column:
    """Extract the field at a dotted path as `target_type`, regardless of the types inferred for it or its parents.

    This gives consumers stable columns despite schema drift: missing fields and values that cannot be converted
    become null. The column is named after the last key in the path.
    """
    keys = path.split(".")
    convert = _STRING_PARSERS.get(target_type, lambda text: text.try_cast(target_type))
    return convert(_string_at_path(keys, schema)).alias(keys[-1])
