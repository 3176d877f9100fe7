"""Traversal of JSON objects with unknown schema and depth.

Spark expressions cannot recurse, so this runs in Python over Arrow batches. Text that is not a JSON object is
treated as ``{}``. An object nested too deeply to parse (thousands of levels) fails the job.
"""

import json
import sys

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, from_json, try_validate_utf8

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_JSON_TYPE_NAMES = {
    dict: "object",
    list: "array",
    str: "string",
    int: "integer",
    float: "double",
    bool: "boolean",
    type(None): "null",
}
_LEAVES_DDL = "array<struct<path: string, kind: string, text_value: string, number_value: double>>"
_LEAVES_ARROW_TYPE = pa.list_(
    pa.struct(
        {
            "path": pa.string(),
            "kind": pa.string(),
            "text_value": pa.string(),
            "number_value": pa.float64(),
        }
    )
)


def _load(text: str | None, decoder: json.JSONDecoder) -> dict:
    try:
        document = decoder.decode(text or "{}")
    except ValueError:
        return {}
    except RecursionError:
        if text.lstrip().startswith("{"):
            raise ValueError("a document is nested too deeply to be read") from None
        return {}
    return document if type(document) is dict else {}


def _collect_nodes(
    document: dict, index_format: str | None
) -> list[tuple[str, object]]:
    """Return all (path, value) pairs. `index_format` formats array indices; if None, arrays are not traversed."""
    nodes = list(document.items())
    for path, value in nodes:
        if type(value) is dict:
            nodes += [(f"{path}.{key}", child) for key, child in value.items()]
        elif index_format and type(value) is list:
            nodes += [
                (path + index_format.format(index), child)
                for index, child in enumerate(value)
            ]
    return nodes


def _serialize_shape(typed_paths: tuple[tuple[str, type], ...]) -> str:
    types_by_path: dict[str, set[str]] = {}
    for path, value_type in typed_paths:
        types_by_path.setdefault(path, set()).add(_JSON_TYPE_NAMES[value_type])
    return json.dumps(
        {path: sorted(types) for path, types in sorted(types_by_path.items())},
        separators=(",", ":"),
    )


def _encode_utf8(text: str) -> bytes:
    """Encode text as UTF-8, replacing lone surrogates, which JSON allows but UTF-8 cannot represent."""
    return text.encode(errors="replace")


def _leaf_record(path: str, value: object) -> tuple:
    if type(value) is float:
        return _encode_utf8(path), "number", None, value
    text = (
        _encode_utf8(value)
        if type(value) is str
        else str(value).lower() if type(value) is bool else None
    )
    return _encode_utf8(path), _JSON_TYPE_NAMES[type(value)], text, None


def extract_json_shape(text: Column, enter_arrays: bool) -> Column:
    """Return an object's shape (its paths and their types, without values) as a canonical string.

    Millions of documents share a few shapes, so group by this column before parsing it with `parse_json_shape`.
    With `enter_arrays`, array elements share the path ``name[]``.
    """
    index_format = "[]" if enter_arrays else None

    @arrow_udf("string")
    def json_shape(texts: pa.Array) -> pa.Array:
        decoder = json.JSONDecoder()
        shapes = {}
        codes = []
        for item in texts.to_numpy(zero_copy_only=False):
            typed_paths = tuple(
                [
                    (path, type(value))
                    for path, value in _collect_nodes(
                        _load(item, decoder), index_format
                    )
                ]
            )
            codes.append(shapes.setdefault(typed_paths, len(shapes)))
        return pa.array(map(_serialize_shape, shapes), pa.string()).take(
            pa.array(codes, pa.int32())
        )

    return json_shape(try_validate_utf8(text))


def parse_json_shape(shape: Column) -> Column:
    """Parse a serialized shape into a map from each path to its sorted JSON types."""
    return from_json(shape, "map<string, array<string>>")


def leaves_of(text: Column) -> Column:
    """Flatten an object into its scalars, empty arrays and empty objects, with paths such as ``parts[2].size``."""

    @arrow_udf(_LEAVES_DDL)
    def json_leaves(texts: pa.Array) -> pa.Array:
        decoder = json.JSONDecoder(parse_int=float)
        documents = (
            _collect_nodes(_load(item, decoder), "[{}]")
            for item in texts.to_numpy(zero_copy_only=False)
        )
        return pa.array(
            [
                [
                    _leaf_record(path, value)
                    for path, value in nodes
                    if not (value and type(value) in (dict, list))
                ]
                for nodes in documents
            ],
            _LEAVES_ARROW_TYPE,
        )

    return json_leaves(try_validate_utf8(text))
