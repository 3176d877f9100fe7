"""Profiling and validation of exported documents (`object_id`, `doc`). An unparseable `doc` is treated as ``{}``."""

from collections.abc import Mapping

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_remove,
    array_sort,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    flatten,
    inline,
    least,
    lit,
    map_filter,
    row_number,
    struct,
    to_json,
    when,
    xxhash64,
)
from pyspark.sql.types import StringType, VariantType

from landfall.functions.columns import bind, sha256_digest
from landfall.functions.conversions import iso_instant, number, truth_value
from landfall.functions.json_text import (
    string_or_null,
    json_type_of,
    parse_document,
    extract_json_fields,
)
from landfall.functions.json_tree import leaves_of, parse_json_shape, extract_json_shape
from landfall.operators.rows import with_column_once
from landfall.runtime.frames import collect_control_rows, join_control_table

# The JSON types accepted for each declared type.
_COMPATIBLE_JSON_TYPES = {
    "string": ["string"],
    "instant": ["string"],
    "number": ["integer", "double"],
    "integer": ["integer"],
    "boolean": ["boolean"],
    "object": ["object"],
    "array": ["array"],
}


def flatten_documents(documents: DataFrame) -> DataFrame:
    """Explode `doc` into one row per leaf: the other columns, then `path`, `kind`, `text_value`, `number_value`."""
    passthrough_columns = [name for name in documents.columns if name != "doc"]
    return documents.select(*passthrough_columns, inline(leaves_of(col("doc"))))


def _fields(documents: DataFrame, enter_arrays: bool) -> DataFrame:
    """Return the JSON types (`kinds`) and document count (`documents`) per collection, shape and `path`."""
    shapes = documents.select(
        "collection", extract_json_shape(col("doc"), enter_arrays).alias("shape")
    )
    counts = shapes.groupBy("collection", "shape").agg(count("*").alias("documents"))
    return counts.select(
        "collection",
        "documents",
        explode(parse_json_shape(col("shape"))).alias("path", "kinds"),
    )


def field_inventory(documents: DataFrame) -> DataFrame:
    """Return the document count, observed JSON types and merged type per `collection` and path."""
    json_types = array_sort(array_distinct(flatten(collect_set("kinds"))))
    fields = _fields(documents, enter_arrays=True).groupBy("collection", "path")
    non_null_types = array_remove("kinds", "null")
    merged_type = (
        when(F.size(non_null_types) == 0, "null")
        .when(F.size(non_null_types) == 1, non_null_types[0])
        .when(non_null_types == lit(["double", "integer"]), "double")
        .otherwise("string")
    )
    return fields.agg(
        F.sum("documents").alias("documents"), json_types.alias("kinds")
    ).select(
        "collection",
        "path",
        "documents",
        array_join("kinds", ",").alias("json_types"),
        merged_type.alias("merged_type"),
    )


def sampled_fields(
    documents: DataFrame, sample_size: int = 1000, seed: int = 0
) -> DataFrame:
    """Sample each `collection` uniformly and return each path with the `share` of `sampled` documents that have it.

    Sampling takes the documents with the lowest hashes, so it is deterministic across task retries.
    A loose hash threshold pre-filters the rows, so only a small multiple of the sample size is ranked.
    """
    counts = collect_control_rows(
        documents.groupBy("collection").count(), "collections"
    )
    sizes = {
        "collection": pa.array([name for name, _ in counts], pa.string()),
        "size": pa.array([size for _, size in counts], pa.int64()),
    }
    hash_fraction = xxhash64(lit(seed), "object_id", "doc") / 2.0**64 + 0.5
    is_candidate = hash_fraction * col("size") <= 2 * sample_size + 100
    rank = row_number().over(Window.partitionBy("collection").orderBy(hash_fraction))
    ranked = (
        join_control_table(documents, "collection", "inner", **sizes)
        .filter(is_candidate)
        .withColumn("rank", rank)
    )
    fields = _fields(ranked.filter(col("rank") <= sample_size), enter_arrays=False)
    paths = fields.groupBy("collection", "path").agg(
        F.sum("documents").alias("documents")
    )
    sampled_count = least("size", lit(sample_size))
    return join_control_table(paths, "collection", "inner", **sizes).select(
        "collection",
        "path",
        sampled_count.alias("sampled"),
        (col("documents") / sampled_count).alias("share"),
    )


def copied_documents(documents: DataFrame) -> DataFrame:
    """Find duplicate documents per `collection`, returning the min id, max id and count of each group.

    Parsed content is compared, ignoring `_id`, key order, whitespace and number formatting.
    Unparseable documents are duplicates only if their raw text is identical.
    """
    fields = map_filter(
        parse_document(col("doc")).cast("map<string, variant>"),
        lambda key, _: key != "_id",
    )
    content_hash = sha256_digest(coalesce(to_json(fields), col("doc")))
    groups = documents.select(
        "collection", "object_id", content_hash.alias("content")
    ).groupBy("collection", "content")
    group_stats = groups.agg(
        F.min("object_id").alias("first_id"),
        F.max("object_id").alias("last_id"),
        count("*").alias("copies"),
    )
    return group_stats.filter(col("copies") > 1).drop("content")


def _validation_error(value: Column, expected_type: str) -> Column:
    def check_type(json_type: Column) -> Column:
        is_valid = json_type.isin(_COMPATIBLE_JSON_TYPES[expected_type])
        if expected_type == "instant":
            is_valid &= iso_instant(value.try_cast("string")).isNotNull()
        return when(json_type == "null", "missing").when(~is_valid, "wrong_type")

    return bind(json_type_of(value), check_type)


def validate_documents(
    documents: DataFrame, expected_types: Mapping[str, str]
) -> DataFrame:
    """Add a `faults` column listing declared fields that are ``missing`` (absent or null) or of the ``wrong_type``.

    :param expected_types: maps dotted paths to their type: string, number, integer, boolean, object, array, or
        instant (an ISO 8601 string). Undeclared fields are ignored.
    """
    if unknown_types := set(expected_types.values()) - _COMPATIBLE_JSON_TYPES.keys():
        raise ValueError(f"unknown kinds: {', '.join(sorted(unknown_types))}")
    parsed = with_column_once(
        documents,
        "parsed",
        extract_json_fields(col("doc"), dict.fromkeys(expected_types, VariantType())),
    )
    checks = [
        struct(
            lit(path).alias("field"),
            _validation_error(col(f"parsed.{path}"), field_type).alias("problem"),
        )
        for path, field_type in expected_types.items()
    ]
    errors = F.filter(array(*checks), lambda check: check["problem"].isNotNull())
    return with_column_once(parsed, "faults", errors).drop("parsed")


def to_catalog_rows(products: DataFrame) -> DataFrame:
    """Convert product documents to catalog rows. Drop those without a string `sku`; null out other invalid values."""
    string_fields = dict.fromkeys(
        ["name", "category", "price_usd", "in_stock", "added_on"], StringType()
    )
    catalog = with_column_once(
        products,
        "product",
        extract_json_fields(col("doc"), {"sku": VariantType(), **string_fields}),
    ).select(
        string_or_null(col("product.sku")).alias("sku"),
        "object_id",
        "product.name",
        "product.category",
        number(col("product.price_usd")).alias("price_usd"),
        truth_value(col("product.in_stock")).alias("in_stock"),
        iso_instant(col("product.added_on")).alias("added_on"),
    )
    return catalog.filter(col("sku").isNotNull())
