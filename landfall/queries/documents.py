"""Queries that ingest and profile the installation and product collections."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, inline, lit, when, xxhash64

from landfall.operators.document_schemas import JSON_TYPES_COLUMN, extract_typed_field
from landfall.operators.documents import (
    copied_documents,
    field_inventory,
    flatten_documents,
    sampled_fields,
)
from landfall.operators.union import union_by_name
from landfall.plans.documents import (
    merge_collections,
    upsert_catalog,
    validate_collection,
)
from landfall.queries.exports import COLLECTIONS, RUN_DATE
from landfall.queries.shared_sql import json_object_sql
from landfall.runtime.frames import run_concurrently
from landfall.runtime.workspace import new_workspace_path
from landfall.schemas import DECLARED_FIELDS
from landfall.sinks.files import JSON_LINES, PARQUET
from landfall.sources.documents import ExportedCollections

# Fields of the merged collections that downstream consumers rely on, with their expected types.
_MERGED_FIELDS = {
    "name": "string",
    "type": "string",
    "location.city": "string",
    "location.country": "string",
    "status": "string",
    "installed_at": "timestamp",
    "capacity_kw": "double",
    "sku": "string",
    "category": "string",
    "price_usd": "double",
    "in_stock": "boolean",
    "specs.voltage": "string",
    "specs.wattage": "string",
    "specs.warranty_years": "int",
    "added_on": "timestamp",
}

DOCUMENTS = f"""
docs AS (
    SELECT collection, object_id, CAST(coalesce({json_object_sql("doc")}, '{{}}') AS JSON) AS doc,
           CASE WHEN {json_object_sql("doc")} IS NULL THEN doc END AS unreadable
    FROM (SELECT 'installations' AS collection, * FROM installations UNION ALL SELECT 'products', * FROM products)
)"""


def _parse_timestamp_sql(expr: str) -> str:
    return f"""
        CASE WHEN regexp_full_match({expr}, '[0-9-]{{10}}T[0-9:.]+(Z|[+-][0-9:]+)')
             THEN make_timestamp(epoch_us(TRY_CAST({expr} AS TIMESTAMPTZ))) END"""


_IN_STOCK_SQL = "CASE lower(trim(doc ->> 'in_stock')) WHEN 'true' THEN true WHEN 'false' THEN false END"


def _nodes_sql(array_suffix_sql: str) -> str:
    return f"""
nodes AS (
    SELECT collection, object_id, CAST(NULL AS VARCHAR) AS path, doc AS node FROM docs
    UNION ALL
    SELECT collection, object_id,
           CASE WHEN json_type(node) = 'ARRAY' THEN nodes.path || {array_suffix_sql}
                ELSE concat_ws('.', nodes.path, child.key) END,
           child.value
    FROM nodes, json_each(node) AS child WHERE json_type(node) IN ('OBJECT', 'ARRAY')
)"""


def _read_all_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return ExportedCollections(data_dir).tagged(spark, COLLECTIONS)


def collection_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union both collections by name with a source tag, write one file per task, and return the expected fields."""
    target = new_workspace_path(spark, "collections")
    landed_df = merge_collections(
        spark, ExportedCollections(data_dir), COLLECTIONS, target, RUN_DATE, JSON_LINES
    )
    fields = [
        extract_typed_field(landed_df.schema, path, data_type)
        for path, data_type in _MERGED_FIELDS.items()
    ]
    return landed_df.select("_id", "source", *fields, "run_date")


COLLECTION_MERGE_SQL = f"""
WITH {DOCUMENTS}
SELECT object_id AS _id, collection AS source, doc ->> 'name' AS name, doc ->> 'type' AS type,
       doc ->> '$.location.city' AS city, doc ->> '$.location.country' AS country, doc ->> 'status' AS status,
       {_parse_timestamp_sql("doc ->> 'installed_at'")} AS installed_at,
       TRY_CAST(doc ->> 'capacity_kw' AS DOUBLE) AS capacity_kw, doc ->> 'sku' AS sku, doc ->> 'category' AS category,
       TRY_CAST(doc ->> 'price_usd' AS DOUBLE) AS price_usd, {_IN_STOCK_SQL} AS in_stock,
       doc ->> '$.specs.voltage' AS voltage, doc ->> '$.specs.wattage' AS wattage,
       TRY_CAST(doc ->> '$.specs.warranty_years' AS INTEGER) AS warranty_years,
       {_parse_timestamp_sql("doc ->> 'added_on'")} AS added_on, '20250308' AS run_date
FROM docs
"""


def collection_merge_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write both collections to one Parquet table and return the fields with conflicting source types."""
    store = ExportedCollections(data_dir)
    target = new_workspace_path(spark, "collections")
    landed_df = merge_collections(
        spark, store, COLLECTIONS, target, RUN_DATE, PARQUET, kinds_of=["specs.units"]
    )
    is_number = col(JSON_TYPES_COLUMN)["specs.units"].isin("integer", "double")
    return landed_df.select(
        "_id",
        "source",
        *[
            extract_typed_field(landed_df.schema, path)
            for path in ("name", "rating", "serial", "contact", "specs.voltage")
        ],
        when(
            is_number, extract_typed_field(landed_df.schema, "specs.units", "double")
        ).alias("units"),
        array_join(
            extract_typed_field(landed_df.schema, "tags", "array<string>"), ","
        ).alias("tags"),
        "run_date",
    )


COLLECTION_MERGE_PARQUET_SQL = f"""
WITH {DOCUMENTS}
SELECT object_id AS _id, collection AS source, doc ->> 'name' AS name, doc ->> 'rating' AS rating,
       doc ->> 'serial' AS serial, doc ->> 'contact' AS contact, doc ->> '$.specs.voltage' AS voltage,
       CASE WHEN json_type(doc, '$.specs.units') <> 'VARCHAR' THEN TRY_CAST(doc ->> '$.specs.units' AS DOUBLE) END
           AS units,
       CASE WHEN json_type(doc, 'tags') = 'ARRAY' THEN coalesce(array_to_string(doc ->> '$.tags[*]', ','), '') END
           AS tags,
       '20250308' AS run_date
FROM docs
"""


def collection_schema_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every field path in each collection, with its document count and any type conflicts."""
    return field_inventory(_read_all_documents(spark, data_dir))


COLLECTION_SCHEMA_INFERENCE_SQL = f"""
WITH RECURSIVE {DOCUMENTS}, {_nodes_sql("'[]'")}, kinds AS (
    SELECT *, CASE json_type(node) WHEN 'VARCHAR' THEN 'string' WHEN 'BIGINT' THEN 'integer'
                   WHEN 'UBIGINT' THEN 'integer' ELSE lower(json_type(node)) END AS kind
    FROM nodes WHERE path IS NOT NULL
), paths AS (
    SELECT collection, path, count(DISTINCT object_id) AS documents,
           string_agg(DISTINCT kind, ',' ORDER BY kind) AS json_types,
           string_agg(DISTINCT kind, ',' ORDER BY kind) FILTER (kind <> 'null') AS valued
    FROM kinds GROUP BY ALL
)
SELECT collection, path, documents, json_types,
       CASE WHEN valued = 'double,integer' THEN 'double' WHEN valued LIKE '%,%' THEN 'string'
            ELSE coalesce(valued, 'null') END AS merged_type
FROM paths
"""


def sampled_schema_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """List field paths and their relative frequencies in a random sample of 1,000 documents per collection."""
    return sampled_fields(_read_all_documents(spark, data_dir))


def collection_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten all documents to one row per leaf value, so they can be queried with plain SQL."""
    return flatten_documents(_read_all_documents(spark, data_dir))


COLLECTION_FLATTEN_SQL = f"""
WITH RECURSIVE {DOCUMENTS}, {_nodes_sql("'[' || child.key || ']'")}
SELECT collection, object_id, path,
       CASE WHEN json_type(node) = 'VARCHAR' THEN 'string'
            WHEN json_type(node) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            ELSE lower(json_type(node)) END AS kind,
       CASE WHEN kind IN ('string', 'boolean') THEN node ->> '$' END AS text_value,
       CASE WHEN kind = 'number' THEN TRY_CAST(node AS DOUBLE) END AS number_value
FROM nodes
WHERE path IS NOT NULL AND (kind NOT IN ('object', 'array') OR CAST(node AS VARCHAR) IN ('{{}}', '[]'))
"""


def collection_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate documents that were reinserted under a new ID and are double-counted in aggregates."""
    return copied_documents(_read_all_documents(spark, data_dir))


COLLECTION_COPIES_SQL = f"""
WITH {DOCUMENTS}, contents AS (
    SELECT collection, object_id, unreadable, list((path, kind, text_value, number_value) ORDER BY path) AS content
    FROM docs LEFT JOIN ({COLLECTION_FLATTEN_SQL}) USING (collection, object_id) GROUP BY ALL
)
SELECT collection, min(object_id) AS first_id, max(object_id) AS last_id, count(*) AS copies
FROM contents GROUP BY collection, unreadable, content HAVING copies > 1
"""


def collection_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the collections and return each missing or mistyped declared field recorded in the quarantine."""
    store = ExportedCollections(data_dir)

    def find_errors(name: str) -> DataFrame:
        target = new_workspace_path(spark, name)
        output = validate_collection(
            spark, store.documents(spark, name), DECLARED_FIELDS[name], target, RUN_DATE
        )
        return output.quarantined().select(
            lit(name).alias("collection"), "object_id", inline("faults")
        )

    return union_by_name(
        *run_concurrently(
            spark, {name: partial(find_errors, name) for name in COLLECTIONS}
        ).values()
    )


_DECLARED_ROWS = ", ".join(
    f"('{collection}', '{field}', '{expected_type}')"
    for collection, fields in DECLARED_FIELDS.items()
    for field, expected_type in fields.items()
)
COLLECTION_VALIDATION_SQL = f"""
WITH {DOCUMENTS}, found AS (
    SELECT *, coalesce(json_type(doc, '$.' || field), 'NULL') AS actual
    FROM docs JOIN (VALUES {_DECLARED_ROWS}) AS declared(collection, field, kind) USING (collection)
)
SELECT collection, object_id, field, CASE actual WHEN 'NULL' THEN 'missing' ELSE 'wrong_type' END AS problem
FROM found
WHERE NOT CASE kind WHEN 'string' THEN actual = 'VARCHAR'
                    WHEN 'boolean' THEN actual = 'BOOLEAN'
                    WHEN 'integer' THEN actual IN ('BIGINT', 'UBIGINT')
                    WHEN 'number' THEN actual IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                    ELSE {_parse_timestamp_sql("doc ->> ('$.' || field)")} IS NOT NULL END
"""


def product_catalog_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all products in two batches and return the stored catalog, with the latest row per SKU."""
    products_df = ExportedCollections(data_dir).documents(spark, "products")
    target = new_workspace_path(spark, "catalog")
    in_first_batch = xxhash64("object_id") < 0
    upsert_catalog(spark, products_df.filter(in_first_batch), target)
    return upsert_catalog(spark, products_df.filter(~in_first_batch), target).read()


PRODUCT_CATALOG_UPSERT_SQL = f"""
WITH {DOCUMENTS}
SELECT doc ->> 'sku' AS sku, object_id, doc ->> 'name' AS name, doc ->> 'category' AS category,
       TRY_CAST(doc ->> 'price_usd' AS DOUBLE) AS price_usd, {_IN_STOCK_SQL} AS in_stock,
       {_parse_timestamp_sql("doc ->> 'added_on'")} AS added_on
FROM docs WHERE collection = 'products' AND json_type(doc, 'sku') = 'VARCHAR'
QUALIFY row_number() OVER (PARTITION BY sku ORDER BY added_on DESC NULLS LAST, object_id DESC) = 1
"""
