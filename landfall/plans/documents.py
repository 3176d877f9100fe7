"""Jobs that ingest document collections."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import size
from pyspark.sql.types import StringType, StructField, StructType

from landfall.operators.documents import to_catalog_rows, validate_documents
from landfall.operators.latest import latest_per_key
from landfall.operators.rows import tag_source
from landfall.operators.union import union_by_name, merge_schemas
from landfall.runtime import storage
from landfall.runtime.reporting import job, require_settings
from landfall.sinks.dated import DatedDataset, RunDate
from landfall.sinks.files import SINGLE_JSON_FILE, Layout
from landfall.sinks.screened import ScreenedOutput
from landfall.sinks.stored_table import StoredTable
from landfall.sources.documents import DocumentStore

_SOURCE_TAG_SCHEMA = StructType([StructField("source", StringType())])


def read_merged_collections(
    spark: SparkSession,
    store: DocumentStore,
    collections: Sequence[str],
    kinds_of: Sequence[str] = (),
) -> DataFrame:
    """Read the collections with a merged schema, adding each document's collection name as `source`.

    Schemas are merged before parsing, so each value is converted only once, from its original JSON text.
    For example, 3 becomes the string "3" rather than "3.0" via its own collection's double type.
    """
    schema = merge_schemas([store.schema(spark, *collections), _SOURCE_TAG_SCHEMA])
    return union_by_name(
        *(
            tag_source(store.read(spark, name, schema, kinds_of), name)
            for name in collections
        )
    )


@job
def merge_collections(
    spark: SparkSession,
    store: DocumentStore,
    collections: Sequence[str],
    target: str,
    run_date: RunDate,
    layout: Layout = SINGLE_JSON_FILE,
    kinds_of: Sequence[str] = (),
) -> DataFrame:
    """Write the merged collections to the `run_date` snapshot and read it back.

    :param layout: defaults to a single file, written by a single task. For large collections, use a layout without
        `num_files`, such as `JSON_LINES`, so that each task writes its own file without a shuffle.
    :param kinds_of: dotted paths whose JSON type is also written; see `parse_documents`.
    """
    require_settings(collections=collections, target=target)
    storage.require_reachable(spark, target=target)
    dataset = DatedDataset(spark, target)
    dataset.write(
        read_merged_collections(spark, store, collections, kinds_of), run_date, layout
    )
    return dataset.read(run_date)


@job
def validate_collection(
    spark: SparkSession,
    documents: DataFrame,
    declared: Mapping[str, str],
    target: str,
    run_date: RunDate,
) -> ScreenedOutput:
    """Write documents that match the `declared` schema, and quarantine the rest with their errors in `faults`."""
    require_settings(declared=declared, target=target)
    storage.require_reachable(spark, target=target)
    return ScreenedOutput(spark, target, run_date).write(
        validate_documents(documents, declared),
        passed=size("faults") == 0,
        accepted_columns=["object_id", "doc"],
        quarantined_columns=["object_id", "doc", "faults"],
    )


@job
def upsert_catalog(
    spark: SparkSession, products: DataFrame, target: str
) -> StoredTable:
    """Upsert product documents into the catalog, keeping the most recently added document per SKU.

    The result depends only on the documents, so batches can be applied in any order and replayed safely.
    """
    storage.require_reachable(spark, target=target)
    updates_df = to_catalog_rows(products)
    table = StoredTable(spark, target).create(updates_df.schema)
    table.replace(
        latest_per_key(
            table.read().unionByName(updates_df), ["sku"], ["added_on", "object_id"]
        )
    )
    return table
