"""Document sources: a live MongoDB database or collections exported as files."""

import json
from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, get_json_object, regexp_replace, trim
from pyspark.sql.types import StructType

from landfall.operators.document_schemas import (
    ALLOW_DUPLICATE_KEYS_CONF,
    infer_schemas,
    parse_documents,
)
from landfall.operators.rows import tag_source
from landfall.operators.union import union_by_name, merge_schemas
from landfall.runtime import storage
from landfall.runtime.reporting import (
    register_secrets,
    require_settings,
    extract_secrets,
)
from landfall.runtime.session import clone_session

# Matches the connector's Extended JSON wrappers for dates, ObjectIds and decimals. Exports store these as plain strings.
_EXTENDED_JSON_PATTERN = r'\{"\$(?:date|oid|numberDecimal)": ?("[^"]*")\}'


class DocumentStore(ABC):
    """Base class for sources of schemaless JSON document collections."""

    @abstractmethod
    def documents(self, spark: SparkSession, collection: str) -> DataFrame:
        """Return a collection's raw documents as `object_id` and `doc`."""

    def tagged(self, spark: SparkSession, collections: Sequence[str]) -> DataFrame:
        """Union the raw documents of several collections as `collection`, `object_id` and `doc`."""
        tagged_dfs = (
            tag_source(self.documents(spark, name), name, "collection")
            for name in collections
        )
        return union_by_name(*tagged_dfs).select("collection", "object_id", "doc")

    def schema(self, spark: SparkSession, *collections: str) -> StructType:
        """Infer the merged nested schema of the collections. Scans every document so rare fields are not missed."""
        schemas = infer_schemas(
            self.tagged(clone_session(spark, ALLOW_DUPLICATE_KEYS_CONF), collections)
        )
        return merge_schemas(
            [
                schemas.get(name, StructType().add("_id", "string"))
                for name in collections
            ]
        )

    def read(
        self,
        spark: SparkSession,
        collection: str,
        schema: StructType | None = None,
        type_fields: Sequence[str] = (),
    ) -> DataFrame:
        """Read a full collection as nested rows, inferring the schema if none is given. See `parse_documents`."""
        schema = self.schema(spark, collection) if schema is None else schema
        return parse_documents(self.documents(spark, collection), schema, type_fields)


@dataclass(frozen=True)
class MongoDatabase(DocumentStore):
    """A live database, read through the MongoDB Spark connector.

    Each document is fetched as a JSON string, because the connector would otherwise infer a schema from a sample
    and drop any fields missing from that sample.

    :param options: additional connector options, such as ``partitioner`` or ``aggregation.pipeline`` (as JSON).
    """

    uri: str = field(repr=False)
    database: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def __post_init__(self):
        require_settings(uri=self.uri, database=self.database)
        register_secrets(*extract_secrets(self.uri, self.options))

    def documents(self, spark: SparkSession, collection: str) -> DataFrame:
        require_settings(collection=collection)
        stages = json.loads(self.options.get("aggregation.pipeline", "[]"))
        pipeline = [
            *(stages if isinstance(stages, list) else [stages]),
            {"$project": {"doc": "$$ROOT"}},
        ]
        source_options = {
            "connection.uri": self.uri,
            "database": self.database,
            "collection": collection,
        }
        options = {
            **self.options,
            **source_options,
            "aggregation.pipeline": json.dumps(pipeline),
        }
        raw_df = (
            spark.read.format("mongodb")
            .options(**options)
            .schema("_id string, doc string")
            .load()
        )
        return raw_df.select(
            col("_id").alias("object_id"),
            regexp_replace("doc", _EXTENDED_JSON_PATTERN, "$1").alias("doc"),
        )


@dataclass(frozen=True)
class ExportedCollections(DocumentStore):
    """A directory with one exported dataset per collection.

    ``<collection>.parquet`` stores the document ID in `object_id` and the remaining fields as JSON in `doc`.
    ``<collection>.json`` stores one document per line, with ``_id`` as either a string or ``{"$oid": ...}``.
    """

    folder: str

    def __post_init__(self):
        require_settings(folder=self.folder)

    def documents(self, spark: SparkSession, collection: str) -> DataFrame:
        require_settings(collection=collection)
        json_path = storage.join(self.folder, f"{collection}.json")
        if not storage.exists(spark, json_path):
            parquet_path = storage.join(self.folder, f"{collection}.parquet")
            return spark.read.schema("object_id string, doc string").parquet(
                parquet_path
            )
        object_id = coalesce(
            get_json_object("value", "$._id['$oid']"), get_json_object("value", "$._id")
        )
        documents = spark.read.text(json_path).filter(trim("value") != "")
        return documents.select(object_id.alias("object_id"), col("value").alias("doc"))


def open_document_store(
    address: str, database: str | None = None, options: Mapping[str, str] | None = None
) -> DocumentStore:
    """Return a `MongoDatabase` for a MongoDB URI, or `ExportedCollections` for a directory."""
    require_settings(address=address)
    if address.startswith(("mongodb://", "mongodb+srv://")):
        return MongoDatabase(address, database, options or {})
    return ExportedCollections(address)
