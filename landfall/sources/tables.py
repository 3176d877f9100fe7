"""Relational sources: a live JDBC database or tables exported as Parquet."""

from collections.abc import Mapping
from contextlib import closing
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id
from pyspark.sql.types import DataType, DecimalType, IntegralType

from landfall.functions.columns import column
from landfall.runtime import storage
from landfall.runtime.reporting import (
    register_secrets,
    log,
    require_settings,
    extract_secrets,
)
from landfall.sources.slices import Slices, even_slices

DEFAULT_CONNECTIONS = 8

# MySQL's connector ignores the fetch size and buffers the entire result set unless cursor fetching is enabled.
_MYSQL_OPTIONS = {"driver": "com.mysql.cj.jdbc.Driver", "useCursorFetch": "true"}


def _is_integral(data_type: DataType) -> bool:
    return isinstance(data_type, IntegralType) or (
        isinstance(data_type, DecimalType) and data_type.scale == 0
    )


@dataclass(frozen=True)
class JdbcDatabase:
    """A live database, read over JDBC with predicate pushdown and column pruning.

    :param options: additional options for Spark's JDBC source. These override the defaults.
    :param connections: the number of slices to use when a table is read without explicit slices.
    """

    url: str = field(repr=False)
    user: str
    password: str = field(repr=False)
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = DEFAULT_CONNECTIONS

    def __post_init__(self):
        require_settings(url=self.url, user=self.user, password=self.password)
        register_secrets(self.password, *extract_secrets(self.url, self.options))

    def connection_options(self) -> dict[str, str]:
        dialect_options = _MYSQL_OPTIONS if self.url.startswith("jdbc:mysql:") else {}
        return {
            "fetchsize": "10000",
            **dialect_options,
            **self.options,
            "user": self.user,
            "password": self.password,
        }

    def read(
        self, spark: SparkSession, table: str, slices: Slices | None = None
    ) -> DataFrame:
        """Read a full table with its source schema, using one connection per slice.

        Defaults to equal-width slices on the table's integer primary key, or a single slice if there is no such key.
        Each slice runs in its own transaction, so slice on an immutable column if the table has concurrent writes.
        """
        require_settings(table=table)
        slices = slices or self._key_slices(spark, table)
        return self._scan(
            spark,
            table,
            slices and slices.conditions(self._quoted(spark, slices.column)),
        )

    def read_labelled(
        self, spark: SparkSession, table: str, slices: Slices
    ) -> DataFrame:
        """Like `read`, but add a `slice_no` column for checking skew across slices."""
        return self.read(spark, table, slices).withColumn(
            "slice_no", spark_partition_id()
        )

    def value_range(self, spark: SparkSession, table: str, col_name: str) -> tuple:
        """Return a column's minimum and maximum, computed in the database."""
        quoted_column = self._quoted(spark, col_name)
        bounds_query = f"(SELECT MIN({quoted_column}) AS lowest, MAX({quoted_column}) AS highest FROM {table}) extremes"
        return tuple(self._scan(spark, bounds_query).first())

    def _scan(
        self, spark: SparkSession, table: str, predicates: list[str] | None = None
    ) -> DataFrame:
        return spark.read.jdbc(
            self.url, table, predicates=predicates, properties=self.connection_options()
        )

    def _key_slices(self, spark: SparkSession, table: str) -> Slices | None:
        schema = self._scan(spark, table).schema
        is_query = table.lstrip().startswith("(")
        key = None if is_query else self._leading_key_column(spark, table)
        if key not in schema.names or not _is_integral(schema[key].dataType):
            log.warning(
                "%s has no integer primary key, so it is read over a single connection",
                table,
            )
            return None
        bounds = (
            bound if bound is None else int(bound)
            for bound in self.value_range(spark, table, key)
        )
        return even_slices(key, self.connections, *bounds)

    def _leading_key_column(self, spark: SparkSession, table: str) -> str | None:
        """Look up the first primary key column in the JDBC metadata, since Spark does not expose primary keys."""
        properties = spark._jvm.java.util.Properties()
        properties.putAll(self.connection_options())
        with closing(
            spark._jvm.java.sql.DriverManager.getConnection(self.url, properties)
        ) as connection:
            metadata = (
                connection.createStatement()
                .executeQuery(f"SELECT * FROM {table} WHERE 1 = 0")
                .getMetaData()
            )
            table_identifier = (
                metadata.getCatalogName(1) or None,
                metadata.getSchemaName(1) or None,
                metadata.getTableName(1),
            )
            primary_keys = connection.getMetaData().getPrimaryKeys(*table_identifier)
            while primary_keys.next():
                if primary_keys.getInt("KEY_SEQ") == 1:
                    return primary_keys.getString("COLUMN_NAME")
        return None

    def _quoted(self, spark: SparkSession, identifier: str) -> str:
        return (
            getattr(spark._jvm, "org.apache.spark.sql.jdbc.JdbcDialects")
            .get(self.url)
            .quoteIdentifier(identifier)
        )


@dataclass(frozen=True)
class ExportedDatabase:
    """A directory with one Parquet dataset per table, named ``<table>.parquet``."""

    folder: str

    def __post_init__(self):
        require_settings(folder=self.folder)

    def read(
        self, spark: SparkSession, table: str, slices: Slices | None = None
    ) -> DataFrame:
        """Read a full table. `slices` is ignored because Parquet files are already read in parallel."""
        require_settings(table=table)
        return spark.read.parquet(storage.join(self.folder, f"{table}.parquet"))

    def read_labelled(
        self, spark: SparkSession, table: str, slices: Slices
    ) -> DataFrame:
        """Like `read`, but add a `slice_no` column. All slices are read in a single scan."""
        return self.read(spark, table).withColumn("slice_no", slices.number())

    def value_range(self, spark: SparkSession, table: str, col_name: str) -> tuple:
        """Return a column's minimum and maximum."""
        return tuple(
            self.read(spark, table)
            .agg(F.min(column(col_name)), F.max(column(col_name)))
            .first()
        )


Database = JdbcDatabase | ExportedDatabase


def open_database(
    address: str,
    user: str | None = None,
    password: str | None = None,
    options: Mapping[str, str] | None = None,
    connections: int = DEFAULT_CONNECTIONS,
) -> Database:
    """Return a `JdbcDatabase` for a ``jdbc:`` URL, or an `ExportedDatabase` for a directory."""
    require_settings(address=address)
    if address.startswith("jdbc:"):
        return JdbcDatabase(address, user, password, options or {}, connections)
    return ExportedDatabase(address)
