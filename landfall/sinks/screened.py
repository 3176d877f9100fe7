"""Write validated rows to accepted and quarantined partitions."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit, when
from pyspark.sql.types import StructType

from landfall.functions.columns import column
from landfall.runtime import storage
from landfall.runtime.frames import create_empty_dataframe
from landfall.sinks.dated import RunDate, run_date_path
from landfall.sinks.files import PARQUET, Layout, partitioned_writer

_OUTCOME_COLUMN = "check_outcome"
_MANIFEST_FILE = "_screened.json"


class ScreenedOutput:
    """The ``check_outcome=accepted`` and ``check_outcome=quarantined`` partitions of one run date.

    A single write produces both, so the input is read and validated once, every row goes to exactly one partition,
    and a rerun replaces both or neither. In Parquet, each partition also has the other's columns, filled with nulls.
    """

    def __init__(self, spark: SparkSession, root: str, run_date: RunDate):
        self.spark = spark
        self.path = run_date_path(root, run_date)

    def write(
        self,
        df: DataFrame,
        passed: Column,
        accepted_columns: Sequence[str],
        quarantined_columns: Sequence[str],
        layout: Layout = PARQUET,
        partition_column: str | None = None,
    ) -> "ScreenedOutput":
        """Write rows where `passed` is true as accepted and the rest as quarantined, each with their own columns.

        `partition_column` adds a second partition level, rebalanced to avoid small files. Adaptive query execution
        splits skewed partitions across tasks.
        """
        passed = coalesce(passed, lit(False))
        exprs = {name: when(passed, column(name)) for name in accepted_columns}
        for name in quarantined_columns:
            exprs[name] = column(name) if name in exprs else when(~passed, column(name))
        exprs[_OUTCOME_COLUMN] = when(passed, "accepted").otherwise("quarantined")
        output_df = df.select(*[expr.alias(name) for name, expr in exprs.items()])
        partition_columns = [_OUTCOME_COLUMN]
        if partition_column:
            partition_columns.append(partition_column)
            output_df = output_df.hint("rebalance", *partition_columns)
        manifest = {
            "format": layout.format,
            "accepted": StructType(
                [df.schema[name] for name in accepted_columns]
            ).jsonValue(),
            "quarantined": StructType(
                [df.schema[name] for name in quarantined_columns]
            ).jsonValue(),
        }
        with storage.replacing(self.spark, self.path) as output_path:
            partitioned_writer(output_df, layout, *partition_columns).save(output_path)
            storage.create_json(
                self.spark, storage.join(output_path, _MANIFEST_FILE), manifest
            )
        return self

    def accepted(self) -> DataFrame:
        return self._read("accepted")

    def quarantined(self) -> DataFrame:
        return self._read("quarantined")

    def _read(self, outcome: str) -> DataFrame:
        manifest = storage.read_json(
            self.spark, storage.join(self.path, _MANIFEST_FILE)
        )
        if manifest is None:
            raise FileNotFoundError(f"no finished output in {self.path}")
        schema = StructType.fromJson(manifest[outcome])
        partition_path = storage.join(self.path, f"{_OUTCOME_COLUMN}={outcome}")
        if not storage.exists(self.spark, partition_path):
            return create_empty_dataframe(self.spark, schema)
        return (
            self.spark.read.schema(schema)
            .format(manifest["format"])
            .load(partition_path)
            .select(*map(column, schema.names))
        )
