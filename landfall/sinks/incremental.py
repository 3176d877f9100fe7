"""Datasets loaded incrementally from a saved high-water mark."""

from collections.abc import Callable
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import IntegerType, StructField, StructType

from landfall.operators.union import merge_schemas
from landfall.runtime import storage
from landfall.sinks.dated import RUN_DATE_FIELD, RunDate, run_date_text
from landfall.sinks.files import (
    JSON_LINES_MICROS,
    Layout,
    partitioned_writer,
    read_files,
)
from landfall.sinks.journal import CommitLog

_RUN_NO_FIELD = StructField("run_no", IntegerType())


class IncrementalDataset:
    """Data under ``<path>/run_no=N/run_date=yyyyMMdd``, with the high-water mark that the next run resumes from.

    A run is committed only once its high-water mark is saved. Until then its run number is reused, so retrying
    a failed run, even on a later date, overwrites its partial output.
    """

    def __init__(
        self, spark: SparkSession, path: str, layout: Layout = JSON_LINES_MICROS
    ):
        self.spark = spark
        self.path = str(path)
        self._layout = layout
        self._journal = CommitLog(spark, self.path)

    @property
    def mark(self) -> Any:
        """The high-water mark of the last committed run, or None before the first commit."""
        return self._journal.latest and self._journal.latest["mark"]

    def append(
        self, df: DataFrame, run_date: RunDate, compute_mark: Callable[[DataFrame], Any]
    ) -> int:
        """Write one run, commit the result of `compute_mark` on the written rows, and return the run number."""
        last_commit = self._journal.latest
        file_format = self._layout.format
        if last_commit and last_commit["format"] != file_format:
            raise ValueError(
                f"{self.path} holds {last_commit['format']} files, not {file_format}"
            )
        run_no = self._journal.length + 1
        run_path = storage.join(self.path, f"{_RUN_NO_FIELD.name}={run_no}")
        output_df = df.withColumn(RUN_DATE_FIELD.name, lit(run_date_text(run_date)))
        with storage.replacing(self.spark, run_path) as output_path:
            partitioned_writer(output_df, self._layout, RUN_DATE_FIELD.name).save(
                output_path
            )
        mark = compute_mark(
            read_files(self.spark, [run_path], file_format, df.schema, [RUN_DATE_FIELD])
        )
        schema = (
            merge_schemas([StructType.fromJson(last_commit["schema"]), df.schema])
            if last_commit
            else df.schema
        )
        self._journal.append(
            {"mark": mark, "format": file_format, "schema": schema.jsonValue()}
        )
        return run_no

    def read(self) -> DataFrame:
        """Read all committed runs, including the `run_no` and `run_date` partition columns."""
        last_commit = self._journal.latest
        if last_commit is None:
            raise FileNotFoundError(f"no finished run in {self.path}")
        schema = StructType.fromJson(last_commit["schema"])
        df = read_files(
            self.spark,
            [self.path],
            last_commit["format"],
            schema,
            [_RUN_NO_FIELD, RUN_DATE_FIELD],
        )
        return df.filter(col(_RUN_NO_FIELD.name) <= self._journal.length)
