"""Datasets stored as one full snapshot per run date."""

import datetime as dt
import re
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import groupby

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import date_format, lit
from pyspark.sql.types import StringType, StructField, StructType

from landfall.functions.columns import column
from landfall.operators.union import union_by_name
from landfall.runtime import storage
from landfall.runtime.frames import collect_control_rows, create_empty_dataframe
from landfall.sinks.files import (
    JSON_LINES,
    Layout,
    partitioned_writer,
    read_files,
    write_files,
)

RunDate = dt.date | str

RUN_DATE_FIELD = StructField("run_date", StringType())
_MANIFEST_FILE = "_snapshot.json"


def run_date_text(run_date: RunDate) -> str:
    """Format a run date as yyyyMMdd. Other string formats are rejected because the value becomes part of a path."""
    if not isinstance(run_date, str):
        return f"{run_date.year:04}{run_date.month:02}{run_date.day:02}"
    if not re.fullmatch(r"[0-9]{8}", run_date):
        raise ValueError(f"a run date is written as yyyyMMdd, not {run_date!r}")
    return run_date_text(dt.date.fromisoformat(run_date))


def run_date_path(root: str, run_date: RunDate) -> str:
    return storage.join(root, f"run_date={run_date_text(run_date)}")


@dataclass(frozen=True)
class Snapshot:
    """Metadata for the snapshot of one run date."""

    path: str
    run_date: str
    format: str
    schema: StructType
    rows: int

    @property
    def day(self) -> dt.date:
        return dt.date.fromisoformat(self.run_date)


class DatedDataset:
    """Snapshots under ``<path>/run_date=yyyyMMdd``. A rerun overwrites only its own partition.

    A snapshot is committed by writing a manifest with its format, schema and row count. Readers skip partitions
    without one, and use the schema to restore the data types and all-null columns that JSON does not preserve.

    :param schema: the schema of the empty DataFrame returned when no snapshot matches a read.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType | None = None
    ):
        self.spark = spark
        self.path = str(path)
        self._schema = schema or StructType()

    def write(
        self, df: DataFrame, run_date: RunDate, layout: Layout = JSON_LINES
    ) -> Snapshot:
        """Overwrite the snapshot for `run_date`, even if `df` is empty. A failed write leaves it unchanged."""
        with storage.replacing(
            self.spark, run_date_path(self.path, run_date)
        ) as output_path:
            self._finish(
                output_path, layout, df.schema, write_files(df, output_path, layout)
            )
        return self.snapshot(run_date)

    def write_many(
        self, df: DataFrame, date_column: str, layout: Layout = JSON_LINES
    ) -> None:
        """Write a snapshot for each date in `date_column`. All new partitions are created in a single write."""
        row_counts = dict(
            collect_control_rows(df.groupBy(date_column).count(), "run dates")
        )
        if None in row_counts:
            raise ValueError(f"{row_counts[None]} rows have no {date_column}")
        date_expr = column(date_column)
        existing_dates = set(self._folder_dates())
        rerun_dates = [
            run_date
            for run_date in row_counts
            if run_date_text(run_date) in existing_dates
        ]
        new_df = df.filter(~date_expr.isin(rerun_dates)).withColumn(
            date_column, date_format(date_expr, "yyyyMMdd")
        )
        partitioned_writer(
            new_df.withColumnRenamed(date_column, RUN_DATE_FIELD.name),
            layout,
            RUN_DATE_FIELD.name,
        ).save(self.path)
        for run_date, row_count in row_counts.items():
            if run_date in rerun_dates:
                self.write(
                    df.filter(date_expr == run_date).drop(date_column), run_date, layout
                )
            else:
                self._finish(
                    run_date_path(self.path, run_date),
                    layout,
                    df.drop(date_column).schema,
                    row_count,
                )

    def snapshot(self, run_date: RunDate) -> Snapshot | None:
        """Return the committed snapshot for `run_date`, or None if there is none."""
        partition_path = run_date_path(self.path, run_date)
        manifest = storage.read_json(
            self.spark, storage.join(partition_path, _MANIFEST_FILE)
        )
        if manifest is None:
            return None
        schema = StructType.fromJson(manifest["schema"])
        return Snapshot(
            partition_path,
            run_date_text(run_date),
            manifest["format"],
            schema,
            manifest["rows"],
        )

    def snapshots(self) -> list[Snapshot]:
        """List all committed snapshots, oldest first, without reading data files."""
        return list(filter(None, map(self.snapshot, self._folder_dates())))

    def read(self, run_date: RunDate) -> DataFrame:
        """Read the snapshot for one date, with `run_date` as a string column."""
        snapshot = self.snapshot(run_date)
        if snapshot is None:
            raise FileNotFoundError(
                f"no finished snapshot in {run_date_path(self.path, run_date)}"
            )
        return self._read([snapshot])

    def read_each(self) -> dict[dt.date, DataFrame]:
        """Return one DataFrame per snapshot, keyed by date."""
        return {
            snapshot.day: self._read([snapshot]).drop(RUN_DATE_FIELD.name)
            for snapshot in self.snapshots()
        }

    def read_all(self) -> DataFrame:
        """Union all snapshots, allowing for schema drift. A filter on `run_date` prunes partitions."""
        return self._read(self.snapshots())

    def read_as_of(self, as_of_date: RunDate) -> DataFrame:
        """Read the latest snapshot on or before `as_of_date`, or return an empty DataFrame if there is none."""
        candidate_dates = [
            run_date
            for run_date in self._folder_dates()
            if run_date <= run_date_text(as_of_date)
        ]
        latest_snapshot = next(
            filter(None, map(self.snapshot, reversed(candidate_dates))), None
        )
        return self._read([latest_snapshot] if latest_snapshot else [])

    def _folder_dates(self) -> list[str]:
        matches = (
            re.fullmatch(r"run_date=([0-9]{8})", name)
            for name in storage.list_names(self.spark, self.path)
        )
        return [match[1] for match in matches if match]

    def _finish(
        self, path: str, layout: Layout, schema: StructType, row_count: int
    ) -> None:
        manifest = {
            "format": layout.format,
            "schema": schema.jsonValue(),
            "rows": row_count,
        }
        storage.create_json(self.spark, storage.join(path, _MANIFEST_FILE), manifest)

    def _read(self, snapshots: Sequence[Snapshot]) -> DataFrame:
        if not snapshots:
            return create_empty_dataframe(
                self.spark, StructType([*self._schema, RUN_DATE_FIELD])
            )
        groups = groupby(snapshots, lambda snapshot: (snapshot.format, snapshot.schema))
        return union_by_name(*(self._scan(list(group)) for _, group in groups))

    def _scan(self, snapshots: Sequence[Snapshot]) -> DataFrame:
        file_format = snapshots[0].format
        schema = snapshots[0].schema
        if RUN_DATE_FIELD.name not in map(str.lower, schema.names):
            paths = [snapshot.path for snapshot in snapshots]
            return read_files(
                self.spark,
                paths,
                file_format,
                schema,
                [RUN_DATE_FIELD],
                basePath=self.path,
            )
        # The partition column would shadow the source's own `run_date` column.
        snapshot_dfs = (
            read_files(self.spark, [snapshot.path], file_format, schema)
            .withColumnRenamed(RUN_DATE_FIELD.name, f"source_{RUN_DATE_FIELD.name}")
            .withColumn(RUN_DATE_FIELD.name, lit(snapshot.run_date))
            for snapshot in snapshots
        )
        return union_by_name(*snapshot_dfs)
