"""Data lake file layouts: JSON Lines, JSON arrays and Parquet."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructField, StructType

from landfall.functions.json_text import EXACT_WRITE_OPTIONS, WRITE_OPTIONS
from landfall.operators.rows import to_json_rows
from landfall.runtime.frames import observe_row_count
from landfall.sinks.json_arrays import read_arrays, write_arrays, write_empty_array

FORMATS = ("json", "json_array", "parquet")


@dataclass(frozen=True)
class Layout:
    """File format and write options for an output directory.

    :param format: ``json`` (one object per line), ``json_array`` (one array per file) or ``parquet``.
        JSON output omits null fields.
    :param num_files: repartition into this many files. By default each task writes its own, without a shuffle.
    :param microseconds: keep microsecond precision in JSON timestamps, which are otherwise truncated to milliseconds.
    """

    format: str = "json"
    num_files: int | None = None
    microseconds: bool = False

    def __post_init__(self):
        if self.format not in FORMATS:
            raise ValueError(
                f"format must be one of {', '.join(FORMATS)}, not {self.format!r}"
            )
        if self.num_files is not None and self.num_files < 1:
            raise ValueError("num_files must be at least 1")

    @property
    def options(self) -> dict[str, str]:
        if self.format == "parquet":
            return {}
        return EXACT_WRITE_OPTIONS if self.microseconds else WRITE_OPTIONS

    def require_plain(self) -> None:
        """Reject ``json_array`` and `num_files`, which only `write_files` supports."""
        if self.format == "json_array" or self.num_files:
            raise ValueError(
                "this output is written as JSON Lines or Parquet, without num_files"
            )


JSON_LINES = Layout("json")
SINGLE_JSON_FILE = Layout("json", num_files=1)
JSON_LINES_MICROS = Layout("json", microseconds=True)
JSON_ARRAYS = Layout("json_array")
PARQUET = Layout("parquet")


def write_files(df: DataFrame, path: str, layout: Layout = JSON_LINES) -> int:
    """Write `df` to a new directory and return the row count. To overwrite a directory, see `storage.replacing`."""
    if layout.num_files:
        # Unlike coalesce, repartition preserves the parallelism of the upstream scan and parsing.
        df = df.repartition(layout.num_files)
    df, get_row_count = observe_row_count(df)
    if layout.format != "json_array":
        df.write.format(layout.format).options(**layout.options).save(path)
        return get_row_count()
    write_arrays(
        to_json_rows(df, options=layout.options),
        path,
        one_per_task=bool(layout.num_files),
    )
    if get_row_count() == 0:
        # A source with zero partitions runs no tasks, so no array would be written.
        write_empty_array(df.sparkSession, path)
    return get_row_count()


def partitioned_writer(
    df: DataFrame, layout: Layout, *partition_columns: str
) -> DataFrameWriter:
    """Return an append-mode writer partitioned by the given columns."""
    layout.require_plain()
    return (
        df.write.mode("append")
        .partitionBy(*partition_columns)
        .format(layout.format)
        .options(**layout.options)
    )


def read_files(
    spark: SparkSession,
    paths: Sequence[str],
    file_format: str,
    schema: StructType,
    partition_fields: Sequence[StructField] = (),
    **options: str,
) -> DataFrame:
    """Read the output of `write_files`. `partition_fields` are the columns encoded in directory names."""
    reader = spark.read.options(**options)
    if file_format == "json_array":
        return read_arrays(reader, paths, schema, partition_fields)
    return (
        reader.schema(StructType([*schema, *partition_fields]))
        .format(file_format)
        .load(list(paths))
    )
