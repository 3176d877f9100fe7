"""Read and write JSON array files with one record per line. Spark has no built-in writer for this format."""

import sys
from collections.abc import Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import col, from_json, lit, rtrim
from pyspark.sql.types import StringType, StructField, StructType

from landfall.operators.rows import with_column_once

# Most readers load an entire array into memory, so a task starts a new file after this many records.
RECORDS_PER_FILE = 1_000_000

# Spark's text writer always uses the .txt extension. The CSV writer accepts a custom one, and writes lines verbatim
# if its separator and quote are control characters, which never appear unescaped in JSON.
_VERBATIM_LINES = {"extension": "json", "sep": "\x01", "quote": "\x02"}
_BRACKET_LINES = 2


def write_arrays(json_df: DataFrame, path: str, one_per_task: bool) -> None:
    """Write a column of JSON objects as arrays. Each task builds its own, holding only one batch in memory."""
    max_records = sys.maxsize - _BRACKET_LINES if one_per_task else RECORDS_PER_FILE

    def format_as_arrays(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def to_record_batch(*arrays: pa.Array) -> pa.RecordBatch:
            return pa.record_batch([pa.concat_arrays(arrays)], names=["line"])

        # Buffer the last record until it is known whether a comma or a closing bracket follows it.
        last_record = pa.array([], pa.string())
        capacity = max_records
        yield to_record_batch(pa.array(["["]))
        for batch in batches:
            pending = batch.column(0).cast(pa.string())
            while len(pending):
                if capacity == 0:
                    yield to_record_batch(last_record, pa.array(["]", "["]))
                    last_record = last_record[:0]
                    capacity = max_records
                chunk_size = min(capacity, len(pending))
                records = pa.concat_arrays([last_record, pending[:chunk_size]])
                yield to_record_batch(
                    pc.binary_join_element_wise(records[:-1], ",", "")
                )
                last_record = records[-1:]
                pending = pending[chunk_size:]
                capacity = capacity - chunk_size
        yield to_record_batch(last_record, pa.array(["]"]))

    writer = json_df.mapInArrow(format_as_arrays, "line string").write.options(
        **_VERBATIM_LINES
    )
    writer.option("maxRecordsPerFile", max_records + _BRACKET_LINES).csv(path)


def write_empty_array(spark: SparkSession, path: str) -> None:
    spark.range(1, numPartitions=1).select(lit("[]")).write.mode("overwrite").options(
        **_VERBATIM_LINES
    ).csv(path)


def read_arrays(
    reader: DataFrameReader,
    paths: Sequence[str],
    schema: StructType,
    partition_fields: Sequence[StructField],
) -> DataFrame:
    """Read JSON arrays line by line so Spark can split large files across tasks, which multiline mode cannot."""
    lines_df = reader.schema(
        StructType([StructField("value", StringType()), *partition_fields])
    ).text(list(paths))
    record = from_json(rtrim("value", lit(",")), schema)
    parsed_df = with_column_once(
        lines_df.filter(col("value").startswith("{")), "record", record
    )
    return parsed_df.select("record.*", *[field.name for field in partition_fields])
