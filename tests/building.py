"""Helpers for building small test inputs and collecting results as plain Python values."""

import datetime as dt
import json
import uuid
from collections.abc import Iterable
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import assert_true, spark_partition_id
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from landfall.runtime.storage import SUPERSEDED
from landfall.schemas import MESSAGE_SCHEMA
from landfall.sources.topics import FileTopic

START = dt.datetime(2025, 3, 1, tzinfo=dt.timezone.utc)


def hours_after_start(hours: float) -> dt.datetime:
    """Return the timestamp the given number of hours after `START`."""
    return START + dt.timedelta(hours=hours)


def arrow_table(schema: str | StructType, records: Iterable[tuple]) -> pa.Table:
    arrow_schema = to_arrow_schema(
        StructType.fromDDL(schema) if isinstance(schema, str) else schema
    )
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in records], arrow_schema
    )


def table(
    spark: SparkSession, schema: str | StructType, records: Iterable[tuple]
) -> DataFrame:
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(arrow_table(schema, records), schema)


def export_table(
    folder: Path, name: str, schema: str | StructType, records: Iterable[tuple]
) -> str:
    """Write records to ``<folder>/<name>.parquet`` and return the folder path."""
    pq.write_table(arrow_table(schema, records), folder / f"{name}.parquet")
    return str(folder)


def export_documents(folder: Path, name: str, documents: Iterable) -> str:
    texts = (
        document if isinstance(document, str) else json.dumps(document)
        for document in documents
    )
    return export_table(
        folder,
        name,
        "object_id string, doc string",
        [(f"id{n}", text) for n, text in enumerate(texts)],
    )


def make_message(
    offset: int, payload, hours: float = 0, partition: int = 0, key: bytes | None = None
) -> tuple:
    """Build a row matching `MESSAGE_SCHEMA`. The payload may be a dict, str, bytes or None."""
    text = json.dumps(payload) if isinstance(payload, dict) else payload
    return (
        "sensors",
        partition,
        offset,
        key,
        text.encode() if isinstance(text, str) else text,
        hours_after_start(hours),
        0,
    )


def messages(spark: SparkSession, records: Iterable[tuple]) -> DataFrame:
    return table(spark, MESSAGE_SCHEMA, records)


def send_messages(folder: Path, records: Iterable[tuple] | pa.Table = ()) -> FileTopic:
    """Append messages as one Parquet file to the file-backed topic in `folder`, and return the topic."""
    topic = FileTopic(str(folder), "sensors")
    Path(topic.path).mkdir(parents=True, exist_ok=True)
    batch = (
        records
        if isinstance(records, pa.Table)
        else arrow_table(MESSAGE_SCHEMA, records)
    )
    if batch.num_rows:
        staging_path = folder / f"{uuid.uuid4().hex}.parquet"
        pq.write_table(batch, staging_path)
        staging_path.rename(Path(topic.path, staging_path.name))
    return topic


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples, nulls first. Structs become dicts and timestamps are timezone-aware."""
    collected = (df.select(*columns) if columns else df).toArrow()

    def sort_key(value) -> tuple:
        return (
            value is not None,
            repr(value) if isinstance(value, (dict, list)) else value,
        )

    return sorted(
        zip(*(col.to_pylist() for col in collected.columns)),
        key=lambda row: list(map(sort_key, row)),
    )


def values(df: DataFrame, column: str) -> list:
    return [value for (value,) in rows(df, column)]


def evaluate(
    spark: SparkSession, column_fn, inputs: list, input_type: str = "string"
) -> list:
    """Apply a column function to each input and return the results in input order."""
    input_df = table(spark, f"n int, input {input_type}", enumerate(inputs))
    return [value for _, value in rows(input_df.select("n", column_fn(F.col("input"))))]


def inject_failure(df: DataFrame, condition: Column) -> DataFrame:
    """Return a DataFrame that fails during execution when it reaches a row matching `condition`."""
    return df.repartition(2).where(
        assert_true(~condition | (spark_partition_id() < 0)).isNull()
    )


def data_files(folder: str | Path) -> list[Path]:
    """List the data files visible to readers, excluding those superseded by a rerun."""
    return sorted(
        path
        for path in Path(folder).rglob("part-*")
        if SUPERSEDED not in path.relative_to(folder).parts
    )


def json_lines(folder: str | Path) -> list[dict]:
    return [
        json.loads(line)
        for path in data_files(folder)
        for line in path.read_bytes().splitlines()
    ]


def executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
