"""Checkpointed Structured Streaming sinks."""

import uuid
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from landfall.functions.columns import column
from landfall.operators.union import merge_schemas
from landfall.runtime import storage
from landfall.sinks.files import JSON_LINES_MICROS, Layout
from landfall.sinks.journal import CommitLog
from landfall.sinks.stored_table import StoredTable

# Keyword arguments for `DataStreamWriter.trigger`. With None, a micro-batch starts as soon as data is available.
Trigger = Mapping[str, object] | None

AVAILABLE_NOW: Trigger = {"availableNow": True}


def every(seconds: int) -> Trigger:
    return {"processingTime": f"{seconds} seconds"}


def stream_writer(
    df: DataFrame, checkpoint: str, trigger: Trigger = None
) -> DataStreamWriter:
    writer = df.writeStream.option("checkpointLocation", str(checkpoint))
    return writer.trigger(**trigger) if trigger else writer


def read_query_id(spark: SparkSession, checkpoint: str) -> str:
    """Read the query ID from a started stream's checkpoint. The ID is stable across restarts."""
    return storage.read_json(spark, storage.join(checkpoint, "metadata"))["id"]


def stream_to_files(
    df: DataFrame,
    path: str,
    checkpoint: str,
    layout: Layout = JSON_LINES_MICROS,
    partition_by: Sequence[str] = (),
    trigger: Trigger = None,
) -> StreamingQuery:
    """Append a stream to a directory, with exactly-once semantics when read by `read_stream_output` or Spark.

    Spark stores its metadata log of committed batches in `path`, so an output path must always be used with
    the same checkpoint. Use `partition_by` to split the output by date.
    """
    layout.require_plain()
    _register_output(df, path, checkpoint, layout)
    writer = (
        stream_writer(df, checkpoint, trigger)
        .format(layout.format)
        .options(**layout.options)
    )
    return (writer.partitionBy(*partition_by) if partition_by else writer).start(
        str(path)
    )


def _register_output(df: DataFrame, path: str, checkpoint: str, layout: Layout) -> None:
    """Record the output schema for readers, and reject a mismatched output and checkpoint to prevent data loss.

    With a new checkpoint, Spark treats the first batches as already committed to the output and skips them.
    With a new output, the metadata log is missing its earlier batches and Spark cannot read it.
    """
    spark = df.sparkSession
    commit_log = CommitLog(spark, path)
    last_commit = commit_log.latest
    pairing_id = storage.read_or_create_json(
        spark, storage.join(checkpoint, "pairing.json"), lambda: uuid.uuid4().hex
    )
    if not last_commit and storage.exists(spark, storage.join(checkpoint, "metadata")):
        raise ValueError(
            f"the checkpoint {checkpoint} belongs to another output than {path}"
        )
    if last_commit and last_commit["pairing"] != pairing_id:
        raise ValueError(
            f"the output {path} belongs to another checkpoint than {checkpoint}"
        )
    if last_commit and last_commit["format"] != layout.format:
        raise ValueError(
            f"{path} holds {last_commit['format']} files, not {layout.format}"
        )
    schemas = (
        [StructType.fromJson(last_commit["schema"]), df.schema]
        if last_commit
        else [df.schema]
    )
    entry = {
        "pairing": pairing_id,
        "format": layout.format,
        "schema": merge_schemas(schemas).jsonValue(),
    }
    if entry != last_commit:
        commit_log.append(entry)


def read_stream_output(spark: SparkSession, path: str) -> DataFrame:
    """Read the micro-batches committed by `stream_to_files`."""
    last_commit = CommitLog(spark, path).latest
    if last_commit is None:
        raise FileNotFoundError(f"no stream has written to {path}")
    schema = StructType.fromJson(last_commit["schema"])
    return (
        spark.read.schema(schema)
        .format(last_commit["format"])
        .load(str(path))
        .select(*map(column, schema.names))
    )


def stream_to_table(
    df: DataFrame,
    table: StoredTable,
    merge: Callable[[DataFrame, dict], None],
    checkpoint: str,
    trigger: Trigger = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Merge each micro-batch into a stored table exactly once.

    ``merge(batch_df, mark)`` must commit `mark` with the new table version. The mark is used to detect and skip
    batches that Spark replays after a failure.
    """

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        mark = {"query": read_query_id(table.spark, checkpoint), "batch": batch_id}
        if table.mark and table.mark["query"] != mark["query"]:
            raise ValueError(
                f"the table {table.path} belongs to another checkpoint than {checkpoint}"
            )
        if not table.mark or table.mark["batch"] < batch_id:
            merge(batch_df, mark)
        else:
            # Force evaluation: a stateful query commits its state only when the batch is computed.
            batch_df.write.format("noop").mode("append").save()

    return (
        stream_writer(df, checkpoint, trigger)
        .outputMode(output_mode)
        .foreachBatch(merge_batch)
        .start()
    )
