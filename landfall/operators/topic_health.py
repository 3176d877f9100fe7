"""Topic health checks: offset gaps, landing discrepancies and payload schema drift."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    count,
    current_timestamp,
    explode,
    expr,
    lag,
    lit,
    max_by,
    min_by,
    struct,
    when,
)
from pyspark.sql.types import StructType

from landfall.functions.json_tree import parse_json_shape, extract_json_shape
from landfall.schemas import POSITION_COLUMNS

OFFSETS_PER_BLOCK = 2**16


def _offset_block(offsets_per_block: int) -> Column:
    return call_function("div", col("msg_offset"), lit(offsets_per_block)).alias(
        "block"
    )


def offset_gaps(
    messages: DataFrame, offsets_per_block: int = OFFSETS_PER_BLOCK
) -> DataFrame:
    """Find ranges of missing offsets, with the timestamps of the messages before and after each gap.

    One partition can hold much of a topic, so it is never sorted as a whole. Gaps are detected within fixed-size
    offset blocks, and between blocks using only the first and last message of each.
    """
    offsets = messages.select(
        "msg_partition", _offset_block(offsets_per_block), "msg_offset", "msg_ts"
    )

    block_window = Window.partitionBy("msg_partition", "block").orderBy("msg_offset")
    within_block_pairs = offsets.select(
        "msg_partition",
        lag("msg_offset").over(block_window).alias("before"),
        lag("msg_ts").over(block_window).alias("ts_before"),
        col("msg_offset").alias("after"),
        col("msg_ts").alias("ts_after"),
    )

    block_bounds = offsets.groupBy("msg_partition", "block").agg(
        F.min("msg_offset").alias("after"),
        min_by("msg_ts", "msg_offset").alias("ts_after"),
        F.max("msg_offset").alias("last"),
        max_by("msg_ts", "msg_offset").alias("last_ts"),
    )
    partition_window = Window.partitionBy("msg_partition").orderBy("block")
    cross_block_pairs = block_bounds.select(
        "msg_partition",
        lag("last").over(partition_window).alias("before"),
        lag("last_ts").over(partition_window).alias("ts_before"),
        "after",
        "ts_after",
    )

    missing_count = col("after") - col("before") - 1
    gaps = within_block_pairs.unionByName(cross_block_pairs).filter(missing_count > 0)
    return gaps.select(
        "msg_partition",
        (col("before") + 1).alias("first_missing"),
        (col("after") - 1).alias("last_missing"),
        missing_count.alias("missing"),
        "ts_before",
        "ts_after",
    )


def find_landing_discrepancies(
    messages: DataFrame, landed: DataFrame, offsets_per_block: int = OFFSETS_PER_BLOCK
) -> DataFrame:
    """Find messages that are ``missing`` from the landed rows or duplicated (``repeated``) in them.

    Returns one row per partition, `problem` and offset block, with the offset range to replay or deduplicate.
    Landed rows that have since expired from the topic are reported only if they are duplicated.
    """
    combined = messages.select(*POSITION_COLUMNS, lit(0).alias("copy")).union(
        landed.select(*POSITION_COLUMNS, lit(1))
    )
    discrepancies = (
        combined.groupBy(*POSITION_COLUMNS)
        .agg(F.sum("copy").alias("copies"))
        .filter(col("copies") != 1)
    )
    problem = when(col("copies") == 0, "missing").otherwise("repeated").alias("problem")
    offset_ranges = discrepancies.groupBy(
        "msg_partition", problem, _offset_block(offsets_per_block)
    ).agg(
        F.min("msg_offset").alias("first_offset"),
        F.max("msg_offset").alias("last_offset"),
        count("*").alias("messages"),
    )
    return offset_ranges.drop("block")


def reconcile_landed_rows(readings: DataFrame, landed: DataFrame) -> DataFrame:
    """Reconcile `landed` with the topic's `readings`: one row per partition and offset, with `copies` and `action`.

    The topic is the source of truth. Expired offsets keep the values of the row with the latest `landed_at`.
    The action is the first that applies of ``added``, ``unretained``, ``corrected``, ``deduplicated`` and ``kept``.
    """
    values = struct(*readings.drop(*POSITION_COLUMNS).columns)
    source = readings.select(*POSITION_COLUMNS, values.alias("sent"))
    combined = source.unionByName(
        landed.select(*POSITION_COLUMNS, values.alias("copy"), "landed_at"),
        allowMissingColumns=True,
    )
    offset_stats = combined.groupBy(*POSITION_COLUMNS).agg(
        F.max("sent").alias("sent"),
        count("copy").alias("copies"),
        F.min("copy").alias("lowest"),
        F.max("copy").alias("highest"),
        max_by("copy", "landed_at").alias("last"),
        F.max("landed_at").alias("landed_at"),
    )
    action = (
        when(col("copies") == 0, "added")
        .when(col("sent").isNull(), "unretained")
        .when(expr("lowest <> sent OR highest <> sent"), "corrected")
        .when(col("copies") > 1, "deduplicated")
        .otherwise("kept")
    )
    landed_at = coalesce("landed_at", current_timestamp())
    reconciled = offset_stats.withColumns(
        {"values": coalesce("sent", "last"), "action": action, "landed_at": landed_at}
    )
    return reconciled.select(
        *POSITION_COLUMNS, "values.*", "copies", "action", "landed_at"
    )


def _paths(schema: StructType) -> list[str]:
    paths = []
    for field in schema:
        paths.append(field.name)
        if isinstance(field.dataType, StructType):
            paths += [
                f"{field.name}.{nested_path}" for nested_path in _paths(field.dataType)
            ]
    return paths


def profile_payload_fields(messages: DataFrame, schema: StructType) -> DataFrame:
    """Profile each observed path and JSON type: message count, first and last seen, and whether `schema` has the path."""
    message_shapes = messages.select(
        extract_json_shape(col("msg_value").cast("string"), enter_arrays=False).alias(
            "shape"
        ),
        "msg_ts",
    )
    shape_stats = message_shapes.groupBy("shape").agg(
        count("*").alias("messages"),
        F.min("msg_ts").alias("first_seen"),
        F.max("msg_ts").alias("last_seen"),
    )
    fields = shape_stats.select(
        "*", explode(parse_json_shape(col("shape"))).alias("path", "kinds")
    )
    by_path_and_type = fields.withColumn("json_type", explode("kinds")).groupBy(
        "path", "json_type"
    )
    return by_path_and_type.agg(
        F.sum("messages").alias("messages"),
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
        col("path").isin(_paths(schema)).alias("declared"),
    )
