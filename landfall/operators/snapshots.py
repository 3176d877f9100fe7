"""Change feeds, current state and history derived from full snapshots of a table with a unique, non-null key.

All comparisons are exact and null-safe: case and whitespace matter, and null equals null but not an empty string.
"""

import datetime as dt

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    first,
    lag,
    lit,
    max_by,
    struct,
    when,
)

from landfall.functions.columns import column
from landfall.operators.union import conform_to_schema, merge_schemas
from landfall.runtime.frames import join_control_table

_TRACKING_COLUMNS = ("first_seen", "last_seen", "deleted")


def _pack_values(
    df: DataFrame, key: str, struct_name: str, *passthrough_columns: str
) -> DataFrame:
    """Pack all columns except the key and `passthrough_columns` into a single struct."""
    values = [
        column(name)
        for name in df.columns
        if name != key and name not in passthrough_columns
    ]
    return df.select(
        column(key), struct(*values).alias(struct_name), *passthrough_columns
    )


def diff_snapshots(previous: DataFrame, current: DataFrame, key: str) -> DataFrame:
    """Compute the change feed between two snapshots, with one row per changed key.

    `change` is ``insert``, ``update`` or ``delete``. Rows carry the current values, or the previous values for
    a delete. `changed_columns` lists the columns an update modified. A column missing from one side is null there.
    """
    schema = merge_schemas([current.schema, previous.schema])
    joined = _pack_values(conform_to_schema(previous, schema), key, "_old").join(
        _pack_values(conform_to_schema(current, schema), key, "_new"), key, "full"
    )
    old, new = col("_old"), col("_new")
    changed_columns = [
        when(~old[name].eqNullSafe(new[name]), name)
        for name in schema.names
        if name != key
    ]
    changes = joined.filter(~old.eqNullSafe(new)).select(
        column(key),
        coalesce(new, old).alias("_row"),
        when(old.isNull(), "insert")
        .when(new.isNull(), "delete")
        .otherwise("update")
        .alias("change"),
        when(old.isNotNull() & new.isNotNull(), concat_ws(",", *changed_columns)).alias(
            "changed_columns"
        ),
    )
    return changes.select(column(key), "_row.*", "change", "changed_columns")


def apply_changes(previous: DataFrame, changes: DataFrame, key: str) -> DataFrame:
    """Apply a change feed to a snapshot to produce the next one. This is the inverse of `diff_snapshots`."""
    upserts = changes.filter(col("change") != "delete").drop(
        "change", "changed_columns"
    )
    unchanged = previous.join(changes.select(column(key)), key, "left_anti")
    return conform_to_schema(unchanged, upserts.schema).union(upserts)


def merge_snapshot(
    state: DataFrame | None, snapshot: DataFrame, key: str, snapshot_date: dt.date
) -> DataFrame:
    """Upsert a snapshot into the current state, keeping every key ever seen with its latest values.

    `first_seen` and `last_seen` are snapshot dates. `deleted` is a soft-delete flag for keys absent from this snapshot.
    """
    date_literal = lit(snapshot_date)
    incoming = snapshot.withColumns(
        {"first_seen": date_literal, "last_seen": date_literal, "deleted": lit(False)}
    )
    if state is None:
        return incoming
    schema = merge_schemas([state.schema, incoming.schema])
    joined = _pack_values(
        conform_to_schema(state, schema), key, "_old", *_TRACKING_COLUMNS
    ).join(
        _pack_values(
            conform_to_schema(incoming, schema).drop(*_TRACKING_COLUMNS), key, "_new"
        ),
        key,
        "full",
    )
    in_snapshot = col("_new").isNotNull()
    merged = joined.select(
        column(key),
        coalesce("_new", "_old").alias("_row"),
        coalesce("first_seen", date_literal).alias("first_seen"),
        when(in_snapshot, date_literal).otherwise(col("last_seen")).alias("last_seen"),
        (~in_snapshot).alias("deleted"),
    )
    return merged.select(column(key), "_row.*", *_TRACKING_COLUMNS)


def version_history(
    snapshots: DataFrame, key: str, date_column: str, dates: list[dt.date]
) -> DataFrame:
    """Build an SCD Type 2 history, with one row per run of consecutive snapshots in which a key is unchanged.

    `valid_from` is the version's first date. `valid_to` is the snapshot date after its last, or null for a current
    version. A key has at most one row per date, so no window partition has more rows than `dates`.

    :param dates: all snapshot dates, including those on which the table was empty.
    """
    dates = sorted(dates)
    calendar = {
        "_day": pa.array(dates, pa.date32()),
        "_next_day": pa.array([*dates, None][1:], pa.date32()),
    }
    packed = _pack_values(
        snapshots.withColumnRenamed(date_column, "_day"), key, "_row", "_day"
    )
    joined = join_control_table(packed, "_day", "inner", **calendar)
    window = Window.partitionBy(column(key)).orderBy("_day")
    is_same_version = (lag("_next_day").over(window) == col("_day")) & (
        lag("_row").over(window) == col("_row")
    )
    numbered = joined.withColumn(
        "_starts", when(is_same_version, 0).otherwise(1)
    ).withColumn("version_no", F.sum("_starts").over(window).cast("int"))
    versions = numbered.groupBy(column(key), "version_no").agg(
        first("_row").alias("_row"),
        F.min("_day").alias("valid_from"),
        max_by("_next_day", "_day").alias("valid_to"),
    )
    return versions.select(
        column(key), "_row.*", "version_no", "valid_from", "valid_to"
    )
