"""Jobs that ingest relational tables and maintain tables derived from their snapshots."""

import datetime as dt
from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from landfall.functions.columns import column
from landfall.operators.profiling import compare_columns, null_counts
from landfall.operators.snapshots import merge_snapshot, version_history
from landfall.operators.union import union_by_name
from landfall.runtime import storage
from landfall.runtime.frames import run_concurrently
from landfall.runtime.reporting import job, require_settings
from landfall.sinks.dated import DatedDataset, RunDate, run_date_text
from landfall.sinks.files import JSON_LINES_MICROS, JSON_LINES, Layout
from landfall.sinks.incremental import IncrementalDataset
from landfall.sinks.stored_table import StoredTable
from landfall.sources.slices import Slices, even_slices
from landfall.sources.tables import DEFAULT_CONNECTIONS, Database


@job
def snapshot_table(
    spark: SparkSession,
    database: Database,
    table: str,
    target: str,
    run_date: RunDate,
    layout: Layout = JSON_LINES,
    slices: Slices | None = None,
) -> DataFrame:
    """Write a full snapshot of a table for `run_date` and read it back."""
    require_settings(table=table, target=target)
    storage.require_reachable(spark, target=target)
    dataset = DatedDataset(spark, target)
    dataset.write(database.read(spark, table, slices), run_date, layout)
    return dataset.read(run_date)


@job
def snapshot_database(
    spark: SparkSession,
    database: Database,
    tables: Sequence[str],
    target: str,
    run_date: RunDate,
    layout: Layout = JSON_LINES,
    slices: Mapping[str, Slices] | None = None,
) -> DataFrame:
    """Snapshot each table to ``<target>/<table>``, and return row and null counts for each output column."""
    require_settings(tables=tables, target=target)
    storage.require_reachable(spark, target=target)

    def snapshot_and_profile(table: str) -> DataFrame:
        table_path = storage.join(target, storage.folder_name(table))
        landed_df = snapshot_table(
            spark,
            database,
            table,
            table_path,
            run_date,
            layout,
            (slices or {}).get(table),
        )
        return null_counts(landed_df.drop("run_date")).select(
            lit(table).alias("table_name"), "*"
        )

    reports = run_concurrently(
        spark, {table: partial(snapshot_and_profile, table) for table in tables}
    )
    return union_by_name(*reports.values()).withColumn(
        "run_date", lit(run_date_text(run_date))
    )


@job
def load_new_rows(
    spark: SparkSession,
    rows: DataFrame,
    key: str,
    target: str,
    run_date: RunDate,
    layout: Layout = JSON_LINES_MICROS,
) -> IncrementalDataset:
    """Append rows whose auto-increment `key` exceeds the high-water mark.

    The predicate is pushed down, so a database returns only new rows. Updates and deletes are not captured.
    """
    require_settings(key=key, target=target)
    storage.require_reachable(spark, target=target)
    dataset = IncrementalDataset(spark, target, layout)
    high_water_mark = dataset.mark

    def get_max_key(landed_df: DataFrame) -> int | None:
        max_key = landed_df.agg(F.max(column(key))).first()[0]
        return high_water_mark if max_key is None else int(max_key)

    dataset.append(
        rows if high_water_mark is None else rows.filter(column(key) > high_water_mark),
        run_date,
        get_max_key,
    )
    return dataset


@job
def load_table_increment(
    spark: SparkSession,
    database: Database,
    table: str,
    key: str,
    target: str,
    run_date: RunDate,
    connections: int = DEFAULT_CONNECTIONS,
) -> IncrementalDataset:
    """Run `load_new_rows` on a database table, partitioning keys above the high-water mark across connections."""
    require_settings(table=table, key=key, target=target)
    storage.require_reachable(spark, target=target)
    high_water_mark = IncrementalDataset(spark, target).mark
    lower_bound, upper_bound = database.value_range(spark, table, key)
    if high_water_mark is not None and upper_bound is not None:
        lower_bound = min(high_water_mark, upper_bound)
    source_df = database.read(
        spark, table, even_slices(key, connections, lower_bound, upper_bound)
    )
    return load_new_rows(spark, source_df, key, target, run_date)


@job
def upsert_snapshots(
    spark: SparkSession, snapshots: Mapping[dt.date, DataFrame], key: str, target: str
) -> StoredTable:
    """Merge snapshots into a current-state table in date order, resuming after the last merged date."""
    require_settings(key=key, target=target)
    storage.require_reachable(spark, target=target)
    table = StoredTable(spark, target)
    for day in sorted(snapshots):
        if table.mark is None or day.isoformat() > table.mark:
            current_df = None if table.mark is None else table.read()
            table.replace(
                merge_snapshot(current_df, snapshots[day], key, day),
                mark=day.isoformat(),
            )
    return table


@job
def write_history(
    spark: SparkSession,
    snapshots: DataFrame,
    key: str,
    date_column: str,
    dates: list[dt.date],
    target: str,
) -> DataFrame:
    """Write a version history table built from all snapshots of a table, and read it back."""
    require_settings(key=key, target=target)
    storage.require_reachable(spark, target=target)
    table = StoredTable(spark, target)
    table.replace(version_history(snapshots, key, date_column, dates))
    return table.read()


@job
def reconcile_snapshot(
    spark: SparkSession, database: Database, table: str, target: str, run_date: RunDate
) -> DataFrame:
    """Compare a landed snapshot with its source table, column by column."""
    return compare_columns(
        database.read(spark, table), DatedDataset(spark, target).read(run_date)
    )
