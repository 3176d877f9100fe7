"""Queries that ingest relational tables and analyse their snapshots over time."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from landfall.operators.profiling import profile_columns
from landfall.operators.snapshots import diff_snapshots
from landfall.plans.tables import (
    load_new_rows,
    reconcile_snapshot,
    snapshot_database,
    snapshot_table,
    upsert_snapshots,
    write_history,
)
from landfall.queries.exports import RUN_DATE, read_table, utc_midnight
from landfall.runtime.frames import collect_distinct_values, create_empty_dataframe
from landfall.runtime.workspace import new_workspace_path
from landfall.sinks.dated import DatedDataset
from landfall.sinks.files import JSON_LINES_MICROS, PARQUET
from landfall.sources.slices import balanced_slices, even_slices
from landfall.sources.tables import ExportedDatabase

_TEXT_COLUMNS = ("name", "email", "phone", "country")
_VALUE_COLUMNS = (*_TEXT_COLUMNS, "joined_at")
_VALUES = ", ".join(_VALUE_COLUMNS)
_BROKER = (
    "id, name, email, phone, country, make_timestamp(epoch_us(joined_at)) AS joined_at"
)


def _read_extracts_by_date(
    spark: SparkSession, data_dir: str
) -> dict[dt.date, DataFrame]:
    extracts_df = read_table(spark, data_dir, "broker_pulls")
    dates = collect_distinct_values(extracts_df, "pulled_on")
    return {
        date: extracts_df.filter(col("pulled_on") == date).drop("pulled_on")
        for date in dates
    }


def _read_latest_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    extracts_df = read_table(spark, data_dir, "broker_pulls")
    return extracts_df.filter(
        col("pulled_on") == extracts_df.agg(F.max("pulled_on")).first()[0]
    ).drop("pulled_on")


def _land_extracts(spark: SparkSession, data_dir: str) -> DatedDataset:
    extracts_df = read_table(spark, data_dir, "broker_pulls")
    dataset = DatedDataset(
        spark,
        new_workspace_path(spark, "brokers"),
        extracts_df.drop("pulled_on").schema,
    )
    dataset.write_many(extracts_df, "pulled_on", JSON_LINES_MICROS)
    return dataset


def table_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the full broker table as a dated JSON Lines snapshot."""
    target_path = new_workspace_path(spark, "brokers")
    return snapshot_table(
        spark,
        ExportedDatabase(data_dir),
        "brokers",
        target_path,
        RUN_DATE,
        JSON_LINES_MICROS,
    )


TABLE_SNAPSHOT_SQL = f"SELECT {_BROKER}, '20250308' AS run_date FROM brokers"


def table_snapshot_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the order lines as a dated Parquet snapshot, preserving data types and precision."""
    target_path = new_workspace_path(spark, "lineitem")
    return snapshot_table(
        spark, ExportedDatabase(data_dir), "lineitem", target_path, RUN_DATE, PARQUET
    )


TABLE_SNAPSHOT_PARQUET_SQL = "SELECT *, '20250308' AS run_date FROM lineitem"


def table_range_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each broker with its slice number, using eight equal-width `joined_at` ranges from 2022 to 2025."""
    slices = even_slices(
        "joined_at", 8, utc_midnight("2022-01-01"), utc_midnight("2025-01-01")
    )
    return ExportedDatabase(data_dir).read_labelled(spark, "brokers", slices)


TABLE_RANGE_SCAN_SQL = f"""
SELECT *, CAST(least(7, greatest(0, date_diff('day', DATE '2022-01-01', joined_at) * 8 // 1096)) AS INTEGER) AS slice_no
FROM (SELECT {_BROKER} FROM brokers)
"""


def table_balanced_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each broker with its slice number, using the latest extract's `joined_at` quantiles as boundaries."""
    slices = balanced_slices("joined_at", 8, _read_latest_extract(spark, data_dir))
    return ExportedDatabase(data_dir).read_labelled(spark, "brokers", slices)


# Omits `slice_no`, which depends on approximate quantiles.
EVERY_BROKER_SQL = f"SELECT {_BROKER} FROM brokers"

_DATABASE_TABLES = ("customer", "orders", "lineitem", "embeddings")


def database_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshot four tables with different schemas in one run and return row and null counts per landed column."""
    target_path = new_workspace_path(spark, "database")
    return snapshot_database(
        spark, ExportedDatabase(data_dir), _DATABASE_TABLES, target_path, RUN_DATE
    )


DATABASE_SNAPSHOT_SQL = " UNION ALL ".join(f"""
    SELECT '{table}' AS table_name, column_name, row_count, row_count - filled AS null_count, '20250308' AS run_date
    FROM (SELECT count(*) AS row_count, count(COLUMNS(*)) FROM {table})
    UNPIVOT (filled FOR column_name IN (COLUMNS(* EXCLUDE (row_count))))
    """ for table in _DATABASE_TABLES)


def dated_snapshot_reruns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all snapshots after overwriting the latest with the current table and the oldest with an empty one."""
    dataset = _land_extracts(spark, data_dir)
    brokers_df = read_table(spark, data_dir, "brokers")
    if snapshots := dataset.snapshots():
        dataset.write(brokers_df, snapshots[-1].run_date, JSON_LINES_MICROS)
        dataset.write(
            create_empty_dataframe(spark, brokers_df.schema),
            snapshots[0].run_date,
            JSON_LINES_MICROS,
        )
    return dataset.read_all().select("run_date", *brokers_df.columns)


DATED_SNAPSHOT_RERUNS_SQL = f"""
WITH landed AS (
    SELECT * FROM broker_pulls WHERE pulled_on < (SELECT max(pulled_on) FROM broker_pulls)
    UNION ALL BY NAME
    SELECT *, (SELECT max(pulled_on) FROM broker_pulls) AS pulled_on FROM brokers
)
SELECT strftime(pulled_on, '%Y%m%d') AS run_date, {_BROKER}
FROM landed WHERE pulled_on > (SELECT min(pulled_on) FROM broker_pulls)
"""


def snapshot_as_of_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the broker table as of 27 February 2025, using the latest snapshot on or before that date."""
    return _land_extracts(spark, data_dir).read_as_of(dt.date(2025, 2, 27))


SNAPSHOT_AS_OF_READ_SQL = f"""
SELECT {_BROKER}, strftime(pulled_on, '%Y%m%d') AS run_date
FROM broker_pulls
WHERE pulled_on = (SELECT max(pulled_on) FROM broker_pulls WHERE pulled_on <= DATE '2025-02-27')
"""


def table_incremental_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each extract and then the current table, appending only IDs above the saved high-water mark."""
    target_path = new_workspace_path(spark, "new-brokers")
    for date, extract_df in _read_extracts_by_date(spark, data_dir).items():
        load_new_rows(spark, extract_df, "id", target_path, date)
    return (
        load_new_rows(
            spark, read_table(spark, data_dir, "brokers"), "id", target_path, RUN_DATE
        )
        .read()
        .drop("run_no")
    )


TABLE_INCREMENTAL_LOAD_SQL = f"""
WITH runs AS (
    SELECT *, pulled_on AS turn FROM broker_pulls
    UNION ALL BY NAME
    SELECT *, DATE '2025-03-08' AS pulled_on, DATE 'infinity' AS turn FROM brokers
), marks AS (
    SELECT turn, max(max(id)) OVER (ORDER BY turn ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS mark
    FROM runs GROUP BY turn
)
SELECT {_BROKER}, strftime(pulled_on, '%Y%m%d') AS run_date
FROM runs JOIN marks USING (turn) WHERE mark IS NULL OR id > mark
"""


def snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the inserts, updates and deletes between the latest extract and the current broker table."""
    return diff_snapshots(
        _read_latest_extract(spark, data_dir),
        read_table(spark, data_dir, "brokers"),
        "id",
    )


_DIFFERING = ", ".join(
    f"CASE WHEN t.{name} IS DISTINCT FROM p.{name} THEN '{name}' END"
    for name in _VALUE_COLUMNS
)
SNAPSHOT_DIFF_SQL = f"""
WITH t AS (SELECT {_BROKER} FROM brokers),
p AS (SELECT {_BROKER} FROM broker_pulls WHERE pulled_on = (SELECT max(pulled_on) FROM broker_pulls))
SELECT t.*, 'update' AS change, concat_ws(',', {_DIFFERING}) AS changed_columns
FROM t JOIN p USING (id) WHERE changed_columns <> ''
UNION ALL SELECT t.*, 'insert', NULL FROM t ANTI JOIN p USING (id)
UNION ALL SELECT p.*, 'delete', NULL FROM p ANTI JOIN t USING (id)
"""


def snapshot_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all extracts in date order and return the resulting table, with missing brokers soft-deleted."""
    extracts = _read_extracts_by_date(spark, data_dir) or {
        RUN_DATE: read_table(spark, data_dir, "broker_pulls").drop("pulled_on")
    }
    return upsert_snapshots(
        spark, extracts, "id", new_workspace_path(spark, "current-brokers")
    ).read()


SNAPSHOT_UPSERT_SQL = f"""
SELECT {_BROKER}, min(pulled_on) OVER (PARTITION BY id) AS first_seen, pulled_on AS last_seen,
       pulled_on < max(pulled_on) OVER () AS deleted
FROM broker_pulls QUALIFY pulled_on = max(pulled_on) OVER (PARTITION BY id)
"""


def snapshot_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an SCD Type 2 history from the extracts: one row per broker version, with its validity period."""
    extracts_df = read_table(spark, data_dir, "broker_pulls")
    dates = collect_distinct_values(extracts_df, "pulled_on")
    return write_history(
        spark,
        extracts_df,
        "id",
        "pulled_on",
        dates,
        new_workspace_path(spark, "broker-history"),
    )


SNAPSHOT_HISTORY_SQL = f"""
WITH runs AS (
    SELECT pulled_on, row_number() OVER (ORDER BY pulled_on) AS run, lead(pulled_on) OVER (ORDER BY pulled_on) AS next
    FROM broker_pulls GROUP BY pulled_on
), islands AS (
    SELECT *, run - row_number() OVER (PARTITION BY id, {_VALUES} ORDER BY run) AS island
    FROM broker_pulls JOIN runs USING (pulled_on)
)
SELECT {_BROKER}, CAST(row_number() OVER (PARTITION BY id ORDER BY min(run)) AS INTEGER) AS version_no,
       min(pulled_on) AS valid_from, last(next ORDER BY run) AS valid_to
FROM islands GROUP BY id, {_VALUES}, island
"""


def snapshot_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every column of each extract to help detect bad loads and data drift."""
    return profile_columns(read_table(spark, data_dir, "broker_pulls"), by="pulled_on")


_TEXT_MEASURES = """
    count(*) FILTER (ltrim({0}, ' ') = '') AS blank_count, CAST(max(length({0})) AS INTEGER) AS max_length"""
SNAPSHOT_COLUMN_PROFILE_SQL = " UNION ALL BY NAME ".join(f"""
    SELECT pulled_on, '{name}' AS column_name, count(*) AS row_count, count(*) - count({name}) AS null_count,
           count(DISTINCT {name}) AS distinct_count, {_TEXT_MEASURES.format(name) if name in _TEXT_COLUMNS else ""}
    FROM broker_pulls GROUP BY pulled_on
    """ for name in ("id", *_VALUE_COLUMNS))


def snapshot_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the events table with its default JSON snapshot, which loses only sub-millisecond precision."""
    database = ExportedDatabase(data_dir)
    target_path = new_workspace_path(spark, "events")
    snapshot_table(spark, database, "events", target_path, RUN_DATE)
    return reconcile_snapshot(spark, database, "events", target_path, RUN_DATE)


SNAPSHOT_RECONCILE_SQL = " UNION ALL ".join(f"""
    SELECT '{name}' AS column_name, count({name}) AS source_values, count({name}) AS landed_values,
           (SELECT count(*) FROM (
               SELECT {name} FROM events
               EXCEPT ALL SELECT {"date_trunc('millisecond', ts)" if name == "ts" else name} FROM events
           )) AS unmatched_values
    FROM events
    """ for name in ("event_id", "ts", "user_id", "event_type", "value", "props"))
