"""Queries that run streaming jobs on the recorded topic until all available messages are processed."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from landfall.operators.hourly import DEVICE_METRICS, INGEST_HEALTH_METRICS, with_means
from landfall.operators.rows import flatten_structs
from landfall.queries.exports import RUN_DATE, open_sensor_topic, utc_midnight
from landfall.queries.shared_sql import (
    IS_EMPTY_READING,
    READING_COLUMNS,
    READINGS_CTE,
    offset_reached_sql,
)
from landfall.runtime.workspace import new_workspace_path
from landfall.schemas import POSITION_COLUMNS, READING_VALUE_COLUMNS
from landfall.sinks.stored_table import StoredTable
from landfall.sinks.streams import AVAILABLE_NOW, read_stream_output
from landfall.streaming.filters import alert_on_ranges, drop_resends
from landfall.streaming.ingest import backfill_then_stream, read_backfill_and_stream
from landfall.streaming.live_tables import (
    track_hours,
    track_latest_readings,
    track_sessions,
)


def _run_available_now(
    spark: SparkSession,
    data_dir: str,
    start_job: Callable[..., StreamingQuery],
    **settings,
) -> str:
    """Run a streaming job to the end of the topic and return its output path."""
    target_path = new_workspace_path(spark, "stream")
    checkpoint_path = new_workspace_path(spark, "checkpoint")
    query = start_job(
        spark,
        open_sensor_topic(data_dir),
        target_path,
        checkpoint_path,
        trigger=AVAILABLE_NOW,
        **settings,
    )
    query.awaitTermination()
    return target_path


def backfill_stream_handover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill up to 1 March 2025, stream the rest, and return each message once with its ingestion route."""
    target_path = _run_available_now(
        spark,
        data_dir,
        backfill_then_stream,
        run_date=RUN_DATE,
        handover=utc_midnight("2025-03-01"),
    )
    return flatten_structs(read_backfill_and_stream(spark, target_path)).select(
        *POSITION_COLUMNS, "route", *READING_VALUE_COLUMNS
    )


BACKFILL_STREAM_HANDOVER_SQL = f"""
WITH {READINGS_CTE}
SELECT msg_partition, msg_offset, CASE WHEN {offset_reached_sql("2025-03-01")} THEN 'stream' ELSE 'backfill' END AS route,
       {READING_COLUMNS}
FROM readings
"""


def stream_drop_resends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the payloads that have a device ID, deduplicated to remove producer retries."""
    return flatten_structs(
        read_stream_output(spark, _run_available_now(spark, data_dir, drop_resends))
    )


STREAM_DROP_RESENDS_SQL = f"""
WITH {READINGS_CTE} SELECT DISTINCT payload, {READING_COLUMNS} FROM readings WHERE device_id IS NOT NULL
"""


def stream_range_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an alert for each value outside the sensors' operating range."""
    return read_stream_output(
        spark, _run_available_now(spark, data_dir, alert_on_ranges)
    )


STREAM_RANGE_ALERTS_SQL = f"""
WITH {READINGS_CTE}
SELECT msg_partition, msg_offset, field, msg_ts, device_id,
       CASE WHEN isnan(value) THEN 'nan' WHEN value < lowest THEN 'low' ELSE 'high' END AS problem,
       CASE WHEN NOT isnan(value) THEN value END AS observed
FROM (UNPIVOT readings ON temperature, humidity, lat, lon INTO NAME field VALUE value)
JOIN (VALUES ('temperature', 20, 30), ('humidity', 50, 80), ('lat', -90, 90), ('lon', -180, 180))
    AS ranges(field, lowest, highest) USING (field)
WHERE value NOT BETWEEN lowest AND highest
"""


def stream_ingest_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count messages, bytes and empty readings per topic partition and hour."""
    return StoredTable(
        spark,
        _run_available_now(spark, data_dir, track_hours, figures=INGEST_HEALTH_METRICS),
    ).read()


STREAM_INGEST_HEALTH_SQL = f"""
WITH {READINGS_CTE}
SELECT msg_partition, date_trunc('hour', msg_ts) AS hour_start, count(*) AS messages,
       CAST(coalesce(sum(octet_length(msg_value)), 0) AS BIGINT) AS value_bytes,
       count(*) FILTER ({IS_EMPTY_READING}) AS empty_readings,
       min(msg_offset) AS min_offset, max(msg_offset) AS max_offset
FROM readings GROUP BY ALL
"""


def stream_device_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly temperature and humidity metrics per device, including all late-arriving messages."""
    return with_means(
        StoredTable(
            spark,
            _run_available_now(spark, data_dir, track_hours, figures=DEVICE_METRICS),
        ).read()
    )


STREAM_DEVICE_HOURLY_SQL = f"""
WITH {READINGS_CTE}
SELECT device_id, date_trunc('hour', msg_ts) AS hour_start, count(*) AS messages,
       min(temperature) FILTER (isfinite(temperature)) AS min_temperature,
       avg(temperature) FILTER (isfinite(temperature)) AS avg_temperature,
       max(temperature) FILTER (isfinite(temperature)) AS max_temperature,
       avg(humidity) FILTER (isfinite(humidity)) AS avg_humidity
FROM readings WHERE device_id IS NOT NULL GROUP BY ALL
"""


def stream_device_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest reading for each device by message timestamp."""
    return StoredTable(
        spark, _run_available_now(spark, data_dir, track_latest_readings)
    ).read()


STREAM_DEVICE_LATEST_SQL = f"""
WITH {READINGS_CTE}
SELECT {READING_COLUMNS}, msg_ts, msg_partition, msg_offset
FROM readings WHERE device_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY device_id ORDER BY msg_ts DESC, msg_partition DESC, msg_offset DESC) = 1
"""


def stream_device_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each device's activity sessions. A gap of over three hours is an outage and ends the session."""
    return (
        StoredTable(spark, _run_available_now(spark, data_dir, track_sessions))
        .read()
        .drop("open_until")
    )


STREAM_DEVICE_SESSIONS_SQL = f"""
WITH {READINGS_CTE}, starts AS (
    SELECT device_id, msg_ts,
           msg_ts > lag(msg_ts) OVER (PARTITION BY device_id ORDER BY msg_ts) + INTERVAL 3 HOUR AS new
    FROM readings WHERE device_id IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (new) OVER (PARTITION BY device_id ORDER BY msg_ts) AS session FROM starts
)
SELECT device_id, min(msg_ts) AS session_start, max(msg_ts) AS session_end, count(*) AS messages
FROM numbered GROUP BY device_id, session
"""
