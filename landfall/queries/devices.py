"""Aggregations, approximate statistics and models for the sensor fleet."""

from pyspark.sql import DataFrame, SparkSession

from landfall.operators.device_models import anomaly_scores, fill_humidity
from landfall.operators.devices import (
    active_devices,
    daily_summary,
    lateness,
    usual_bands,
)
from landfall.operators.regions import latest_positions, cluster_service_regions
from landfall.queries.exports import open_sensor_topic, utc_midnight
from landfall.queries.shared_sql import READING_DAY, READINGS_CTE


def device_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate readings by device and measurement date, deduplicating resent messages."""
    return daily_summary(open_sensor_topic(data_dir).read(spark))


DEVICE_DAILY_SUMMARY_SQL = f"""
WITH {READINGS_CTE}, once AS (
    SELECT DISTINCT msg_value, device_id, {READING_DAY} AS reading_day,
           CASE WHEN isfinite(temperature) THEN temperature END AS t,
           CASE WHEN isfinite(humidity) THEN humidity END AS h
    FROM readings
)
SELECT device_id, reading_day, count(*) AS readings,
       min(t) AS min_temperature, avg(t) AS avg_temperature, max(t) AS max_temperature,
       min(h) AS min_humidity, avg(h) AS avg_humidity, max(h) AS max_humidity
FROM once WHERE device_id IS NOT NULL AND reading_day IS NOT NULL GROUP BY ALL
"""


def late_reading_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the lag in days between measurement and send dates, to size the lookback window for late data."""
    return lateness(open_sensor_topic(data_dir).read(spark))


LATE_READING_REPORT_SQL = f"""
WITH {READINGS_CTE}
SELECT CAST(msg_ts AS DATE) AS sent_day, CAST(CAST(msg_ts AS DATE) - {READING_DAY} AS INTEGER) AS days_late,
       count(*) AS messages, count(DISTINCT device_id) AS devices
FROM readings WHERE device_id IS NOT NULL GROUP BY ALL
"""


def approx_active_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct devices (fleet size) and payloads (deduplicated traffic) per day and trailing week."""
    return active_devices(open_sensor_topic(data_dir).read(spark))


def approx_reading_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate temperature and humidity quantiles per device, for setting alert thresholds."""
    return usual_bands(open_sensor_topic(data_dir).read(spark))


def device_location_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the latest device locations into 12 service regions."""
    return cluster_service_regions(
        latest_positions(open_sensor_topic(data_dir).read(spark)), count=12
    )


def reading_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each temperature reading against its device's baseline to detect sensor faults."""
    return anomaly_scores(open_sensor_topic(data_dir).read(spark))


def humidity_gap_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing humidity values with a model trained on messages sent before 5 March 2025."""
    return fill_humidity(
        open_sensor_topic(data_dir).read(spark), train_before=utc_midnight("2025-03-05")
    )
