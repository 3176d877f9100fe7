"""Constants and readers for the exported datasets used by the built-in queries."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from landfall.sources.tables import ExportedDatabase
from landfall.sources.topics import FileTopic

# The date the exports were taken.
RUN_DATE = dt.date(2025, 3, 8)
COLLECTIONS = ("installations", "products")
SENSOR_TOPIC = "iot_data"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return ExportedDatabase(data_dir).read(spark, name)


def open_sensor_topic(data_dir: str) -> FileTopic:
    """Return a file-backed topic containing the retained sensor messages."""
    return FileTopic(data_dir, "iot_messages")


def utc_midnight(iso_date: str) -> dt.datetime:
    return dt.datetime.fromisoformat(iso_date).replace(tzinfo=dt.timezone.utc)
