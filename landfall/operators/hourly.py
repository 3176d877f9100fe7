"""Mergeable hourly metrics: re-aggregating partial aggregates gives the aggregates of the combined input."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, octet_length, try_divide

from landfall.functions.columns import finite
from landfall.operators.payloads import parse_device_readings, is_empty, parse_messages
from landfall.schemas import POSITION_COLUMNS


@dataclass(frozen=True)
class HourlyMetrics:
    """The metrics to aggregate per `key` and hour.

    :param per_message: maps messages to per-message rows with the key, `msg_ts` and each metric's value.
    :param combine: the aggregate function for each metric.
    """

    key: str
    per_message: Callable[[DataFrame], DataFrame]
    combine: Mapping[str, Callable[[str], Column]]

    def totals(self) -> list[Column]:
        return [aggregate(name).alias(name) for name, aggregate in self.combine.items()]


def _device_message_metrics(messages: DataFrame) -> DataFrame:
    temperature = finite(col("temperature"))
    humidity = finite(col("humidity"))
    return parse_device_readings(messages, keep=["msg_ts"]).select(
        "device_id",
        "msg_ts",
        lit(1).cast("long").alias("messages"),
        temperature.alias("min_temperature"),
        temperature.alias("max_temperature"),
        temperature.alias("temperature_sum"),
        temperature.isNotNull().cast("long").alias("temperatures"),
        humidity.alias("humidity_sum"),
        humidity.isNotNull().cast("long").alias("humidities"),
    )


def _partition_message_metrics(messages: DataFrame) -> DataFrame:
    return parse_messages(
        messages, keep=[*POSITION_COLUMNS, "msg_ts", "msg_value"]
    ).select(
        "msg_partition",
        "msg_ts",
        lit(1).cast("long").alias("messages"),
        coalesce(octet_length("msg_value"), lit(0)).cast("long").alias("value_bytes"),
        is_empty().cast("long").alias("empty_readings"),
        col("msg_offset").alias("min_offset"),
        col("msg_offset").alias("max_offset"),
    )


DEVICE_METRICS = HourlyMetrics(
    "device_id",
    _device_message_metrics,
    {
        "messages": F.sum,
        "min_temperature": F.min,
        "max_temperature": F.max,
        "temperature_sum": F.sum,
        "temperatures": F.sum,
        "humidity_sum": F.sum,
        "humidities": F.sum,
    },
)
INGEST_HEALTH_METRICS = HourlyMetrics(
    "msg_partition",
    _partition_message_metrics,
    {
        "messages": F.sum,
        "value_bytes": F.sum,
        "empty_readings": F.sum,
        "min_offset": F.min,
        "max_offset": F.max,
    },
)


def with_means(device_totals: DataFrame, *beside: str) -> DataFrame:
    """Replace the sums and counts of `DEVICE_METRICS` with averages, passing through the columns in `beside`."""
    return device_totals.select(
        "device_id",
        "hour_start",
        "messages",
        "min_temperature",
        try_divide("temperature_sum", "temperatures").alias("avg_temperature"),
        "max_temperature",
        try_divide("humidity_sum", "humidities").alias("avg_humidity"),
        *beside,
    )
