"""Sensor fleet metrics computed from the messages in its topic."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_distinct,
    date_add,
    datediff,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnan,
    lit,
    percentile_approx,
    sequence,
    struct,
    when,
)

from landfall.functions.columns import sha256_digest, finite
from landfall.functions.conversions import compact_date, utc_date
from landfall.operators.payloads import parse_device_readings, parse_messages
from landfall.operators.rows import flatten_structs
from landfall.schemas import POSITION_COLUMNS, SENSOR_RANGES

MEASURES = ("temperature", "humidity")

# 2^14 HyperLogLog registers give a standard error below 1% and use at most 16 KiB per daily sketch.
_SKETCH_BITS = 14
# A quantile's rank error is at most the number of values divided by this accuracy.
_QUANTILE_ACCURACY = 1000


def daily_summary(messages: DataFrame) -> DataFrame:
    """Return the reading count and the min, mean and max of finite values per device and measurement date.

    Resent messages are deduplicated by payload.
    """
    readings = parse_device_readings(messages, keep=["msg_value"]).select(
        sha256_digest(col("msg_value")).alias("payload"),
        "device_id",
        compact_date(col("timestamp")).alias("reading_day"),
        *[finite(col(measure)).alias(measure) for measure in MEASURES],
    )
    agg_exprs = [
        agg_func(measure).alias(f"{name}_{measure}")
        for measure in MEASURES
        for name, agg_func in {"min": F.min, "avg": avg, "max": F.max}.items()
    ]
    deduplicated = readings.filter(col("reading_day").isNotNull()).distinct()
    return deduplicated.groupBy("device_id", "reading_day").agg(
        count("*").alias("readings"), *agg_exprs
    )


def lateness(messages: DataFrame) -> DataFrame:
    """Count messages and distinct devices by send date and days since measurement (null if the date is invalid)."""
    sent_day = utc_date(col("msg_ts"))
    days_late = datediff(sent_day, compact_date(col("timestamp")))
    readings = parse_device_readings(messages, keep=["msg_ts"])
    grouped = readings.groupBy(sent_day.alias("sent_day"), days_late.alias("days_late"))
    return grouped.agg(
        count("*").alias("messages"), count_distinct("device_id").alias("devices")
    )


def active_devices(messages: DataFrame, window_days: int = 7) -> DataFrame:
    """Count messages per send date, and estimate distinct devices and payloads for that day and a trailing window.

    Messages are scanned once to build daily HyperLogLog sketches, which are then merged for each window.
    """
    readings = parse_device_readings(messages, keep=["msg_ts", "msg_value"])
    daily_sketches = readings.groupBy(utc_date(col("msg_ts")).alias("day")).agg(
        count("*").alias("count"),
        hll_sketch_agg("device_id", _SKETCH_BITS).alias("devices"),
        hll_sketch_agg("msg_value", _SKETCH_BITS).alias("payloads"),
    )
    exploded = daily_sketches.withColumn(
        "age", explode(sequence(lit(0), lit(window_days - 1)))
    )
    is_same_day = col("age") == 0
    sketch_cols = ("devices", "payloads")
    windows = exploded.groupBy(date_add("day", "age").alias("sent_day")).agg(
        F.sum(when(is_same_day, col("count"))).alias("messages"),
        *[
            F.max(when(is_same_day, hll_sketch_estimate(name))).alias(name)
            for name in sketch_cols
        ],
        *[
            hll_sketch_estimate(hll_union_agg(name)).alias(f"{name}_{window_days}d")
            for name in sketch_cols
        ],
    )
    return windows.filter(col("messages").isNotNull())


def usual_bands(messages: DataFrame) -> DataFrame:
    """Return the count `n` and approximate 5th, 50th and 95th percentiles of finite values per device and measure."""
    unpivoted = parse_device_readings(messages).unpivot(
        "device_id", list(MEASURES), "measure", "value"
    )
    grouped = unpivoted.filter(finite(col("value")).isNotNull()).groupBy(
        "device_id", "measure"
    )
    quantiles = {"p05": 0.05, "p50": 0.5, "p95": 0.95}
    bands = grouped.agg(
        count("*").alias("n"),
        percentile_approx("value", list(quantiles.values()), _QUANTILE_ACCURACY).alias(
            "band"
        ),
    )
    return bands.select(
        "device_id",
        "measure",
        "n",
        *[col("band")[i].alias(name) for i, name in enumerate(quantiles)],
    )


def range_alerts(
    messages: DataFrame, ranges: Mapping[str, tuple[float, float]] = SENSOR_RANGES
) -> DataFrame:
    """Return one row per message and field whose value is ``low``, ``high`` or ``nan``. Also supports streaming."""
    checks = []
    for name, (lower_bound, upper_bound) in ranges.items():
        value = col(name)
        violation = (
            when(isnan(value), "nan")
            .when(value < lower_bound, "low")
            .when(value > upper_bound, "high")
        )
        observed = when(~isnan(value), value)
        checks.append(
            struct(
                lit(name).alias("field"),
                violation.alias("problem"),
                observed.alias("observed"),
            )
        )
    readings = flatten_structs(
        parse_messages(messages, keep=[*POSITION_COLUMNS, "msg_ts"])
    )
    alerts = readings.select("*", inline(array(*checks))).filter(
        col("problem").isNotNull()
    )
    return alerts.select(
        *POSITION_COLUMNS, "field", "msg_ts", "device_id", "problem", "observed"
    )
