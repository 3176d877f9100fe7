"""Lightweight per-device models, each fitted in one aggregation so high-volume devices do not cause task skew."""

import datetime as dt
import sys

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    percentile_approx,
    regr_slope,
    struct,
    try_divide,
    when,
)

from landfall.functions.columns import finite
from landfall.operators.payloads import parse_device_readings
from landfall.operators.skew import SkewAwareLookup
from landfall.runtime.workspace import materialize
from landfall.schemas import POSITION_COLUMNS, SENSOR_RANGES

# A reading is anomalous if its robust z-score (distance from the device median divided by spread) exceeds this.
ANOMALY_THRESHOLD = 4.0
# Bounds on a device's spread, in degrees. The lower bound stops a very stable sensor from alerting on noise, and
# the upper bound stops a sensor that is faulty half the time from having its faults scored as normal.
SPREAD_LIMITS = (0.75, 2.5)
# Interquartile range of a normal distribution, in standard deviations.
_NORMAL_IQR = 1.349

# Temperature range over which humidity is modeled, and the physically possible humidity range.
OPERATING_TEMPERATURE_RANGE = (15.0, 40.0)
VALID_HUMIDITY_RANGE = (0.0, 100.0)


def _clamp(value: Column, bounds: tuple[float, float]) -> Column:
    return greatest(least(value, lit(bounds[1])), lit(bounds[0]))


def anomaly_scores(messages: DataFrame) -> DataFrame:
    """Compute an absolute robust z-score for each finite temperature from its device's median and spread.

    The median and quartiles are robust to outliers, so a -999 does not mask a sensor that reads 15 degrees too high.
    """
    temperature = col("temperature")
    valid = parse_device_readings(messages, keep=POSITION_COLUMNS).filter(
        finite(temperature).isNotNull()
    )
    readings, _ = materialize(
        valid.select(*POSITION_COLUMNS, "device_id", "temperature"), "temperatures"
    )
    quartiles = percentile_approx(temperature, [0.25, 0.5, 0.75], 1000)
    baselines = readings.groupBy("device_id").agg(
        quartiles[1].alias("median"),
        _clamp((quartiles[2] - quartiles[0]) / _NORMAL_IQR, SPREAD_LIMITS).alias(
            "spread"
        ),
        count("*").alias("readings"),
    )
    enriched = SkewAwareLookup(baselines, "device_id", "readings").attach(
        readings, spread=struct(*POSITION_COLUMNS)
    )
    score = least(
        F.abs(temperature - col("median")) / col("spread"), lit(sys.float_info.max)
    )
    return enriched.select(
        *readings.columns,
        score.alias("score"),
        (score > ANOMALY_THRESHOLD).alias("anomalous"),
    )


def fill_humidity(
    messages: DataFrame, train_before: dt.datetime | None = None
) -> DataFrame:
    """Predict each reading's humidity from its device and temperature, and impute missing or invalid values.

    Fits a least-squares linear regression per device on all messages, or on those sent before `train_before`.
    Devices with fewer than two distinct training temperatures fall back to the fleet-wide mean humidity.
    """
    temperature = col("temperature")
    humidity = col("humidity")
    in_range = parse_device_readings(
        messages, keep=[*POSITION_COLUMNS, "msg_ts"]
    ).filter(temperature.between(*OPERATING_TEMPERATURE_RANGE))
    valid_humidity = when(humidity.between(*VALID_HUMIDITY_RANGE), humidity).alias(
        "humidity"
    )
    is_training = (col("msg_ts") < train_before if train_before else lit(True)).alias(
        "early"
    )
    readings, _ = materialize(
        in_range.select(
            *POSITION_COLUMNS, "device_id", "temperature", valid_humidity, is_training
        ),
        "humidities",
    )

    y = when(col("early"), humidity)
    x = when(y.isNotNull(), temperature)
    model_params = readings.groupBy("device_id").agg(
        when(F.min(x) < F.max(x), regr_slope(y, x)).alias("slope"),
        avg(x).alias("mean_x"),
        avg(y).alias("mean_y"),
        count(y).alias("examples"),
        count("*").alias("readings"),
    )
    models = SkewAwareLookup(model_params, "device_id", "readings")
    fleet_mean = models.table.agg(
        try_divide(F.sum(col("mean_y") * col("examples")), F.sum("examples"))
    ).first()[0]
    fallback = sum(SENSOR_RANGES["humidity"]) / 2 if fleet_mean is None else fleet_mean

    raw_prediction = col("mean_y") + col("slope") * (temperature - col("mean_x"))
    predicted = _clamp(
        coalesce(finite(raw_prediction), lit(fallback)), VALID_HUMIDITY_RANGE
    )
    return models.attach(readings, spread=struct(*POSITION_COLUMNS)).select(
        *POSITION_COLUMNS,
        "device_id",
        "temperature",
        "humidity",
        predicted.alias("predicted"),
        coalesce(humidity, predicted).alias("filled"),
    )
