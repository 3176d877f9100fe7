"""Tests for device metrics and models. Estimates and models must meet their stated accuracy on the recorded topic."""

import datetime as dt
import random

import numpy as np
import pandas as pd
import pytest

from landfall.operators import regions
from landfall.operators.device_models import anomaly_scores, fill_humidity
from landfall.operators.devices import active_devices, daily_summary, lateness
from landfall.operators.regions import (
    EARTH_RADIUS_KM,
    latest_positions,
    cluster_service_regions,
)
from landfall.queries import devices
from landfall.queries.shared_sql import READINGS_CTE
from landfall.schemas import POSITION_COLUMNS
from tests.building import (
    hours_after_start,
    make_message,
    messages,
    rows,
    table,
    values,
)
from tests.comparing import run_sql

MARCH_1 = dt.date(2025, 3, 1)


@pytest.fixture(scope="module")
def recorded(data_dir) -> pd.DataFrame:
    return run_sql(
        data_dir,
        f"WITH {READINGS_CTE} SELECT * FROM readings WHERE device_id IS NOT NULL",
    ).to_pandas()


def _make_messages(spark, payloads, hours=None):
    hours = hours or [0] * len(payloads)
    return messages(
        spark,
        [
            make_message(offset, *message_args)
            for offset, message_args in enumerate(zip(payloads, hours))
        ],
    )


def _to_pandas(df) -> pd.DataFrame:
    return df.toArrow().to_pandas()


def test_daily_summary_deduplicates_byte_identical_payloads(spark):
    payload = '{"device_id": 1, "timestamp": "20250301", "temperature": 20}'
    payloads = [
        *[payload] * 3,
        payload.replace(" ", ""),
        '{"device_id": 1, "timestamp": 20250301, "temperature": 26, "humidity": NaN}',
        '{"device_id": 1, "timestamp": "2025-03-01", "temperature": 99}',
    ]
    assert rows(daily_summary(_make_messages(spark, payloads))) == [
        (1, MARCH_1, 3, 20.0, 22.0, 26.0, None, None, None)
    ]


def test_lateness_can_be_negative_or_null(spark):
    device_days = [
        (1, "20250227"),
        (1, "20250227"),
        (2, "20250227"),
        (1, "20250302"),
        (1, "20250231"),
        (None, "20250301"),
    ]
    messages_df = _make_messages(
        spark,
        [{"device_id": device, "timestamp": day} for device, day in device_days],
        [23.9] * 6,
    )
    assert rows(lateness(messages_df)) == [
        (MARCH_1, None, 1, 1),
        (MARCH_1, -1, 1, 1),
        (MARCH_1, 2, 3, 2),
    ]


def test_rolling_window_spans_seven_calendar_days_not_seven_rows(spark):
    messages_df = _make_messages(
        spark,
        [{"device_id": device} for device in (1, 2, 2, 3)],
        [0, 0, 6 * 24, 7 * 24],
    )
    assert rows(active_devices(messages_df), "sent_day", "devices", "devices_7d") == [
        (MARCH_1, 2, 2),
        (dt.date(2025, 3, 7), 1, 2),
        (dt.date(2025, 3, 8), 1, 2),
    ]


def test_approx_distinct_counts_are_within_five_percent(spark, data_dir, recorded):
    days = recorded["msg_ts"].dt.date
    estimates = rows(devices.approx_active_devices(spark, data_dir))
    assert [day for day, *_ in estimates] == sorted(set(days))
    for day, count, *approx_counts in estimates:
        day_pdf, week_pdf = (
            recorded[days == day],
            recorded[(days <= day) & (days > day - dt.timedelta(7))],
        )
        exact_counts = [
            pdf[column].nunique()
            for pdf in (day_pdf, week_pdf)
            for column in ("device_id", "msg_value")
        ]
        assert count == len(day_pdf)
        assert approx_counts == pytest.approx(exact_counts, rel=0.05)


def test_approx_quantile_rank_error_is_within_one_percent(spark, data_dir, recorded):
    long_pdf = recorded.melt("device_id", ["temperature", "humidity"]).dropna()
    groups = {
        key: np.sort(group["value"])
        for key, group in long_pdf.groupby(["device_id", "variable"])
    }
    quantile_rows = rows(devices.approx_reading_quantiles(spark, data_dir))
    assert [row[:3] for row in quantile_rows] == [
        (*key, len(readings)) for key, readings in sorted(groups.items())
    ]
    for device, measure, count, *estimates in quantile_rows:
        for quantile, estimate in zip((0.05, 0.5, 0.95), estimates):
            ranks = np.flatnonzero(groups[device, measure] == estimate) + 1
            assert np.abs(ranks - quantile * count).min() <= 0.01 * count + 1


def test_anomaly_scores_flag_outliers_but_not_normal_readings(
    spark, data_dir, recorded
):
    scored_pdf = _to_pandas(devices.reading_anomaly_scores(spark, data_dir))
    deviation = (
        scored_pdf["temperature"]
        - scored_pdf.groupby("device_id")["temperature"].transform("median")
    ).abs()
    assert len(scored_pdf) == np.isfinite(recorded["temperature"]).sum()
    assert scored_pdf["anomalous"][deviation > 12].mean() >= 0.95
    assert scored_pdf["anomalous"][deviation <= 2].mean() <= 0.02
    assert (
        scored_pdf["score"][scored_pdf["anomalous"]].min()
        > scored_pdf["score"][~scored_pdf["anomalous"]].max()
    )


def test_extreme_outliers_do_not_mask_smaller_anomalies_or_overflow_scores(spark):
    temperatures = [
        (1, value) for value in [25.0] * 20 + [26.5, 38.0, -999.0, -999.0, 1.7e308]
    ] + [(2, 70.0)]
    payloads = [
        {"device_id": device, "temperature": value} for device, value in temperatures
    ]
    scored_df = anomaly_scores(_make_messages(spark, payloads))
    assert values(scored_df.where("anomalous"), "temperature") == [
        -999.0,
        -999.0,
        38.0,
        1.7e308,
    ]
    assert np.isfinite(values(scored_df, "score")).all()


def test_humidity_model_beats_mean_and_matches_per_device_regression_on_holdout(
    spark, data_dir, recorded
):
    filled_pdf = _to_pandas(devices.humidity_gap_fill(spark, data_dir)).merge(
        recorded[[*POSITION_COLUMNS, "msg_ts"]]
    )
    labeled_pdf = filled_pdf.dropna(subset="humidity")
    train_pdf = labeled_pdf[labeled_pdf["msg_ts"] < "2025-03-05"]
    holdout_pdf = labeled_pdf[labeled_pdf["msg_ts"] >= "2025-03-05"]
    coefficients = {
        device: np.polyfit(group["temperature"], group["humidity"], 1)
        for device, group in train_pdf.groupby("device_id")
        if group["temperature"].nunique() > 1
    }
    mean = train_pdf["humidity"].mean()
    linear_predictions = [
        np.polyval(coefficients.get(row.device_id, [mean]), row.temperature)
        for row in holdout_pdf.itertuples()
    ]

    def compute_mae(predicted) -> float:
        return (holdout_pdf["humidity"] - predicted).abs().mean()

    assert len(filled_pdf) == recorded["temperature"].between(15, 40).sum()
    assert (
        compute_mae(holdout_pdf["predicted"])
        <= 1.01 * compute_mae(linear_predictions)
        < compute_mae(mean)
    )
    assert filled_pdf["filled"].equals(
        filled_pdf["humidity"].fillna(filled_pdf["predicted"])
    )


def test_humidity_predictions_are_clamped_and_use_only_training_rows(spark):
    training = [(1, 20, 40), (1, 22, 60), (2, 20.1, 80), (2, 20.1, 100)]
    holdout = [
        (1, 21, 0),
        (1, 40, 101),
        (1, 15, None),
        (2, 30, None),
        (3, 30, 5),
        (3, 41, 5),
    ]
    payloads = [
        dict(zip(("device_id", "temperature", "humidity"), reading))
        for reading in training + holdout
    ]
    messages_df = _make_messages(
        spark, payloads, [0] * len(training) + [1] * len(holdout)
    )
    assert rows(
        fill_humidity(messages_df, hours_after_start(1)),
        "msg_offset",
        "humidity",
        "predicted",
        "filled",
    )[len(training) :] == [
        (4, 0.0, 50.0, 0.0),
        (5, None, 100.0, 100.0),
        (6, None, 0.0, 0.0),
        (7, None, 70.0, 70.0),
        (8, 5.0, 70.0, 5.0),
    ]
    assert set(
        values(fill_humidity(messages_df, hours_after_start(0)), "predicted")
    ) == {65.0}


def test_latest_positions_ignores_invalid_coordinates(spark):
    coordinates = [(1, 2), (0, 5), (0, 0), (91, 0), (float("nan"), 1), (None, 1)]
    messages_df = _make_messages(
        spark,
        [
            {"device_id": 1, "location": {"lat": lat, "lon": lon}}
            for lat, lon in coordinates
        ],
        list(range(6)),
    )
    assert rows(latest_positions(messages_df)) == [(1, 0.0, 5.0)]


def _unit_vectors(lat: pd.Series, lon: pd.Series) -> np.ndarray:
    lat, lon = np.radians(lat), np.radians(lon)
    return np.column_stack(
        [np.cos(lat) * np.cos(lon), np.cos(lat) * np.sin(lon), np.sin(lat)]
    )


def _great_circle_km(points: np.ndarray, other_points: np.ndarray) -> np.ndarray:
    return (
        2
        * EARTH_RADIUS_KM
        * np.arcsin(np.clip(np.linalg.norm(points - other_points, axis=-1) / 2, 0, 1))
    )


def _assert_converged(clustered_pdf: pd.DataFrame, num_clusters: int) -> None:
    points = _unit_vectors(clustered_pdf["lat"], clustered_pdf["lon"])
    assigned_centroids = _unit_vectors(
        clustered_pdf["center_lat"], clustered_pdf["center_lon"]
    )
    assert sorted(set(clustered_pdf["cluster"])) == list(range(num_clusters))
    for label in range(num_clusters):
        in_cluster = (clustered_pdf["cluster"] == label).to_numpy()
        (centroid,), mean = np.unique(assigned_centroids[in_cluster], axis=0), points[
            in_cluster
        ].mean(axis=0)
        assert _great_circle_km(centroid, mean / np.linalg.norm(mean)) <= 50
        assert (
            _great_circle_km(points, assigned_centroids)
            <= _great_circle_km(points, centroid) + 0.001
        ).all()


def test_device_locations_converge_to_twelve_clusters(spark, data_dir, recorded):
    clustered_pdf = _to_pandas(devices.device_location_clusters(spark, data_dir))
    assert sorted(clustered_pdf["device_id"]) == sorted(
        set(recorded.dropna(subset=["lat", "lon"])["device_id"])
    )
    _assert_converged(clustered_pdf, 12)


def _random_coordinates(count: int) -> list[tuple]:
    rng = random.Random(2)
    return [(rng.uniform(-90, 90), rng.uniform(-180, 180)) for _ in range(count)]


@pytest.mark.parametrize(
    ("places", "count"),
    [
        pytest.param([], 0, id="none"),
        pytest.param(
            [(10.0, 180.0), (10.0, -180.0), (-10.0, 0.0), (10.0, 179.9)],
            3,
            id="few, on the date line",
        ),
        pytest.param(
            [(50.0 + step * 1e-7, 8.0) for step in range(13)] + [(50.0, 8.0)] * 99,
            12,
            id="in one room",
        ),
        pytest.param(_random_coordinates(400), 12, id="scattered evenly"),
    ],
)
def test_clustering_converges_without_empty_clusters(spark, places, count):
    clustered_pdf = _to_pandas(
        cluster_service_regions(table(spark, "lat double, lon double", places))
    )
    assert len(clustered_pdf) == len(places)
    _assert_converged(clustered_pdf, count)


def test_clustering_raises_when_not_converged(spark, monkeypatch):
    monkeypatch.setattr(regions, "MAX_SETTLING_PASSES", 2)
    monkeypatch.setattr(regions, "SETTLED_KM", -1.0)
    with pytest.raises(RuntimeError, match="not settled"):
        cluster_service_regions(
            table(spark, "lat double, lon double", _random_coordinates(5))
        )
