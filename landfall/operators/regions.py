"""Service regions, computed by spherical k-means over each device's latest position.

Positions are represented as unit vectors, so a region can span the antimeridian or a pole.
"""

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    col,
    cos,
    expr,
    lit,
    radians,
    sin,
    when,
)

from landfall.operators.latest import latest_per_key
from landfall.operators.payloads import parse_device_readings
from landfall.runtime.workspace import materialize
from landfall.schemas import POSITION_COLUMNS, SENSOR_RANGES

EARTH_RADIUS_KM = 6371.0
# Convergence tolerance: the maximum distance between a centroid and the mean direction of its devices.
SETTLED_KM = 10.0
MAX_SETTLING_PASSES = 1000
_AXES = ("x", "y", "z")


def latest_positions(messages: DataFrame) -> DataFrame:
    """Return each device's latest valid `lat` and `lon`. Sensors without a fix report (0, 0), which is invalid."""
    lat, lon = col("lat"), col("lon")
    is_valid = (
        lat.between(*SENSOR_RANGES["lat"])
        & lon.between(*SENSOR_RANGES["lon"])
        & ((lat != 0) | (lon != 0))
    )
    order_by = ["msg_ts", *POSITION_COLUMNS]
    positions = (
        parse_device_readings(messages, keep=order_by)
        .filter(is_valid)
        .select("device_id", "lat", "lon", *order_by)
    )
    return latest_per_key(positions, ["device_id"], order_by).drop(*order_by)


def _unit_vector() -> dict[str, Column]:
    """Convert `lat` and `lon` to a unit vector. Longitudes -180 and 180 are equivalent, as are all at a pole."""
    lat, lon = col("lat"), col("lon")
    radius = when(F.abs(lat) == 90, 0.0).otherwise(cos(radians(lat)))
    angle = radians(when(lon == -180, 180.0).otherwise(lon))
    return {"x": radius * cos(angle), "y": radius * sin(angle), "z": sin(radians(lat))}


def _distances(centroids: np.ndarray) -> Column:
    """Return the squared chord distance to each centroid. Unlike a dot product, it is precise for very close points."""
    distance_exprs = (
        " + ".join(
            f"pow({axis} - ({float(value)!r}D), 2)"
            for axis, value in zip(_AXES, centroid)
        )
        for centroid in centroids
    )
    return expr(f"array({', '.join(distance_exprs)})")


def _nearest_centroid(centroids: np.ndarray) -> Column:
    distances = _distances(centroids)
    return (array_position(distances, array_min(distances)) - 1).cast("int")


def _normalize_vectors(vectors: np.ndarray, fallback: np.ndarray) -> np.ndarray:
    norms = np.linalg.norm(vectors, axis=1, keepdims=True)
    return np.where(norms > 1e-12, vectors / np.maximum(norms, 1e-12), fallback)


def _fit_spherical_kmeans(
    locations: DataFrame, centroids: np.ndarray, count: int
) -> np.ndarray:
    """Run Lloyd's algorithm on the sphere until it converges on `count` non-empty clusters."""
    for _ in range(MAX_SETTLING_PASSES):
        if len(centroids) < count:
            farthest_points = locations.orderBy(
                array_min(_distances(centroids)).desc(), *_AXES
            ).select(*_AXES)
            centroids = np.vstack(
                [centroids, farthest_points.limit(count - len(centroids)).collect()]
            )
        weighted_sums = [F.sum(col(axis) * col("count")) for axis in _AXES]
        cluster_sums = np.array(
            sorted(
                locations.groupBy(_nearest_centroid(centroids))
                .agg(*weighted_sums)
                .collect()
            )
        )
        active_centroids = centroids[cluster_sums[:, 0].astype(int)]
        means = _normalize_vectors(cluster_sums[:, 1:], fallback=active_centroids)
        if (
            len(active_centroids) == count
            and np.linalg.norm(means - active_centroids, axis=1).max() * EARTH_RADIUS_KM
            <= SETTLED_KM
        ):
            return centroids
        centroids = means
    raise RuntimeError(
        f"the service regions had not settled after {MAX_SETTLING_PASSES} passes"
    )


def cluster_service_regions(
    positions: DataFrame, count: int = 12, seed: int = 0
) -> DataFrame:
    """Add each position's `cluster` and that cluster's `center_lat` and `center_lon`.

    Produces `count` non-empty clusters, or one per distinct location if there are fewer. MLlib's centroids lie
    inside the sphere, so they are projected onto its surface and refined until convergence.
    """
    points, _ = materialize(positions.withColumns(_unit_vector()), "positions")
    locations, location_count = materialize(points.groupBy(*_AXES).count(), "places")
    centroids = np.array([[0.0, 0.0, 1.0]])
    if location_count > count > 1:
        features = locations.withColumn("features", array_to_vector(array(*_AXES)))
        model = KMeans(k=count, seed=seed, weightCol="count").fit(features)
        centroids = _normalize_vectors(
            np.array(model.clusterCenters()), fallback=centroids
        )
    if location_count:
        centroids = _fit_spherical_kmeans(
            locations, centroids, min(count, location_count)
        )
    x, y, z = centroids.T
    latitudes = np.degrees(np.arctan2(z, np.hypot(x, y)))
    longitudes = np.degrees(np.arctan2(y, x))
    return points.select(
        *positions.columns, _nearest_centroid(centroids).alias("cluster")
    ).withColumns(
        {
            "center_lat": lit(latitudes.tolist())[col("cluster")],
            "center_lon": lit(longitudes.tolist())[col("cluster")],
        }
    )
