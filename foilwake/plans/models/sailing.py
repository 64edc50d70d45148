"""Foiling, expected speed and sailing mode models based on boat speed, wind speed and wind angle."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    col,
    count,
    greatest,
    least,
    lit,
    percentile,
    stddev_pop,
    struct,
    when,
)

from foilwake.functions.columns import all_non_empty, all_not_null
from foilwake.functions.display import map_lookup
from foilwake.functions.sailing import (
    SENSOR_LIMITS,
    is_foiling,
    is_racing,
    within_sensor_limits,
)
from foilwake.functions.times import timestamp_literal
from foilwake.plans.models.fitting import (
    fit_kmeans_centroids,
    fit_linear,
    fit_logistic,
    aggregate_to_grid,
)
from foilwake.schema import SPEED, WIND_SPEED
from foilwake.session import materialize
from foilwake.sources.archive import TRACK_POINT_KEY, track_points

_FEATURE_COLUMNS = ("speed", "wind_speed", "angle")


def _extract_features(
    telemetry: DataFrame, racing_only: bool, **extra_columns: Column
) -> DataFrame:
    """Return speed, wind speed and absolute wind angle for track points where all three are within sensor limits."""
    is_valid = within_sensor_limits(SPEED, WIND_SPEED, "twa")
    points = track_points(
        telemetry,
        speed=when(is_valid & is_racing() if racing_only else is_valid, col(SPEED)),
        wind_speed=col(WIND_SPEED),
        angle=F.abs("twa"),
        **extra_columns,
    )
    return points.filter(all_not_null("speed"))


def _split_by_time(
    telemetry: DataFrame, cutoff: datetime
) -> tuple[DataFrame, DataFrame]:
    event_time = col("event_time")
    return telemetry.filter(event_time < timestamp_literal(cutoff)), telemetry.filter(
        event_time >= timestamp_literal(cutoff)
    )


def classify_foiling(telemetry: DataFrame, learn_until: datetime) -> DataFrame:
    """Train on points before ``learn_until`` and predict the foiling probability for the rest.

    ``label`` is the foiling flag reported by the boat, or null if it is missing.
    """
    label = when(all_non_empty("foiling"), is_foiling().cast("bigint"))
    train_df, test_df = (
        _extract_features(split, racing_only=False, label=label)
        for split in _split_by_time(telemetry, learn_until)
    )
    binned_df = aggregate_to_grid(
        train_df.filter(all_not_null("label")),
        {"speed": 0.25, "wind_speed": 2, "angle": 10},
        "label",
    )
    model = fit_logistic(binned_df, _FEATURE_COLUMNS, ridge=1e-3)
    predictions = test_df.select(
        *TRACK_POINT_KEY,
        "label",
        model.probability(_FEATURE_COLUMNS).alias("probability"),
    )
    return predictions.withColumn(
        "predicted", (col("probability") >= 0.5).cast("bigint")
    )


def foiling_error(predictions: DataFrame) -> DataFrame:
    """Compute the misclassification rate over labelled points."""
    is_misclassified = (col("label") != col("predicted")).cast("double")
    return predictions.agg(
        count("label").alias("labelled_points"),
        avg(is_misclassified).alias("error_rate"),
    )


def expected_speeds(telemetry: DataFrame, learn_until: datetime) -> DataFrame:
    """Fit speed to wind on racing points before ``learn_until`` and return actual and expected speed for the rest."""
    train_df, test_df = (
        _extract_features(split, racing_only=True)
        for split in _split_by_time(telemetry, learn_until)
    )
    binned_df = aggregate_to_grid(
        train_df, {"wind_speed": 0.5, "angle": 2}, label=avg("speed")
    )
    expected_speed = _clamp(_fit_polar_surface(binned_df), *SENSOR_LIMITS[SPEED])
    predictions = test_df.select(
        *TRACK_POINT_KEY, "speed", expected_speed.alias("expected_speed")
    )
    return predictions.withColumn("surplus", col("speed") - col("expected_speed"))


def speed_error(predictions: DataFrame) -> DataFrame:
    """Compute the mean absolute error between actual and expected speed."""
    return predictions.agg(
        count("*").alias("points"), avg(F.abs("surplus")).alias("mean_absolute_error")
    )


def _fit_polar_surface(binned_df: DataFrame) -> Column:
    """Fit speed as a polynomial that is quadratic in wind speed and quartic in wind angle.

    Polynomials extrapolate poorly, so wind speed is clamped to its 1st-99th percentile range.
    """
    wind_bounds = binned_df.agg(
        percentile("wind_speed", [0.01, 0.99], col("weight"))
    ).first()[0]
    if wind_bounds is None:
        return lit(sum(SENSOR_LIMITS[SPEED]) / 2)
    wind = _clamp(col("wind_speed"), *wind_bounds) - sum(wind_bounds) / 2
    angle = col("angle") / 90 - 1
    terms = [wind**i * angle**j for i in range(3) for j in range(5) if i or j]
    return fit_linear(binned_df, terms, ridge=0.01).of(terms)


def _clamp(value: Column, lower: float, upper: float) -> Column:
    return least(greatest(value, lit(float(lower))), lit(float(upper)))


def cluster_sailing_modes(telemetry: DataFrame, num_modes: int = 6) -> DataFrame:
    """Cluster racing points by speed, wind and angle with k-means, numbering the modes by ascending mean speed.

    Each feature is scaled by its standard deviation before distances are computed.
    """
    points = materialize(_extract_features(telemetry, racing_only=True))
    stddevs = points.agg(*map(stddev_pop, _FEATURE_COLUMNS)).first()
    if stddevs[0] is None:
        return points.withColumn("mode", lit(0).cast("bigint"))

    scaled_features = {
        f"scaled_{name}": col(name) / (stddev or 1.0)
        for name, stddev in zip(_FEATURE_COLUMNS, stddevs)
    }
    scaled_points = points.withColumns(scaled_features)
    centroids = fit_kmeans_centroids(
        aggregate_to_grid(scaled_points, dict.fromkeys(scaled_features, 0.1)),
        list(scaled_features),
        num_modes,
    )

    # With few distinct points a cluster can be empty; reseed it with the point farthest from its centroid.
    while True:
        clustered_points = _with_nearest_centroid(
            scaled_points, list(scaled_features), centroids
        )
        cluster_stats = (
            clustered_points.groupBy("cluster")
            .agg(
                avg("speed").alias("speed"),
                F.max(struct("distance", *scaled_features)).alias("outermost"),
            )
            .collect()
        )
        distance, *farthest_point = max(row.outermost for row in cluster_stats)
        if len(cluster_stats) == num_modes or distance == 0:
            break
        centroids = [*(centroids[row.cluster] for row in cluster_stats), farthest_point]

    clusters_by_speed = sorted(cluster_stats, key=lambda row: (row.speed, row.cluster))
    mode = map_lookup(
        "cluster", {row.cluster: rank for rank, row in enumerate(clusters_by_speed)}
    )
    return clustered_points.select(*points.columns, mode.cast("bigint").alias("mode"))


def summarize_modes(clustered_points: DataFrame) -> DataFrame:
    """Return the point count and mean speed, wind speed and angle for each mode."""
    return clustered_points.groupBy("mode").agg(
        count("*").alias("points"),
        *(avg(name).alias(name) for name in _FEATURE_COLUMNS),
    )


def _with_nearest_centroid(
    points: DataFrame, features: Sequence[str], centroids: Sequence[Sequence[float]]
) -> DataFrame:
    squared_distances = [
        sum((col(feature) - value) ** 2 for feature, value in zip(features, centroid))
        for centroid in centroids
    ]
    return (
        points.withColumn("distances", array(*squared_distances))
        .withColumn("distance", array_min("distances"))
        .withColumn(
            "cluster", (array_position("distances", col("distance")) - 1).cast("int")
        )
    )
