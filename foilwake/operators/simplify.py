"""Line simplification after Ramer (1972) and Douglas and Peucker (1973), for polylines of any length.

Each segment of a polyline is split at the point farthest from the chord between its endpoints, until
all points are within the tolerance. On a zigzag or spiral each split would separate only one vertex,
so beyond a fixed depth every other level bisects the segment at its time midpoint instead.

For segments too large for one task, Spark finds the split point by aggregation; smaller segments are
simplified within a task using NumPy. Both paths use the same rule and arithmetic, so they keep the same points.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Sequence
from functools import reduce
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    max_by,
    min_by,
    nanvl,
    struct,
    timestamp_micros,
    try_divide,
    unix_micros,
    when,
)
from pyspark.sql.types import LongType, StructType

from foilwake.operators.lookup import Lookup
from foilwake.session import materialize, write_out

POINTS_PER_TASK = 250_000

# Pickle this module's functions by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# A segment's ID ("stretch") is the time of its first point ("place"); each line's first segment uses this sentinel instead.
_INITIAL_SEGMENT_ID = -(2**63)

_FORCED_BISECTION_DEPTH = 24


def simplify_lines(
    points_df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    tolerance: float,
    points_per_task: int = POINTS_PER_TASK,
) -> DataFrame:
    """Simplify polylines of finite ``x`` and ``y``, ordered by a unique timestamp, preserving both endpoints.

    Every dropped point is within ``tolerance`` of the line segment that replaces it. ``skipped`` counts
    the points dropped immediately before each returned point.
    """
    segment_keys = [*keys, "stretch"]
    pending_df = materialize(
        points_df.select(
            *keys,
            lit(_INITIAL_SEGMENT_ID).alias("stretch"),
            unix_micros(time_col).alias("place"),
            "x",
            "y",
        )
    )
    small_segment_dfs, endpoint_dfs = [], []
    for depth in count():
        large_segments = Lookup(
            _summarise_segments(pending_df, segment_keys).filter(
                col("points") > max(points_per_task, 2)
            ),
            segment_keys,
        )
        if not large_segments.size_bytes:
            small_segment_dfs.append(pending_df.withColumn("depth", lit(depth)))
            break
        split_points = Lookup(
            _choose_split_points(
                large_segments.attach(pending_df, spread_by="place"),
                segment_keys,
                tolerance,
                depth,
            ),
            segment_keys,
        )
        joined_df = split_points.attach(
            pending_df, "points", "cut", "first", "last", spread_by="place", how="left"
        )
        small_segment_dfs.append(
            joined_df.filter(isnull("points")).select(
                *pending_df.columns, lit(depth).alias("depth")
            )
        )
        endpoint_dfs.append(
            _select_endpoints(
                joined_df.filter(isnotnull("points") & isnull("cut")), keys
            )
        )
        pending_df = write_out(
            _split_segments(joined_df.filter(isnotnull("cut"))).select(
                *pending_df.columns
            )
        )

    schema = StructType(pending_df.drop("stretch").schema.fields[:]).add(
        "skipped", LongType()
    )
    simplified_df = (
        reduce(DataFrame.union, small_segment_dfs)
        .groupBy(*segment_keys)
        .applyInArrow(lambda table: _simplify_segment(table, tolerance), schema)
    )
    vertices_df = reduce(DataFrame.unionByName, endpoint_dfs, simplified_df)
    return vertices_df.select(
        *keys, timestamp_micros("place").alias(time_col), "x", "y", "skipped"
    )


def _summarise_segments(points_df: DataFrame, segment_keys: Sequence[str]) -> DataFrame:
    def build_endpoint(agg_func) -> Column:
        return struct(
            *(agg_func(name, "place").alias(name) for name in ("place", "x", "y"))
        )

    return points_df.groupBy(*segment_keys).agg(
        F.count("*").alias("points"),
        build_endpoint(min_by).alias("first"),
        build_endpoint(max_by).alias("last"),
    )


def _should_bisect(depth: int) -> bool:
    return depth >= _FORCED_BISECTION_DEPTH and depth % 2 == 0


def _choose_split_points(
    points_df: DataFrame, segment_keys: Sequence[str], tolerance: float, depth: int
) -> DataFrame:
    """Return each large segment's split time as ``cut``, or null if it is within tolerance. Ties go to the earliest point."""
    point_time = col("place")
    start_time = col("first.place")
    end_time = col("last.place")
    squared_distance = _squared_distance_to_segment()
    score = (
        -F.abs(2 * point_time - start_time - end_time)
        if _should_bisect(depth)
        else squared_distance
    )
    split_time = when(
        F.max(squared_distance) > tolerance**2,
        max_by(point_time, struct(score, -point_time)),
    )
    interior_df = points_df.filter((start_time < point_time) & (point_time < end_time))
    return interior_df.groupBy(*segment_keys, "points", "first", "last").agg(
        split_time.alias("cut")
    )


def _squared_distance_to_segment() -> Column:
    chord_dx = col("last.x") - col("first.x")
    chord_dy = col("last.y") - col("first.y")
    point_dx = col("x") - col("first.x")
    point_dy = col("y") - col("first.y")
    projection = try_divide(
        point_dx * chord_dx + point_dy * chord_dy,
        chord_dx * chord_dx + chord_dy * chord_dy,
    )
    fraction = least(greatest(projection, lit(0.0)), lit(1.0))
    residual_x = point_dx - fraction * chord_dx
    residual_y = point_dy - fraction * chord_dy
    return nanvl(residual_x * residual_x + residual_y * residual_y, lit(math.inf))


def _split_segments(points_df: DataFrame) -> DataFrame:
    """Assign points to their new segments, duplicating each split point so it ends one segment and starts the next."""
    point_time = col("place")
    segment_id = when(point_time > col("cut"), col("cut")).otherwise(col("stretch"))
    segment_ids = when(
        point_time == col("cut"), array(segment_id, point_time)
    ).otherwise(array(segment_id))
    return points_df.withColumn("stretch", explode(segment_ids))


def _select_endpoints(points_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    is_segment_end = col("place") == col("last.place")
    is_line_start = (col("place") == col("first.place")) & (
        col("stretch") == _INITIAL_SEGMENT_ID
    )
    skipped_count = when(is_segment_end, col("points") - 2).otherwise(0)
    return points_df.filter(is_segment_end | is_line_start).select(
        *keys, "place", "x", "y", skipped_count.alias("skipped")
    )


def _simplify_segment(table: pa.Table, tolerance: float) -> pa.Table:
    """Simplify one segment, omitting its first point if a preceding segment already emits it."""
    table = table.sort_by("place")
    vertex_indices = _select_vertices(
        *(table[name].to_numpy() for name in ("place", "x", "y")),
        tolerance,
        table["depth"][0].as_py(),
    )
    skipped_counts = np.diff(vertex_indices, prepend=-1) - 1
    start = 0 if table["stretch"][0].as_py() == _INITIAL_SEGMENT_ID else 1
    simplified = table.drop_columns(["stretch", "depth"]).take(vertex_indices[start:])
    return simplified.append_column("skipped", pa.array(skipped_counts[start:]))


def _select_vertices(
    times: np.ndarray, x: np.ndarray, y: np.ndarray, tolerance: float, depth: int
) -> np.ndarray:
    """Return the vertex indices to keep for a segment at recursion ``depth``. Each pass splits all pending subsegments."""
    keep_mask = np.zeros(len(times), dtype=bool)
    keep_mask[[0, -1]] = True
    interior = np.arange(1, len(times) - 1)
    first = np.zeros_like(interior)
    last = np.full_like(interior, len(times) - 1)
    while len(interior):
        squared_distances = _squared_distances_to_segments(
            x[last] - x[first],
            y[last] - y[first],
            x[interior] - x[first],
            y[interior] - y[first],
        )
        scores = (
            -np.abs(2 * times[interior] - times[first] - times[last])
            if _should_bisect(depth)
            else squared_distances
        )

        is_segment_start = interior == first + 1
        segment_starts = np.flatnonzero(is_segment_start)
        segment_ids = np.cumsum(is_segment_start) - 1
        exceeds_tolerance = (
            np.maximum.reduceat(squared_distances, segment_starts)[segment_ids]
            > tolerance**2
        )
        has_max_score = (
            scores == np.maximum.reduceat(scores, segment_starts)[segment_ids]
        )
        split_indices = np.minimum.reduceat(
            np.where(has_max_score, interior, len(times)), segment_starts
        )[segment_ids]
        keep_mask[split_indices[exceeds_tolerance]] = True

        is_pending = exceeds_tolerance & (interior != split_indices)
        first = np.where(interior > split_indices, split_indices, first)[is_pending]
        last = np.where(interior < split_indices, split_indices, last)[is_pending]
        interior, depth = interior[is_pending], depth + 1
    return np.flatnonzero(keep_mask)


def _squared_distances_to_segments(
    chord_dx: np.ndarray,
    chord_dy: np.ndarray,
    point_dx: np.ndarray,
    point_dy: np.ndarray,
) -> np.ndarray:
    squared_length = chord_dx * chord_dx + chord_dy * chord_dy
    projection = np.divide(
        point_dx * chord_dx + point_dy * chord_dy,
        squared_length,
        out=np.zeros_like(squared_length),
        where=squared_length != 0,
    )
    fraction = np.fmin(np.maximum(projection, 0), 1)
    residual_x = point_dx - fraction * chord_dx
    residual_y = point_dy - fraction * chord_dy
    return np.fmin(residual_x * residual_x + residual_y * residual_y, np.inf)
