"""Deduplicated views of the telemetry archive, which contains duplicate rows and corrected samples.

Both views project only the requested columns, so only those are read and shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import max_by

from foilwake.functions.columns import ColumnOrName, all_non_empty, all_not_null
from foilwake.operators.timeline import Timeline

TRACK_KEY = ("boat", "race_number")
TRACK_POINT_KEY = (*TRACK_KEY, "event_time")

# The same key reordered for sorting, which is fastest with a high-cardinality leading column.
TRACK_POINT_KEY_BY_TIME = ("event_time", *TRACK_KEY)

# A track is the sequence of points for one boat in one race. A five-minute block holds about 1,500 points.
TRACK_TIMELINE = Timeline(TRACK_KEY, "event_time", block_seconds=300)


def samples(telemetry: DataFrame, *columns: ColumnOrName) -> DataFrame:
    """Return the given columns for each distinct sample; rows with the same ``sample_id`` are duplicates."""
    return telemetry.select("sample_id", *columns).distinct()


def track_points(
    telemetry: DataFrame, *columns: str, **derived_columns: Column
) -> DataFrame:
    """Return the requested and derived columns of the last-sent sample per boat, race and event time.

    Filter on values after deduplication: filtering first could retain superseded samples. Derive
    numbers and flags from text here rather than downstream, so that Spark can aggregate without sorting.
    """
    projections = {**{name: name for name in columns}, **derived_columns}
    points = telemetry.filter(all_non_empty(*TRACK_KEY) & all_not_null("event_time"))
    latest_values = (
        max_by(expr, "sample_id").alias(name) for name, expr in projections.items()
    )
    return (
        points.groupBy(*TRACK_POINT_KEY_BY_TIME)
        .agg(*latest_values)
        .select(*TRACK_POINT_KEY, *projections)
    )
