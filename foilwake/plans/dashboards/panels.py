"""Panel queries for the navigation and duel dashboards.

Each query takes the store's writes and a reference time ``as_of``, and returns results for all boats.
For a single dashboard, pre-filter the writes with :func:`filter_by_boat` or :func:`filter_by_duel`.
Filters are pushed down to the scan, and writes are deduplicated within each panel's single aggregation.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from datetime import datetime, timedelta
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    concat,
    greatest,
    least,
    max_by,
    struct,
    when,
)

from foilwake.functions.columns import is_finite, all_not_null
from foilwake.functions.display import (
    FOILING_LABELS,
    LEG_LABELS,
    ColourThresholds,
    label_or_null,
    label_or_number,
    map_lookup,
)
from foilwake.functions.times import in_lookback_window, window_end
from foilwake.operators.blocks import assign_range_blocks, with_row_index
from foilwake.plans.dashboards.points import (
    DUEL,
    NAVIGATION,
    NAVIGATION_FIELDS,
    get_latest_points,
)
from foilwake.schema import DUEL_TAGS

LOOKBACK = timedelta(hours=1)
TRACK_LOOKBACK = timedelta(minutes=3)
ACTIVE_LOOKBACK = timedelta(hours=3)

# Gauge colour thresholds in knots, except for the fleet wind gauge, which uses percentages of 24 knots.
SPEED_THRESHOLDS = ColourThresholds("green", {20: "orange", 50: "red"})
VMG_THRESHOLDS = ColourThresholds("green", {20: "orange", 30: "red"})
WIND_BANDS = ColourThresholds.in_percent(
    "green", {70: "orange", 85: "red"}, full_scale=24
)
DUEL_WIND_BANDS = ColourThresholds("green", {80: "red"})


class DuelGauge(NamedTuple):
    """Display settings for one field on the duel dashboard."""

    title_prefix: str
    look_back: timedelta
    display: Callable[[str], Column]


# Duel dashboard gauges, keyed by field. Title prefixes are displayed verbatim.
DUEL_GAUGES = {
    "avg_true_wind_speed": DuelGauge(
        "Velocità vento ", timedelta(minutes=5), DUEL_WIND_BANDS.of
    ),
    "avg_speed": DuelGauge("Velocità ", timedelta(minutes=10), SPEED_THRESHOLDS.of),
    "avg_vmg": DuelGauge("VMG ", timedelta(minutes=10), SPEED_THRESHOLDS.of),
    "is_foiling": DuelGauge(
        "", LOOKBACK, lambda value: label_or_null(value, FOILING_LABELS)
    ),
}


def filter_by_boat(writes: DataFrame, boat: str) -> DataFrame:
    """Return the writes for the given boat."""
    return writes.filter(col("boat") == boat)


def filter_by_duel(writes: DataFrame, boat: str, opponent: str) -> DataFrame:
    """Return both boats' writes for the duels between ``boat`` and ``opponent``."""
    boat_col = col("boat")
    opponent_col = col("opponent")
    return writes.filter(
        ((boat_col == boat) & (opponent_col == opponent))
        | ((boat_col == opponent) & (opponent_col == boat))
    )


def fleet_gauges(writes: DataFrame, as_of: datetime) -> DataFrame:
    """Return each boat's latest value per navigation field in the last hour, with colour bands and labels."""
    return (
        _filter_recent_writes(writes, NAVIGATION, LOOKBACK, as_of)
        .groupBy("boat")
        .agg(*_latest_field_aggs(NAVIGATION_FIELDS))
        .withColumns(
            {
                "speed_band": SPEED_THRESHOLDS.of("avg_speed"),
                "vmg_band": VMG_THRESHOLDS.of("avg_vmg"),
                "wind_band": WIND_BANDS.of("avg_true_wind_speed"),
                "leg_label": label_or_number("leg", LEG_LABELS),
                "foiling_label": label_or_number("is_foiling", FOILING_LABELS),
            }
        )
    )


def fleet_board(writes: DataFrame, as_of: datetime) -> DataFrame:
    """Return the latest navigation point per boat and field in the last hour."""
    recent_writes = _filter_recent_writes(
        writes, NAVIGATION, LOOKBACK, as_of, *NAVIGATION_FIELDS
    )
    return recent_writes.groupBy("boat", "field").agg(*_latest_point_aggs("value"))


def boat_speed_history(writes: DataFrame, as_of: datetime) -> DataFrame:
    """Return each boat's speed time series for the last hour."""
    recent_writes = _filter_recent_writes(
        writes, NAVIGATION, LOOKBACK, as_of, "avg_speed"
    )
    return recent_writes.groupBy("boat", "point_time").agg(
        max_by("value", "write_id").alias("speed")
    )


def boat_picklist(writes: DataFrame, as_of: datetime) -> DataFrame:
    """Return all boats, numbered in name order; ``active`` flags those with navigation data in the last three hours."""
    is_active = (col("measurement") == NAVIGATION) & in_lookback_window(
        "point_time", ACTIVE_LOOKBACK, as_of
    )
    valid_writes = writes.filter(all_not_null("boat") & is_finite("value"))
    boats = valid_writes.groupBy("boat").agg(bool_or(is_active).alias("active"))
    indexed_boats = with_row_index(
        assign_range_blocks(boats, "boat"), [], "boat", "index"
    )
    return indexed_boats.select("boat", (col("index") + 1).alias("position"), "active")


def duel_track(writes: DataFrame, as_of: datetime) -> DataFrame:
    """Return each duelling boat's latest position per second for the last three minutes, timestamped at window end."""
    coordinate_fields = ("latitude", "longitude")
    return (
        _filter_recent_writes(writes, DUEL, TRACK_LOOKBACK, as_of, *coordinate_fields)
        .filter(all_not_null("opponent"))
        .groupBy(*DUEL_TAGS, window_end("point_time").alias("track_time"))
        .agg(*_latest_field_aggs(coordinate_fields))
    )


def duel_speed_history(writes: DataFrame, as_of: datetime) -> DataFrame:
    """Return the last hour's speed time series, with both boats in a duel keyed by the same sorted boat pair."""
    recent_writes = _filter_recent_writes(
        writes, DUEL, LOOKBACK, as_of, "avg_speed"
    ).filter(all_not_null("opponent"))
    return get_latest_points(recent_writes).select(
        least("boat", "opponent").alias("boat_a"),
        greatest("boat", "opponent").alias("boat_b"),
        "race_number",
        "boat",
        "point_time",
        col("value").alias("speed"),
    )


def duel_gauges(writes: DataFrame, as_of: datetime) -> DataFrame:
    """Return each duelling boat's latest wind, speed, VMG and foiling state, using per-gauge lookback windows."""
    max_lookback = max(gauge.look_back for gauge in DUEL_GAUGES.values())
    cutoff_time = map_lookup(
        "field", {name: as_of - gauge.look_back for name, gauge in DUEL_GAUGES.items()}
    )
    title = concat(
        map_lookup(
            "field", {name: gauge.title_prefix for name, gauge in DUEL_GAUGES.items()}
        ),
        "boat",
    )
    display_exprs = [
        when(col("field") == name, gauge.display("value"))
        for name, gauge in DUEL_GAUGES.items()
    ]
    return (
        _filter_recent_writes(writes, DUEL, max_lookback, as_of, *DUEL_GAUGES)
        .filter(all_not_null("opponent") & (col("point_time") >= cutoff_time))
        .groupBy(*DUEL_TAGS, "field")
        .agg(*_latest_point_aggs("value"))
        .select(*DUEL_TAGS, "field", title.alias("title"), "point_time", "value")
        .withColumn("display", coalesce(*display_exprs))
    )


def duel_race_status(writes: DataFrame, as_of: datetime) -> DataFrame:
    """Return each boat's latest reported leg for each of its races in the last hour."""
    return (
        _filter_recent_writes(writes, DUEL, LOOKBACK, as_of, "leg_number")
        .groupBy(*DUEL_TAGS)
        .agg(*_latest_point_aggs("leg_number"))
        .withColumn("leg_label", label_or_number("leg_number", LEG_LABELS))
    )


def _filter_recent_writes(
    writes: DataFrame,
    measurement: str,
    lookback: timedelta,
    as_of: datetime,
    *fields: str,
) -> DataFrame:
    """Return writes in the lookback window with a non-null boat and finite value, limited to ``fields`` if given."""
    predicate = (col("measurement") == measurement) & in_lookback_window(
        "point_time", lookback, as_of
    )
    if fields:
        predicate &= col("field").isin(*fields)
    return writes.filter(predicate & all_not_null("boat") & is_finite("value"))


def _latest_point_aggs(value_alias: str) -> list[Column]:
    latest_value = max_by("value", struct("point_time", "write_id"))
    return [F.max("point_time").alias("point_time"), latest_value.alias(value_alias)]


def _latest_field_aggs(fields: Iterable[str]) -> list[Column]:
    order_key = struct("point_time", "write_id")
    return [
        max_by("value", when(col("field") == name, order_key)).alias(name)
        for name in fields
    ]
