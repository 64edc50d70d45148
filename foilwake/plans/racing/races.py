"""Race analysis: starts, legs, crossings, lead changes and results."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    avg,
    coalesce,
    col,
    count,
    count_if,
    lag,
    lit,
    max_by,
    min_by,
    rank,
    row_number,
    when,
)

from foilwake.functions.columns import (
    finite_or_null,
    is_finite,
    mean,
    all_not_null,
    total,
)
from foilwake.functions.sailing import (
    FINISHED,
    FIRST_LEG,
    is_foiling,
    leg_code,
    valid_reading_or_null,
)
from foilwake.functions.times import add_seconds, seconds_between, window_index
from foilwake.operators.blocks import BLOCK_COLUMN, with_prefix_aggregates
from foilwake.operators.lookup import Lookup
from foilwake.operators.timeline import Timeline
from foilwake.plans.windows import DUEL_KEY, pair_boats_by_second
from foilwake.schema import SPEED
from foilwake.sources.archive import TRACK_KEY, TRACK_TIMELINE, track_points


def summarize_legs(telemetry: DataFrame) -> DataFrame:
    """Aggregate time, speed, VMG, distance and foiling share per boat for each leg between start and finish."""
    points = track_points(
        telemetry,
        leg_number=leg_code(),
        speed=valid_reading_or_null(SPEED),
        vmg=finite_or_null("vmg"),
        distance=finite_or_null("distance_to_prev"),
        foiling=is_foiling(),
    )
    return (
        points.filter(col("leg_number").between(FIRST_LEG, FINISHED - 1))
        .groupBy(*TRACK_KEY, "leg_number")
        .agg(
            count("*").alias("points"),
            F.min("event_time").alias("start_time"),
            F.max("event_time").alias("end_time"),
            avg("speed").alias("avg_speed"),
            F.max("speed").alias("max_speed"),
            mean("vmg").alias("avg_vmg"),
            total("distance").alias("distance_covered"),
            (count_if("foiling") / count("*")).alias("foiling_share"),
        )
    )


def compute_race_results(telemetry: DataFrame) -> DataFrame:
    """Compute each starter's finish time, elapsed time, place and gap to the winner (null for non-finishers).

    A race starts at the earliest first-leg sample from any boat. A boat's finish time is its first
    ``FINISHED`` sample after the race start. Tied boats share a place.
    """
    event_time = col("event_time")
    leg = col("leg")
    first_leg_time = when(leg == FIRST_LEG, event_time)
    start_finish_points = (
        track_points(telemetry, leg=leg_code())
        .filter(leg.isin(FIRST_LEG, FINISHED))
        .withColumn(
            BLOCK_COLUMN, window_index(event_time, TRACK_TIMELINE.block_seconds)
        )
    )
    starters = (
        with_prefix_aggregates(
            start_finish_points,
            ["race_number"],
            "event_time",
            F.min,
            race_start=first_leg_time,
        )
        .groupBy(*TRACK_KEY)
        .agg(
            F.min(first_leg_time).alias("own_start"),
            F.min(
                when((leg == FINISHED) & (event_time > col("race_start")), event_time)
            ).alias("finish_time"),
        )
        .filter(all_not_null("own_start"))
    )
    finish_window = Window.partitionBy("race_number").orderBy(
        asc_nulls_last("finish_time")
    )
    race_window = finish_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    start_time = F.min("own_start").over(race_window)
    return starters.select(
        "race_number",
        "boat",
        start_time.alias("start_time"),
        "finish_time",
        seconds_between(start_time, "finish_time").alias("elapsed_seconds"),
        when(all_not_null("finish_time"), rank().over(finish_window))
        .cast("bigint")
        .alias("place"),
        seconds_between(F.min("finish_time").over(race_window), "finish_time").alias(
            "behind_seconds"
        ),
    )


def detect_lead_changes(telemetry: DataFrame) -> DataFrame:
    """Return the top two boats and their margin at each mark and at the finish, flagging lead changes."""
    mark_key = ("race_number", "leg_number")
    entry_rank = row_number().over(
        Window.partitionBy(*mark_key).orderBy("entry_time", "boat")
    )
    previous_leader = lag("leader").over(
        Window.partitionBy("race_number").orderBy("leg_number")
    )
    return (
        track_points(telemetry, leg_number=leg_code())
        .filter(col("leg_number") > FIRST_LEG)
        .groupBy(*mark_key, "boat")
        .agg(F.min("event_time").alias("entry_time"))
        .withColumn("order", entry_rank)
        .filter(col("order") <= 2)
        .groupBy(*mark_key)
        .agg(
            min_by("boat", "order").alias("leader"),
            max_by("boat", "order").alias("chaser"),
            F.min("entry_time").alias("entry_time"),
            seconds_between(F.min("entry_time"), F.max("entry_time")).alias(
                "margin_seconds"
            ),
        )
        .filter(col("leader") != col("chaser"))
        .withColumn(
            "lead_changed", coalesce(col("leader") != previous_leader, lit(False))
        )
    )


def start_report(telemetry: DataFrame, approach_seconds: int = 10) -> DataFrame:
    """Return each boat's mean speed and latest state in the ``approach_seconds`` before the race start."""
    event_time = col("event_time")
    start_time_lookup = Lookup(
        track_points(telemetry, on_first_leg=leg_code() == FIRST_LEG)
        .groupBy(*TRACK_KEY)
        .agg(F.min(when(col("on_first_leg"), event_time)).alias("start_time"))
        .withColumn(
            "start_time", F.min("start_time").over(Window.partitionBy("race_number"))
        )
        .filter(all_not_null("start_time")),
        TRACK_KEY,
    )
    # Filtering before deduplication is safe here because a sample and its corrections share an event time.
    prestart_samples = start_time_lookup.attach(
        telemetry, spread_by="sample_id"
    ).filter(
        (event_time >= add_seconds("start_time", -approach_seconds))
        & (event_time < col("start_time"))
    )
    state_columns = {
        "speed": valid_reading_or_null(SPEED),
        "distance_to_start": finite_or_null("distance_to_start"),
        "is_foiling": is_foiling().cast("bigint"),
    }
    approach_stats = (
        track_points(prestart_samples, **state_columns)
        .filter(all_not_null("speed"))
        .groupBy(*TRACK_KEY)
        .agg(
            count("*").alias("approach_points"),
            avg("speed").alias("approach_speed"),
            F.max(event_time).alias("point_time"),
            *(max_by(name, event_time).alias(name) for name in state_columns),
        )
    )
    return start_time_lookup.table.join(
        approach_stats, ["race_number", "boat"], "left"
    ).fillna({"approach_points": 0})


def detect_crossings(telemetry: DataFrame, max_gap_seconds: int = 2) -> DataFrame:
    """Return each second in which two duelling boats on the same leg swapped sides across the course.

    ``ahead`` is the boat further along the leg (null if they were level), and ``metres`` is its lead.
    """
    is_on_course = (
        is_finite("x") & is_finite("y") & col("leg").between(FIRST_LEG, FINISHED - 1)
    )
    points = track_points(telemetry, "opponent", "x", "y", leg=leg_code()).filter(
        is_on_course
    )
    pairs = pair_boats_by_second(
        points, "event_time", col("event_time"), x=col("x"), y=col("y"), leg=col("leg")
    )

    # The y axis points upwind, and odd-numbered legs are sailed upwind.
    a_ahead = when(
        col("a.y") != col("b.y"), (col("a.y") > col("b.y")) == (col("a.leg") % 2 == 1)
    )
    relative_positions = pairs.filter(col("a.leg") == col("b.leg")).select(
        *DUEL_KEY,
        "window_start",
        col("a.leg").alias("leg_number"),
        when(a_ahead, col("boat_a")).when(~a_ahead, col("boat_b")).alias("ahead"),
        finite_or_null(F.abs(col("a.y") - col("b.y"))).alias("metres"),
        (col("a.x") > col("b.x")).alias("side"),
    )
    is_crossing = (col("side") != col("previous.side")) & (
        seconds_between("previous.window_start", "window_start") <= max_gap_seconds
    )
    duel_timeline = Timeline(DUEL_KEY, "window_start", TRACK_TIMELINE.block_seconds)
    return duel_timeline.with_previous(
        relative_positions, ["side"], where=is_crossing
    ).drop("side", "previous")
