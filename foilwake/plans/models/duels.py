"""Historical duel results and the in-race win probability model trained on them."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    least,
    lit,
    min_by,
    signum,
    struct,
    tanh,
    when,
)

from foilwake.functions.columns import finite_or_null, all_not_null
from foilwake.functions.sailing import (
    FINISHED,
    UNKNOWN_LEG,
    is_foiling,
    leg_code,
    valid_reading_or_null,
)
from foilwake.functions.times import timestamp_literal
from foilwake.operators.lookup import Lookup
from foilwake.plans.models.fitting import LinearModel, fit_logistic, aggregate_to_grid
from foilwake.plans.windows import DUEL_KEY, pair_boats_by_second
from foilwake.schema import DUEL_TAGS, SPEED
from foilwake.sources.archive import TRACK_KEY, track_points

ADVANTAGE_INPUTS = (*DUEL_TAGS, "event_time", "leg", "ydist", SPEED, "foiling")

# Bin width per feature. Each feature measures boat a's advantage over boat b, from -1 to 1.
_FEATURE_BIN_WIDTHS = {
    "lead": 0.05,
    "late_lead": 0.05,
    "speed_edge": 0.1,
    "foiling_edge": 1,
}


def get_duel_results(telemetry: DataFrame) -> DataFrame:
    """Return one row per duel in which both boats finished and list each other as opponent, excluding ties."""
    boat = col("boat")
    opponent = col("opponent")
    event_time = col("event_time")
    is_finished = leg_code() == FINISHED
    return (
        track_points(
            telemetry, finished=is_finished, opponent=when(is_finished, opponent)
        )
        .filter("finished")
        .groupBy(*TRACK_KEY)
        .agg(
            F.min(event_time).alias("event_time"),
            min_by(opponent, event_time).alias("opponent"),
        )
        .filter(boat != opponent)
        .groupBy(
            "race_number",
            least(boat, opponent).alias("boat_a"),
            greatest(boat, opponent).alias("boat_b"),
        )
        .agg(
            F.min(event_time).alias("decided_at"),
            F.max(event_time).alias("ended_at"),
            min_by(boat < opponent, event_time).alias("a_won"),
        )
        .filter(col("decided_at") < col("ended_at"))
        .drop("ended_at")
    )


def has_race_position() -> Column:
    """Check that an event has an event time and a known leg."""
    return all_not_null("event_time") & (leg_code() != UNKNOWN_LEG)


def compute_advantage_features(
    events: DataFrame, time_column: str, arrival_column: str
) -> DataFrame:
    """Compute boat a's advantage features for each second of each duel in which neither boat has finished.

    ``lead`` is 1 if boat a is a leg ahead and otherwise grows with its lead in metres to the next
    mark; ``late_lead`` weights that by race progress. Null inputs count as zero advantage.
    """
    paired_boats = pair_boats_by_second(
        events.filter(has_race_position()),
        time_column,
        order=struct("event_time", arrival_column),
        leg=leg_code(),
        to_mark=finite_or_null("ydist"),
        speed=valid_reading_or_null(SPEED),
        foiling=is_foiling().cast("double"),
    )

    def boat_diff(name: str) -> Column:
        return coalesce(col("a")[name] - col("b")[name], lit(0.0))

    furthest_leg = greatest("a.leg", "b.leg")
    lead = when(boat_diff("leg") != 0, signum(boat_diff("leg"))).otherwise(
        tanh(-boat_diff("to_mark") / 50)
    )
    features = (
        lead,
        lead * furthest_leg / FINISHED,
        tanh(boat_diff("speed") / 10),
        boat_diff("foiling"),
    )
    return paired_boats.filter(furthest_leg < FINISHED).select(
        *DUEL_KEY,
        "window_start",
        *(value.alias(name) for name, value in zip(_FEATURE_BIN_WIDTHS, features)),
    )


def train_win_model(
    telemetry: DataFrame, hold_out_from: datetime
) -> tuple[LinearModel, DataFrame]:
    """Train a win probability model on duels decided before ``hold_out_from`` and evaluate it on the rest.

    The training set is augmented with the boats swapped, so the two probabilities sum to 1.
    Return the model and its holdout metrics: per-second accuracy and Brier score.
    """
    is_holdout = (col("decided_at") >= timestamp_literal(hold_out_from)).alias(
        "held_out"
    )
    label = col("a_won").cast("int").alias("label")
    results_lookup = Lookup(get_duel_results(telemetry), DUEL_KEY)
    labelled_df = results_lookup.attach(
        compute_advantage_features(telemetry, "event_time", "sample_id"),
        label,
        is_holdout,
        spread_by="window_start",
    )
    binned_df = aggregate_to_grid(labelled_df, _FEATURE_BIN_WIDTHS, "label", "held_out")
    train_df = binned_df.filter(~col("held_out"))
    swapped_df = train_df.withColumns(
        {name: -col(name) for name in _FEATURE_BIN_WIDTHS} | {"label": 1 - col("label")}
    )
    model = fit_logistic(
        train_df.union(swapped_df),
        list(_FEATURE_BIN_WIDTHS),
        ridge=0.02,
        intercept=False,
    )

    abs_error = F.abs(col("label") - model.probability(list(_FEATURE_BIN_WIDTHS)))
    weight = col("weight")
    metrics = binned_df.filter("held_out").agg(
        coalesce(F.sum(weight), lit(0)).alias("seconds"),
        (F.sum(weight * (abs_error < 0.5).cast("int")) / F.sum(weight)).alias(
            "accuracy"
        ),
        (F.sum(weight * abs_error**2) / F.sum(weight)).alias("brier_score"),
    )
    return model, metrics


def predict_win_probabilities(
    events: DataFrame, time_column: str, arrival_column: str, model: LinearModel
) -> DataFrame:
    """Predict both boats' win probabilities for each second of each duel."""
    probability_a = model.probability(list(_FEATURE_BIN_WIDTHS))
    return compute_advantage_features(events, time_column, arrival_column).select(
        *DUEL_KEY,
        "window_start",
        "lead",
        probability_a.alias("chance_a"),
        (1 - probability_a).alias("chance_b"),
    )
