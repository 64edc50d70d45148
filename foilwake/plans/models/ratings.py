"""Rate boats from their duel results with the Bradley-Terry model (1952).

A boat of strength s beats one of strength t with probability s / (s + t). As a prior, each boat gets one win and
one loss against a dummy opponent of strength 1, which fixes the scale and keeps unbeaten boats' ratings finite.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, cosh, count, exp, lit, tanh, try_divide, when

from foilwake.plans.models.duels import get_duel_results
from foilwake.session import write_out

_RELATIVE_TOLERANCE = 1e-5
_MAX_ITERATIONS = 1_000


def compute_strength_ratings(telemetry: DataFrame) -> DataFrame:
    """Return each boat's contest count, win count and fitted Bradley-Terry strength."""
    boat_a = col("boat_a")
    boat_b = col("boat_b")
    a_won = col("a_won")
    results = write_out(
        get_duel_results(telemetry)
        .groupBy(
            when(a_won, boat_a).otherwise(boat_b).alias("winner"),
            when(a_won, boat_b).otherwise(boat_a).alias("loser"),
        )
        .agg(count("*").alias("weight"))
    )
    boats = (
        _build_head_to_head(results)
        .groupBy("boat")
        .agg(F.sum("sailed").alias("contests"), F.sum("won").alias("wins"))
    )
    return _fit_strengths(results, boats).select(
        *boats.columns, exp("log_strength").alias("strength")
    )


def _build_head_to_head(results: DataFrame) -> DataFrame:
    """Unpivot each result into one row per ``boat``, with the duels ``sailed`` and ``won`` against its ``rival``."""
    stack_expr = (
        "stack(2, winner, loser, weight, loser, winner, 0L) AS (boat, rival, won)"
    )
    return results.selectExpr(stack_expr, "weight AS sailed")


def _fit_strengths(results: DataFrame, boats: DataFrame) -> DataFrame:
    """Fit log-strengths by gradient ascent until each boat's expected wins match its actual wins.

    Step sizes follow Barzilai and Borwein (1988). The strengths stay in a DataFrame, and only three
    scalars are collected to the driver per iteration.
    """
    log_strength, step, gradient, curvature = map(
        col, ("log_strength", "step", "surplus", "slope")
    )
    win_probability = 1 / (1 + exp(col("rival_log_strength") - log_strength))
    prior_curvature = 1 / (1 + cosh(log_strength))

    state = boats.withColumns(
        dict.fromkeys(("log_strength", "step", "earlier_surplus"), lit(0.0))
    )
    for _ in range(_MAX_ITERATIONS):
        opponents = state.select(
            col("boat").alias("rival"), log_strength.alias("rival_log_strength")
        )
        state = write_out(
            _build_head_to_head(results)
            .join(opponents, "rival")
            .join(state, "boat")
            .groupBy(*state.columns)
            .agg(
                (
                    F.sum(col("won") - col("sailed") * win_probability)
                    - tanh(log_strength / 2)
                ).alias("surplus"),
                (
                    F.sum(col("sailed") * win_probability * (1 - win_probability))
                    + prior_curvature
                ).alias("slope"),
            )
        )
        error_bound, step_size, max_newton_step = state.agg(
            F.max(F.abs(gradient) / prior_curvature),
            try_divide(
                F.sum(step**2 * curvature),
                F.sum(step * (col("earlier_surplus") - gradient)),
            ),
            F.max(F.abs(gradient) / curvature),
        ).first()
        if (error_bound or 0) < _RELATIVE_TOLERANCE:
            return state
        delta = min(step_size or 0.5, 1 / max_newton_step) * gradient / curvature
        updates = {
            "log_strength": log_strength + delta,
            "step": delta,
            "earlier_surplus": gradient,
        }
        state = state.withColumns(updates).drop("surplus", "slope")
    raise RuntimeError(f"The strengths did not settle within {_MAX_ITERATIONS} passes")
