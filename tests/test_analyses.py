"""Tests for race and monitoring analyses on small synthetic datasets with hand-computed results."""

import pytest

from foilwake.plans.monitoring import capacity, incidents, metrics, panels
from foilwake.plans.racing import performance, races, tracks, wind
from foilwake.schema import HEADING, LATITUDE, LONGITUDE, METRIC_SCHEMA, SPEED
from tests.builders import at, make_df, telemetry, collect_sorted_tuples


def make_metric_df(spark, metric, values, **labels):
    return make_df(
        spark,
        METRIC_SCHEMA,
        (
            {"metric": metric, "ts": at(s), "value": v, **labels}
            for s, v in values.items()
        ),
    )


def test_rates_handle_counter_resets_and_ignore_outlier_before_window(spark):
    samples_df = make_metric_df(
        spark,
        metrics.POINTS_WRITTEN,
        {0: 1e30, 50: 100, 80: 130, 100: 20, 110: 40, 300: 41},
    )
    rates = dict(
        collect_sorted_tuples(panels.compute_counter_rates(samples_df), "ts", "rate")
    )
    assert rates == {
        at(50): 100 / 50,
        at(80): 30 / 30,
        at(100): 50 / 50,
        at(110): 40 / 30,
    }


def test_overload_episode_ends_on_normal_reading_or_long_gap_but_not_on_nan(spark):
    load_df = make_metric_df(
        spark,
        metrics.WORKER_LOAD,
        {0: 0.9, 30: float("nan"), 300: 1.0, 601: 0.95, 631: 0.89, 661: 0.9},
    )
    actual = collect_sorted_tuples(
        incidents.detect_overload_episodes(load_df), "start_ts", "readings", "worst"
    )
    assert actual == [(at(0), 2, 1.0), (at(601), 1, 0.95), (at(661), 1, 0.9)]


def test_latency_is_regressed_on_total_message_rate_across_topics(spark):
    rate_dfs = [
        make_metric_df(
            spark, metrics.MESSAGES_IN, {0: 50, 30: 100, 60: 200}, topic=topic
        )
        for topic in "ab"
    ]
    latency_df = make_metric_df(
        spark, metrics.PRODUCE_LATENCY, {0: 3, 30: 4, 60: 6, 90: 99}
    )
    [fit] = collect_sorted_tuples(
        capacity.fit_broker_capacity(rate_dfs[0].union(rate_dfs[1]).union(latency_df))
    )
    assert fit[2:] == pytest.approx((3, 400, 0.01, 2, 1))


def test_correction_replaces_original_sample_even_if_out_of_range(spark):
    samples = [(0, 10), (1, 20), (1, 99), (2, 99), (2, 30)]
    telemetry_df = telemetry(
        spark,
        (
            {"event_time": at(second), SPEED: speed, "leg": "up1"}
            for second, speed in samples
        ),
    )
    assert collect_sorted_tuples(
        races.summarize_legs(telemetry_df.union(telemetry_df)), "points", "avg_speed"
    ) == [(3, 20.0)]


def test_race_results_require_finish_after_start_and_rank_ties_equally(spark):
    legs_by_boat = {
        "A": {-900: "postrace", 0: "up1", 100: "postrace"},
        "B": {2: "up1", 100: "postrace"},
        "C": {3: "up1", 700.5: "postrace"},
        "D": {4: "up1"},
        "E": {50: "postrace"},
    }
    rows = (
        {"boat": boat, "event_time": at(s), "leg": leg}
        for boat, legs in legs_by_boat.items()
        for s, leg in legs.items()
    )
    actual = collect_sorted_tuples(
        races.compute_race_results(telemetry(spark, rows)),
        "boat",
        "elapsed_seconds",
        "place",
        "behind_seconds",
    )
    assert actual == [
        ("A", 100, 1, 0),
        ("B", 100, 1, 0),
        ("C", 700.5, 3, 600.5),
        ("D", None, None, None),
    ]


def test_maneuver_loss_uses_five_second_windows_before_and_after_tack(spark):
    speeds = {293: 50, 294: 30, 298: 34, 299: 25, 301: 18, 302: 22, 306: 28, 307: 50}
    rows = (
        {"event_time": at(s), SPEED: v, "maneuver": "tack" if 299 <= s <= 301 else "0"}
        for s, v in speeds.items()
    )
    [tack] = collect_sorted_tuples(
        performance.compute_maneuver_losses(telemetry(spark, rows))
    )
    assert tack[2:] == ("tack", at(299), at(301), 2, 32, 18, 25, False)


def test_gps_outlier_yields_two_jumps_and_date_line_crossing_yields_none(spark):
    longitudes = [179.9999, -179.9999, 0, -179.9998]
    telemetry_df = telemetry(
        spark,
        (
            {"event_time": at(s), LATITUDE: 0, LONGITUDE: lon}
            for s, lon in enumerate(longitudes)
        ),
    )
    assert collect_sorted_tuples(
        tracks.detect_position_jumps(telemetry_df), "event_time"
    ) == [(at(2),), (at(3),)]


def test_circular_mean_wraps_around_north_and_is_null_for_opposite_headings(spark):
    headings = {0: 359, 0.5: 1, 1: 90, 1.5: 270}
    telemetry_df = telemetry(
        spark,
        ({"event_time": at(s), HEADING: heading} for s, heading in headings.items()),
    )
    actual = collect_sorted_tuples(
        wind.compute_direction_means(telemetry_df),
        "window_start",
        "arithmetic_mean",
        "circular_mean",
    )
    assert actual == [(at(0), 180, 0), (at(1), 180, None)]
