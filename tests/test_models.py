"""Model tests using held-out data, brute-force references and synthetic tracks with injected faults."""

import math
from collections import Counter
from itertools import cycle, product
from random import Random

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit, when

from foilwake.definitions import get_sql_definition
from foilwake.functions.sailing import LEGS
from foilwake.plans.models import duels, faults, queries, ratings, sailing
from foilwake.plans.models.queries import TRAINING_CUTOFF
from foilwake.schema import (
    HEADING,
    LATITUDE,
    LONGITUDE,
    SPEED,
    WIND_DIRECTION,
    WIND_SPEED,
)
from foilwake.sources.archive import TRACK_POINT_KEY
from foilwake.sources.captures import Capture
from foilwake.sources.reports import Reports
from foilwake.streaming.queries import duel_win_probability
from tests import brute_force
from tests.builders import at, collect_dicts, telemetry, collect_sorted_tuples
from tests.compare import assert_same_rows, run_sql

IS_RACING = get_sql_definition("is_racing")
COURSE = "course_over_ground_value"


@pytest.fixture
def reports(tmp_path):
    return Reports(str(tmp_path))


def read_report_records(spark, reports, name):
    return collect_dicts(spark.read.parquet(reports.path(name)))


def get_train_test_points(capture, condition="true"):
    """Return the sailing models' input points, split into train (before the cutoff) and test (at or after it)."""
    sql = f"""SELECT boat, race_number, event_time, speed, true_wind_speed_value AS wind_speed, abs(twa) AS angle,
            CASE WHEN foiling <> '' THEN (lower(foiling) = 'foiling')::BIGINT END AS label
        FROM ({get_sql_definition("track_points")})
        WHERE speed IS NOT NULL AND wind_speed BETWEEN 0 AND 60 AND angle <= 180 AND {condition}"""
    points = run_sql(capture, sql).to_pylist()
    return [
        [
            point
            for point in points
            if (point["event_time"] >= TRAINING_CUTOFF) == is_test
        ]
        for is_test in (False, True)
    ]


def count_point_values(rows, *columns):
    return Counter(
        tuple(row[column] for column in (*TRACK_POINT_KEY, *columns)) for row in rows
    )


def test_foiling_classifier_scores_every_test_point(spark, reports, any_capture):
    predictions = collect_dicts(
        queries.foiling_classifier(spark, any_capture, reports=reports)
    )
    assert count_point_values(predictions, "label") == count_point_values(
        get_train_test_points(any_capture)[1], "label"
    )
    assert all(
        0 <= row["probability"] <= 1 and row["predicted"] == (row["probability"] >= 0.5)
        for row in predictions
    )

    errors = [
        row["predicted"] != row["label"]
        for row in predictions
        if row["label"] is not None
    ]
    assert read_report_records(spark, reports, "foiling_error") == [
        {"labelled_points": len(errors), "error_rate": np.mean(errors)}
    ]


def test_foiling_classifier_beats_majority_class_baseline(spark, recorded):
    train_labels, test_labels = (
        [p["label"] for p in split if p["label"] is not None]
        for split in get_train_test_points(recorded)
    )
    baseline_error = np.mean(np.array(test_labels) != round(np.mean(train_labels)))
    assert (
        sailing.foiling_error(queries.foiling_classifier(spark, recorded))
        .first()
        .error_rate
        < baseline_error / 2
    )


def test_speed_model_predicts_in_range_for_every_racing_test_point(
    spark, reports, any_capture
):
    predictions = collect_dicts(
        queries.target_speed_model(spark, any_capture, reports=reports)
    )
    assert count_point_values(predictions, "speed") == count_point_values(
        get_train_test_points(any_capture, IS_RACING)[1], "speed"
    )
    assert all(0 <= row["expected_speed"] <= 60 for row in predictions)
    assert all(
        row["surplus"] == row["speed"] - row["expected_speed"] for row in predictions
    )

    expected_mae = pytest.approx(np.mean([abs(row["surplus"]) for row in predictions]))
    assert read_report_records(spark, reports, "speed_error") == [
        {"points": len(predictions), "mean_absolute_error": expected_mae}
    ]


def test_speed_model_beats_training_mean_baseline(spark, recorded):
    train_speeds, test_speeds = (
        np.array([point["speed"] for point in split])
        for split in get_train_test_points(recorded, IS_RACING)
    )
    mae = (
        sailing.speed_error(queries.target_speed_model(spark, recorded))
        .first()
        .mean_absolute_error
    )
    assert mae < 0.8 * np.abs(test_speeds - train_speeds.mean()).mean()


def test_predictions_are_independent_of_test_labels_and_wind_angle_sign(
    spark, recorded
):
    telemetry_df = Capture(spark, recorded).telemetry()
    is_test = col("event_time") >= lit(TRAINING_CUTOFF)
    cases = [
        (sailing.classify_foiling, "foiling", lit("no")),
        (sailing.expected_speeds, SPEED, 60 - col(SPEED)),
    ]
    for (predict, label_col, altered_label), prediction_col in zip(
        cases, ("probability", "expected_speed")
    ):
        altered_df = telemetry_df.withColumns(
            {
                label_col: when(is_test, altered_label).otherwise(col(label_col)),
                "twa": -col("twa"),
            }
        )
        assert_same_rows(
            *(
                predict(df, TRAINING_CUTOFF).select(*TRACK_POINT_KEY, prediction_col)
                for df in (telemetry_df, altered_df)
            )
        )


@pytest.mark.parametrize("earlier_points", [0, 1])
def test_models_predict_with_zero_or_one_training_point(spark, earlier_points):
    point = {SPEED: 30, WIND_SPEED: 12, "twa": 45, "leg": "up1", "foiling": "foiling"}
    telemetry_df = telemetry(
        spark,
        [point | {"event_time": at(seconds)} for seconds in range(-earlier_points, 1)],
    )
    assert collect_sorted_tuples(
        sailing.classify_foiling(telemetry_df, at(0)), "predicted"
    ) == [(1,)]
    assert collect_sorted_tuples(
        sailing.expected_speeds(telemetry_df, at(0)), "expected_speed"
    ) == [(30.0,)]


def test_sailing_mode_clusters_are_compact_and_ordered_by_speed(
    spark, reports, recorded
):
    feature_cols = ("speed", "wind_speed", "angle")
    actual = collect_dicts(queries.sailing_mode_clusters(spark, recorded, reports))
    assert count_point_values(actual, *feature_cols) == count_point_values(
        sum(get_train_test_points(recorded, IS_RACING), []), *feature_cols
    )

    features = np.array([[row[column] for column in feature_cols] for row in actual])
    modes = np.array([row["mode"] for row in actual])
    centroids = np.array([features[modes == mode].mean(axis=0) for mode in range(6)])
    squared_distances = (
        ((features[:, None] - centroids) / features.std(axis=0)) ** 2
    ).sum(axis=2)
    assert list(centroids[:, 0]) == sorted(centroids[:, 0])
    assert squared_distances[np.arange(len(modes)), modes].sum() <= 0.3 * features.size
    assert (squared_distances.argmin(axis=1) == modes).mean() >= 0.95

    summary = sorted(
        read_report_records(spark, reports, "modes"), key=lambda row: row["mode"]
    )
    assert [row["points"] for row in summary] == list(np.bincount(modes))
    assert np.allclose(
        [[row[column] for column in feature_cols] for row in summary], centroids
    )


@pytest.mark.parametrize(
    "speeds", [[7, 7], [10, 10, 30], [10, 10.001, 10.002, 10.003, 10.004, 50]]
)
def test_up_to_six_distinct_points_get_separate_clusters(spark, speeds):
    points = [
        {"event_time": at(i), SPEED: speed, WIND_SPEED: 9, "twa": 40, "leg": "up1"}
        for i, speed in enumerate(speeds)
    ]
    actual = collect_sorted_tuples(
        sailing.cluster_sailing_modes(telemetry(spark, points)), "speed", "mode"
    )
    assert actual == [(speed, sorted(set(speeds)).index(speed)) for speed in speeds]


def test_strength_ratings_match_zermelo_fixed_point(spark, any_capture):
    sql = f"""WITH finishes AS (
            SELECT * FROM ({get_sql_definition("track_points")}) WHERE leg = 'postrace'
            QUALIFY row_number() OVER (PARTITION BY boat, race_number ORDER BY event_time) = 1
        )
        SELECT w.boat AS winner, l.boat AS loser FROM finishes w JOIN finishes l USING (race_number)
        WHERE w.opponent = l.boat AND l.opponent = w.boat AND w.event_time < l.event_time"""
    matches = [
        (row["winner"], row["loser"]) for row in run_sql(any_capture, sql).to_pylist()
    ]
    assert matches and collect_sorted_tuples(
        queries.boat_strength_ratings(spark, any_capture)
    ) == compute_expected_ratings(matches)


def test_strength_ratings_handle_imbalanced_and_disconnected_fleets(spark):
    matches = (
        [("A", "B")] * 300
        + [("B", "C")] * 40
        + [("C", "B")] * 3
        + [("C", "D"), ("X", "Y")]
    )
    assert collect_sorted_tuples(
        ratings.compute_strength_ratings(make_finish_telemetry(spark, matches))
    ) == compute_expected_ratings(matches)


def test_strength_ratings_handle_cyclic_wins(spark):
    matches = [("A", "B")] * 3 + [("B", "C")] * 2 + [("C", "A")]
    assert collect_sorted_tuples(
        ratings.compute_strength_ratings(make_finish_telemetry(spark, matches))
    ) == compute_expected_ratings(matches)


def make_finish_telemetry(spark, matches):
    finishes = [
        {
            "race_number": f"R{race}",
            "boat": pair[rank],
            "opponent": pair[1 - rank],
            "event_time": at(rank),
        }
        for race, pair in enumerate(matches)
        for rank in (0, 1)
    ]
    return telemetry(spark, (finish | {"leg": "postrace"} for finish in finishes))


def compute_expected_ratings(matches):
    match_counts = Counter(boat for pair in matches for boat in pair)
    win_counts = Counter(winner for winner, _ in matches)
    strengths = sorted(brute_force.strengths(matches).items())
    return [
        (boat, match_counts[boat], win_counts[boat], pytest.approx(strength, rel=1e-4))
        for boat, strength in strengths
    ]


def generate_match_race(rng, race, start_seconds):
    """Generate telemetry for two boats sailing 200-metre legs, each at its own base speed plus noise."""
    samples = []
    for boat, opponent in [("AUK", "TERN"), ("TERN", "AUK")]:
        base_speed, distance = rng.uniform(30, 50), 0.0
        for second in range(80):
            leg, leg_distance = divmod(
                distance := distance + base_speed + rng.gauss(0, 5), 200
            )
            state = {
                "leg": LEGS[min(int(leg), 10)],
                "ydist": 200 - leg_distance,
                SPEED: base_speed + rng.gauss(0, 5),
            }
            samples.append(
                state
                | {
                    "race_number": race,
                    "boat": boat,
                    "opponent": opponent,
                    "event_time": at(start_seconds + second),
                }
            )
    return samples


def test_win_model_is_accurate_on_held_out_synthetic_duels(spark):
    rng = Random(2)
    telemetry_df = telemetry(
        spark,
        [
            row
            for race in range(40)
            for row in generate_match_race(rng, f"R{race}", 100 * race)
        ],
    )
    _, metrics_df = duels.train_win_model(telemetry_df, hold_out_from=at(2_500))
    [metrics] = collect_dicts(metrics_df)
    assert (
        metrics["seconds"] > 500
        and metrics["accuracy"] > 0.85
        and metrics["brier_score"] < 0.1
    )


def test_win_model_has_low_brier_score_on_held_out_recorded_duels(spark, larger):
    _, metrics_df = duels.train_win_model(
        Capture(spark, larger).telemetry(), TRAINING_CUTOFF
    )
    [metrics] = collect_dicts(metrics_df)
    assert metrics["seconds"] > 500 and metrics["brier_score"] < 0.1


def test_streaming_win_probabilities_sum_to_one_and_correlate_with_lead(
    spark, reports, recorded
):
    predictions = collect_dicts(duel_win_probability(spark, recorded, reports=reports))
    assert len(
        {
            (row["race_number"], row["boat_a"], row["boat_b"], row["window_start"])
            for row in predictions
        }
    ) == len(predictions)
    assert all(
        0 < row["chance_a"] < 1 and math.isclose(row["chance_a"] + row["chance_b"], 1)
        for row in predictions
    )
    assert (
        np.corrcoef(
            [row["lead"] for row in predictions],
            [row["chance_a"] for row in predictions],
        )[0, 1]
        > 0.5
    )
    assert len(read_report_records(spark, reports, "held_out_duels")) == 1


def generate_healthy_track(rng, boat):
    """Yield five minutes of noisy sensor readings for a boat whose course crosses north and has one sharp tack."""
    for step in range(1_200):
        speed = 30 + 8 * math.sin(step / 60)
        course = 20 * math.sin(step / 45) + (90 if step > 1_000 else 0)
        wind_direction = 5 * math.sin(step / 200)
        yield {
            "boat": boat,
            "event_time": at(step / 4),
            SPEED: round(speed + rng.gauss(0, 0.2), 2),
            "speed_over_ground_calculated": speed + rng.gauss(0, 0.2),
            HEADING: round(course + 3 + rng.gauss(0, 1), 2) % 360,
            "course_over_ground_value": course % 360,
            WIND_DIRECTION: round(wind_direction + rng.gauss(0, 1), 2) % 360,
            "twa": wind_direction - course,
            WIND_SPEED: round(12 + rng.gauss(0, 0.2), 1),
        }


def test_only_injected_faults_are_flagged(spark):
    rng = Random(4)
    faulty_track = list(generate_healthy_track(rng, "AUK"))
    for step in range(200, 280):
        faulty_track[step][WIND_SPEED] = 12.05
    for step in range(500, 600):
        faulty_track[step][HEADING] = (
            faulty_track[step][HEADING] + 25 * math.sin((step - 500) * math.pi / 100)
        ) % 360
    faulty_track[800][SPEED] += 15

    detected = collect_dicts(
        faults.detect_sensor_faults(
            telemetry(spark, [*faulty_track, *generate_healthy_track(rng, "TERN")])
        )
    )
    injected = {
        (WIND_SPEED, "stuck"): (200, 280),
        (HEADING, "drift"): (500, 600),
        (SPEED, "jump"): (800, 802),
    }
    detected_keys = sorted(
        (row["boat"], row["sensor"], row["fault"]) for row in detected
    )
    assert detected_keys == sorted(("AUK", *key) for key in injected)
    for row in detected:
        start, stop = injected[row["sensor"], row["fault"]]
        assert at(start / 4) <= row["start_time"] <= row["end_time"] < at(stop / 4)
        assert row["points"] > 0.7 * (stop - start)


def test_most_recorded_readings_are_not_flagged(spark, recorded):
    detected = collect_dicts(queries.sensor_fault_detection(spark, recorded))
    assert any(
        row["fault"] == "stuck" and row["sensor"] == WIND_SPEED for row in detected
    )
    reading_count = len(faults.SENSORS) * Capture(spark, recorded).telemetry().count()
    assert sum(row["points"] for row in detected) < 0.05 * reading_count


# Offset added to a reading for an injected jump or drift. The position offset is in metres perpendicular to the course.
FAULT_MAGNITUDES = {
    SPEED: 15,
    HEADING: 60,
    WIND_DIRECTION: 60,
    WIND_SPEED: 8,
    faults.POSITION: 25,
}


def inject_fault(track, sensor, fault_type):
    """Inject a fault of up to ten seconds mid-track, in place, and return its expected detection window."""
    start = track[len(track) // 2]["event_time"]
    window_points = [
        point
        for point in track
        if 0 <= (point["event_time"] - start).total_seconds() < 10
    ]
    columns = [LATITUDE, LONGITUDE] if sensor == faults.POSITION else [sensor]
    valid_points = [
        point
        for point in window_points
        if all(
            math.isfinite(point[column] or math.nan) for column in (*columns, COURSE)
        )
    ]
    for point in valid_points[1:2] if fault_type == "jump" else valid_points:
        if fault_type == "stuck":
            point |= {column: valid_points[0][column] for column in columns}
        elif sensor == faults.POSITION:
            scale = (
                1
                if fault_type == "jump"
                else (point["event_time"] - start).total_seconds() / 4
            )
            offset_degrees = FAULT_MAGNITUDES[sensor] * scale / 111_195
            course = math.radians(valid_points[0][COURSE])
            point[LONGITUDE] += (
                offset_degrees
                * math.cos(course)
                / math.cos(math.radians(point[LATITUDE]))
            )
            point[LATITUDE] -= offset_degrees * math.sin(course)
        else:
            point[sensor] = (point[sensor] + FAULT_MAGNITUDES[sensor]) % (
                60 if sensor in (SPEED, WIND_SPEED) else 360
            )
    return start, at(12, start)


def test_faults_injected_into_recorded_tracks_are_detected_with_few_false_positives(
    spark, larger
):
    telemetry_table = pq.read_table(f"{larger}/boat_telemetry.parquet").sort_by(
        "sample_id"
    )
    points = {
        tuple(map(row.get, TRACK_POINT_KEY)): row
        for row in telemetry_table.to_pylist()
        if all(map(row.get, TRACK_POINT_KEY))
    }
    tracks = brute_force.group_rows(
        points.values(), "boat", "race_number", order="event_time"
    )
    fault_cases = list(product(faults.SENSORS, ["stuck", "drift", "jump"]))
    injected = {
        key: (sensor, fault_type, *inject_fault(tracks[key], sensor, fault_type))
        for key, (sensor, fault_type) in zip(
            sorted(key for key in tracks if len(tracks[key]) > 150), cycle(fault_cases)
        )
    }
    faulty_df = spark.createDataFrame(
        pa.Table.from_pylist(list(points.values()), telemetry_table.schema)
    )
    columns = ("boat", "race_number", "sensor", "fault", "start_time")
    baseline_faults = set(
        collect_sorted_tuples(queries.sensor_fault_detection(spark, larger), *columns)
    )

    detected, false_positives = set(), Counter()
    for boat, race, sensor, fault_type, start in (
        set(collect_sorted_tuples(faults.detect_sensor_faults(faulty_df), *columns))
        - baseline_faults
    ):
        faulty_sensor, _, window_start, window_end = injected.get(
            (boat, race), (None,) * 4
        )
        if sensor == faulty_sensor and window_start <= start <= window_end:
            detected.add((boat, race, sensor, fault_type))
        else:
            false_positives[fault_type] += 1

    outcomes = [
        (*fault[:2], (*key, *fault[:2]) in detected) for key, fault in injected.items()
    ]
    assert {
        (sensor, fault_type)
        for sensor, fault_type, is_detected in outcomes
        if is_detected
    } == set(fault_cases)
    for fault_type in ("stuck", "drift", "jump"):
        detection_flags = [
            is_detected
            for _, injected_type, is_detected in outcomes
            if injected_type == fault_type
        ]
        assert np.mean(detection_flags) >= 0.85 and false_positives[
            fault_type
        ] <= 0.1 * len(detection_flags)
