"""Tests that approximate queries stay within their stated error bounds relative to exact results."""

import math
import os
from bisect import bisect_left, bisect_right
from collections import Counter

import pytest

from foilwake.definitions import get_sql_definition
from foilwake.plans.quality import queries
from foilwake.plans.racing.queries import track_simplify
from foilwake.schema import NUMERIC_COLUMNS, TEXT_COLUMNS
from tests import brute_force
from tests.builders import collect_dicts
from tests.compare import run_sql


@pytest.fixture(params=["large", "awkward"])
def capture(request, awkward_capture):
    """Return a capture path. Sketches are exact on small inputs, so the large capture exceeds their capacity."""
    return (
        os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
        if request.param == "large"
        else awkward_capture
    )


def assert_within_rank_error(estimate, sorted_values, quantile, rank_error):
    min_rank = bisect_left(sorted_values, estimate) + 1
    max_rank = bisect_right(sorted_values, estimate)
    tolerance = rank_error * len(sorted_values) + 1
    assert (
        min_rank <= max_rank
        and min_rank - tolerance
        <= quantile * len(sorted_values)
        <= max_rank + tolerance
    )


def test_sensor_quantiles_are_within_rank_error_bound(spark, capture):
    columns = ", ".join(NUMERIC_COLUMNS)
    exact_sql = f"""SELECT boat, name, list(value ORDER BY value) AS sorted
        FROM (UNPIVOT boat_telemetry ON {columns}) WHERE {get_sql_definition("is_racing")} AND isfinite(value) GROUP BY ALL"""
    expected = {
        (row["boat"], row["name"]): row["sorted"]
        for row in run_sql(capture, exact_sql).to_pylist()
    }

    for row in collect_dicts(queries.sensor_quantiles_approx(spark, capture)):
        values = expected.pop((row["boat"], row["column_name"]))
        assert (
            row["value_count"] == len(values) and row["p05"] <= row["p50"] <= row["p95"]
        )
        for name, quantile in {"p05": 0.05, "p50": 0.5, "p95": 0.95}.items():
            assert_within_rank_error(row[name], values, quantile, 0.01)
    assert not expected


def test_delay_quantiles_are_within_rank_error_bound(spark, capture):
    exact_sql = """SELECT source, ingest_time::DATE AS day,
            list((epoch_us(ingest_time) - epoch_us(event_time)) / 1e6) AS delays
        FROM boat_telemetry WHERE event_time IS NOT NULL GROUP BY ALL"""
    expected = {
        (row["source"], row["day"]): sorted(row["delays"])
        for row in run_sql(capture, exact_sql).to_pylist()
    }

    for row in collect_dicts(queries.ingest_delay_quantiles(spark, capture)):
        delays = expected.pop((row["source"], row["day"]))
        assert (row["row_count"], row["max_delay"]) == (len(delays), delays[-1])
        assert row["over_one_second"] == sum(delay > 1 for delay in delays)
        for name, quantile in {"p50": 0.5, "p95": 0.95, "p99": 0.99}.items():
            assert_within_rank_error(row[name], delays, quantile, 0.002)
    assert not expected


def test_distinct_counts_are_within_five_percent(spark, capture):
    exact_sql = f"""SELECT coalesce(day, 'all') AS period, name,
            count(*) AS n, n - count(value) AS nulls, count(DISTINCT value) AS d
        FROM (SELECT *, ingest_time::DATE::VARCHAR AS day FROM boat_telemetry)
        UNPIVOT INCLUDE NULLS (value FOR name IN ({", ".join(TEXT_COLUMNS)})) GROUP BY name, ROLLUP (day)"""
    expected = {
        (row["period"], row["name"]): row
        for row in run_sql(capture, exact_sql).to_pylist()
    }

    for row in collect_dicts(queries.distinct_values_approx(spark, capture)):
        expected_row = expected.pop((row["period"], row["column_name"]))
        assert (row["row_count"], row["null_count"]) == (
            expected_row["n"],
            expected_row["nulls"],
        )
        assert math.isclose(row["distinct_values"], expected_row["d"], rel_tol=0.05)
    assert not expected


def test_frequent_values_include_all_heavy_hitters_and_exclude_rare_values(
    spark, capture
):
    rows_by_column = brute_force.group_rows(
        collect_dicts(queries.frequent_values_approx(spark, capture)), "column_name"
    )
    for name, cells in (
        run_sql(capture, f"SELECT {', '.join(TEXT_COLUMNS)} FROM boat_telemetry")
        .to_pydict()
        .items()
    ):
        counts = Counter(cell for cell in cells if cell is not None)
        total, rows = counts.total(), rows_by_column.get((name,), [])
        assert {value for value, count in counts.items() if count >= 0.02 * total} <= {
            row["value"] for row in rows
        }
        for row in rows:
            count = counts.pop(row["value"])
            assert (
                row["total"] == total
                and count >= 0.01 * total
                and abs(row["estimate"] - count) <= 0.005 * total
            )


def test_simplified_tracks_stay_within_five_metres(spark, any_capture):
    points_sql = f"SELECT boat, race_number, event_time, x, y FROM ({get_sql_definition('track_points')}) WHERE x + y IS NOT NULL"
    original_tracks, simplified_tracks = (
        brute_force.group_rows(rows, "boat", "race_number", order="event_time")
        for rows in (
            run_sql(any_capture, points_sql).to_pylist(),
            collect_dicts(track_simplify(spark, any_capture)),
        )
    )
    assert simplified_tracks.keys() == original_tracks.keys()
    for track_key, points in original_tracks.items():
        brute_force.assert_valid_simplification(
            points, simplified_tracks[track_key], tolerance=5
        )
        assert len(
            simplified_tracks[track_key]
        ) == brute_force.count_douglas_peucker_points(points, tolerance=5)
