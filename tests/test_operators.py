"""Test the generic operators against brute-force references, using small blocks so most rows are near a boundary."""

import math
from itertools import accumulate, combinations, pairwise
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id, when

from foilwake.functions.times import MICROS_PER_SECOND
from foilwake.operators.blocks import (
    BLOCK_COLUMN,
    assign_range_blocks,
    with_prefix_aggregates,
    with_row_index,
)
from foilwake.operators.lookup import Lookup
from foilwake.operators.proximity import find_pairs_within_distance
from foilwake.operators.simplify import simplify_lines
from foilwake.operators.statistics import describe
from foilwake.operators.timeline import Timeline, first_since, sum_between
from tests import brute_force
from tests.builders import at, make_df, collect_dicts, collect_sorted_tuples
from tests.compare import get_physical_plan

SERIES_SCHEMA = "key string, event_time timestamp, x double, mark string"


@pytest.fixture(scope="module")
def points():
    rng = Random(7)
    rows = []
    for key, length in [("hot", 400), ("small", 30), (None, 30), ("single", 1)]:
        intervals = rng.choices(
            [0.25, 0.5, 1, 2, 2.25, 45], [8, 8, 4, 2, 1, 0.3], k=length
        )
        marks = accumulate(
            range(length),
            lambda mark, _: rng.choice([mark] * 9 + ["a", "b", None]),
            initial="a",
        )
        rows += [
            {
                "key": key,
                "event_time": at(seconds),
                "x": rng.randrange(240) / 4,
                "mark": mark,
            }
            for seconds, mark in zip(accumulate(intervals), marks)
        ]
    return rng.sample(rows, len(rows))


@pytest.fixture(scope="module")
def series(points):
    return brute_force.group_rows(points, "key", order="event_time").values()


@pytest.fixture(params=[1, 7])
def timeline(request):
    return Timeline(("key",), "event_time", block_seconds=request.param)


def collect_by_point(df, *columns):
    rows = collect_sorted_tuples(df, "key", "event_time", *columns)
    assert len({row[:2] for row in rows}) == len(rows)
    return {row[:2]: row[2] if len(columns) == 1 else row[2:] for row in rows}


def place(point):
    return point["key"], point["event_time"]


def elapsed_seconds(start_point, end_point):
    return (end_point["event_time"] - start_point["event_time"]).total_seconds()


def test_with_previous_finds_rows_across_empty_blocks(spark, timeline, points, series):
    lagged_df = timeline.with_previous(
        make_df(spark, SERIES_SCHEMA, points), ["x"], where=col("previous.x") < col("x")
    )
    expected = {
        place(b): a["x"]
        for group in series
        for a, b in pairwise(group)
        if a["x"] < b["x"]
    }
    assert collect_by_point(lagged_df, "previous.x") == expected


def test_runs_are_merged_across_blocks(spark, timeline, points, series):
    expected = {}
    for group in series:
        boundaries = [
            i
            for i, (a, b) in enumerate(pairwise(group), 1)
            if a["mark"] != b["mark"] or elapsed_seconds(a, b) > 2
        ]
        for start, stop in pairwise([0, *boundaries, len(group)]):
            run, next_time = group[start:stop], (
                group[stop]["event_time"] if stop < len(group) else None
            )
            if run[0]["mark"]:
                expected[place(run[0])] = (
                    run[-1]["event_time"],
                    len(run),
                    next_time,
                    sum(p["x"] for p in run),
                )

    runs_df = timeline.runs(
        make_df(spark, SERIES_SCHEMA, points), col("mark"), 2, total=(F.sum, "x")
    )
    actual_df = runs_df.withColumnRenamed("start_time", "event_time")
    assert (
        collect_by_point(actual_df, "end_time", "points", "next_time", "total")
        == expected
    )


def test_range_windows_include_rows_from_adjacent_blocks(
    spark, timeline, points, series
):
    def build_aggregates(window):
        x = col("x")
        return {
            "sum": sum_between(
                x, window, -3 * MICROS_PER_SECOND, 2 * MICROS_PER_SECOND
            ),
            "first": first_since(x, window, -3 * MICROS_PER_SECOND),
        }

    frames = {
        place(p): [q["x"] for q in group if -3 <= elapsed_seconds(p, q) <= 2]
        for group in series
        for p in group
    }
    actual_df = timeline.with_surroundings(
        make_df(spark, SERIES_SCHEMA, points), build_aggregates, 3, 2
    )
    assert collect_by_point(actual_df, "sum", "first") == {
        point_key: (sum(frame), frame[0]) for point_key, frame in frames.items()
    }


def test_forward_fill_has_unbounded_lookback(spark, timeline, points, series):
    expected = {}
    for group in series:
        expected |= zip(
            map(place, group),
            accumulate(
                (p["mark"] for p in group), lambda last_mark, mark: mark or last_mark
            ),
        )
    assert (
        collect_by_point(
            timeline.fill_forward(make_df(spark, SERIES_SCHEMA, points), "mark"), "mark"
        )
        == expected
    )


def test_exponential_smoothing_matches_recursive_formula(
    spark, timeline, points, series
):
    expected = {}
    for group in series:
        expected[place(group[0])] = group[0]["x"]
        for a, b in pairwise(group):
            weight = math.exp(-elapsed_seconds(a, b) / 0.5)
            expected[place(b)] = weight * expected[place(a)] + (1 - weight) * b["x"]
    smoothed_df = timeline.damp(
        make_df(spark, SERIES_SCHEMA, points), ["x"], time_constant=0.5
    )
    assert collect_by_point(smoothed_df, "x") == pytest.approx(expected, abs=1e-10)


def test_row_index_is_consecutive_when_group_spans_many_blocks(spark, points, series):
    blocks_df = assign_range_blocks(
        make_df(spark, SERIES_SCHEMA, points), "key", "event_time", size=50
    )
    assert blocks_df.filter("key = 'hot'").select(BLOCK_COLUMN).distinct().count() > 5
    expected = {
        place(point): index for group in series for index, point in enumerate(group)
    }
    assert (
        collect_by_point(
            with_row_index(blocks_df, ["key"], "event_time", "index"), "index"
        )
        == expected
    )


def test_blocks_stay_balanced_with_skewed_ids(spark, settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    values = Random(3).sample(range(1000), 1000)
    df = make_df(
        spark,
        "id bigint, x bigint",
        ({"id": index**6, "x": x} for index, x in enumerate(values)),
    )
    blocks_df = assign_range_blocks(df, "id", size=64)

    assert (
        max(
            size
            for _, size in collect_sorted_tuples(
                blocks_df.groupBy(BLOCK_COLUMN).count()
            )
        )
        == 64
    )
    actual = collect_sorted_tuples(
        with_prefix_aggregates(blocks_df, [], "id", F.max, best=col("x")), "id", "best"
    )
    assert [prefix_max for _, prefix_max in actual] == [
        None,
        *accumulate(values[:-1], max),
    ]


@pytest.mark.parametrize("interpolate", [True, False])
def test_statistics_are_exact_across_blocks(spark, points, series, interpolate):
    df = make_df(
        spark, SERIES_SCHEMA, [*points, {"key": "hot"}, {"key": "blank"}]
    ).filter("key IS NOT NULL")
    stats_df = describe(
        df,
        ["key"],
        col("x"),
        {"low": 0.0, "p50": 0.5, "p90": 0.9},
        interpolate,
        block_size=25,
    )
    actual = {row.pop("key"): row for row in collect_dicts(stats_df)}

    assert actual.pop("blank") == dict.fromkeys(actual["hot"]) | {
        "value_count": 0,
        "null_count": 1,
    }
    for group in (group for group in series if group[0]["key"]):
        key, values = group[0]["key"], sorted(point["x"] for point in group)
        quantiles = {
            name: (
                np.quantile(values, probability)
                if interpolate
                else values[int(probability * (len(values) - 1) + 0.5)]
            )
            for name, probability in {"low": 0.0, "p50": 0.5, "p90": 0.9}.items()
        }
        counts = {"value_count": len(values), "null_count": int(key == "hot")}
        moments = {
            "mean_value": np.mean(values),
            "std_value": np.std(values, ddof=1) if len(values) > 1 else None,
        }
        assert actual[key] == pytest.approx(
            counts
            | moments
            | quantiles
            | {"min_value": values[0], "max_value": values[-1]}
        )


@pytest.mark.parametrize("how", ["inner", "left"])
def test_oversized_lookup_is_salted_and_matches_broadcast_join(
    spark, settings, points, how
):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    df = make_df(spark, SERIES_SCHEMA, points)
    lookup_df = make_df(
        spark,
        "key string, name string",
        [{"key": key, "name": key.upper()} for key in ("hot", "small", "idle")],
    )
    broadcast_df = Lookup(lookup_df, ["key"]).attach(
        df, spread_by="event_time", how=how
    )
    salted_df = Lookup(lookup_df, ["key"], broadcast_bytes=10, rows_per_task=20).attach(
        df, spread_by="event_time", how=how
    )

    assert (
        collect_sorted_tuples(broadcast_df)
        == collect_sorted_tuples(salted_df)
        == collect_sorted_tuples(df.join(lookup_df, "key", how))
    )
    assert "Exchange hashpartitioning" not in get_physical_plan(broadcast_df)
    assert (
        max(
            size
            for _, size in collect_sorted_tuples(
                salted_df.groupBy(spark_partition_id()).count()
            )
        )
        < 250
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_oversized_lookup_uses_sort_merge_join_regardless_of_spark_size_estimate(
    spark, how
):
    df = spark.range(400).withColumn("key", col("id") % 50)
    lookup_df = spark.range(30).toDF("key")
    joined_df = Lookup(lookup_df, ["key"], broadcast_bytes=10).attach(
        df, spread_by="id", how=how
    )

    assert "SortMergeJoin" in get_physical_plan(joined_df) and collect_sorted_tuples(
        joined_df
    ) == collect_sorted_tuples(df.join(lookup_df, "key", how))


def test_lookup_with_precomputed_key_counts_salts_without_aggregating(
    spark, settings, points
):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    df = make_df(spark, SERIES_SCHEMA, points)
    lookup = Lookup(
        df.groupBy("key").count(),
        ["key"],
        broadcast_bytes=10,
        rows_per_task=20,
        uses="count",
    )
    joined_df = lookup.attach(df, spread_by="event_time")

    assert "Aggregate" not in get_physical_plan(joined_df) and collect_sorted_tuples(
        joined_df
    ) == collect_sorted_tuples(df.join(lookup.table, "key"))
    assert (
        max(
            size
            for _, size in collect_sorted_tuples(
                joined_df.groupBy(spark_partition_id()).count()
            )
        )
        < 250
    )


def test_lookup_distributes_null_join_keys_across_partitions(spark, settings):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    df = spark.range(400).withColumn("key", when(col("id") < 10, "known"))
    lookup_df = make_df(
        spark, "key string, name string", [{"key": "known", "name": "KNOWN"}]
    )
    joined_df = Lookup(lookup_df, ["key"], broadcast_bytes=10).attach(
        df, spread_by="id", how="left"
    )

    assert collect_sorted_tuples(joined_df) == collect_sorted_tuples(
        df.join(lookup_df, "key", "left")
    )
    assert (
        max(
            size
            for _, size in collect_sorted_tuples(
                joined_df.groupBy(spark_partition_id()).count()
            )
        )
        < 150
    )


def test_lookup_is_broadcast_when_selected_columns_fit_threshold(
    spark, settings, points
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    lookup_df = make_df(
        spark, "key string, note string", [{"key": "hot", "note": "x" * 500}]
    )
    lookup = Lookup(lookup_df, ["key"], broadcast_bytes=100)
    df = make_df(spark, SERIES_SCHEMA, points)
    narrow_df = lookup.attach(
        df, F.length("note").alias("length"), spread_by="event_time"
    )
    wide_df = lookup.attach(df, "note", spread_by="event_time")

    assert [
        "_salt" in get_physical_plan(joined_df) for joined_df in (narrow_df, wide_df)
    ] == [False, True]
    assert (
        collect_sorted_tuples(narrow_df, "length")
        == [(500,)] * wide_df.count()
        == [(500,)] * 400
    )


@pytest.mark.parametrize(
    "latitude, longitude, spread",
    [(-24.4, 180, 0.002), (89.999, 0, 180), (0, 0, 0.002)],
)
def test_pairs_within_distance_match_brute_force(spark, latitude, longitude, spread):
    rng = Random(5)
    positions = [
        {
            "id": index,
            "second": index % 2,
            "boat": rng.choice("AAABCD"),
            "latitude": latitude + rng.uniform(-0.001, 0.001),
            "longitude": (longitude + rng.uniform(-spread, spread) + 180) % 360 - 180,
        }
        for index in range(200)
    ]
    expected = [
        (a["id"], b["id"])
        for a, b in combinations(
            sorted(positions, key=lambda position: position["boat"]), 2
        )
        if a["second"] == b["second"]
        and a["boat"] != b["boat"]
        and brute_force.distance_metres(a, b) <= 50
    ]
    df = make_df(
        spark,
        "id bigint, second bigint, boat string, latitude double, longitude double",
        positions,
    )
    assert len(expected) > 100
    assert collect_sorted_tuples(
        find_pairs_within_distance(df, 50, ["second"], "boat").selectExpr(
            "a.id AS a", "b.id AS b"
        )
    ) == sorted(expected)


def test_simplification_meets_tolerance_and_point_limit_regardless_of_task_size(spark):
    rng = Random(11)
    shapes = {
        "zigzag": [
            (3.0 * step, abs(step % 80 - 40) + rng.uniform(-2, 2))
            for step in range(400)
        ],
        "loop": [
            (90 * math.sin(step * math.pi / 100), 90 * math.cos(step * math.pi / 100))
            for step in range(201)
        ],
        "straight": [(float(step), rng.uniform(-2, 2)) for step in range(300)],
        "there and back": [(60.0 - abs(step - 60), 0.0) for step in range(121)],
        "moored": [(1.0, 1.0)] * 150,
        "single": [(0.0, 0.0)],
    }
    lines = {
        (key,): [
            {"key": key, "event_time": at(step), "x": x, "y": y}
            for step, (x, y) in enumerate(shape)
        ]
        for key, shape in shapes.items()
    }
    df = make_df(
        spark,
        "key string, event_time timestamp, x double, y double",
        sum(lines.values(), []),
    )
    simplified_df = simplify_lines(df, ["key"], "event_time", 5)
    simplified_lines = brute_force.group_rows(
        collect_dicts(simplified_df), "key", order="event_time"
    )
    assert collect_sorted_tuples(
        simplify_lines(df, ["key"], "event_time", 5, points_per_task=100)
    ) == collect_sorted_tuples(simplified_df)

    for key, line in lines.items():
        brute_force.assert_valid_simplification(
            line, simplified_lines[key], tolerance=5
        )
        assert len(simplified_lines[key]) <= brute_force.count_douglas_peucker_points(
            line, tolerance=5
        )


def test_deeply_recursive_line_keeps_at_most_twice_the_douglas_peucker_points(spark):
    shape = [
        (3.0 * step, abs(step % 20 - 10) * (3 + step / 100)) for step in range(2_000)
    ]
    line = [
        {"key": "tacks", "event_time": at(step), "x": x, "y": y}
        for step, (x, y) in enumerate(shape)
    ]
    df = make_df(spark, "key string, event_time timestamp, x double, y double", line)
    simplified_line = collect_dicts(
        simplify_lines(df, ["key"], "event_time", 5).orderBy("event_time")
    )
    brute_force.assert_valid_simplification(line, simplified_line, tolerance=5)
    assert (
        1
        < len(simplified_line)
        / brute_force.count_douglas_peucker_points(line, tolerance=5)
        <= 2
    )
