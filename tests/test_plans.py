"""Test physical plan properties that matter at scale but do not show up in results on small datasets."""

import re

import pytest

from foilwake.catalog import QUERIES
from foilwake.functions.sailing import is_valid_for_duel
from foilwake.plans.dashboards.points import point_writes
from foilwake.plans.windows import DUEL_INPUTS, duels
from foilwake.sources.captures import Capture
from foilwake.sources.events import decode_events
from tests.compare import get_physical_plan

ANALYSES = [
    name
    for name, query in QUERIES.items()
    if query.__module__.split(".")[-2] in ("monitoring", "quality", "racing")
    and name != "track_simplify"
]


@pytest.fixture
def plan_of(spark, settings, awkward_capture):
    settings({"spark.sql.maxMetadataStringLength": "10000"})
    return lambda name: get_physical_plan(QUERIES[name](spark, awkward_capture))


@pytest.mark.parametrize("name", ANALYSES)
def test_analyses_avoid_python_udfs_and_cross_joins(plan_of, name):
    assert not re.search("Cartesian|NestedLoop|Python|InPandas|InArrow", plan_of(name))


@pytest.mark.parametrize(
    "name, filters",
    [
        (
            "duel_track",
            [
                "EqualTo(measurement",
                "In(field",
                "GreaterThanOrEqual(point_time",
                "LessThan(point_time",
            ],
        ),
        ("bottleneck_gauges", ["In(metric", "GreaterThan(ts", "LessThanOrEqual(ts"]),
        ("store_write_rates", ["In(metric", "EqualTo(output"]),
        (
            "wind_field_grid",
            ["IsNotNull(event_time", "LessThanOrEqual(true_wind_speed_value"],
        ),
    ],
)
def test_filters_are_pushed_down_to_scan(plan_of, name, filters):
    [pushed_filters] = re.findall("PushedFilters: (.*), ReadSchema", plan_of(name))
    assert all(expected in pushed_filters for expected in filters)


def test_archive_scan_prunes_unused_columns(plan_of):
    [schema] = re.findall("ReadSchema: struct<(.*)>", plan_of("telemetry_gaps"))
    assert set(re.findall(r"(\w+):", schema)) == {
        "sample_id",
        "boat",
        "race_number",
        "event_time",
        "leg",
    }


@pytest.mark.parametrize(
    "name",
    [
        "fleet_gauges",
        "duel_track",
        "duel_gauges",
        "series_wide_export",
        "host_cpu_gauges",
    ],
)
def test_panels_shuffle_once_after_partial_aggregation(plan_of, name):
    _, pre_shuffle_plan = plan_of(name).split("Exchange")
    assert "partial_" in pre_shuffle_plan


def test_payload_is_parsed_once_despite_filters_and_aggregations(
    spark, awkward_capture
):
    capture = Capture(spark, awkward_capture)
    events_df = decode_events(capture.boat_messages(), DUEL_INPUTS).where(
        is_valid_for_duel()
    )
    for df in (
        duels("arrival_order").windows(events_df, "ingest_time"),
        point_writes(capture.result_messages()),
    ):
        assert get_physical_plan(df).count("from_json(") == 1


@pytest.mark.parametrize(
    "name", ["message_field_audit", "store_refusal_report", "result_delivery_lag"]
)
def test_reports_parse_payload_once(plan_of, name):
    assert plan_of(name).count("from_json(") == 1


def test_log_line_is_split_once(spark, awkward_capture):
    df = Capture(spark, awkward_capture).logs().typed().where(is_valid_for_duel())
    assert get_physical_plan(df).count("split(") == 1


def test_payloads_and_log_lines_are_parsed_without_shuffle(spark, recorded):
    capture = Capture(spark, recorded)
    for df in (decode_events(capture.boat_messages()), capture.logs().typed()):
        assert "partitioning" not in get_physical_plan(df)


def test_top_values_are_limited_before_shuffle(plan_of):
    assert re.search(r"WindowGroupLimit .* 5, Partial", plan_of("log_text_profile"))
