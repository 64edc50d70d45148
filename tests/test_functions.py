"""Tests for column expressions against hand-written results and the standard library. Invalid inputs are synthetic."""

import csv
import io
import math
import re
from datetime import datetime, timedelta, timezone
from itertools import product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit, struct

from foilwake.functions.columns import finite_or_null, last_non_null, total
from foilwake.functions.display import LEG_LABELS, ColourThresholds, label_or_number
from foilwake.functions.geo import haversine_metres
from foilwake.functions.parsing import (
    NUMBER_PATTERN,
    parse_epoch_nanos,
    parse_number,
    parse_time,
    parse_rfc3339,
    split_csv_line,
)
from foilwake.functions.sailing import (
    LEGS,
    is_foiling,
    is_racing,
    leg_code,
    within_sensor_limits,
)
from foilwake.functions.times import (
    timestamp_literal,
    utc_day,
    window_end,
    window_start,
)
from foilwake.functions.wire import to_iso_millis, format_timestamp
from foilwake.schema import SPEED
from tests.builders import NOON, at, evaluate_expression, make_df, collect_sorted_tuples

EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)


def assert_evaluates_to(spark, expression, cases, **column_options):
    assert (
        dict(
            zip(cases, evaluate_expression(spark, expression, cases, **column_options))
        )
        == cases
    )


def test_parse_number_accepts_only_decimal_strings(spark):
    valid_cases = {"7": 7.0, " -.5 ": -0.5, "+1.25e1": 12.5, "3.": 3.0, "1e308": 1e308}
    invalid_inputs = [
        None,
        "",
        " ",
        "NaN",
        "Infinity",
        "inf",
        "1e999",
        "1d",
        "1f",
        "0x1p3",
        "7\t",
        "7\n",
        "1,5",
        "1_0",
        "٣",
    ]
    assert_evaluates_to(
        spark, parse_number("text"), valid_cases | dict.fromkeys(invalid_inputs)
    )


def test_parse_number_matches_regex_on_all_short_strings(spark):
    number_regex = re.compile(NUMBER_PATTERN.replace(r"\z", r"\Z"))
    texts = [
        "".join(chars)
        for length in range(1, 6)
        for chars in product("1 .e+-", repeat=length)
    ]
    assert_evaluates_to(
        spark,
        parse_number("text"),
        {text: float(text) if number_regex.match(text) else None for text in texts},
    )


def test_parse_time_defaults_to_utc_without_offset(spark):
    valid_cases = {
        "2026-05-16T12:00:00Z": NOON,
        "2026-05-16 12:00:00": NOON,
        "2026-05-16T14:00:00.000001+02:00": at(0.000001),
        "2026-05-16 11:30:00.5-00:30": at(0.5),
    }
    invalid_inputs = [
        "2026",
        "2026-05-16",
        "12:00:00",
        "2026-02-30 12:00:00",
        "2026-05-16T24:00:00",
        "2026-05-16T12:00:00 UTC",
    ]
    assert_evaluates_to(
        spark, parse_time("text"), valid_cases | dict.fromkeys(invalid_inputs)
    )


def test_parse_rfc3339_requires_t_separator_and_offset(spark):
    cases = {
        "2026-05-16T12:00:00Z": NOON,
        "2026-05-16 12:00:00Z": None,
        "2026-05-16T12:00:00": None,
    }
    assert_evaluates_to(spark, parse_rfc3339("text"), cases)


def test_epoch_nanoseconds_are_truncated_not_rounded(spark):
    cases = {
        "1778932800000001999": at(0.000001),
        "0": EPOCH,
        "-1": None,
        "1e9": None,
        str(2**63): None,
        "": None,
    }
    assert_evaluates_to(spark, parse_epoch_nanos("text"), cases)


@settings(max_examples=10, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.lists(st.text('a ,"é', max_size=4), min_size=2, max_size=5),
        min_size=20,
        max_size=40,
    )
)
def test_split_csv_line_round_trips_csv_writer_output(spark, rows):
    buffer = io.StringIO()
    csv.writer(buffer).writerows(rows)
    assert (
        evaluate_expression(
            spark, split_csv_line("text"), buffer.getvalue().splitlines()
        )
        == rows
    )


def test_split_csv_line_handles_very_long_quoted_cell(spark):
    long_cell = 'a ""b"", ' * 50_000
    assert evaluate_expression(
        spark, split_csv_line("text"), [f'1,"{long_cell}",']
    ) == [["1", long_cell.replace('""', '"'), ""]]


def test_legs_are_numbered_in_sailing_order(spark):
    cases = {leg: code for code, leg in enumerate(LEGS)} | dict.fromkeys(
        [None, "", "UP1", "up1 ", "down5"], -1
    )
    assert (cases["prestart"], cases["down4"], cases["postrace"]) == (0, 8, 10)
    assert_evaluates_to(spark, leg_code(), cases, name="leg")


def test_is_racing_excludes_only_prestart_postrace_and_null(spark):
    cases = {
        "up1": True,
        "Prestart": True,
        "": True,
        "prestart": False,
        "postrace": False,
        None: False,
    }
    assert_evaluates_to(spark, is_racing(), cases, name="leg")


def test_is_foiling_ignores_case_but_not_whitespace(spark):
    cases = {
        "Foiling": True,
        "FOILING": True,
        "foiling ": False,
        "foiling\n": False,
        "": False,
        None: False,
    }
    assert_evaluates_to(spark, is_foiling(), cases, name="foiling")


def test_sensor_limits_are_inclusive(spark):
    cases = {
        0.0: True,
        60.0: True,
        60.01: False,
        -0.01: False,
        math.nan: False,
        None: None,
    }
    assert_evaluates_to(
        spark, within_sensor_limits(SPEED), cases, name=SPEED, kind="double"
    )


def test_non_finite_values_become_null(spark):
    cases = {1.5: 1.5, math.nan: None, math.inf: None, -math.inf: None}
    assert_evaluates_to(spark, finite_or_null("x"), cases, name="x", kind="double")


def test_colour_thresholds_are_inclusive_lower_bounds(spark):
    thresholds = ColourThresholds.in_percent(
        "green", {70: "orange", 85: "red"}, full_scale=24
    )
    cases = {
        -1.0: "green",
        16.79: "green",
        16.8: "orange",
        20.39: "orange",
        20.4: "red",
        None: None,
    }
    assert_evaluates_to(spark, thresholds.of("x"), cases, name="x", kind="double")


def test_unlabelled_codes_display_as_integers(spark):
    cases = {
        2.0: "Downwind 1",
        -1.0: "Unknow",
        -0.0: "prestart",
        9.0: "9",
        2.5: None,
        None: None,
    }
    assert_evaluates_to(
        spark, label_or_number("x", LEG_LABELS), cases, name="x", kind="double"
    )


def test_haversine_returns_shortest_distance_across_date_line(spark):
    distance = haversine_metres(lit(0.0), lit(179.5), lit(0.0), "x")
    metres_per_degree = 6_371_000 * math.pi / 180
    assert evaluate_expression(
        spark, distance, [179.5, -179.5, -0.5], "x", "double"
    ) == pytest.approx([0, metres_per_degree, 180 * metres_per_degree])


def test_windows_and_days_are_aligned_to_the_epoch(spark):
    bounds = struct(
        window_start("t", 10).alias("start"),
        window_end("t", 10).alias("end"),
        utc_day("t").alias("day"),
    )
    assert evaluate_expression(
        spark, bounds, [at(-0.5, EPOCH), EPOCH], "t", "timestamp"
    ) == [
        {
            "start": at(-10, EPOCH),
            "end": EPOCH,
            "day": EPOCH.date() - timedelta(days=1),
        },
        {"start": EPOCH, "end": at(10, EPOCH), "day": EPOCH.date()},
    ]


def test_format_timestamp_uses_utc_with_millisecond_precision():
    assert (
        format_timestamp(at(0.9999).astimezone(timezone(timedelta(hours=2))))
        == "2026-05-16T12:00:00.999Z"
    )


def test_to_iso_millis_uses_utc_with_millisecond_precision(spark):
    cases = {at(0.9999): "2026-05-16T12:00:00.999Z", None: None}
    assert_evaluates_to(spark, to_iso_millis("t"), cases, name="t", kind="timestamp")


def test_timestamp_literal_rejects_naive_datetime():
    with pytest.raises(ValueError, match="no time zone"):
        timestamp_literal(datetime(2026, 5, 16))


def test_last_non_null_skips_nulls_and_total_is_never_null(spark):
    rows = [("a", 1, 4.0), ("a", 2, 5.0), ("a", 3, None), ("b", 1, None)]
    input_df = make_df(
        spark,
        "key string, place bigint, x double",
        (dict(zip(("key", "place", "x"), row)) for row in rows),
    )
    result_df = input_df.groupBy("key").agg(
        last_non_null("x", "place").alias("last"), total("x").alias("total")
    )
    assert collect_sorted_tuples(result_df) == [("a", 5.0, 9.0), ("b", None, 0.0)]
