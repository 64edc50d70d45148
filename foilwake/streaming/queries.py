"""Queries that run the streaming jobs over the backlog in a capture folder and return their output."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnotnull, lit
from pyspark.sql.streaming import StreamingQuery

from foilwake.plans.dashboards import panels
from foilwake.plans.dashboards.points import DUEL, NAVIGATION, POINT_KEY
from foilwake.plans.dashboards.store import SeriesStore
from foilwake.plans.models.duels import train_win_model
from foilwake.plans.models.queries import TRAINING_CUTOFF
from foilwake.plans.windows import (
    VALIDATED_NAVIGATION_SCHEMA,
    DUEL_SCHEMA,
    NAVIGATION_SCHEMA,
)
from foilwake.session import new_scratch_path
from foilwake.sources.captures import CAPTURE_END, Capture
from foilwake.sources.reports import Reports
from foilwake.sources.topics import JsonLines, Topic, read_results
from foilwake.streaming import live_tables, relays, windows
from foilwake.streaming.chains import JobGroup
from foilwake.streaming.runner import FLUSH, Pace, await_queries

Job = Callable[..., StreamingQuery]


def navigation_arrival_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one navigation message per boat and one-second arrival-time window."""
    return _run_job_and_read_results(
        windows.navigation_by_arrival, spark, data_dir, NAVIGATION_SCHEMA
    )


def navigation_event_time_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one navigation message per boat and closed one-second event-time window, with a one-second watermark delay."""
    return _run_job_and_read_results(
        windows.navigation_by_event_time, spark, data_dir, NAVIGATION_SCHEMA
    )


def navigation_quality_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-second navigation aggregates, using only events with valid speed, heading and wind."""
    return _run_job_and_read_results(
        windows.checked_navigation, spark, data_dir, VALIDATED_NAVIGATION_SCHEMA
    )


def duel_race_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one race message per boat, duel and second, with performance, position and tactics."""
    return _run_job_and_read_results(
        windows.duels_by_arrival, spark, data_dir, DUEL_SCHEMA
    )


def asset_passthrough_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each event's tracker id and raw timestamp string, as forwarded to a second topic."""
    return _run_job_and_read_results(
        relays.forward_assets, spark, data_dir, relays.ASSET_SCHEMA
    )


def rolling_wind_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each boat's mean wind speed, gust and lull over a 30-second window sliding every 5 seconds."""
    return _run_job_and_read_results(
        windows.rolling_wind, spark, data_dir, windows.ROLLING_WIND_SCHEMA
    )


def boat_sessions_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each boat's closed sessions, with their start and end times."""
    return _run_job_and_read_results(
        windows.boat_sessions, spark, data_dir, windows.SESSION_SCHEMA
    )


def message_decode_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the boat topic into a typed table, quarantining messages that cannot be decoded."""
    return relays.read_archived_events(
        spark,
        _get_job_table_path(
            relays.archive_events, spark, Capture(spark, data_dir).boat_topic()
        ),
    )


def message_dedupe_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the boat topic's events after deduplicating producer retries."""
    path = _get_job_table_path(
        relays.drop_retries, spark, Capture(spark, data_dir).boat_topic()
    )
    return (
        relays.deduplicated_messages_table(spark, path)
        .read()
        .select("payload_sha256", "boat", "event_time", "message_id")
    )


def boat_state_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each boat's latest known position, speed, heading and leg."""
    path = _get_job_table_path(
        live_tables.track_boat_states, spark, Capture(spark, data_dir).boat_topic()
    )
    return live_tables.get_boat_states_table(spark, path).read()


def duel_gap_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distance between the two boats in each duel, and their speeds and legs, per second."""
    path = _get_job_table_path(
        live_tables.track_duel_gaps, spark, Capture(spark, data_dir).boat_topic()
    )
    return live_tables.get_duel_gaps_table(spark, path).read()


def duel_win_probability(
    spark: SparkSession,
    data_dir: str,
    learn_until: datetime = TRAINING_CUTOFF,
    reports: Reports | None = None,
) -> DataFrame:
    """Train a model on archived duels and return both boats' per-second win probabilities in live duels."""
    capture = Capture(spark, data_dir)
    model, holdout_df = train_win_model(capture.telemetry(), learn_until)
    (reports or Reports(new_scratch_path(spark, "model"))).write(
        "held_out_duels", holdout_df
    )
    path = _get_job_table_path(
        live_tables.track_win_chances, spark, capture.boat_topic(), model=model
    )
    return live_tables.get_win_probabilities_table(spark, path).read()


def series_load_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the result topics into an empty time-series store and return its points."""
    path = _get_job_table_path(
        live_tables.load_series, spark, Capture(spark, data_dir).result_topics()
    )
    return SeriesStore(spark, path).points().select(*POINT_KEY, "value")


def overload_alert_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the alerts for brokers, workers and store hosts that stayed overloaded for a two-minute window."""
    path = _get_job_table_path(
        live_tables.raise_overload_alerts,
        spark,
        Capture(spark, data_dir).path("metric_samples"),
    )
    return (
        live_tables.get_overload_alerts_table(spark, path)
        .read()
        .filter("firing")
        .drop("firing")
    )


def concurrent_stream_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the arrival-time, event-time and duel jobs concurrently and summarize each job's output per boat."""
    group = _create_job_group(spark, data_dir)
    await_queries(*group.start(pace=FLUSH).values())
    return group.written()


def wall_clock_window_streams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return navigation and duel messages windowed by processing time, from live jobs reading one file per second."""
    source = replace(Capture(spark, data_dir).boat_topic(), batch_limit=1)
    group = JobGroup(spark, source, new_scratch_path(spark, "jobs"))
    job_labels = {"arrival": "navigation", "duel": "duel"}
    await_queries(
        *group.start(job_labels, Pace(every="1 second"), wall_clock=True).values(),
        stop_when_idle=True,
    )
    navigation_df, duel_df = (
        group.results(job_name).select(lit(label).alias("job"), "*")
        for job_name, label in job_labels.items()
    )
    return duel_df.unionByName(
        navigation_df.withColumnRenamed("leg", "leg_number"), allowMissingColumns=True
    )


def live_fleet_board(
    spark: SparkSession, data_dir: str, as_of: datetime = CAPTURE_END
) -> DataFrame:
    """Aggregate raw messages into the time-series store and return the latest value per boat and field."""
    points = _populate_series_store("arrival", spark, data_dir).points(
        NAVIGATION, since=as_of - panels.LOOKBACK
    )
    return panels.fleet_board(points, as_of)


def live_duel_track(
    spark: SparkSession, data_dir: str, as_of: datetime = CAPTURE_END
) -> DataFrame:
    """Aggregate raw messages into the time-series store and return the duels' map tracks for the last three minutes."""
    points = _populate_series_store("duel", spark, data_dir).points(
        DUEL, since=as_of - panels.TRACK_LOOKBACK
    )
    return panels.duel_track(points.filter(isnotnull("race_number")), as_of)


def _run_job_and_read_results(
    job: Job, spark: SparkSession, data_dir: str, schema: str
) -> DataFrame:
    work_dir = new_scratch_path(spark, job.__name__)
    sink = JsonLines(f"{work_dir}/messages")
    await_queries(
        job(
            spark,
            Capture(spark, data_dir).boat_topic(),
            sink,
            f"{work_dir}/progress",
            FLUSH,
        )
    )
    return read_results(spark, sink, schema)


def _get_job_table_path(
    job: Job, spark: SparkSession, source: Topic | str, **options
) -> str:
    work_dir = new_scratch_path(spark, job.__name__)
    await_queries(
        job(spark, source, f"{work_dir}/table", f"{work_dir}/progress", **options)
    )
    return f"{work_dir}/table"


def _create_job_group(spark: SparkSession, data_dir: str) -> JobGroup:
    return JobGroup(
        spark, Capture(spark, data_dir).boat_topic(), new_scratch_path(spark, "jobs")
    )


def _populate_series_store(job: str, spark: SparkSession, data_dir: str) -> SeriesStore:
    path = new_scratch_path(spark, "series")
    await_queries(*_create_job_group(spark, data_dir).feed_store([job], path, FLUSH))
    return SeriesStore(spark, path)
