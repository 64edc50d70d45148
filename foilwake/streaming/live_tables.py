"""Streaming jobs that upsert into tables: rows are written immediately and updated as more data arrives."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, max_by, struct, when
from pyspark.sql.streaming import StreamingQuery

from foilwake.functions.columns import last_non_null, all_non_empty, all_not_null
from foilwake.functions.geo import haversine_metres
from foilwake.functions.sailing import (
    leg_code,
    valid_reading_or_null,
    is_valid_position,
)
from foilwake.functions.times import window_start
from foilwake.plans.dashboards.store import SeriesStore
from foilwake.plans.models import duels
from foilwake.plans.models.fitting import LinearModel
from foilwake.plans.monitoring import incidents, metrics
from foilwake.plans.windows import DUEL_KEY, pair_boats_by_second
from foilwake.schema import (
    DUEL_TAGS,
    HEADING,
    LATITUDE,
    LONGITUDE,
    METRIC_SCHEMA,
    METRIC_SERIES_SCHEMA,
    SPEED,
)
from foilwake.session import materialize
from foilwake.sources import files
from foilwake.sources.changes import ChangeTable
from foilwake.sources.events import decode_events
from foilwake.sources.tables import partition_by_hour, last_per_key
from foilwake.sources.topics import Topic
from foilwake.streaming.runner import BACKLOG, Pace, start_merge_query

_DUEL_WINDOW_KEY_SCHEMA = (
    "race_number string, boat_a string, boat_b string, window_start timestamp"
)
_RECENCY_ORDER = ("event_time", "arrival_order")


def load_series(
    spark: SparkSession,
    source: Topic | Sequence[Topic],
    path: str,
    progress: str,
    pace: Pace = BACKLOG,
) -> StreamingQuery:
    """Load one or more result topics into the time-series store, one point per numeric field."""
    topics = [source] if isinstance(source, Topic) else source
    messages = reduce(DataFrame.unionByName, (topic.stream(spark) for topic in topics))
    store = SeriesStore(spark, path)
    stream_id = " ".join(topic.location for topic in topics)
    return start_merge_query(
        messages, lambda batch_df: store.load(batch_df, stream_id), progress, pace
    )


def get_boat_states_table(spark: SparkSession, path: str) -> ChangeTable:
    """Return the table maintained by :func:`track_boat_states`."""
    schema = (
        "boat string, events bigint, last_time timestamp, speed double, heading double, "
        "race_number string, leg string, latitude double, longitude double"
    )
    return ChangeTable(spark, path, schema, ("boat",), partitions={})


def track_boat_states(
    spark: SparkSession, source: Topic, path: str, progress: str, pace: Pace = BACKLOG
) -> StreamingQuery:
    """Track each boat's position, speed, heading, race and leg, using the latest valid value of each.

    The state is one row per boat, so no watermark is needed and late events are never dropped.
    """
    order_key = struct(*_RECENCY_ORDER)
    input_columns = [
        "boat",
        "event_time",
        SPEED,
        HEADING,
        "race_number",
        "leg",
        LATITUDE,
        LONGITUDE,
    ]
    states = (
        decode_events(source.stream(spark), input_columns)
        .filter(all_non_empty("boat") & all_not_null("event_time"))
        .groupBy("boat")
        .agg(
            count("*").alias("events"),
            F.max("event_time").alias("last_time"),
            last_non_null(valid_reading_or_null(SPEED), order_key).alias("speed"),
            last_non_null(valid_reading_or_null(HEADING), order_key).alias("heading"),
            *(
                max_by(name, when(all_non_empty(name), order_key)).alias(name)
                for name in ("race_number", "leg")
            ),
            max_by(LATITUDE, when(is_valid_position(), order_key)).alias("latitude"),
            max_by(LONGITUDE, when(is_valid_position(), order_key)).alias("longitude"),
        )
    )
    return start_merge_query(
        states, get_boat_states_table(spark, path).upsert, progress, pace
    )


def get_duel_gaps_table(spark: SparkSession, path: str) -> ChangeTable:
    """Return the table maintained by :func:`track_duel_gaps`."""
    return _get_duel_window_table(
        spark,
        path,
        "metres double, speed_a double, speed_b double, leg_a bigint, leg_b bigint",
    )


def track_duel_gaps(
    spark: SparkSession, source: Topic, path: str, progress: str, pace: Pace = BACKLOG
) -> StreamingQuery:
    """Track the distance between the two boats in each duel, and their speeds and legs, per second."""

    def compute_gaps(positions: DataFrame) -> DataFrame:
        value_columns = {
            "latitude": col(LATITUDE),
            "longitude": col(LONGITUDE),
            "speed": col(SPEED),
            "leg": leg_code(),
        }
        return pair_boats_by_second(
            positions, "event_time", struct(*_RECENCY_ORDER), **value_columns
        ).withColumns(
            {
                "metres": haversine_metres(
                    "a.latitude", "a.longitude", "b.latitude", "b.longitude"
                ),
                **{
                    f"{name}_{side}": col(side)[name]
                    for name in ("speed", "leg")
                    for side in "ab"
                },
            }
        )

    events = decode_events(
        source.stream(spark),
        [*DUEL_TAGS, "event_time", LATITUDE, LONGITUDE, SPEED, "leg"],
    )
    return _start_duel_pairing(
        events.filter(is_valid_position()),
        compute_gaps,
        get_duel_gaps_table(spark, path),
        progress,
        pace,
    )


def get_win_probabilities_table(spark: SparkSession, path: str) -> ChangeTable:
    """Return the table maintained by :func:`track_win_chances`."""
    return _get_duel_window_table(
        spark, path, "lead double, chance_a double, chance_b double"
    )


def track_win_chances(
    spark: SparkSession,
    source: Topic,
    path: str,
    progress: str,
    pace: Pace = BACKLOG,
    *,
    model: LinearModel,
) -> StreamingQuery:
    """Predict both boats' win probabilities for every second of each live duel, using a trained model."""

    def predict_probabilities(positions: DataFrame) -> DataFrame:
        return duels.predict_win_probabilities(
            positions, "event_time", "arrival_order", model
        )

    events = decode_events(source.stream(spark), duels.ADVANTAGE_INPUTS).filter(
        duels.has_race_position()
    )
    return _start_duel_pairing(
        events,
        predict_probabilities,
        get_win_probabilities_table(spark, path),
        progress,
        pace,
    )


def _get_duel_window_table(
    spark: SparkSession, path: str, value_schema: str
) -> ChangeTable:
    return ChangeTable(
        spark,
        path,
        f"{_DUEL_WINDOW_KEY_SCHEMA}, {value_schema}",
        ("window_start", *DUEL_KEY),
        partition_by_hour("window_start"),
    )


def _start_duel_pairing(
    events: DataFrame,
    pair_fn: Callable[[DataFrame], DataFrame],
    target_table: ChangeTable,
    progress: str,
    pace: Pace,
) -> StreamingQuery:
    """Store each boat's latest event per second under ``progress``, and recompute the pairs affected by each batch.

    There is no watermark, so one boat's event may arrive any time after its opponent's, and a bad timestamp
    cannot cause other events to be dropped as late.
    """
    keys = ("window_start", *DUEL_TAGS)
    duel_events = events.filter(
        all_non_empty(*DUEL_TAGS) & all_not_null("event_time")
    ).drop("payload")
    duel_events = duel_events.withColumn("window_start", window_start("event_time"))
    positions_table = ChangeTable(
        target_table.spark,
        f"{progress}/fixes",
        duel_events.schema,
        keys,
        partition_by_hour("window_start"),
        _RECENCY_ORDER,
    )

    def upsert_batch(batch_df: DataFrame) -> None:
        latest_events = materialize(last_per_key(batch_df, keys, *_RECENCY_ORDER))
        positions_table.upsert(latest_events)
        target_table.upsert(
            pair_fn(
                positions_table.matching(latest_events, "window_start", "race_number")
            )
        )

    return start_merge_query(duel_events, upsert_batch, progress, pace)


def get_overload_alerts_table(spark: SparkSession, path: str) -> ChangeTable:
    """Return the table maintained by :func:`raise_overload_alerts`. Retracted alerts have ``firing`` set to false."""
    schema = f"{METRIC_SERIES_SCHEMA}, window_start timestamp, readings bigint, worst double, firing boolean"
    return ChangeTable(
        spark,
        path,
        schema,
        ("window_start", *metrics.SERIES_KEY),
        partition_by_hour("window_start"),
    )


def raise_overload_alerts(
    spark: SparkSession,
    samples_path: str,
    path: str,
    progress: str,
    pace: Pace = BACKLOG,
) -> StreamingQuery:
    """Raise an alert for each two-minute window in which a broker, worker or store host stayed overloaded.

    Load readings are stored under ``progress`` and the windows affected by each batch are
    re-evaluated, so a late or corrected sample can raise or retract an alert.
    """
    window_keys = ("window_start", *metrics.SERIES_KEY)
    schema = f"{METRIC_SCHEMA}, window_start timestamp"
    readings_table = ChangeTable(
        spark,
        f"{progress}/readings",
        schema,
        (*window_keys, "ts"),
        partition_by_hour("window_start"),
        ("value",),
    )
    alerts_table = get_overload_alerts_table(spark, path)

    def update_alerts(batch_df: DataFrame) -> None:
        readings = metrics.get_readings(batch_df, *incidents.LOAD_METRICS)
        readings = materialize(
            readings.withColumn(
                "window_start", window_start("ts", incidents.ALERT_SECONDS)
            )
        )
        readings_table.upsert(readings)
        evaluated_windows = materialize(
            incidents.evaluate_overload_windows(
                readings_table.matching(readings, *window_keys)
            )
        )
        firing_keys = (
            alerts_table.matching(evaluated_windows, *window_keys)
            .filter("firing")
            .select(struct(*window_keys).alias("raised"))
        )
        retracted_alerts = evaluated_windows.filter(~col("firing")).join(
            firing_keys, struct(*window_keys) == col("raised"), "semi"
        )
        alerts_table.upsert(evaluated_windows.filter("firing").union(retracted_alerts))

    samples = spark.readStream.schema(METRIC_SCHEMA).parquet(
        files.to_stream_path(spark, samples_path)
    )
    return start_merge_query(
        metrics.select(samples, *incidents.LOAD_METRICS), update_alerts, progress, pace
    )
