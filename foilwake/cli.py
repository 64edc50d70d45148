"""Telemetry analytics for foiling race boats.

A TOPIC is kafka://servers/name, jsonl:FOLDER for JSON Lines messages, or a directory of Parquet records.
"""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable, Sequence
from datetime import datetime, timezone

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from foilwake.catalog import QUERIES
from foilwake.functions.times import timestamp_literal
from foilwake.plans.archive.navigation import NavigationTable
from foilwake.plans.archive.samples import SampleArchive
from foilwake.plans.dashboards import panels
from foilwake.plans.dashboards.points import DUEL, NAVIGATION
from foilwake.plans.dashboards.store import SeriesStore, write_downsampled
from foilwake.plans.logs import load, publish
from foilwake.plans.logs.profile import LogProfile
from foilwake.plans.models.duels import train_win_model
from foilwake.plans.monitoring import panels as monitoring
from foilwake.schema import (
    METRIC_LABELS,
    METRIC_SCHEMA,
    POINT_WRITE_SCHEMA,
    TELEMETRY_SCHEMA,
)
from foilwake.session import build_session
from foilwake.sources.captures import BOAT_TOPIC
from foilwake.sources.logs import BoatLogs
from foilwake.sources.reports import Reports
from foilwake.sources.topics import Topic, resolve_topic
from foilwake.streaming import live_tables, relays, windows
from foilwake.streaming.chains import WINDOW_JOBS, JobGroup
from foilwake.streaming.runner import Pace, await_queries

Arguments = argparse.Namespace

KAFKA_SINK_JOBS = {
    "navigation": windows.navigation_by_arrival,
    "navigation-event-time": windows.navigation_by_event_time,
    "navigation-checked": windows.checked_navigation,
    "duels": windows.duels_by_arrival,
    "rolling-wind": windows.rolling_wind,
    "sessions": windows.boat_sessions,
    "assets": relays.forward_assets,
}
TABLE_SINK_JOBS = {
    "archive": relays.archive_events,
    "drop-retries": relays.drop_retries,
    "series": live_tables.load_series,
    "boat-states": live_tables.track_boat_states,
    "duel-gaps": live_tables.track_duel_gaps,
}

# Panel name -> (query function, measurement, lookback window). None disables that filter.
PANELS = {
    "fleet-gauges": (panels.fleet_gauges, NAVIGATION, panels.LOOKBACK),
    "fleet-board": (panels.fleet_board, NAVIGATION, panels.LOOKBACK),
    "boat-speed": (panels.boat_speed_history, NAVIGATION, panels.LOOKBACK),
    "boats": (panels.boat_picklist, None, None),
    "duel-track": (panels.duel_track, DUEL, panels.TRACK_LOOKBACK),
    "duel-speed": (panels.duel_speed_history, DUEL, panels.LOOKBACK),
    "duel-gauges": (panels.duel_gauges, DUEL, panels.LOOKBACK),
    "race-status": (panels.duel_race_status, DUEL, panels.LOOKBACK),
}
MONITORING_GAUGES = {
    "bottlenecks": monitoring.bottleneck_gauges,
    "host-cpu": monitoring.host_cpu_gauges,
}
MONITORING_TIME_SERIES = {
    "history": monitoring.label_history,
    "write-rates": monitoring.store_write_rates,
    "brokers": monitoring.broker_overview,
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run a subcommand, exiting with an error message if its arguments are invalid."""
    parser = build_parser()
    args = parser.parse_args(argv)
    try:
        args.run(build_session(args.master), args)
    except (FileNotFoundError, ValueError) as exc:
        parser.error(str(exc))
    except AnalysisException as exc:
        if exc.getCondition() not in ("PATH_NOT_FOUND", "PATH_ALREADY_EXISTS"):
            raise
        parser.error(str(exc))


def run_query(spark: SparkSession, args: Arguments) -> None:
    """Run a named query on a capture directory."""
    query = QUERIES[args.name]
    reports = Reports(args.reports) if args.reports else None
    options = _validate_options(
        query, as_of=args.as_of, learn_until=args.learn_until, reports=reports
    )
    _write_or_show(query(spark, args.capture, **options), args.out)


def run_stream(spark: SparkSession, args: Arguments) -> None:
    """Run a streaming job that reads from a topic and writes to a topic or table."""
    job = KAFKA_SINK_JOBS.get(args.job) or TABLE_SINK_JOBS[args.job]
    sink = (
        resolve_topic(args.sink, args.sink_name)
        if args.job in KAFKA_SINK_JOBS
        else args.sink
    )
    options = _validate_options(job, wall_clock=args.wall_clock or None)
    await_queries(
        job(
            spark,
            _source(args),
            sink,
            args.progress,
            _build_trigger_config(args),
            **options,
        )
    )


def run_jobs(spark: SparkSession, args: Arguments) -> None:
    """Run the selected window jobs concurrently, optionally loading their output into the time-series store."""
    group = JobGroup(spark, _source(args), args.folder)
    if args.store:
        await_queries(
            *group.feed_store(
                args.jobs, args.store, _build_trigger_config(args), args.wall_clock
            )
        )
    else:
        await_queries(
            *group.start(
                args.jobs, _build_trigger_config(args), args.wall_clock
            ).values()
        )
    _write_or_show(group.written(args.jobs).orderBy("job", "boat"))


def run_alerts(spark: SparkSession, args: Arguments) -> None:
    """Stream metric samples from a directory and emit overload alerts."""
    await_queries(
        live_tables.raise_overload_alerts(
            spark, args.samples, args.table, args.progress, Pace(args.every)
        )
    )


def run_win_chances(spark: SparkSession, args: Arguments) -> None:
    """Train a win probability model on archived telemetry and use it to score live duels."""
    model, evaluation_df = train_win_model(
        _read_telemetry(spark, args.telemetry), args.learn_until
    )
    _write_or_show(evaluation_df)
    await_queries(
        live_tables.track_win_chances(
            spark,
            _source(args),
            args.table,
            args.progress,
            _build_trigger_config(args),
            model=model,
        )
    )


def run_publish_fleet(spark: SparkSession, args: Arguments) -> None:
    """Replay every boat's log to a topic, optionally limited to a row range."""
    logs = BoatLogs.from_folder(spark, args.logs)
    reports = Reports(args.reports)
    sink = resolve_topic(args.sink, BOAT_TOPIC)
    publish.publish_fleet(
        logs,
        sink,
        reports,
        range(args.start_row, args.end_row),
        _build_timestamp_config(args),
    )
    _show_reports(spark, reports, "sent", "left_out")


def run_publish_match(spark: SparkSession, args: Arguments) -> None:
    """Replay one match from its two boats' logs to a topic."""
    match = publish.Match(*args.boats, args.race)
    reports = Reports(args.reports)
    logs = BoatLogs.from_folder(spark, args.logs, args.boats)
    sink = resolve_topic(args.sink, BOAT_TOPIC)
    publish.publish_match(logs, match, sink, reports, _build_timestamp_config(args))
    _show_reports(spark, reports, "problems", "sent")


def run_export_matches(spark: SparkSession, args: Arguments) -> None:
    """Export every match in the logs as JSON events, with one directory per race."""
    reports = Reports(args.reports)
    publish.export_matches(BoatLogs.from_folder(spark, args.logs), args.out, reports)
    _show_reports(spark, reports, "problems", "manifest")


def run_profile(spark: SparkSession, args: Arguments) -> None:
    """Profile every CSV log in a directory."""
    reports = Reports(args.reports)
    LogProfile(BoatLogs.from_folder(spark, args.logs)).write(reports)
    _show_reports(spark, reports, "files", "summary")


def run_load_logs(spark: SparkSession, args: Arguments) -> None:
    """Load the logs into a new typed table."""
    reports = Reports(args.reports)
    load.load_typed_logs(BoatLogs.from_folder(spark, args.logs), args.table, reports)
    _show_reports(spark, reports, "header_differences")


def run_backfill(spark: SparkSession, args: Arguments) -> None:
    """Backfill the per-second duel table, rebuilding the dates covered by the logs."""
    load.backfill_duels(BoatLogs.from_folder(spark, args.logs), args.table)


def run_merge_logs(spark: SparkSession, args: Arguments) -> None:
    """Merge exported logs into the sample archive, optionally loading ingested telemetry first."""
    archive = SampleArchive(spark, args.table)
    reports = Reports(args.reports)
    logs = BoatLogs.from_folder(spark, args.logs)
    if args.telemetry:
        archive.load(_read_telemetry(spark, args.telemetry))
    archive.merge_logs(logs, reports)
    _show_reports(spark, reports, "quarantine")


def run_repair(spark: SparkSession, args: Arguments) -> None:
    """Load the navigation table, or repair it with late-arriving samples ingested since a given timestamp."""
    table = NavigationTable(spark, args.table)
    telemetry_df = _read_telemetry(spark, args.telemetry)
    if args.since:
        table.repair(
            telemetry_df,
            late=telemetry_df["ingest_time"] >= timestamp_literal(args.since),
        )
    else:
        table.load(telemetry_df)


def run_store(spark: SparkSession, args: Arguments) -> None:
    """Maintain the time-series store: import writes, merge a result backlog, compact, or write a downsampled copy."""
    store = SeriesStore(spark, args.store)
    if args.import_writes:
        store.import_writes(
            spark.read.schema(POINT_WRITE_SCHEMA).parquet(args.import_writes)
        )
    if args.merge:
        store.load(resolve_topic(args.merge, args.source_name).read(spark))
    if args.compact:
        store.table.compact()
        print(
            "No longer needed once their readers have ended:",
            *store.table.superseded(),
            sep="\n",
        )
    if args.thin_to:
        write_downsampled(store.points(), args.thin_to)


def run_panel(spark: SparkSession, args: Arguments) -> None:
    """Run a dashboard panel query against the time-series store."""
    panel, measurement, lookback = PANELS[args.panel]
    as_of = args.as_of or datetime.now(timezone.utc)
    points_df = SeriesStore(spark, args.store).points(
        measurement, since=as_of - lookback if lookback else None
    )
    if args.duel:
        points_df = panels.filter_by_duel(points_df, *args.duel)
    if args.boat:
        points_df = panels.filter_by_boat(points_df, args.boat)
    _write_or_show(panel(points_df, as_of), args.out)


def run_monitor(spark: SparkSession, args: Arguments) -> None:
    """Run a monitoring panel query on metric samples, optionally filtered by label."""
    samples_df = spark.read.schema(METRIC_SCHEMA).parquet(args.samples)
    for label, value in args.label:
        if label not in METRIC_LABELS:
            raise ValueError(
                f"{label} is not one of the labels {', '.join(METRIC_LABELS)}"
            )
        samples_df = samples_df.filter(samples_df[label] == value)
    as_of = args.as_of or datetime.now(timezone.utc)
    if args.panel in MONITORING_GAUGES:
        _write_or_show(MONITORING_GAUGES[args.panel](samples_df, as_of), args.out)
    else:
        _write_or_show(
            MONITORING_TIME_SERIES[args.panel](
                samples_df.filter(samples_df["ts"] <= timestamp_literal(as_of))
            ),
            args.out,
        )


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with all subcommands."""
    parser = argparse.ArgumentParser(prog="foilwake", description=__doc__)
    parser.add_argument(
        "--master", help="Spark master, if spark-submit or the defaults do not name one"
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Callable, **required_options: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for option, metavar in required_options.items():
            subparser.add_argument(f"--{option}", required=True, metavar=metavar)
        return subparser

    _add_stream_commands(add_command)
    _add_log_commands(add_command)
    _add_table_commands(add_command)
    return parser


def _add_stream_commands(add_command: Callable[..., argparse.ArgumentParser]) -> None:
    stream_parser = add_command(
        "stream", run_stream, source="TOPIC", sink="TOPIC_OR_TABLE", progress="FOLDER"
    )
    stream_parser.add_argument("job", choices=[*KAFKA_SINK_JOBS, *TABLE_SINK_JOBS])
    stream_parser.add_argument(
        "--sink-name", help="the topic that a sink folder stands in for"
    )

    jobs_parser = add_command("jobs", run_jobs, source="TOPIC", folder="FOLDER")
    jobs_parser.add_argument("jobs", nargs="+", choices=list(WINDOW_JOBS))
    jobs_parser.add_argument(
        "--store",
        metavar="TABLE",
        help="load the jobs' messages into this time-series store",
    )
    for subparser in (stream_parser, jobs_parser):
        subparser.add_argument(
            "--wall-clock",
            action="store_true",
            help="use the processing clock, not recorded arrival",
        )

    win_chances_parser = add_command(
        "win-chances",
        run_win_chances,
        telemetry="TABLE",
        source="TOPIC",
        table="TABLE",
        progress="FOLDER",
    )
    win_chances_parser.add_argument(
        "--learn-until",
        required=True,
        type=_moment,
        help="later duels only test the model",
    )

    alerts_parser = add_command(
        "alerts", run_alerts, samples="FOLDER", table="TABLE", progress="FOLDER"
    )
    for subparser in (stream_parser, jobs_parser, win_chances_parser, alerts_parser):
        subparser.add_argument(
            "--every",
            metavar="INTERVAL",
            help='keep running, e.g. "1 second"; default: the backlog only',
        )
    for subparser in (stream_parser, jobs_parser, win_chances_parser):
        subparser.add_argument(
            "--flush",
            action="store_true",
            help="the backlog is complete: write its last windows too",
        )
        subparser.add_argument(
            "--source-name", help="the topic that a source folder stands in for"
        )
        subparser.add_argument(
            "--batch-limit",
            type=int,
            help="most files or Kafka records per micro-batch",
        )


def _add_log_commands(add_command: Callable[..., argparse.ArgumentParser]) -> None:
    fleet_parser = add_command(
        "publish-fleet",
        run_publish_fleet,
        logs="FOLDER",
        sink="TOPIC",
        reports="FOLDER",
    )
    fleet_parser.add_argument("--start-row", type=int, default=publish.ALL_ROWS.start)
    fleet_parser.add_argument(
        "--end-row",
        type=int,
        default=publish.ALL_ROWS.stop,
        help="the first row not to send",
    )

    match_parser = add_command(
        "publish-match",
        run_publish_match,
        logs="FOLDER",
        race="RACE",
        sink="TOPIC",
        reports="FOLDER",
    )
    match_parser.add_argument("--boats", required=True, nargs=2, metavar="BOAT")
    for subparser in (fleet_parser, match_parser):
        subparser.add_argument(
            "--stamp", type=_moment, help="the time that the events carry; default: now"
        )
        subparser.add_argument(
            "--step-millis",
            type=int,
            default=0,
            help="stamp each row of a file so much after the last",
        )

    add_command(
        "export-matches",
        run_export_matches,
        logs="FOLDER",
        out="FOLDER",
        reports="FOLDER",
    )
    add_command("profile", run_profile, logs="FOLDER", reports="FOLDER")
    add_command(
        "load-logs", run_load_logs, logs="FOLDER", table="TABLE", reports="FOLDER"
    )
    add_command("backfill-duels", run_backfill, logs="FOLDER", table="TABLE")
    merge_parser = add_command(
        "merge-logs", run_merge_logs, logs="FOLDER", table="TABLE", reports="FOLDER"
    )
    merge_parser.add_argument("--telemetry", metavar="TABLE")


def _add_table_commands(add_command: Callable[..., argparse.ArgumentParser]) -> None:
    repair_parser = add_command(
        "repair-navigation", run_repair, telemetry="TABLE", table="TABLE"
    )
    repair_parser.add_argument("--since", type=_moment)

    store_parser = add_command("store", run_store, store="TABLE")
    store_parser.add_argument("--import-writes", metavar="TABLE")
    store_parser.add_argument("--merge", metavar="TOPIC")
    store_parser.add_argument(
        "--source-name", help="the topic that the merged folder stands in for"
    )
    store_parser.add_argument(
        "--compact",
        action="store_true",
        help="merge all batches and list the folders left over",
    )
    store_parser.add_argument("--thin-to", metavar="TABLE")

    panel_parser = add_command("panel", run_panel, store="TABLE")
    panel_parser.add_argument("panel", choices=list(PANELS))
    panel_parser.add_argument("--boat")
    panel_parser.add_argument("--duel", nargs=2, metavar="BOAT")

    monitor_parser = add_command("monitor", run_monitor, samples="FOLDER")
    monitor_parser.add_argument(
        "panel", choices=[*MONITORING_GAUGES, *MONITORING_TIME_SERIES]
    )
    monitor_parser.add_argument(
        "--label", nargs=2, action="append", default=[], metavar=("NAME", "VALUE")
    )

    query_parser = add_command("query", run_query, capture="FOLDER")
    query_parser.add_argument(
        "name", choices=list(QUERIES), metavar="NAME", help="one of the queries below"
    )
    query_parser.formatter_class = argparse.RawDescriptionHelpFormatter
    query_parser.epilog = "\n".join(
        f"{name:30}{func.__doc__}" for name, func in QUERIES.items()
    )
    query_parser.add_argument(
        "--learn-until",
        type=_moment,
        help="models learn from the samples before this moment",
    )
    query_parser.add_argument(
        "--reports", metavar="FOLDER", help="where models put their error figures"
    )
    for subparser in (panel_parser, monitor_parser, query_parser):
        subparser.add_argument(
            "--as-of", type=_moment, help="the moment that counts as now"
        )
        subparser.add_argument(
            "--out",
            metavar="TABLE",
            help="write all rows to a new table; default: show the first",
        )


def _moment(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=timezone.utc)


def _validate_options(func: Callable, **options) -> dict:
    """Return the non-None options, raising ValueError if any is not a parameter of ``func``."""
    provided_options = {
        name: value for name, value in options.items() if value is not None
    }
    for name in provided_options.keys() - inspect.signature(func).parameters.keys():
        raise ValueError(
            f"--{name.replace('_', '-')} does not apply to {func.__name__}"
        )
    return provided_options


def _source(args: Arguments) -> Topic:
    return resolve_topic(args.source, args.source_name, args.batch_limit)


def _build_trigger_config(args: Arguments) -> Pace:
    return Pace(args.every, args.flush)


def _build_timestamp_config(args: Arguments) -> publish.Stamps:
    return publish.Stamps(args.stamp or datetime.now(timezone.utc), args.step_millis)


def _read_telemetry(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(TELEMETRY_SCHEMA).parquet(path)


def _write_or_show(df: DataFrame, output_path: str | None = None) -> None:
    if output_path:
        df.write.parquet(output_path)
    else:
        df.show(50, truncate=60)


def _show_reports(spark: SparkSession, reports: Reports, *names: str) -> None:
    for name in names:
        print(reports.path(name))
        _write_or_show(spark.read.parquet(reports.path(name)))
