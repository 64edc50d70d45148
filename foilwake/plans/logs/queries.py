"""Entry points for the log jobs, which run on a capture directory or any directory of CSV logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from foilwake.plans.logs import load, publish
from foilwake.plans.logs.profile import LogProfile
from foilwake.session import new_scratch_path
from foilwake.sources.captures import BOAT_TOPIC, CAPTURE_END, Capture
from foilwake.sources.reports import Reports
from foilwake.sources.topics import RecordFolder

OPENING_MATCH = publish.Match("AUK", "TERN", "RR1_Match_1")
REPLAYED_ROWS = range(1, 620_402)


def fleet_log_publish(
    spark: SparkSession, data_dir: str, rows: range = REPLAYED_ROWS
) -> DataFrame:
    """Replay a row range of every boat's log to the boat topic and return the all-string JSON events."""
    scratch_dir = new_scratch_path(spark, "fleet-replay")
    sink = RecordFolder(f"{scratch_dir}/topic", name=BOAT_TOPIC)
    logs = Capture(spark, data_dir).logs()
    messages = publish.publish_fleet(
        logs, sink, Reports(f"{scratch_dir}/reports"), rows, publish.Stamps(CAPTURE_END)
    )
    return spark.read.schema(messages.schema).parquet(sink.path)


def match_log_publish(
    spark: SparkSession, data_dir: str, match: publish.Match = OPENING_MATCH
) -> DataFrame:
    """Replay one match from both boats' logs to the boat topic and return the typed JSON events."""
    scratch_dir = new_scratch_path(spark, "match-replay")
    sink = RecordFolder(f"{scratch_dir}/topic", name=BOAT_TOPIC)
    logs = Capture(spark, data_dir).logs()
    messages = publish.publish_match(
        logs,
        match,
        sink,
        Reports(f"{scratch_dir}/reports"),
        stamps=publish.Stamps(CAPTURE_END),
    )
    return spark.read.schema(messages.schema).parquet(sink.path)


def log_profile_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a full profile and return each log file's size, racing share and whether it could be analysed."""
    return LogProfile(Capture(spark, data_dir).logs()).write(
        Reports(new_scratch_path(spark, "log-profile"))
    )


def log_profile_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the log files, in total and by whether they can be analysed."""
    return LogProfile(Capture(spark, data_dir).logs()).summary()


def log_header_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each log file's missing, extra, duplicate or reordered columns to detect schema drift before loading."""
    return Capture(spark, data_dir).logs().header_differences()


def log_column_kinds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each log file's inferred column types with the declared types."""
    return LogProfile(Capture(spark, data_dir).logs()).column_kinds()


def log_leg_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each log file's racing rows by leg, most frequent first."""
    return LogProfile(Capture(spark, data_dir).logs()).leg_distribution()


def log_numeric_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute min, max, mean, median, standard deviation and null count per numeric log column over racing rows."""
    return LogProfile(Capture(spark, data_dir).logs()).numeric_profile()


def log_text_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute distinct count, null count and the five most frequent values per text log column over racing rows."""
    return LogProfile(Capture(spark, data_dir).logs()).text_profile()


def log_boolean_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count true, false and null values per boolean log column over racing rows."""
    return LogProfile(Capture(spark, data_dir).logs()).boolean_profile()


def log_typed_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all logs into one typed table, tolerating schema drift and malformed values."""
    scratch_dir = new_scratch_path(spark, "typed-logs")
    return load.load_typed_logs(
        Capture(spark, data_dir).logs(),
        f"{scratch_dir}/table",
        Reports(f"{scratch_dir}/reports"),
    )


def match_split_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export every match in the logs, partitioned by race, and return the manifest."""
    scratch_dir = new_scratch_path(spark, "matches")
    return publish.export_matches(
        Capture(spark, data_dir).logs(),
        f"{scratch_dir}/races",
        Reports(f"{scratch_dir}/reports"),
    )


def duel_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the per-second duel table from the logs, using their recorded event time."""
    return load.backfill_duels(
        Capture(spark, data_dir).logs(), new_scratch_path(spark, "duels")
    )
