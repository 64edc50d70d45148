"""Access to captures: directories with one Parquet table per pipeline stage, from boats to dashboards."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from foilwake.schema import (
    LOG_LINE_SCHEMA,
    METRIC_SCHEMA,
    POINT_WRITE_SCHEMA,
    TELEMETRY_SCHEMA,
)
from foilwake.sources import files
from foilwake.sources.logs import BoatLogs
from foilwake.sources.topics import RecordFolder

BOAT_TOPIC = "boat_data"

# Default as-of time for the named queries.
CAPTURE_END = datetime(2026, 5, 16, 16, tzinfo=timezone.utc)


@dataclass(frozen=True)
class Capture:
    """Reader for the tables in ``folder``; each may be a single file or a directory of files."""

    spark: SparkSession
    folder: str

    def path(self, table: str) -> str:
        """Return the path of the given table."""
        return f"{str(self.folder).rstrip('/')}/{table}.parquet"

    def telemetry(self) -> DataFrame:
        """Read the typed telemetry archive."""
        return self._read("boat_telemetry", TELEMETRY_SCHEMA)

    def boat_topic(self) -> RecordFolder:
        """Return the raw topic that the boats publish to."""
        return RecordFolder(self.path("boat_messages"), name=BOAT_TOPIC)

    def boat_messages(self) -> DataFrame:
        """Read the messages in the raw topic."""
        return self.boat_topic().read(self.spark)

    def result_topics(self) -> RecordFolder:
        """Return the output topics of the window jobs."""
        return RecordFolder(self.path("result_messages"))

    def result_messages(self) -> DataFrame:
        """Read the messages in the result topics."""
        return self.result_topics().read(self.spark)

    def logs(self) -> BoatLogs:
        """Load logs from the log lines table if it exists, otherwise from the CSV files under ``folder``."""
        if not files.exists(self.spark, self.path("boat_log_lines")):
            return BoatLogs.from_folder(self.spark, str(self.folder))
        return BoatLogs(self._read("boat_log_lines", LOG_LINE_SCHEMA))

    def point_writes(self) -> DataFrame:
        """Read the recorded writes to the time-series store."""
        return self._read("series_points", POINT_WRITE_SCHEMA)

    def metric_samples(self) -> DataFrame:
        """Read the monitoring samples from brokers, stream workers and store agents."""
        return self._read("metric_samples", METRIC_SCHEMA)

    def _read(self, table: str, schema: str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(self.path(table))
