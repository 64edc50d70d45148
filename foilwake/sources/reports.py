"""Small report tables that summarize a job run."""

from __future__ import annotations

import uuid
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime, timezone

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame


class Reports:
    """Writes one run's reports to a new subfolder of ``folder``, preserving those of earlier runs."""

    def __init__(self, folder: str) -> None:
        self.folder = f"{folder.rstrip('/')}/{datetime.now(timezone.utc):%Y%m%dT%H%M%SZ}-{uuid.uuid4().hex[:8]}"

    def write(self, name: str, rows: DataFrame) -> DataFrame:
        """Write a report as Parquet and return a DataFrame that reads it back."""
        rows.write.parquet(self.path(name))
        return rows.sparkSession.read.schema(rows.schema).parquet(self.path(name))

    def write_all(self, **reports: DataFrame) -> dict[str, DataFrame]:
        """Write several reports concurrently, so small ones can use capacity that large ones leave idle."""
        spark = next(iter(reports.values())).sparkSession
        with ThreadPoolExecutor(len(reports)) as pool:
            futures = {
                name: pool.submit(
                    inheritable_thread_target(spark)(self.write), name, df
                )
                for name, df in reports.items()
            }
        return {name: future.result() for name, future in futures.items()}

    def path(self, name: str) -> str:
        """Return the output path of the named report."""
        return f"{self.folder}/{name}"
