"""Run groups of streaming jobs, concurrently on one topic or chained into the time-series store."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit
from pyspark.sql.streaming import StreamingQuery

from foilwake.plans.dashboards.points import DUEL_TOPIC, NAVIGATION_TOPIC
from foilwake.plans.windows import DUEL_SCHEMA, NAVIGATION_SCHEMA
from foilwake.sources.topics import RecordFolder, Topic, read_results
from foilwake.streaming import live_tables, windows
from foilwake.streaming.runner import BACKLOG, Pace, await_queries


class WindowJob(NamedTuple):
    """A windowed job on the boat topic, with its output topic and message schema."""

    start: Callable[..., StreamingQuery]
    topic: str
    schema: str
    by_arrival: bool


WINDOW_JOBS = {
    "arrival": WindowJob(
        windows.navigation_by_arrival,
        NAVIGATION_TOPIC,
        NAVIGATION_SCHEMA,
        by_arrival=True,
    ),
    "event_time": WindowJob(
        windows.navigation_by_event_time,
        NAVIGATION_TOPIC,
        NAVIGATION_SCHEMA,
        by_arrival=False,
    ),
    "duel": WindowJob(
        windows.duels_by_arrival, DUEL_TOPIC, DUEL_SCHEMA, by_arrival=True
    ),
}


class JobGroup:
    """The windowed jobs for one boat topic, each with its own sink and checkpoint under ``folder``.

    The jobs share no state, so each can stop, fail or resume independently.
    """

    def __init__(self, spark: SparkSession, source: Topic, folder: str) -> None:
        self._spark = spark
        self._source = source
        self._folder = folder

    def sink(self, job_name: str) -> RecordFolder:
        """Return the job's output topic."""
        return RecordFolder(
            f"{self._folder}/{job_name}/messages", name=WINDOW_JOBS[job_name].topic
        )

    def start(
        self,
        jobs: Iterable[str] = WINDOW_JOBS,
        pace: Pace = BACKLOG,
        wall_clock: bool = False,
    ) -> dict[str, StreamingQuery]:
        """Start or resume the given jobs. With ``wall_clock``, arrival-time jobs use processing time instead."""
        queries = {}
        for name in jobs:
            job = WINDOW_JOBS[name]
            progress = f"{self._folder}/{name}/progress"
            options = {"wall_clock": wall_clock} if job.by_arrival else {}
            queries[name] = job.start(
                self._spark, self._source, self.sink(name), progress, pace, **options
            )
        return queries

    def feed_store(
        self,
        jobs: Iterable[str],
        store_path: str,
        pace: Pace = BACKLOG,
        wall_clock: bool = False,
    ) -> list[StreamingQuery]:
        """Start the given jobs and one query that loads their output into a time-series store.

        With a processing-time trigger, all queries run concurrently. In backlog mode, the loader starts
        after the jobs have finished.
        """
        producers = self.start(sorted(jobs), pace, wall_clock)
        if not pace.every:
            await_queries(*producers.values())
        sinks = [self.sink(name) for name in producers]
        progress = f"{self._folder}/loading/{'-'.join(producers)}"
        return [
            *producers.values(),
            live_tables.load_series(self._spark, sinks, store_path, progress, pace),
        ]

    def results(self, job_name: str) -> DataFrame:
        """Read the messages the job has written so far into a DataFrame."""
        return read_results(
            self._spark, self.sink(job_name), WINDOW_JOBS[job_name].schema
        )

    def written(self, jobs: Iterable[str] = WINDOW_JOBS) -> DataFrame:
        """Return the number of windows written and the first and last window start, per job and boat."""
        schema = "boat string, window_start timestamp"
        result_dfs = (
            read_results(self._spark, self.sink(name), schema).withColumn(
                "job", lit(name)
            )
            for name in jobs
        )
        return (
            reduce(DataFrame.union, result_dfs)
            .groupBy("job", "boat")
            .agg(
                count("*").alias("windows"),
                F.min("window_start").alias("first_window"),
                F.max("window_start").alias("last_window"),
            )
        )
