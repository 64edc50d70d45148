"""Rejection counts and delivery lag for the result messages that feed the dashboards."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, isnull

from foilwake.functions.columns import all_not_null
from foilwake.functions.parsing import parse_time
from foilwake.functions.times import seconds_between, window_start
from foilwake.operators.projection import with_columns_once
from foilwake.plans.dashboards.points import (
    REJECTION_REASONS,
    parse_result_messages,
    get_string_member,
)

# Dashboard refresh interval. A result with a longer lag misses a refresh.
REFRESH_SECONDS = 5


def build_rejection_report(messages: DataFrame, window_seconds: int = 300) -> DataFrame:
    """Count messages and store rejections by reason, per result topic and ingest-time window."""
    return (
        parse_result_messages(messages)
        .groupBy(
            "topic", window_start("ingest_time", window_seconds).alias("window_start")
        )
        .agg(
            count("*").alias("messages"),
            count_if(isnull("refusal")).alias("accepted"),
            *(
                count_if(col("refusal") == reason).alias(reason)
                for reason in REJECTION_REASONS
            ),
        )
    )


def compute_delivery_lag(messages: DataFrame, window_seconds: int = 60) -> DataFrame:
    """Compute the lag from window end to ingestion for accepted messages, per result topic and ingest-time window."""
    lag = seconds_between(parse_time(get_string_member("window_end")), "ingest_time")
    return (
        with_columns_once(
            parse_result_messages(messages), {"lag": lag}, where=isnull("refusal")
        )
        .filter(all_not_null("lag"))
        .groupBy(
            "topic", window_start("ingest_time", window_seconds).alias("window_start")
        )
        .agg(
            count("*").alias("messages"),
            avg("lag").alias("mean_lag"),
            F.max("lag").alias("max_lag"),
            count_if(col("lag") > REFRESH_SECONDS).alias("missed_refresh"),
        )
    )
