"""Tests for table storage, reports and the shared checkpoint directory."""

from dataclasses import replace
from datetime import timedelta
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit, raise_error

from foilwake import session
from foilwake.sources.changes import ChangeTable, HistoryConfig
from foilwake.sources.reports import Reports
from foilwake.sources.tables import (
    Table,
    partition_by_hour,
    safe_folder_name,
    compute_time_ranges,
    time_range_predicate,
    deduplicate_hot_keys,
)
from tests.builders import NOON, evaluate_expression, make_df, collect_sorted_tuples

SCHEMA = "boat string, time timestamp, speed double, note string"
NEXT_DAY = NOON + timedelta(days=1)


@pytest.fixture
def table(spark, tmp_path):
    return Table(
        spark,
        str(tmp_path / "table"),
        SCHEMA,
        ("time", "boat"),
        partition_by_hour("time"),
    )


@pytest.fixture
def changing(spark, tmp_path):
    return ChangeTable(
        spark,
        str(tmp_path / "changes"),
        SCHEMA,
        ("time", "boat"),
        partition_by_hour("time"),
    )


def rows(spark, *values):
    return make_df(
        spark,
        SCHEMA,
        (dict(zip(("boat", "time", "speed", "note"), row)) for row in values),
    )


def list_partition_files(table, day="*"):
    return set(Path(table.path).glob(f"**/day={day}/*/*.parquet"))


def test_unwritten_table_reads_as_empty(table, changing):
    assert (
        table.read(col("day") == NOON.date()).collect()
        == changing.read().collect()
        == []
    )


def test_upsert_matches_null_keys_and_writes_only_incoming_rows(spark, changing):
    changing.upsert(
        rows(spark, (None, NOON, 1.0, "old"), ("", NOON, 2.0), ("AUK", NEXT_DAY, 3.0))
    )
    files_before = list_partition_files(changing)
    snapshot_df = changing.read()
    changing.upsert(rows(spark, (None, NOON, 4.0), ("TERN", NOON, 5.0)))

    assert collect_sorted_tuples(changing.read(), "boat", "speed") == [
        (None, 4.0),
        ("", 2.0),
        ("AUK", 3.0),
        ("TERN", 5.0),
    ]
    assert changing.read().filter("note IS NOT NULL").isEmpty()
    assert collect_sorted_tuples(snapshot_df, "speed") == [(1.0,), (2.0,), (3.0,)]
    assert files_before < list_partition_files(changing)
    assert [
        pq.read_metadata(path).num_rows
        for path in list_partition_files(changing) - files_before
    ] == [2]


def test_uncommitted_batch_is_ignored_and_does_not_block_later_writes(spark, changing):
    changing.upsert(rows(spark, ("AUK", NOON, 1.0), ("TERN", NOON, 1.0)))
    uncommitted_dir = Path(
        changing.path, "batches=0000000001-0000000001", "day=2026-05-16", "hour=12"
    )
    uncommitted_dir.mkdir(parents=True)
    uncommitted_df = rows(spark, ("AUK", NOON, 2.0)).selectExpr("*", "1L AS _batch")
    pq.write_table(uncommitted_df.toArrow(), uncommitted_dir / "0.parquet")
    assert collect_sorted_tuples(changing.read(), "speed") == [(1.0,), (1.0,)]

    changing.upsert(rows(spark, ("TERN", NOON, 3.0)))
    assert collect_sorted_tuples(changing.read(), "boat", "speed") == [
        ("AUK", 1.0),
        ("TERN", 3.0),
    ]


def test_precedence_columns_override_write_order(spark, changing):
    max_speed_table = replace(changing, precedence=("speed",))
    for speed in (2.0, 3.0, 1.0, None):
        max_speed_table.upsert(rows(spark, ("AUK", NOON, speed)))
    assert collect_sorted_tuples(max_speed_table.read(), "speed") == [(3.0,)]


def test_history_tracks_previous_values_and_ignores_stale_or_duplicate_versions(
    spark, changing
):
    table = replace(
        changing,
        history=HistoryConfig(shown=("speed",), lineage=("note",), progress=("speed",)),
    )
    table.upsert(rows(spark, *((boat, NOON, 2.0) for boat in "ABCD")))
    changes_df = rows(
        spark,
        ("A", NOON, 3.0),
        ("B", NOON, 1.0),
        ("C", NOON),
        ("D", NOON, 1.0, "other"),
        ("E", NOON, 1.0),
    )
    expected = [
        ("A", 3.0, 2.0),
        ("B", 2.0, None),
        ("C", 2.0, None),
        ("D", 1.0, 2.0),
        ("E", 1.0, None),
    ]
    for step in (
        lambda: table.upsert(changes_df),
        table.compact,
        lambda: table.upsert(changes_df),
    ):
        step()
        assert (
            collect_sorted_tuples(
                table.read().withColumn("was", col("previous.speed")),
                "boat",
                "speed",
                "was",
            )
            == expected
        )


def test_compaction_merges_accumulated_batches_and_keeps_snapshots_readable(
    spark, changing
):
    snapshots = []
    for batch in range(11):
        changing.upsert(
            rows(spark, ("AUK", NOON, float(batch)), (f"B{batch:02}", NOON, 0.0))
        )
        snapshots.append(changing.read())

    def get_active_batch_dirs():
        return {Path(path).parts[-4] for path in changing.versions().inputFiles()}

    assert len(get_active_batch_dirs()) == 4 and len(changing.superseded()) == 8
    changing.compact()
    assert len(get_active_batch_dirs()) == 1 and not get_active_batch_dirs() & {
        Path(path).name for path in changing.superseded()
    }
    assert changing.versions().count() == 12 and collect_sorted_tuples(
        changing.read()
    ) == collect_sorted_tuples(snapshots[-1])
    assert collect_sorted_tuples(snapshots[3], "speed") == [(0.0,)] * 4 + [(3.0,)]


def test_matching_finds_rows_and_prunes_partitions_between_time_ranges(spark, changing):
    clock_reset_time = NOON.replace(year=1960)
    changing.upsert(
        rows(
            spark,
            (None, clock_reset_time, 1.0),
            ("A", NOON, 2.0),
            ("A", NEXT_DAY, 3.0),
            ("B", NEXT_DAY, 4.0),
        )
    )
    lookup_df = rows(spark, (None, clock_reset_time), ("A", NEXT_DAY))
    assert collect_sorted_tuples(
        changing.matching(lookup_df, "time", "boat"), "speed"
    ) == [(1.0,), (3.0,)]
    assert (
        changing.versions(
            time_range_predicate("time", compute_time_ranges(lookup_df, "time"))
        ).count()
        == 3
    )
    assert changing.matching(rows(spark), "time").isEmpty()


def test_insert_new_skips_existing_keys(spark, table):
    table.insert_new(rows(spark, ("", NOON, 1.0)), "speed")
    table.insert_new(
        rows(spark, ("", NOON, 0.0), ("AUK", NOON, 4.0), ("AUK", NOON, 3.0)), "speed"
    )
    assert collect_sorted_tuples(table.read(), "boat", "speed") == [
        ("", 1.0),
        ("AUK", 3.0),
    ]


def test_failed_write_leaves_table_unchanged(spark, table):
    table.replace_partitions(rows(spark, ("AUK", NOON, 1.0)))
    failing_df = table.read().withColumn(
        "note", raise_error(lit("made-up failure")).cast("string")
    )
    with pytest.raises(Exception, match="made-up failure"):
        table.replace_partitions(failing_df)
    assert collect_sorted_tuples(table.read(), "boat", "speed") == [("AUK", 1.0)]


def test_skewed_partition_is_written_by_multiple_tasks(spark, settings, table):
    settings({"spark.sql.adaptive.advisoryPartitionSizeInBytes": "500"})
    table.replace_partitions(
        rows(spark, *((f"B{index}", NOON) for index in range(400)), ("AUK", NEXT_DAY))
    )
    assert (
        len(list_partition_files(table, NOON.date())),
        len(list_partition_files(table, NEXT_DAY.date())),
    ) == (4, 1)


def test_arrange_splits_skewed_partition_but_not_small_partitions(
    spark, settings, changing
):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    small_partition_rows = [
        (f"B{index}", NEXT_DAY + timedelta(days=day), 2.0)
        for day in range(3)
        for index in range(10)
    ]
    skewed_rows = [
        (f"B{index}", NOON, speed) for index in range(400) for speed in (2.0, None, 1.0)
    ]
    changing.upsert(
        changing.arrange(
            rows(spark, *skewed_rows, *small_partition_rows), changing.keys, "speed"
        ),
        arranged=True,
    )

    assert collect_sorted_tuples(changing.versions(), "speed") == [(2.0,)] * 430
    assert (
        len(list_partition_files(changing, NOON.date())),
        len(list_partition_files(changing)),
    ) == (4, 7)


def test_deduplicate_hot_keys_leaves_other_keys_unchanged(spark):
    boat_expr = "CASE WHEN id < 1500 THEN 'AUK' WHEN id >= 3000 THEN 'TERN' END AS boat"
    samples_df = spark.range(3003).selectExpr("id", boat_expr)
    assert collect_sorted_tuples(
        deduplicate_hot_keys(samples_df, ["boat"], "id"), "id"
    ) == [(1499,), (2999,), (3000,), (3001,), (3002,)]
    assert deduplicate_hot_keys(samples_df.limit(0), ["boat"], "id").isEmpty()


def test_folder_names_are_safe_and_distinct(spark):
    raw_names = [
        "RR1_Match_1",
        "",
        "..",
        "a/b",
        "a_b",
        "a\\b",
        "_hidden",
        "風",
        "x" * 300,
    ]
    safe_names = evaluate_expression(spark, safe_folder_name(col("text")), raw_names)
    assert safe_names[0] == raw_names[0] and len(set(safe_names)) == len(raw_names)
    assert all(
        name.isascii() and 0 < len(name) < 200 and "/" not in name
        for name in safe_names
    )


def test_reports_are_isolated_per_run(spark, tmp_path):
    first_reports = Reports(str(tmp_path))
    second_reports = Reports(str(tmp_path))
    first_df = first_reports.write("ids", spark.range(1))
    second_dfs = second_reports.write_all(ids=spark.range(2), more=spark.range(3))
    assert [
        report_df.count()
        for report_df in (first_df, second_dfs["ids"], second_dfs["more"])
    ] == [1, 2, 3]


def test_intermediate_results_use_configured_checkpoint_dir(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    checkpoints_before = set(checkpoint_dir.glob("*/rdd-*"))
    materialized_df = session.materialize(spark.range(3))

    assert (
        set(checkpoint_dir.glob("*/rdd-*")) - checkpoints_before
        and materialized_df.count() == 3
    )
    assert Path(session.new_scratch_path(spark, "trial")).parent == checkpoint_dir


def test_get_shared_dir_raises_on_cluster_without_checkpoint_dir():
    mock_spark = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        session.get_shared_dir(mock_spark)
