"""End-to-end tests that chain CLI commands over a directory of synthetic logs."""

import pytest

from foilwake.cli import main
from foilwake.schema import LATITUDE, LONGITUDE, SPEED
from tests.builders import collect_sorted_tuples


@pytest.fixture
def run(spark, tmp_path):
    """Return a CLI runner that expands ``@name`` to a path under ``tmp_path``."""
    return lambda command: main(
        [arg.replace("@", f"{tmp_path}/") for arg in command.split()]
    )


@pytest.fixture
def read(spark, tmp_path):
    return lambda table, *columns: collect_sorted_tuples(
        spark.read.parquet(str(tmp_path / table)), *columns
    )


@pytest.fixture(autouse=True)
def logs(tmp_path):
    (tmp_path / "logs").mkdir()
    for boat, opponent, speed in [
        ("AUK", "TERN", 30),
        ("TERN", "AUK", 52),
        ("GULL", "AUK", 9),
    ]:
        header = (
            f"boat,opponent,race_number,leg,time,{SPEED},VMC,{LATITUDE},{LONGITUDE}\n"
        )
        rows = (
            f"{boat},{opponent},R1,up1,2026-05-04 12:00:0{step},{speed + step},{step},1,1\n"
            for step in range(3)
        )
        (tmp_path / "logs" / f"{boat}.csv").write_text(header + "".join(rows))


def test_match_pipeline_runs_from_logs_to_duel_dashboard(run, read):
    match_args = "--boats AUK TERN --race R1"
    run(
        f"publish-match {match_args} --logs @logs --sink @topic --reports @reports --stamp 2026-05-16T15:59"
    )
    run("jobs duel --source @topic --folder @jobs --store @store --flush")
    run(
        "panel duel-gauges --store @store --duel AUK TERN --as-of 2026-05-16T16:00 --out @gauges"
    )
    assert read("gauges", "title", "value", "display") == [
        ("AUK", 0.0, "Displacement"),
        ("TERN", 0.0, "Displacement"),
        ("Velocità AUK", 31.0, "orange"),
        ("Velocità TERN", 53.0, "red"),
    ]


def test_pipeline_to_store_supports_wall_clock_mode(run, read, capsys):
    run(
        "publish-fleet --logs @logs --sink @topic --reports @reports --stamp 2026-05-16T15:59 --step-millis 5000"
    )
    run(
        "jobs arrival duel --source @topic --folder @jobs --store @store --wall-clock --flush"
    )
    run("store --store @store --merge @jobs/arrival/messages --compact")
    assert "batches=0000000000-0000000000" in capsys.readouterr().out
    run("panel boat-speed --store @store --as-of 2026-05-16T16:00 --out @speeds")
    assert [row[-1] for row in read("speeds")] == [1.0] * 3


def test_fleet_pipeline_runs_as_separate_jobs(run, read):
    run(
        "publish-fleet --logs @logs --sink jsonl:@topic --reports @reports --start-row 1 --end-row 3"
    )
    sink_args = "--sink @results --sink-name boat_data_navigation"
    run(
        f"stream navigation --source jsonl:@topic {sink_args} --progress @progress --flush"
    )
    run("store --store @store --merge @results --thin-to @thinned")
    run("panel fleet-gauges --store @store --boat GULL --out @gauges")
    assert read("gauges", "boat", "avg_speed", "leg_label") == [
        ("GULL", 1.5, "Upwind 1")
    ]
    assert read("thinned", "points") == [(1,)] * 9


def test_log_commands_write_tables_and_reports(run, read, capsys):
    run("profile --logs @logs --reports @reports")
    assert "files_analysed" in capsys.readouterr().out
    run("load-logs --logs @logs --table @typed --reports @reports")
    assert "missing" in capsys.readouterr().out
    run("export-matches --logs @logs --out @races --reports @reports")
    assert "other_side_rows" in capsys.readouterr().out
    run("backfill-duels --logs @logs --table @duels")
    run("merge-logs --logs @logs --table @samples --reports @reports")
    assert [len(read(table, "boat")) for table in ("typed", "duels", "samples")] == [
        9,
        9,
        9,
    ]


def test_commands_run_on_capture_tables(run, read, awkward_capture):
    telemetry_path = f"{awkward_capture}/boat_telemetry.parquet"
    topic_path = f"{awkward_capture}/boat_messages.parquet"
    run(f"query scrape_gaps --capture {awkward_capture} --as-of 2027-01-01 --out @gaps")
    run(
        f"alerts --samples {awkward_capture}/metric_samples.parquet --table @alerts --progress @alerting"
    )
    run(
        f"repair-navigation --telemetry {telemetry_path} --table @navigation --since 2026-05-12"
    )
    run(
        f"win-chances --telemetry {telemetry_path} --learn-until 2027-01-01 --source {topic_path} --table @chances --progress @p"
    )
    assert read("gaps", "ongoing").count((True,)) == 4
    assert all(
        read(table, "window_start") for table in ("alerts", "navigation", "chances")
    )


def test_monitoring_panels_can_be_filtered_by_labels(run, read, awkward_capture):
    options = f"--samples {awkward_capture}/metric_samples.parquet --as-of 2026-05-16T15:55 --label job kafka"
    run(f"monitor bottlenecks {options} --label cpu cpu-total --out @gauges")
    run(f"monitor write-rates {options} --out @rates")
    assert (
        set(read("gauges", "job", "cpu"))
        == set(read("rates", "job", "cpu"))
        == {("kafka", "cpu-total")}
    )


@pytest.mark.parametrize(
    "line, complaint",
    [
        ("profile --logs @nowhere --reports @reports", "does not exist"),
        (
            "publish-match --logs @logs --boats AUK AUK --race R1 --sink @topic --reports @reports",
            "different boats",
        ),
        (
            "stream assets --source @topic --sink @assets --progress @p --wall-clock",
            "does not apply",
        ),
        ("monitor history --samples @logs --label colour red", "not one of the labels"),
        ("query leg_summary --capture @nowhere", "does not exist"),
        ("load-logs --logs @logs --table @logs --reports @reports", "already exists"),
        ("query leg_summary --capture @logs --as-of 2026-05-16", "does not apply"),
    ],
)
def test_invalid_arguments_exit_with_error_message(run, capsys, line, complaint):
    with pytest.raises(SystemExit) as exc_info:
        run(line)
    assert exc_info.value.code == 2 and complaint in capsys.readouterr().err
