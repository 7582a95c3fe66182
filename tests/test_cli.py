"""Tests for the command-line interface."""

import gzip
import subprocess
import sys
import tempfile
from pathlib import Path

import pytest

from daybrief.cli import main
from tests.handmade import APP_TEXT, FEED_TEXT
from tests.support import list_parquet_files, collect_sorted_rows, side_by_side

pytestmark = pytest.mark.usefixtures("spark")


def run(command: str, input_path: str, output: str) -> int:
    return main([*command.split(), "--input", input_path, "--output", output])


def test_report_prints_text(handmade_tables, output, capsys):
    assert run("report app --run-date 2024-01-31", handmade_tables, output) == 0
    assert capsys.readouterr().out == APP_TEXT + "\n"


def test_report_reads_loaded_and_archived_table(handmade_tables, output, capsys):
    assert run("load --cutoff 2024-01-31T11:00", handmade_tables, output) == 0
    assert main(["archive", "--run-date", "2024-01-31", "--input", output]) == 0
    replay = "report app --run-date 2024-01-31 --format activity --loaded-before 2024-01-31T11:00"
    assert run(replay, output, output) == 0
    assert capsys.readouterr().out == f"load 1 is complete\n{APP_TEXT}\n"


def test_erase_deletes_accounts_from_stored_copy(
    spark, handmade_tables, output, tmp_path
):
    accounts_path = str(tmp_path / "accounts")
    spark.range(1, 2).toDF("user_id").write.parquet(accounts_path)
    assert run("store", handmade_tables, output) == 0
    assert main(["erase", "--accounts", accounts_path, "--input", output]) == 0
    user_ids = {
        row.user_id
        for row in spark.read.parquet(f"{output}/feed_actions.parquet").collect()
    }
    assert user_ids and 1 not in user_ids
    with pytest.raises(ValueError, match="store them there first"):
        main(["erase", "--accounts", accounts_path, "--input", handmade_tables])


def test_report_reads_activity_table(handmade_tables, output, capsys):
    assert run("activity", handmade_tables, output) == 0
    assert (
        run("report feed --run-date 2024-01-31 --format activity", output, output) == 0
    )
    assert capsys.readouterr().out == FEED_TEXT + "\n"


def test_process_fails_and_reports_missing_date(handmade_tables, output):
    command = [
        sys.executable,
        "-m",
        "daybrief",
        "report",
        "feed",
        "--run-date",
        "2024-01-30",
    ]
    result = subprocess.run(
        [*command, "--input", handmade_tables, "--output", output],
        cwd=Path(__file__).parents[1],
        capture_output=True,
        text=True,
        timeout=300,
    )
    assert result.returncode == 1
    assert "series feed has no row for 2024-01-28" in result.stderr
    assert not Path(output).exists()


@pytest.fixture(scope="module")
def commands(request, spark, awkward_tables, tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("commands")

    def assert_command_writes_table(command: str, table: str) -> None:
        output = f"{tempfile.mkdtemp(dir=base_dir)}/output"
        assert run(command, awkward_tables, output) == 0
        assert list_parquet_files(f"{output}/{table}")

    with side_by_side(
        request, test_each_command_stores_its_table, assert_command_writes_table
    ) as futures:
        yield futures


@pytest.mark.parametrize(
    ("command", "table"),
    [
        (
            "report app --run-date 2024-01-30 --allow-gaps --loaded-before 2024-01-29",
            "app/outbox",
        ),
        ("backfill feed --first 2024-01-30 --last 2024-01-31", "feed/text"),
        ("backfill app --first 2024-01-30 --last 2024-01-31", "app/restated_scorecard"),
        ("ingest message --delivery monday", "quarantine/delivery=monday"),
        ("repair --delivery monday", "feed_log"),
        ("history --run-date 2024-01-31", "feed_history"),
        ("users --run-date 2024-01-31", "user_counts"),
        ("totals --batch 1 --before 2024-01-30T12:00", "user_totals"),
        ("sketches --delivery monday", "weekly_users"),
        ("panel --seed 3", "panel"),
        ("stream new-users --run-date 2024-01-31", "table"),
        ("query feed_scorecard --run-date 2024-01-30", ""),
    ],
)
def test_each_command_stores_its_table(request, commands, command, table):
    commands[request.node.name].result()


def test_ingest_reads_raw_collector_files(spark, tmp_path, output):
    raw_dir = tmp_path / "raw"
    raw_dir.mkdir()
    # Synthetic records; the last one is intentionally malformed.
    (raw_dir / "a.tsv").write_bytes(
        b"user_id\ttime\treceiver_id\n1\t2024-01-05 09:30:00\t2\r\n"
    )
    (raw_dir / "b.tsv.gz").write_bytes(
        gzip.compress(b"3\t2024-01-06 10:00:00\t\\N\n3\t2024-01-")
    )
    assert (
        run("ingest message --format text --delivery monday", str(raw_dir), output) == 0
    )
    log_df = spark.read.parquet(f"{output}/log").select("user_id", "receiver_id")
    quarantine_df = spark.read.parquet(f"{output}/quarantine").select(
        "file_name", "line", "status"
    )
    assert collect_sorted_rows(log_df) == [(1, 2), (3, None)]
    assert collect_sorted_rows(quarantine_df) == [
        ("b.tsv.gz", "3\t2024-01-", "malformed")
    ]


@pytest.mark.parametrize(
    "command",
    ["report feed", "stream new-users", "query user_sessions --run-date 2024-01-31"],
)
def test_rejects_missing_or_unsupported_run_date(
    awkward_tables, output, command, capsys
):
    with pytest.raises(SystemExit, match="2"):
        run(command, awkward_tables, output)
    assert "--run-date" in capsys.readouterr().err.splitlines()[-1]


def test_sql_prints_query_result(handmade_tables, capsys):
    sql = "SELECT count(*) AS n FROM message_actions"
    assert main(["sql", sql, "--input", handmade_tables]) == 0
    assert "|8  |" in capsys.readouterr().out


def test_list_prints_queries_with_descriptions(capsys):
    assert main(["list"]) == 0
    assert (
        "top_posts_daily: The daily top ten of posts by views."
        in capsys.readouterr().out
    )
