"""Test that restatement recomputes the affected published runs and matches a fresh run."""

from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from daybrief.cli import main
from daybrief.jobs import restate
from daybrief.jobs.refresh import get_editions, publish_runs
from daybrief.jobs.report import (
    MissingDaysError,
    prepare_both_reports,
    prepare_many_runs,
)
from daybrief.jobs.restate import corrections, restate_runs
from daybrief.plans import inputs
from daybrief.sources.tables import Location
from tests import handmade
from tests.handmade import RUN_DATE
from tests.support import (
    to_arrow_table,
    list_parquet_files,
    feed_row,
    get_physical_plan,
    collect_sorted_rows,
    unreadable,
)

LAST_WEEK = date(2024, 1, 24)


def write_log_file(
    location: Location, name: str, rows: list[tuple], table: str = "feed_actions"
) -> Path:
    path = Path(location.root, f"{table}.parquet", f"{name}.parquet")
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(to_arrow_table(table, rows), path)
    return path


@pytest.fixture
def flat(spark, tmp_path, output) -> Location:
    """Write the handmade logs, publish two runs a week apart and return the log location."""
    location = Location(str(tmp_path / "logs"), index=str(tmp_path / "index"))
    write_log_file(location, "on time", handmade.FEED)
    write_log_file(location, "on time", handmade.MESSAGES, "message_actions")
    for runs in prepare_many_runs(spark, [LAST_WEEK, RUN_DATE], location.root).values():
        publish_runs(runs, output)
    return location


def test_batched_runs_match_individual_runs_without_extra_scans(spark, awkward_tables):
    run_dates = [date(2020, 1, 1), date(2024, 1, 30), RUN_DATE]
    for run_date, runs in prepare_many_runs(spark, run_dates, awkward_tables).items():
        individual_runs = prepare_both_reports(
            spark, run_date, awkward_tables, strict=False
        )
        assert [repr(run.days) for run in runs] == [
            repr(run.days) for run in individual_runs
        ]
    batched_plan = get_physical_plan(
        inputs.read_app_daily_by_run(spark, awkward_tables, run_dates)
    )
    single_run_plan = get_physical_plan(
        inputs.app_days(spark, awkward_tables, RUN_DATE)
    )
    assert batched_plan.count("FileScan") == single_run_plan.count("FileScan")


def test_only_runs_whose_files_changed_are_recomputed(spark, flat, output, capsys):
    run_dates = [LAST_WEEK, RUN_DATE]
    assert restate_runs(spark, flat, output, LAST_WEEK, strict=False) == (run_dates, [])
    published_files = list_parquet_files(output)
    command = [
        "restate",
        "--input",
        flat.root,
        "--index",
        flat.index,
        "--output",
        output,
    ]
    with unreadable(Path(flat.root).glob("*/*")):
        assert main([*command, "--first", str(LAST_WEEK)]) == 0
    assert capsys.readouterr().out == "0 runs recomputed, 0 corrected\n"
    assert list_parquet_files(output) == published_files

    # Late data shows that user 7 was not new on the report date. The 1970 timestamp
    # (a clock reset) is outside every run's lookback window.
    late_rows = [feed_row(7, 1, "view", day) for day in ("2024-01-26", "1970-01-01")]
    late_file = write_log_file(flat, "late", late_rows)
    assert restate_runs(spark, flat, output, LAST_WEEK) == ([RUN_DATE], [RUN_DATE])
    changed_df = corrections(spark, output, LAST_WEEK).filter(
        "NOT value <=> first_value"
    )
    assert collect_sorted_rows(changed_df) == [(RUN_DATE, "app", "new_users", 2, 1)]

    late_file.unlink()
    assert restate_runs(spark, flat, output, LAST_WEEK) == ([RUN_DATE], [RUN_DATE])
    first_edition, _, latest_edition = get_editions(spark, output, RUN_DATE).history()
    assert latest_edition.facts == first_edition.facts


def test_failures_and_missing_days_do_not_block_or_duplicate_corrections(
    spark, flat, output, monkeypatch
):
    def publish_then_fail(*args) -> None:
        publish_runs(*args)
        raise OSError("stopped")

    def get_edition_numbers() -> list[int]:
        return [
            get_editions(spark, output, day).current().number
            for day in (LAST_WEEK, RUN_DATE)
        ]

    write_log_file(flat, "late", [feed_row(1, 10, "like", "2024-01-23")])
    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(restate, "publish_runs", publish_then_fail)
        restate_runs(spark, flat, output, LAST_WEEK)
    with pytest.raises(MissingDaysError, match="2024-01-16"):
        restate_runs(spark, flat, output, LAST_WEEK)
    assert get_edition_numbers() == [1, 2] and restate_runs(
        spark, flat, output, RUN_DATE
    ) == ([], [])

    get_editions(spark, output, RUN_DATE).restore(1)
    assert restate_runs(spark, flat, output, RUN_DATE) == (
        [],
        [],
    ) and get_edition_numbers() == [1, 3]
