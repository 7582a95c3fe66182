"""Tests for the flat log directory index: file pruning without data loss."""

from dataclasses import replace
from datetime import date, datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from daybrief.cli import main
from daybrief.jobs import layout
from daybrief.jobs.report import run_report
from daybrief.plans import queries
from daybrief.plans.catalog import APP, FEED
from daybrief.sources.activity_store import RAW_ROWS
from daybrief.sources.schemas import FEED_ACTIONS, SchemaError
from daybrief.sources.scope import Scope
from daybrief.sources.tables import (
    Location,
    get_file_index,
    scope_to_run,
    index_logs,
    read_feed,
)
from tests import handmade
from tests.handmade import APP_TEXT, FEED_TEXT, RUN_DATE
from tests.support import (
    to_arrow_table,
    to_datetime,
    list_parquet_files,
    feed_row,
    inject_write_failure,
    unreadable,
)

# Contains characters that a file reader could misinterpret as a glob pattern or escape sequence.
CLOCK_SKEW_FILE_STEM = "wrong clocks [100%] {a,b}"


def get_log_file_path(location: Location, name: str, log: str = "feed_actions") -> Path:
    return Path(location.root, f"{log}.parquet", f"{name}.parquet")


def write_log_file(
    location: Location, name: str, rows: list[tuple], log: str = "feed_actions"
) -> None:
    get_log_file_path(location, name, log).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(to_arrow_table(log, rows), get_log_file_path(location, name, log))


def get_scanned_files(spark, location: Location) -> set[str]:
    return {Path(file).stem for file in read_feed(spark, location).inputFiles()}


@pytest.fixture
def flat(spark, tmp_path) -> Location:
    """Write and index the handmade logs as daily files, plus a multi-decade and an empty file."""
    location = Location(str(tmp_path / "logs"), index=str(tmp_path / "index"))
    for log, rows in (
        ("feed_actions", handmade.FEED),
        ("message_actions", handmade.MESSAGES),
    ):
        for day in {row[-1].date() for row in rows}:
            write_log_file(
                location, str(day), [row for row in rows if row[-1].date() == day], log
            )
    event_times = ("1970-01-01", "2036-02-07", None)
    write_log_file(
        location,
        CLOCK_SKEW_FILE_STEM,
        [feed_row(9, 1, "view", t, loaded_at="2023-10-01") for t in event_times],
    )
    write_log_file(location, "empty", [])
    assert index_logs(spark, location) == {
        "feed_actions": (10, 0),
        "message_actions": (4, 0),
    }
    return location


def test_reports_prune_files_outside_date_range(spark, flat, output):
    pruned_files = [
        get_log_file_path(flat, name)
        for name in (CLOCK_SKEW_FILE_STEM, "empty", "2023-11-01", "2024-01-31")
    ]
    with unreadable(pruned_files):
        assert run_report(spark, APP, RUN_DATE, flat, output).first().body == APP_TEXT
        with unreadable(
            get_log_file_path(flat, name) for name in ("2023-11-02", "2024-01-22")
        ):
            assert (
                run_report(spark, FEED, RUN_DATE, flat, output).first().body
                == FEED_TEXT
            )
        assert queries.feed_summary_daily(spark, flat, date(2000, 1, 1)).isEmpty()
    replay_location = scope_to_run(
        flat, RUN_DATE, 8, loaded_before=datetime(2024, 1, 29, 8)
    )
    assert get_scanned_files(spark, replay_location) == {"2024-01-23", "2024-01-25"}
    assert read_feed(spark, flat.within(Scope(last=date(1970, 1, 1)))).count() == 3


def test_index_entries_record_file_statistics(spark, flat):
    entries_df = get_file_index(spark, flat, FEED_ACTIONS).entries()
    skewed_entry, empty_entry = (
        entries_df.filter(f"contains(file, '{name}')").first()
        for name in ("wrong", "empty")
    )
    assert (skewed_entry.row_count, skewed_entry.dates) == (
        3,
        [date(1970, 1, 1), date(2036, 2, 7)],
    )
    assert (skewed_entry.last_time, skewed_entry.first_loaded_at) == (
        to_datetime("2036-02-07"),
        to_datetime("2023-10-01"),
    )
    assert (empty_entry.row_count, empty_entry.dates, empty_entry.first_time) == (
        0,
        [],
        None,
    )


def test_new_and_modified_files_are_scanned_until_indexed(spark, flat, monkeypatch):
    index = get_file_index(spark, flat, FEED_ACTIONS)
    scoped_location = scope_to_run(flat, RUN_DATE, 8)
    expected_files = get_scanned_files(spark, scoped_location)
    index_files = list_parquet_files(flat.index)
    assert index.update() == (0, 0) and list_parquet_files(flat.index) == index_files

    write_log_file(flat, "new", [feed_row(1, 1, "view", "2023-01-01")])
    write_log_file(flat, "2023-11-01", [feed_row(1, 1, "view", "2024-01-24")] * 2)
    get_log_file_path(flat, "2024-01-25").unlink()
    expected_files = expected_files - {"2024-01-25"} | {"2023-11-01"}
    inject_write_failure(monkeypatch, 1)
    with pytest.raises(OSError, match="stopped"):
        index.update()
    assert get_scanned_files(spark, scoped_location) == expected_files | {"new"}

    all_files = set(get_log_file_path(flat, "").parent.iterdir())
    with unreadable(
        all_files
        - {get_log_file_path(flat, "new"), get_log_file_path(flat, "2023-11-01")}
    ):
        assert index.update() == (2, 2)
    assert get_scanned_files(
        spark, scoped_location
    ) == expected_files and index.entries().count() == len(all_files)


def test_incremental_load_skips_fully_loaded_files(spark, flat, output):
    layout.load_from_location(spark, flat, datetime(2024, 1, 30, 9), output)
    loaded_files = [
        file
        for file in Path(flat.root).glob("*/*")
        if not file.stem.startswith("2024-01-3")
    ]
    with unreadable(loaded_files):
        assert (
            main(
                [
                    "load",
                    "--input",
                    flat.root,
                    "--index",
                    flat.index,
                    "--output",
                    output,
                ]
            )
            == 0
        )
    with unreadable(Path(flat.root).glob("*/*")):
        assert layout.load_from_location(spark, flat, None, output) == 2
    assert (
        RAW_ROWS.read(spark, output).count()
        == len(handmade.FEED + handmade.MESSAGES) + 3
    )


def test_indexed_dates_of_tz_aware_timestamps_require_matching_time_zone(
    spark, tmp_path
):
    location = Location(str(tmp_path), "orc", index=str(tmp_path / "index"))
    row_sql = "SELECT 'a' user_id, 1L post_id, 'view' action, TIMESTAMP '2024-01-23 02:00:00Z' time"
    spark.sql(row_sql).write.orc(location.path(FEED_ACTIONS))
    get_file_index(spark, location, FEED_ACTIONS).update()
    new_york_df = read_feed(spark, scope_to_run(location, RUN_DATE, 8))
    assert not new_york_df.inputFiles() and new_york_df.dtypes[0] == (
        "user_id",
        "string",
    )
    with pytest.raises(SchemaError, match="loaded_at"):
        read_feed(spark, location.within(Scope(since=datetime.min)), "loaded_at")

    tokyo_session = spark.newSession()
    tokyo_session.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    assert queries.feed_summary_daily(tokyo_session, location).count() == 1
    with pytest.raises(ValueError, match="flat folders"):
        replace(location, date_column="day")


def test_index_command_supports_single_file_tables(
    spark, handmade_tables, output, capsys
):
    assert main(["index", "--input", handmade_tables, "--index", output]) == 0
    assert capsys.readouterr().out.startswith(
        "feed_actions: 1 files read, 0 forgotten\n"
    )
    indexed_location = Location(handmade_tables, index=output)
    assert queries.app_report_text(spark, indexed_location).first().text == APP_TEXT
