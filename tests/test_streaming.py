"""Test that streaming results do not depend on batch boundaries, arrival order or restarts."""

import random
import re
import time
from dataclasses import replace
from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from daybrief.definitions import definition_sql
from daybrief.jobs.queries import feed_export_ingest, message_export_ingest
from daybrief.sources.schemas import SchemaError
from daybrief.streaming import content, queries, runtime, users
from daybrief.streaming.distinct import deduplicate_within_batches
from daybrief.streaming.jobs import STREAMS, StreamSetup
from daybrief.streaming.runtime import LateRowsError
from tests.handmade import RUN_DATE
from tests.support import (
    to_arrow_table,
    assert_matches_sql,
    to_datetime,
    list_parquet_files,
    feed_row,
    message_row,
    collect_sorted_rows,
    side_by_side,
)

STREAMING_TABLES = ("feed_actions", "message_actions", "feed_export", "message_export")
EQUIVALENT_QUERIES = {
    "feed-summary": queries.stream_feed_summary,
    "active-users": queries.stream_app_active_users,
    "message-scorecard": queries.stream_message_scorecard,
    "new-users": queries.stream_new_users,
    "sessions": queries.stream_user_sessions,
    "distinct-actions": queries.stream_feed_dedup,
    "feed-ingest": feed_export_ingest,
    "message-ingest": message_export_ingest,
    "view-conversion": queries.stream_view_conversion,
    "trending-posts": queries.stream_trending_posts,
}
STATE_EVICTING_JOBS = ("feed-summary", "distinct-actions")


def create_empty_stream_setup(spark, base_dir: Path) -> StreamSetup:
    for name in STREAMING_TABLES:
        (base_dir / f"{name}.parquet").mkdir(parents=True)
    return StreamSetup(
        spark.newSession(), str(base_dir), str(base_dir / "output"), run_date=RUN_DATE
    )


@pytest.fixture
def setup(spark, tmp_path) -> StreamSetup:
    return create_empty_stream_setup(spark, tmp_path)


def write_stream_file(setup: StreamSetup, table_name: str, rows) -> None:
    """Atomically add one Parquet file to a streaming source table."""
    table_dir = Path(setup.location, f"{table_name}.parquet")
    pq.write_table(
        to_arrow_table(table_name, rows) if isinstance(rows, list) else rows,
        table_dir / "_landing",
    )
    (table_dir / "_landing").rename(
        table_dir / f"{len(list(table_dir.iterdir()))}.parquet"
    )


def write_source_third(
    setup: StreamSetup, source: str, chunk_index: int, in_load_order: bool
) -> None:
    for name in STREAMING_TABLES:
        table = pq.read_table(Path(source, f"{name}.parquet"))
        if in_load_order and "loaded_at" in table.column_names:
            table = table.sort_by("loaded_at")
        else:
            table = table.take(random.Random(3).sample(range(len(table)), len(table)))
        chunk_size = len(table) // 3 + 1
        write_stream_file(
            setup, name, table.slice(chunk_index * chunk_size, chunk_size)
        )


def remove_last_checkpoint_commit(setup: StreamSetup) -> None:
    """Simulate a crash between the last batch's output write and its checkpoint commit."""
    commits_dir = Path(setup.folder, "checkpoint", "commits")
    last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
    for path in (
        commits_dir / str(last_batch_id),
        commits_dir / f".{last_batch_id}.crc",
    ):
        path.unlink(missing_ok=True)


def assert_final_result(result_df, job: str, source: str) -> None:
    sql = definition_sql(EQUIVALENT_QUERIES[job])
    assert assert_matches_sql(result_df.drop("file_name"), source, sql) > 0


def test_trending_posts_use_no_state_store_for_rows_in_load_order(
    setup, awkward_tables
):
    for chunk_index in range(3):
        write_source_third(setup, awkward_tables, chunk_index, in_load_order=True)
        time.sleep(0.05)
    stream = replace(setup, files_per_batch=1).trending_posts()
    assert_final_result(stream.finish(), "trending-posts", awkward_tables)
    assert [
        len(progress.stateOperators) for progress in stream.query.recentProgress
    ] == [0, 0, 0]


def write_weeks_out_of_order(setup: StreamSetup) -> StreamSetup:
    for day in ("2024-01-29", "2024-01-30", "2024-01-05"):
        write_stream_file(setup, "feed_actions", [feed_row(1, 1, "view", day)])
        time.sleep(0.05)
    return replace(setup, files_per_batch=1)


@pytest.mark.parametrize(
    ("job", "rows"), [*zip(STATE_EVICTING_JOBS, (3, 3)), ("trending-posts", 12)]
)
def test_out_of_order_rows_are_not_dropped_by_default(setup, job, rows):
    setup = write_weeks_out_of_order(setup)
    initial_rows, restarted_rows = (
        collect_sorted_rows(STREAMS[job](setup).finish()) for _ in range(2)
    )
    assert len(initial_rows) == rows and initial_rows == restarted_rows
    assert job != "feed-summary" or [row[1] for row in initial_rows] == [1, 1, 1]


def test_late_rows_error_persists_across_restarts(setup):
    setup = replace(write_weeks_out_of_order(setup), disorder_hours=48)
    for run_setup in (setup, setup, replace(setup, disorder_hours=None)):
        with pytest.raises(LateRowsError):
            run_setup.distinct_actions().finish()


def test_read_raises_late_rows_error_without_calling_finish(setup):
    stream = replace(
        write_weeks_out_of_order(setup), disorder_hours=48
    ).distinct_actions()
    stream.query.awaitTermination()
    with pytest.raises(LateRowsError):
        stream.read()


@pytest.fixture(params=[1, 24])
def compacted_or_not(request, monkeypatch):
    monkeypatch.setattr(runtime, "COMPACT_EVERY", request.param)


def test_late_row_merges_sessions_across_midnight_without_rewriting_older_ones(
    setup, compacted_or_not
):
    event_times = ("2024-01-20 12:00", "2024-01-29 23:30", "2024-01-30 00:30")
    write_stream_file(
        setup,
        "feed_actions",
        [feed_row(1, 1, "view", event_time) for event_time in event_times],
    )
    assert setup.sessions().finish().count() == 3
    old_session_files = list_parquet_files(f"{setup.folder}/table/end_date=2024-01-20")

    write_stream_file(
        setup,
        "message_actions",
        [message_row(1, "2024-01-30 00:00", loaded_at="2024-02-03")],
    )
    assert collect_sorted_rows(setup.sessions().finish()) == [
        (1, to_datetime(event_times[0]), to_datetime(event_times[0]), 1, 0),
        (1, to_datetime(event_times[1]), to_datetime(event_times[2]), 2, 1),
    ]
    assert old_session_files and old_session_files < list_parquet_files(
        f"{setup.folder}/table"
    )
    assert users.read_sessions(setup.spark, setup.folder).count() == 2


def test_late_like_matches_view_in_time_sorted_journal(setup, compacted_or_not):
    views = [feed_row(n, 1, "view", f"2024-01-29 {23 - n:02}:55") for n in range(24)]
    for rows in (views, [feed_row(0, 1, "like", "2024-01-30 00:04"), views[5]], []):
        write_stream_file(setup, "feed_actions", rows)
        hourly_rows = collect_sorted_rows(setup.view_conversion().finish())
    assert [row[1:3] for row in hourly_rows] == [(1, 0)] * 23 + [(1, 1)]
    journal_files = list_parquet_files(f"{setup.folder}/journal/table")
    slots_per_file = [
        pq.ParquetFile(path).read()["slot"].to_pylist() for path in journal_files
    ]
    assert max(map(len, slots_per_file)) >= 24 and slots_per_file == list(
        map(sorted, slots_per_file)
    )


def test_viewer_bitmap_deduplicates_per_post_and_quarter_hour_across_replays(
    setup, compacted_or_not
):
    user_ids = (-(2**63), -1, 0, 63, 64, 2**63 - 1)
    before_midnight = "2024-01-29 23:50"
    after_midnight = "2024-01-30 00:20"
    batches = (
        [feed_row(user_id, 1, "view", before_midnight) for user_id in user_ids[:3]] * 2,
        [
            feed_row(user_id, 1, "view", event_time)
            for user_id in user_ids
            for event_time in (before_midnight, f"{before_midnight}:30")
        ],
        [feed_row(user_id, 1, "view", after_midnight) for user_id in (*user_ids, 7)],
    )
    for rows in batches:
        write_stream_file(setup, "feed_actions", rows)
        windows = collect_sorted_rows(setup.trending_posts().finish())
        remove_last_checkpoint_commit(setup)
    assert [row[3] for row in windows] == [6, 6, 7, 7, 7, 7]
    assert collect_sorted_rows(setup.trending_posts().finish()) == windows
    journal = runtime.MergeOnReadTable(
        setup.spark, f"{setup.folder}/journal", content._VIEWERS_MERGE
    )
    assert collect_sorted_rows(journal.read().selectExpr("sum(bit_count(bits))")) == [
        (6 + 7,)
    ]


def test_late_arriving_earlier_event_retracts_new_user_flag(setup, compacted_or_not):
    write_stream_file(
        setup,
        "message_actions",
        [message_row(1, "2024-01-30"), message_row(2, "2024-01-24")],
    )
    assert [row.is_new for row in setup.new_users().finish().collect()] == [True, True]
    late_rows = [feed_row(1, 1, "hide", "2023-12-01"), feed_row(2, 1, "", "2024-01-24")]
    write_stream_file(setup, "feed_actions", late_rows)
    assert collect_sorted_rows(setup.new_users().finish()) == [
        (1, datetime(2023, 12, 1), "feed", False),
        (2, datetime(2024, 1, 24), "feed", True),
    ]


def test_library_does_not_read_system_clock():
    for module_path in Path(runtime.__file__).parents[1].rglob("*.py"):
        assert not re.search(
            r"current_(timestamp|date)|\b(now|today)\(", module_path.read_text()
        )


def test_running_stream_processes_new_files(setup):
    stream = replace(setup, every="100 milliseconds").feed_summary()
    try:
        assert stream.read().isEmpty()
        for user_count in (1, 2):
            write_stream_file(
                setup,
                "feed_actions",
                [feed_row(user_count, 1, "view", "2024-01-30 10:00")],
            )
            stream.query.processAllAvailable()
            assert [row.users for row in stream.read().collect()] == [user_count]
    finally:
        stream.query.stop()


def test_stream_validates_schema_and_preserves_session_conf(setup):
    original_conf = setup.spark.conf.getAll
    write_stream_file(
        setup,
        "feed_actions",
        to_arrow_table("feed_actions", []).drop_columns("loaded_at"),
    )
    assert setup.active_users().finish().isEmpty()
    assert setup.spark.conf.getAll == original_conf
    with pytest.raises(SchemaError, match="loaded_at"):
        setup.feed_summary()


def test_rows_are_deduplicated_before_shuffle(spark):
    range_df = spark.range(0, 5000, numPartitions=2)
    duplicates_df = range_df.selectExpr("nullif(id % 2, 0) AS user_id", "'' AS os")
    assert (
        collect_sorted_rows(deduplicate_within_batches(duplicates_df))
        == [(1, "")] * 2 + [(None, "")] * 2
    )
