"""Tests for account erasure and compaction in the user set and calendar stores."""

from datetime import date
from pathlib import Path

import pytest

from daybrief.cli import main
from daybrief.jobs import audiences, erasure, layout, user_calendar
from daybrief.operators.newcomers import first_seen
from daybrief.sources.activity_store import RAW_ROWS, UnfinishedRevisionError
from tests.support import (
    list_parquet_files,
    feed_row,
    get_physical_plan,
    collect_sorted_rows,
    write_tables,
)

DAYS = [date(2023, 11, 30), date(2023, 12, 1), date(2024, 1, 5)]
LOWEST = -(2**63)
# Users 62 and 63 share a bitmap word. The lowest ID is the only user on its date and in its month.
VISITS = [(62, DAYS[0]), (63, DAYS[0]), (LOWEST, DAYS[1]), (62, DAYS[2])]
STORES = [
    (audiences, audiences.UserSetStore),
    (user_calendar, user_calendar.CalendarStore),
]
parametrize_stores = pytest.mark.parametrize(
    ("job", "kind"), STORES, ids=["sets", "calendar"]
)


def create_activity_df(spark, visits):
    values_sql = ", ".join(
        f"({user_id}L, 'feed', DATE'{day}')" for user_id, day in visits
    )
    return spark.sql(f"VALUES {values_sql} AS visits (user_id, service, date)")


def accounts(spark, *user_ids):
    return create_activity_df(
        spark, [(user_id, DAYS[0]) for user_id in user_ids]
    ).select("user_id")


def read_user_ids(spark, job, output) -> list[int]:
    if job is audiences:
        stored_df = audiences.list_users(spark, DAYS[0], DAYS[-1], output)
    else:
        stored_df = user_calendar.read_calendar(spark, output)
    return sorted({row.user_id for row in stored_df.collect()})


@parametrize_stores
def test_erasure_blocks_reingestion_and_preserves_unaffected_partitions(
    spark, output, job, kind
):
    job.add_activity(create_activity_df(spark, VISITS), output)
    store = kind(spark, output)
    table_path = f"{output}/{kind.table.name}"
    initial_files = list_parquet_files(table_path)
    assert len(store.erase(accounts(spark, 63, LOWEST, 900))) == 2
    unaffected_files = initial_files & list_parquet_files(table_path)
    assert unaffected_files and unaffected_files == {
        file for file in initial_files if "=2024-01" in file.parent.name
    }

    job.add_activity(
        create_activity_df(spark, [*VISITS, (900, DAYS[2]), (901, DAYS[2])]), output
    )
    assert read_user_ids(spark, job, output) == [62, 901]
    files_before_rerun = list_parquet_files(output)
    assert (
        store.erase(accounts(spark, 63)) == []
        and list_parquet_files(output) == files_before_rerun
    )


@parametrize_stores
def test_reads_fail_until_next_batch_completes_interrupted_erasure(
    spark, output, monkeypatch, job, kind
):
    job.add_activity(create_activity_df(spark, VISITS), output)
    original_replace = type(kind.table).replace

    def truncate_partitions_and_fail(table, df, folder, dates):
        original_replace(table, df.limit(0), folder, dates)
        raise OSError("stopped")

    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(type(kind.table), "replace", truncate_partitions_and_fail)
        kind(spark, output).erase(accounts(spark, 62))
    with pytest.raises(UnfinishedRevisionError):
        read_user_ids(spark, job, output)
    job.add_activity(create_activity_df(spark, [(62, DAYS[1]), (5, DAYS[1])]), output)
    assert read_user_ids(spark, job, output) == [LOWEST, 5, 63]


def test_compaction_merges_batches_and_preserves_bucketing(spark, output):
    for batch in (VISITS, [(61, DAYS[0]), (60, DAYS[0]), (59, DAYS[0])]):
        audiences.add_activity(create_activity_df(spark, batch), output)
        user_calendar.add_activity(create_activity_df(spark, batch), output, buckets=2)
    unaffected_files = {
        file
        for file in list_parquet_files(output)
        if "=2023-11" not in file.parent.name
    }
    assert main(["compact-users", "--input", output, "--max-writes", "1"]) == 0
    assert unaffected_files < list_parquet_files(output)
    assert [store.compact(1) for store in erasure.find_user_stores(spark, output)] == [
        [],
        [],
    ]
    assert audiences.USER_SETS.read(spark, output).count() == len(DAYS)
    first_seen_df = first_seen(
        user_calendar.read_calendar(spark, output), date(2024, 1, 6)
    )
    expected_ids = [LOWEST, 59, 60, 61, 62, 63]
    assert (
        [row[0] for row in collect_sorted_rows(first_seen_df)]
        == read_user_ids(spark, audiences, output)
        == expected_ids
    )
    assert "Exchange" not in get_physical_plan(first_seen_df)


def test_activity_table_erasure_cascades_to_derived_stores(spark, tmp_path, output):
    rows = [feed_row(user_id, 1, "view", str(DAYS[0])) for user_id in (1, 2)]
    logs_path = write_tables(tmp_path / "logs", feed_actions=rows)
    derived_path = str(tmp_path / "apart")
    layout.load_from_location(spark, logs_path, None, output)
    audiences.add_activity(RAW_ROWS.read(spark, output), output)
    with pytest.raises(ValueError, match="neither"):
        erasure.erase_accounts(accounts(spark, 2), output, [derived_path])
    assert not Path(derived_path).exists()

    user_calendar.add_activity(RAW_ROWS.read(spark, output), derived_path, buckets=2)
    accounts(spark, 1).write.parquet(accounts_path := str(tmp_path / "accounts"))
    assert (
        main(
            [
                "erase",
                "--input",
                output,
                "--accounts",
                accounts_path,
                "--derived",
                derived_path,
            ]
        )
        == 0
    )
    assert (
        read_user_ids(spark, audiences, output)
        == read_user_ids(spark, user_calendar, derived_path)
        == [2]
    )
