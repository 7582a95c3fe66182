"""Test edition publishing, the input audit and delivery, including failures and retries."""

import json
from datetime import date, datetime
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from daybrief.cli import main
from daybrief.jobs import refresh
from daybrief.jobs.delivery import ReportSender, read_received
from daybrief.jobs.report import (
    MissingDaysError,
    prepare_report,
    read_report_table,
    run_report,
)
from daybrief.plans import audit, inputs, queries
from daybrief.plans.catalog import APP, FEED
from daybrief.sources import files, queues
from daybrief.sources.editions import VersionStore
from tests.handmade import APP_TEXT, FEED_TEXT, RUN_DATE
from tests.support import list_parquet_files, get_physical_plan, collect_sorted_rows

EARLY_TIMESTAMP = datetime(2024, 1, 30, 8)
YESTERDAY = date(2024, 1, 30)


@pytest.fixture
def destination(tmp_path) -> Path:
    return tmp_path / "team chat 100%"


def read_published_files(destination: Path) -> dict[str, str]:
    paths = (path for path in sorted(destination.rglob("*")) if path.is_file())
    return {str(path.relative_to(destination)): path.read_text() for path in paths}


def test_publish_is_atomic_across_tables(spark, output, monkeypatch):
    store, snapshots = VersionStore(spark, output), []

    def build_tables(value: int) -> dict:
        return {name: spark.range(value, value + 1) for name in ("a", "b/c")}

    def record_snapshot() -> None:
        edition = store.current()
        snapshots.append(
            edition and [edition.read(name).first().id for name in edition.tables]
        )

    def record_then_commit(*args, commit=files.write_whole) -> None:
        record_snapshot()
        commit(*args)

    monkeypatch.setattr(files, "write_whole", record_then_commit)
    first_edition_df = store.publish(build_tables(1), {}).read("a")
    failing_df = spark.range(1).filter(F.raise_error("stopped").isNull())
    with pytest.raises(Exception, match="stopped"):
        store.publish(build_tables(2) | {"b/c": failing_df}, {})
    # Simulate a truncated manifest left behind by a killed writer.
    Path(output, "manifests", "00000002-killed.json.draft").write_text('{"tab')
    assert store.publish(build_tables(3), {}).number == 2
    assert store.restore(1).facts == {"restored_from": 1}
    record_snapshot()
    assert snapshots == [None, [1, 1], [3, 3], [1, 1]] and collect_sorted_rows(
        first_edition_df
    ) == [(1,)]
    with pytest.raises(ValueError, match="no edition 9"):
        store.restore(9)


def test_refresh_publishes_only_when_metrics_change_and_supports_rollback(
    spark, handmade_tables, empty_tables, output, capsys
):
    first_edition = refresh.refresh_reports(
        spark, RUN_DATE, handmade_tables, output, False, EARLY_TIMESTAMP
    )
    published_files = list_parquet_files(output)
    second_edition = refresh.refresh_reports(spark, RUN_DATE, handmade_tables, output)
    texts_df = refresh.outboxes(second_edition).filter("seq = 0").select("body")
    assert collect_sorted_rows(texts_df) == [
        (APP_TEXT,),
        (FEED_TEXT,),
    ] and published_files < list_parquet_files(output)
    for table, query in {
        "feed/metrics": queries.feed_summary_daily,
        "app/chart_series": queries.app_chart_series,
    }.items():
        assert collect_sorted_rows(second_edition.read(table)) == collect_sorted_rows(
            query(spark, handmade_tables)
        )

    published_files = list_parquet_files(output)
    date_args = ["--run-date", str(RUN_DATE)]
    with pytest.raises(MissingDaysError):
        refresh.refresh_reports(spark, RUN_DATE, empty_tables, output)
    assert (
        main(["refresh", "--input", handmade_tables, "--output", output, *date_args])
        == 0
    )
    assert main(["editions", "--input", output, "--restore", "1", *date_args]) == 0
    assert capsys.readouterr().out == "edition 2 is current\nedition 3 is current\n"
    store = refresh.get_editions(spark, output, RUN_DATE)
    assert (
        store.current().tables == first_edition.tables
        and list_parquet_files(output) == published_files
    )
    restated_users_df = refresh.restatements(store).filter(
        "report = 'feed' AND metric = 'users'"
    )
    assert [row[3:] for row in collect_sorted_rows(restated_users_df)] == [
        (1, None),
        (4, 1),
        (1, 4),
    ]


def test_run_writes_input_audit_without_extra_scan(spark, handmade_tables, output):
    run_report(spark, FEED, RUN_DATE, handmade_tables, output)
    feed_audit_df = read_report_table(spark, output, FEED, "input_audit").drop(
        "run_date"
    )
    assert collect_sorted_rows(feed_audit_df)[-1] == (YESTERDAY, "feed", 7, 1, 0, 0, 1)
    app_audit_df = prepare_report(spark, APP, RUN_DATE, handmade_tables).input_audit
    assert collect_sorted_rows(
        app_audit_df.filter("service = 'feed'")
    ) == collect_sorted_rows(feed_audit_df)
    for report, read_daily in ((FEED, inputs.feed_days), (APP, inputs.app_days)):
        audited_plan, baseline_plan = (
            get_physical_plan(
                read_daily(spark, handmade_tables, RUN_DATE, row_counts=conditions)
            )
            for conditions in (audit.row_counts(report), None)
        )
        assert all(
            audited_plan.count(node) == baseline_plan.count(node)
            for node in ("FileScan", "Exchange")
        )


def test_enqueue_is_idempotent_ordered_and_writes_nothing_from_failed_job(
    spark, destination
):
    def enqueue_values(values: str) -> None:
        items_df = spark.sql(
            f"FROM VALUES {values} AS t (queue, seq, content) SELECT *"
        )
        queues.enqueue_items(items_df, str(destination))

    with pytest.raises(Exception, match="item 2 would arrive before item 1"):
        enqueue_values("('b', 1, 'two'), ('b', 0, 'one'), ('a', 0, 'x'), ('a', 2, 'z')")
    enqueue_values("('a', 0, 'again'), ('a', 1, 'y')")
    with pytest.raises(Exception, match="not a folder below"):
        queues.enqueue_items(
            spark.sql(
                "SELECT explode(array('c', '../d')) AS queue, 0 AS seq, '' AS content"
            ),
            str(destination),
        )
    expected = {
        "a/0000.json": "x",
        "a/0001.json": "y",
        "b/0000.json": "one",
        "b/0001.json": "two",
    }
    assert read_published_files(destination) == expected


def test_unrecorded_partial_delivery_resumes_with_same_edition(
    spark, handmade_tables, output, destination
):
    edition = refresh.refresh_reports(spark, RUN_DATE, handmade_tables, output)
    sender = ReportSender(spark, output, str(destination))
    sender.send(sender.begin().items.filter("seq = 0"))
    sent_texts = read_published_files(destination)
    assert [json.loads(item)["body"] for item in sent_texts.values()] == [
        APP_TEXT,
        FEED_TEXT,
    ]

    refresh.refresh_reports(
        spark, RUN_DATE, handmade_tables, output, False, EARLY_TIMESTAMP
    )
    assert [sender.deliver(), sender.deliver(), sender.pending()] == [6, 0, []]
    assert sent_texts.items() < read_published_files(destination).items()
    charts_df = read_received(spark, str(destination)).filter(
        "report = 'app' AND attempt = 2"
    )
    expected_points_df = edition.read("app/chart_series").drop("figure_title")
    assert collect_sorted_rows(
        charts_df.select("name", F.inline("chart"))
    ) == collect_sorted_rows(expected_points_df)
    assert len(ReportSender(spark, output, f"{destination} 2").pending()) == 2


def test_failing_outbox_stays_pending_without_blocking_others(
    spark, handmade_tables, output, destination, capsys
):
    for report, run_date in ((APP, RUN_DATE), (FEED, RUN_DATE), (FEED, YESTERDAY)):
        run_report(spark, report, run_date, handmade_tables, output, strict=False)
    prepare_report(spark, FEED, YESTERDAY, handmade_tables, strict=False).store_tables(
        output
    )
    conflicting_dir = destination / "app" / str(RUN_DATE) / "0002.json"
    conflicting_dir.mkdir(parents=True)

    command = [
        "deliver",
        "--input",
        output,
        "--output",
        str(destination),
        "--pause",
        "0",
    ]
    assert main(command) == 1
    assert "still pending after 2 retries: app/2024-01-31\n" in capsys.readouterr().err
    assert [name[-6] for name in read_published_files(destination)] == [
        "0",
        "1",
        "0",
        "1",
    ]
    conflicting_dir.rmdir()
    assert main(command) == 0 and capsys.readouterr().out == "2 items delivered\n"
    received_df = read_received(spark, str(destination)).select(
        "run_date", "report", "seq", "attempt"
    )
    assert [row[3] for row in collect_sorted_rows(received_df)] == [1, 1, 4, 4, 1, 1]
