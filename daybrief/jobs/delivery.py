"""Deliver stored reports to a destination directory for a chat bot to post.

Each item is written to ``<report>/<run_date>/<seq>.json``: first the text, then each figure with
its chart data. The logs are not read. A ledger stored alongside the reports records each attempt
before it starts and each item after delivery. If the job fails in between, the destination
rejects duplicates on retry, so delivery is idempotent.
"""

import time
from collections.abc import Iterator
from dataclasses import dataclass, replace
from datetime import date
from functools import reduce

import pyarrow as pa
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from daybrief.jobs.refresh import get_editions, list_refresh_dates
from daybrief.jobs.report import table_path
from daybrief.plans.catalog import REPORTS, Report
from daybrief.sources import files, queues, sinks
from daybrief.sources.scratch import materialize

MAX_RETRIES = 2

_TABLES = ("outbox", "chart_series")
_ITEM_SCHEMA = "seq int, kind string, name string, body string"
_CHART_POINT_SCHEMA = (
    "panel int, panel_title string, metric string, date date, value double"
)
_RECEIVED_SCHEMA = f"run_date date, report string, {_ITEM_SCHEMA}, attempt int, chart array<struct<{_CHART_POINT_SCHEMA}>>"
# A row with a null seq records the start of an attempt.
_LEDGER_SCHEMA = (
    "destination string, report string, run_date date, attempt int, seq int,"
    " items string, charts string"
)


class DeliveryError(RuntimeError):
    """Raised when outboxes are still pending after all retries."""


@dataclass(frozen=True)
class Outbox:
    """A run's ``items`` and ``charts`` paths and its delivery progress."""

    report: str
    run_date: date
    items: str
    charts: str
    attempt: int = 0
    delivered: int = 0

    @property
    def queue(self) -> str:
        return f"{self.report}/{self.run_date}"

    @property
    def waiting(self) -> range:
        """Sequence numbers of the items not yet recorded as delivered."""
        return range(self.delivered, 1 + len(REPORTS[self.report].figures))


@dataclass(frozen=True)
class DeliveryAttempt:
    """The ``outboxes`` included in a delivery attempt and their pending ``items``."""

    outboxes: list[Outbox]
    items: DataFrame


class ReportSender:
    """Delivers the reports stored under ``output`` to one ``destination``."""

    def __init__(self, spark: SparkSession, output: str, destination: str):
        self._spark = spark
        self._output = output
        self._destination = files.qualified(spark, destination)
        self._ledger = f"{output}/deliveries"

    def deliver(self, max_retries: int = MAX_RETRIES, pause_seconds: float = 0) -> int:
        """Deliver all complete, pending outboxes and return the number of items recorded.

        A failed outbox does not block the others. If it still fails after ``max_retries``, it stays
        pending and ``DeliveryError`` is raised. Republished runs are not resent.
        """
        delivered_count = 0
        for retry in range(1 + max_retries):
            time.sleep(pause_seconds if retry else 0)
            attempt = self.begin()
            if attempt is None:
                return delivered_count
            try:
                self.send(attempt.items)
                last_error = None
            except (PySparkException, Py4JJavaError) as error:
                last_error = error
            delivered_count += self.record_arrivals(attempt)
            if last_error is None:
                return delivered_count
        failed_queues = ", ".join(
            outbox.queue for outbox in self.pending() if outbox.attempt
        )
        raise DeliveryError(
            f"still pending after {max_retries} retries: {failed_queues}"
        ) from last_error

    def pending(self) -> list[Outbox]:
        """Return the stored outboxes not yet recorded as fully delivered.

        A started outbox is pinned to the tables used by its first attempt, so figures from a
        later edition never follow text from an earlier one.
        """
        by_outbox = self.ledger().groupBy("report", "run_date")
        progress = by_outbox.agg(
            F.expr("min_by(items, attempt) AS items"),
            F.expr("min_by(charts, attempt) AS charts"),
            F.expr("max(attempt) AS attempt"),
            F.expr("coalesce(max(seq) + 1, 0) AS delivered"),
        )
        started_outboxes = [Outbox(*row) for row in progress.collect()]
        outboxes = {
            outbox.queue: outbox for outbox in (*self._stored(), *started_outboxes)
        }
        return [outbox for _, outbox in sorted(outboxes.items()) if outbox.waiting]

    def begin(self) -> DeliveryAttempt | None:
        """Materialize the pending items of complete outboxes and record the start of an attempt."""
        pending = self.pending()
        item_dfs = [
            self._items(report, report_outboxes)
            for report in REPORTS.values()
            if (
                report_outboxes := [
                    outbox for outbox in pending if outbox.report == report.name
                ]
            )
        ]
        if not item_dfs:
            return None
        items = materialize(reduce(DataFrame.union, item_dfs), "delivery")
        ready_queues = {
            queue for (queue,) in items.select("queue").distinct().collect()
        }
        outboxes = [
            replace(outbox, attempt=outbox.attempt + 1)
            for outbox in pending
            if outbox.queue in ready_queues
        ]
        self._record([(outbox, None) for outbox in outboxes])
        return DeliveryAttempt(outboxes, items) if outboxes else None

    def send(self, items: DataFrame) -> None:
        """Enqueue an attempt's items at the destination."""
        queues.enqueue_items(items, self._destination)

    def record_arrivals(self, attempt: DeliveryAttempt) -> int:
        """Record the attempt's items that exist at the destination and return their count."""
        delivered_items = [
            (outbox, seq)
            for outbox in attempt.outboxes
            for seq in outbox.waiting
            if files.is_file(
                self._spark, queues.get_item_path(self._destination, outbox.queue, seq)
            )
        ]
        self._record(delivered_items)
        return len(delivered_items)

    def ledger(self) -> DataFrame:
        """Return this destination's ledger entries: attempts (null ``seq``) and delivered items."""
        entries = sinks.read_stored(self._spark, self._ledger, _LEDGER_SCHEMA)
        return entries.filter(F.col("destination") == self._destination)

    def _stored(self) -> Iterator[Outbox]:
        """Yield standalone report outboxes, then edition outboxes so the latter take precedence."""
        for name, report in REPORTS.items():
            tables = [table_path(self._output, report, table) for table in _TABLES]
            for day in files.list_partition_values(self._spark, tables[0], "run_date"):
                paths = [
                    sinks.get_partition_path(table, "run_date", day) for table in tables
                ]
                if all(sinks.is_complete(self._spark, path) for path in paths):
                    yield Outbox(name, date.fromisoformat(day), *paths)
        for day in list_refresh_dates(self._spark, self._output):
            edition = get_editions(self._spark, self._output, day).current()
            for name in REPORTS if edition else ():
                yield Outbox(
                    name, day, *(edition.path(f"{name}/{table}") for table in _TABLES)
                )

    def _items(self, report: Report, outboxes: list[Outbox]) -> DataFrame:
        """Return pending items from the ``outboxes`` that have all their items and chart rows."""
        items = self._read(
            [outbox.items for outbox in outboxes], f"{_ITEM_SCHEMA}, points bigint"
        )
        sorted_points_sql = (
            "sort_array(collect_list(struct(panel, panel_title, metric, date, value)))"
        )
        charts = (
            self._read(
                [outbox.charts for outbox in outboxes],
                f"figure string, {_CHART_POINT_SCHEMA}",
            )
            .groupBy("run_date", F.col("figure").alias("name"))
            .agg(F.expr(f"{sorted_points_sql} AS chart"))
        )
        progress = self._table(
            [
                (report.name, outbox.run_date, outbox.attempt + 1, outbox.delivered)
                for outbox in outboxes
            ],
            "report string, run_date date, attempt int, delivered int",
        )
        valid_item_count = F.expr("count_if(points = size(chart))").over(
            Window.partitionBy("run_date")
        )
        payload_sql = (
            "to_json(struct(run_date, report, seq, kind, name, body, attempt, chart))"
        )
        return (
            items.join(charts, ["run_date", "name"], "left")
            .withColumn("chart", F.expr("coalesce(chart, array())"))
            .withColumn("is_complete", valid_item_count == 1 + len(report.figures))
            .join(progress, "run_date")
            .filter("is_complete AND seq >= delivered")
            .selectExpr(
                "concat(report, '/', run_date) AS queue",
                "seq",
                f"{payload_sql} AS content",
            )
        )

    def _read(self, paths: list[str], schema: str) -> DataFrame:
        run_date = F.regexp_extract(
            "_metadata.file_path", ".*/run_date=([0-9-]+)/", 1
        ).cast("date")
        return (
            self._spark.read.schema(schema)
            .parquet(*paths)
            .withColumn("run_date", run_date)
        )

    def _record(self, events: list[tuple[Outbox, int | None]]) -> None:
        rows = [
            (
                self._destination,
                outbox.report,
                outbox.run_date,
                outbox.attempt,
                seq,
                outbox.items,
                outbox.charts,
            )
            for outbox, seq in events
        ]
        if rows:
            self._table(rows, _LEDGER_SCHEMA).coalesce(1).write.mode("append").parquet(
                self._ledger
            )

    def _table(self, rows: list[tuple], schema: str) -> DataFrame:
        column_names = [column.split()[0] for column in schema.split(",")]
        return self._spark.createDataFrame(
            pa.table(dict(zip(column_names, zip(*rows)))), schema
        )


def read_received(spark: SparkSession, destination: str) -> DataFrame:
    """Read the items delivered to a destination, including their ``chart`` and ``attempt``."""
    if not files.exists(spark, destination):
        return sinks.create_empty_df(spark, _RECEIVED_SCHEMA)
    return spark.read.json(
        destination, _RECEIVED_SCHEMA, mode="FAILFAST", recursiveFileLookup=True
    )
