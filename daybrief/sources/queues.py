"""A Spark data source that delivers items to a directory atomically, in order and at most once.

Each row is one item, with a ``queue``, a zero-based ``seq`` within that queue, and ``content``. It
is written to ``<queue>/<seq>.json``. Tasks only stage their items, so they can safely fail or be
retried. The commit then moves each item to its final path, skipping any that already exist. If an
item fails, the rest of its queue is not delivered, but other queues are unaffected.

The directory may be on any file system that PyArrow can reach from the driver and the executors.
"""

import os
import uuid
from collections.abc import Iterator
from contextlib import suppress
from dataclasses import dataclass
from itertools import groupby
from typing import NamedTuple
from urllib.parse import quote, urlsplit

from pyarrow import fs
from pyspark.sql import DataFrame, Row
from pyspark.sql.datasource import DataSource, DataSourceWriter, WriterCommitMessage
from pyspark.sql.types import StructType

from daybrief.session import ship_package
from daybrief.sources import files


def enqueue_items(items_df: DataFrame, folder: str) -> None:
    """Enqueue rows of ``queue``, ``seq`` and ``content``. Raise if any cannot be delivered."""
    spark = items_df.sparkSession
    ship_package(spark)
    # Spark resolves Python data sources through the calling thread's active session.
    spark._jvm.SparkSession.setActiveSession(spark._jsparkSession)
    spark.dataSource.register(QueueDataSource)
    items_df.write.format(QueueDataSource.name()).mode("append").save(
        files.qualified(spark, folder)
    )


def get_item_path(folder: str, queue: str, seq: int) -> str:
    """Return an item's destination path. File names are zero-padded to sort by sequence number."""
    return f"{folder}/{queue}/{seq:04}.json"


class QueueDataSource(DataSource):
    """The append-only ``daybrief_queues`` data source."""

    @classmethod
    def name(cls) -> str:
        return "daybrief_queues"

    def writer(self, schema: StructType, overwrite: bool) -> "QueueWriter":
        if overwrite:
            raise ValueError("what has been handed over cannot be overwritten")
        return QueueWriter(self.options["path"])


class StagedItem(NamedTuple):
    queue: str
    seq: int
    path: str


@dataclass
class StagedItems(WriterCommitMessage):
    items: list[StagedItem]


class QueueWriter(DataSourceWriter):
    """A writer that stages items in a unique hidden directory, removed on commit or abort."""

    def __init__(self, folder: str):
        is_uri = bool(urlsplit(folder).scheme)
        self._uri = quote(folder, safe="/:@") if is_uri else os.path.abspath(folder)
        self._stage = f"_incoming-{uuid.uuid4().hex}"

    def write(self, iterator: Iterator[Row]) -> StagedItems:
        filesystem, root = fs.FileSystem.from_uri(self._uri)
        staged_items = []
        for row in iterator:
            if {"", ".", ".."} & set(row.queue.split("/")):
                raise ValueError(
                    f"the queue {row.queue!r} is not a folder below the destination"
                )
            filesystem.create_dir(f"{root}/{self._stage}")
            staging_path = f"{root}/{self._stage}/{uuid.uuid4().hex}"
            with filesystem.open_output_stream(staging_path) as stream:
                stream.write(row.content.encode())
            staged_items.append(StagedItem(row.queue, row.seq, staging_path))
        return StagedItems(staged_items)

    def commit(self, messages: list[StagedItems | None]) -> None:
        staged_items = sorted(
            item for message in messages if message for item in message.items
        )
        failures = []
        try:
            for queue, items in groupby(staged_items, lambda item: item.queue):
                try:
                    self._release(queue, items)
                except OSError as error:
                    failures.append(f"{queue}: {error}")
        finally:
            self.abort(messages)
        if failures:
            raise OSError(f"could not hand over {'; '.join(failures)}")

    def abort(self, messages: list[StagedItems | None]) -> None:
        filesystem, root = fs.FileSystem.from_uri(self._uri)
        with suppress(FileNotFoundError):
            filesystem.delete_dir(f"{root}/{self._stage}")

    def _release(self, queue: str, items: Iterator[StagedItem]) -> None:
        filesystem, root = fs.FileSystem.from_uri(self._uri)

        def is_delivered(seq: int) -> bool:
            return filesystem.get_file_info(get_item_path(root, queue, seq)).is_file

        filesystem.create_dir(f"{root}/{queue}")
        for _, seq, staging_path in items:
            if seq and not is_delivered(seq - 1):
                raise OSError(f"item {seq} would arrive before item {seq - 1}")
            if not is_delivered(seq):
                filesystem.move(staging_path, get_item_path(root, queue, seq))
