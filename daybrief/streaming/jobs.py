"""Streaming job definitions and their input sources."""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from daybrief.jobs.ingest import FEED_LINES, MESSAGE_LINES
from daybrief.operators.activity import combine_logs
from daybrief.sources.schemas import FEED_ACTIONS, MESSAGE_ACTIONS, Table
from daybrief.sources.tables import Source
from daybrief.streaming import content, daily, loading, users
from daybrief.streaming.runtime import LiveTable, start_with_data_loss_check
from daybrief.streaming.source import read_table_stream


@dataclass(frozen=True)
class StreamSetup:
    """Source, output and trigger settings for one streaming job.

    Each method starts a job, or resumes it if ``folder`` already has a checkpoint. Files may arrive
    in any order. If they are known to arrive within ``disorder_hours`` of their load order, setting
    it lets the feed summary and distinct actions jobs evict old state.
    """

    spark: SparkSession
    location: Source
    folder: str
    every: str | None = None
    files_per_batch: int | None = None
    run_date: date | None = None
    disorder_hours: int | None = None

    def feed_summary(self) -> LiveTable:
        return self._expiring(daily.keep_feed_summary, "loaded_at")

    def active_users(self) -> LiveTable:
        return daily.start_active_users_stream(
            self._activity(), self.folder, self.every
        )

    def message_scorecard(self) -> LiveTable:
        return daily.start_message_scorecard_stream(
            self._stream(MESSAGE_ACTIONS), self.folder, self.every
        )

    def new_users(self) -> LiveTable:
        if self.run_date is None:
            raise ValueError("who is new depends on a run date, and none was given")
        activity = self._activity()
        return users.start_first_appearances_stream(
            activity, self.run_date, self.folder, self.every
        )

    def sessions(self) -> LiveTable:
        return users.start_sessions_stream(
            self._activity("loaded_at"), self.folder, self.every
        )

    def distinct_actions(self) -> LiveTable:
        return self._expiring(loading.keep_distinct_actions, "os", "loaded_at")

    def feed_ingest(self) -> LiveTable:
        lines = self._stream(FEED_LINES.lines)
        return loading.start_ingest_stream(lines, FEED_LINES, self.folder, self.every)

    def message_ingest(self) -> LiveTable:
        lines = self._stream(MESSAGE_LINES.lines)
        return loading.start_ingest_stream(
            lines, MESSAGE_LINES, self.folder, self.every
        )

    def view_conversion(self) -> LiveTable:
        feed = self._stream(FEED_ACTIONS, "loaded_at")
        return content.start_view_conversion_stream(feed, self.folder, self.every)

    def trending_posts(self) -> LiveTable:
        feed = self._stream(FEED_ACTIONS, "loaded_at")
        return content.start_trending_posts_stream(feed, self.folder, self.every)

    def _expiring(self, job: Callable[..., LiveTable], *extra_cols: str) -> LiveTable:
        feed = self._stream(FEED_ACTIONS, *extra_cols)
        return start_with_data_loss_check(
            self.spark,
            self.folder,
            lambda: job(feed, self.folder, self.every, self.disorder_hours),
        )

    def _activity(self, *extra_cols: str) -> DataFrame:
        feed = self._stream(FEED_ACTIONS, *extra_cols)
        messages = self._stream(MESSAGE_ACTIONS, *extra_cols)
        return combine_logs(feed, messages, *extra_cols)

    def _stream(self, table: Table, *extra_cols: str) -> DataFrame:
        return read_table_stream(
            self.spark, self.location, table, extra_cols, self.files_per_batch
        )


STREAMS = {
    "feed-summary": StreamSetup.feed_summary,
    "active-users": StreamSetup.active_users,
    "message-scorecard": StreamSetup.message_scorecard,
    "new-users": StreamSetup.new_users,
    "sessions": StreamSetup.sessions,
    "distinct-actions": StreamSetup.distinct_actions,
    "feed-ingest": StreamSetup.feed_ingest,
    "message-ingest": StreamSetup.message_ingest,
    "view-conversion": StreamSetup.view_conversion,
    "trending-posts": StreamSetup.trending_posts,
}
