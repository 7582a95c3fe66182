"""Report definitions that drive the scorecards, text, charts and outbox."""

from dataclasses import dataclass


@dataclass(frozen=True)
class Metric:
    """A metric shown as one line of a report. ``name`` is a column of the report's daily table."""

    section: str
    name: str
    label: str
    is_ratio: bool = False
    is_compared: bool = True


@dataclass(frozen=True)
class Figure:
    """A report figure with one line chart for each metric in ``panels``."""

    name: str
    title: str
    panels: tuple[str, ...]


@dataclass(frozen=True)
class Report:
    """A daily report definition.

    ``series`` maps each required daily series to a column of the daily table that is null exactly
    on the dates missing from that series.
    """

    name: str
    title: str
    series: dict[str, str]
    metrics: tuple[Metric, ...]
    figures: tuple[Figure, ...]

    @property
    def metric_names(self) -> list[str]:
        return [metric.name for metric in self.metrics]

    @property
    def sections(self) -> list[str]:
        return list(dict.fromkeys(metric.section for metric in self.metrics))

    def label(self, name: str) -> str:
        return next(metric.label for metric in self.metrics if metric.name == name)


# The published wording of both reports, in display order. Figure titles say 7 days, although the
# week-over-week baseline adds an eighth data point.
METRIC_LINE_TEMPLATE = "%s: %s"
COMPARISON_TEMPLATE = " (%s) by day ago, (%s) by week ago"

FEED = Report(
    name="feed",
    title="Feed Report",
    series={"feed": "users"},
    metrics=(
        Metric("Feed", "users", "DAU"),
        Metric("Feed", "views", "Views"),
        Metric("Feed", "likes", "Likes"),
        Metric("Feed", "ctr", "CTR", is_ratio=True),
    ),
    figures=(
        Figure(
            "feed_stat",
            "Feed statistics by the 7 days",
            ("users", "views", "likes", "ctr"),
        ),
    ),
)

APP = Report(
    name="app",
    title="App Report",
    series={
        "feed": "users_feed",
        "message": "users_message",
        "active_users": "users",
        "new_users": "new_users",
    },
    metrics=(
        Metric("App", "events_app", "Events", is_compared=False),
        Metric("App", "users", "DAU"),
        Metric("App", "new_users", "New users"),
        Metric("Feed", "users_feed", "DAU"),
        Metric("Feed", "posts", "Posts"),
        Metric("Feed", "views", "Views"),
        Metric("Feed", "likes", "Likes"),
        Metric("Feed", "ctr", "CTR", is_ratio=True),
        Metric("Feed", "lpu", "Likes per user", is_ratio=True),
        Metric("Message", "users_message", "DAU"),
        Metric("Message", "messages", "Messages"),
        Metric("Message", "mpu", "Messages per user", is_ratio=True),
    ),
    figures=(
        Figure(
            "app_stat",
            "App statistics by the 7 days",
            ("events_app", "users", "new_users"),
        ),
        Figure(
            "feed_stat",
            "Feed statistics by the 7 days",
            ("users_feed", "views", "likes", "ctr"),
        ),
        Figure(
            "message_stat",
            "Message statistics by the 7 days",
            ("users_message", "messages", "mpu"),
        ),
    ),
)

REPORTS = {report.name: report for report in (FEED, APP)}
