"""Feed and message logs small enough to verify by hand, for the run date 2024-01-31."""

from datetime import date

from tests.support import feed_row, message_row

RUN_DATE = date(2024, 1, 31)

FEED = [
    feed_row(
        2, 10, "view", "2023-11-01 23:59:59"
    ),  # just before the lookback: counts as new later
    feed_row(1, 10, "view", "2023-11-02 00:00:00"),  # first instant of the lookback
    feed_row(3, 10, "view", "2024-01-22 23:59:59"),  # just before the window
    feed_row(1, 10, "view", "2024-01-23 00:00:00"),  # first instant of the window
    feed_row(2, 10, "view", "2024-01-23 09:00:00"),
    feed_row(2, 10, "like", "2024-01-23 09:01:00"),
    feed_row(1, 11, "like", "2024-01-25 10:00:00"),  # a day without views or new users
    feed_row(1, 11, "view", "2024-01-29 08:00:00"),
    feed_row(1, 11, "view", "2024-01-29 08:00:00"),  # duplicate rows are counted
    feed_row(
        4, 12, "view", "2024-01-29 12:00:00"
    ),  # user already seen in the message log
    feed_row(4, 12, "like", "2024-01-29 12:01:00"),
    feed_row(1, 10, "view", "2024-01-30 07:00:00"),
    feed_row(3, 11, "view", "2024-01-30 08:00:00"),
    feed_row(3, 11, "like", "2024-01-30 08:01:00"),
    feed_row(3, 12, "view", "2024-01-30 09:00:00"),
    feed_row(
        6, 13, "other", "2024-01-30 10:00:00"
    ),  # counts toward users and posts, not events
    feed_row(None, 14, "view", "2024-01-30 11:00:00"),  # counts toward posts only
    feed_row(7, 10, "view", "2024-01-30 23:59:59.999999"),  # last instant of the window
    feed_row(8, 10, "view", "2024-01-31 00:00:00"),  # on the run date: ignored
]

MESSAGES = [
    message_row(2, "2024-01-23 10:00:00"),
    message_row(4, "2024-01-23 11:00:00"),
    message_row(1, "2024-01-25 11:00:00"),
    message_row(5, "2024-01-29 13:00:00"),
    message_row(5, "2024-01-29 13:05:00"),
    message_row(1, "2024-01-30 12:00:00"),
    message_row(5, "2024-01-30 13:00:00"),
    message_row(5, "2024-01-30 14:00:00"),
]

FEED_TEXT = """\
Feed Report 2024-01-30

DAU: 4 (+100.00%) by day ago, (+100.00%) by week ago
Views: 4 (+33.33%) by day ago, (+100.00%) by week ago
Likes: 1 (+0.00%) by day ago, (+0.00%) by week ago
CTR: 25.00% (-25.00%) by day ago, (-50.00%) by week ago"""

APP_TEXT = """\
App Report 2024-01-30

App:
Events: 8
DAU: 5 (+66.67%) by day ago, (+66.67%) by week ago
New users: 2 (+100.00%) by day ago, (+0.00%) by week ago

Feed:
DAU: 4 (+100.00%) by day ago, (+100.00%) by week ago
Posts: 5 (+150.00%) by day ago, (+400.00%) by week ago
Views: 4 (+33.33%) by day ago, (+100.00%) by week ago
Likes: 1 (+0.00%) by day ago, (+0.00%) by week ago
CTR: 25.00% (-25.00%) by day ago, (-50.00%) by week ago
Likes per user: 0.25% (-50.00%) by day ago, (-50.00%) by week ago

Message:
DAU: 2 (+100.00%) by day ago, (+0.00%) by week ago
Messages: 3 (+50.00%) by day ago, (+50.00%) by week ago
Messages per user: 1.50% (-25.00%) by day ago, (+50.00%) by week ago"""
