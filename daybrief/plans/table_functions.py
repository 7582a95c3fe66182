"""Spark SQL table functions that expose the daily report tables by run date for ad hoc queries.

    SELECT date, users - users_feed FROM app_metrics_daily(DATE '2024-01-31')

Each returns the same rows and columns as the query of the same name. Spark inlines the call, so
date predicates are still pushed down to the scan.
"""

from daybrief.functions import measures as m
from daybrief.functions.dates import LOOKBACK_DAYS, WINDOW_DAYS
from daybrief.sources.adhoc import ACTIVITY_VIEW

_IN_WINDOW = f"date >= run_date - {WINDOW_DAYS} AND date < run_date"
_VIEWS_AND_LIKES = f"""count(user_id) FILTER (WHERE {m.IS_VIEW}) AS views,
                       count(user_id) FILTER (WHERE {m.IS_LIKE}) AS likes"""

_FEED_SUMMARY = f"""
    SELECT *, try_divide(likes, views) * 100 AS ctr
    FROM (SELECT date, count(DISTINCT user_id) AS users, {_VIEWS_AND_LIKES}
          FROM {ACTIVITY_VIEW}
          WHERE {m.IS_FEED} AND {_IN_WINDOW}
          GROUP BY date)
"""
_FEED_ENGAGEMENT = f"""
    SELECT date, users_feed, views, likes, try_divide(100 * likes, views) AS ctr,
           views + likes AS events, posts, try_divide(likes, users_feed) AS lpu
    FROM (SELECT date, count(DISTINCT user_id) AS users_feed, count(DISTINCT post_id) AS posts,
                 {_VIEWS_AND_LIKES}
          FROM {ACTIVITY_VIEW}
          WHERE {m.IS_FEED} AND {_IN_WINDOW}
          GROUP BY date)
"""
_MESSAGE_ENGAGEMENT = f"""
    SELECT *, try_divide(messages, users_message) AS mpu
    FROM (SELECT date, count(DISTINCT user_id) AS users_message, count(user_id) AS messages
          FROM {ACTIVITY_VIEW}
          WHERE {m.IS_MESSAGE} AND {_IN_WINDOW}
          GROUP BY date)
"""
_ACTIVE_USERS = f"""
    SELECT date, count(DISTINCT user_id) AS users
    FROM {ACTIVITY_VIEW}
    WHERE {_IN_WINDOW}
    GROUP BY date
"""
_NEW_USERS = f"""
    SELECT date, count(*) AS new_users
    FROM (SELECT min(date) AS date
          FROM {ACTIVITY_VIEW}
          WHERE user_id IS NOT NULL AND date >= run_date - {LOOKBACK_DAYS} AND date < run_date
          GROUP BY user_id)
    WHERE {_IN_WINDOW}
    GROUP BY date
"""
_APP_METRICS = f"""
    SELECT *, events + messages AS events_app
    FROM ({_FEED_ENGAGEMENT})
    JOIN ({_MESSAGE_ENGAGEMENT}) USING (date)
    JOIN ({_NEW_USERS}) USING (date)
    JOIN ({_ACTIVE_USERS}) USING (date)
"""

DAILY_TABLES = {
    name: f"(run_date DATE) RETURNS TABLE RETURN {body}"
    for name, body in {
        "feed_summary_daily": _FEED_SUMMARY,
        "feed_engagement_daily": _FEED_ENGAGEMENT,
        "message_engagement_daily": _MESSAGE_ENGAGEMENT,
        "app_active_users_daily": _ACTIVE_USERS,
        "app_new_users_daily": _NEW_USERS,
        "app_metrics_daily": _APP_METRICS,
    }.items()
}
