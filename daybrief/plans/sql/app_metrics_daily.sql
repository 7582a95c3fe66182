SELECT *, events + messages AS events_app FROM {{plans.join_daily_series}}
