SELECT date, events, messages, events_app FROM {{plans.app_totals}}
