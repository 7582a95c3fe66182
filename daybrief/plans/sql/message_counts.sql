SELECT date, messages FROM {{plans.message_engagement}}
