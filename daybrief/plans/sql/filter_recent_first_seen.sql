SELECT user_id, first_date FROM {{plans.agg_first_seen}} WHERE is_new
