SELECT * FROM {{plans.agg_first_seen}}
