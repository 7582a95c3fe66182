SELECT * FROM {{plans.app_scorecards}}
