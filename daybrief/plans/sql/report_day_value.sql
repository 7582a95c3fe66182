SELECT users FROM {{plans.filter_report_day}}
