SELECT * FROM (${weekly_metrics})
