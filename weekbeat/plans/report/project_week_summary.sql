SELECT * EXCLUDE (as_of) FROM (${weekly_summaries}) WHERE as_of = DATE '2025-03-03'
