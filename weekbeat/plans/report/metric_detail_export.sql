SELECT * EXCLUDE (as_of) FROM (${weekly_details}) WHERE as_of = DATE '2025-03-03'
