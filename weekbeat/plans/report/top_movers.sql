SELECT * EXCLUDE (as_of) FROM (${top_movers_backfill}) WHERE as_of = DATE '2025-03-03'
