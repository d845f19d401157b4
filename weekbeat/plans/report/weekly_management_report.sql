WITH movers AS (${top_movers})
SELECT metric, 'max' AS extremum, data_max.* FROM movers
UNION ALL
SELECT metric, 'min' AS extremum, data_min.* FROM movers
