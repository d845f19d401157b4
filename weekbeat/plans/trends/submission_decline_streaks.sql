WITH totals AS (${project_totals}),
compared AS (
    SELECT cur.*, prev.total AS total_prev, coalesce(cur.total < prev.total, false) AS fell
    FROM totals AS cur
    LEFT JOIN totals AS prev
        ON prev.project_group_id = cur.project_group_id AND prev.week_start = cur.week_start - 7
),
runs AS (
    SELECT *, count(*) FILTER (NOT fell) OVER by_week AS run
    FROM compared
    WINDOW by_week AS (PARTITION BY project_group_id ORDER BY week_start)
)
SELECT
    project_group_id,
    min(week_start) AS first_week,
    max(week_start) AS last_week,
    count(*)::INT AS falls,
    arg_min(total_prev, week_start) AS total_before,
    arg_max(total, week_start) AS total_after
FROM runs
WHERE fell
GROUP BY project_group_id, run
HAVING falls >= 3
