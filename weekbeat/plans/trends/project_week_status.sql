WITH weekly AS (
    SELECT project_group_id, week_start, count(*) AS n, list(DISTINCT project_group_name) AS labels
    FROM (${complete_week_facts})
    WHERE project_group_id IS NOT NULL
    GROUP BY ALL
),
listed AS (
    SELECT project_group_id, week_start FROM weekly
    UNION
    SELECT project_group_id, week_start + 7 FROM weekly WHERE week_start < DATE '2025-02-24'
)
SELECT
    listed.project_group_id,
    listed.week_start,
    CASE
        WHEN cur.n IS NULL THEN 'stopped'
        WHEN prev.n IS NULL THEN 'new'
        WHEN prev.week_start < listed.week_start - 7 THEN 'returned'
        WHEN list_has_any(cur.labels, prev.labels) THEN 'continued'
        ELSE 'renamed'
    END AS status,
    coalesce(cur.n, 0) AS num_rows,
    if(status = 'returned', (listed.week_start - prev.week_start) // 7 - 1, 0)::INT AS idle_weeks
FROM listed
LEFT JOIN weekly AS cur USING (project_group_id, week_start)
ASOF LEFT JOIN weekly AS prev
    ON prev.project_group_id = listed.project_group_id AND listed.week_start > prev.week_start
