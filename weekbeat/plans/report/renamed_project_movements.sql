WITH report_rows AS MATERIALIZED (${report_window_extract})
FROM (
    WITH agent_productivity AS (
        SELECT * EXCLUDE (newest) REPLACE (newest AS project_group_name)
        FROM report_rows JOIN (
            SELECT project_group_id, last(name ORDER BY last_day, first_day, name) AS newest
            FROM (
                SELECT
                    project_group_id,
                    project_group_name AS name,
                    max(delivery_date) AS last_day,
                    min(delivery_date) AS first_day
                FROM report_rows
                WHERE name IS NOT NULL
                GROUP BY ALL
            )
            GROUP BY ALL
            HAVING count(*) > 1
        ) USING (project_group_id)
    )
    FROM (${comparable_projects_export})
)
