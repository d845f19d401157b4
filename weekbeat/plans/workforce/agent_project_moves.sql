WITH mains AS (
    SELECT user_employee_code, week_start, project_group_id
    FROM (${staffed_facts})
    GROUP BY 1, 2, 3
    QUALIFY row_number() OVER (
        PARTITION BY user_employee_code, week_start
        ORDER BY coalesce(sum(total_submission_count), 0) DESC, project_group_id
    ) = 1
)
SELECT
    prev.project_group_id AS from_project,
    cur.project_group_id AS to_project,
    count(*) AS moves,
    count(DISTINCT user_employee_code) AS num_agents,
    max(cur.week_start) AS last_week
FROM mains AS cur
JOIN mains AS prev USING (user_employee_code)
WHERE prev.week_start = cur.week_start - 7 AND prev.project_group_id <> cur.project_group_id
GROUP BY 1, 2
