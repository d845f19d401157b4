WITH weekly AS (
    SELECT
        level,
        if(level = 'total', NULL, project_group_id) AS project_group_id,
        if(level = 'workflow', project_id, NULL) AS project_id,
        week_start,
        count(DISTINCT user_employee_code) AS num_agents,
        sum(total_submission_count) AS num_submissions
    FROM (SELECT *, unnest(['total', 'project', 'workflow']) AS level FROM (${dated_facts}))
    GROUP BY 1, 2, 3, 4
)
SELECT
    cur.*,
    (cur.num_agents - prev.num_agents) / prev.num_agents AS num_agents_movt,
    (cur.num_submissions - prev.num_submissions) / prev.num_submissions AS num_submissions_movt
FROM weekly AS cur
LEFT JOIN weekly AS prev
    ON prev.level = cur.level
    AND prev.project_group_id IS NOT DISTINCT FROM cur.project_group_id
    AND prev.project_id IS NOT DISTINCT FROM cur.project_id
    AND prev.week_start = cur.week_start - 7
