WITH members AS (
    SELECT project_group_id, min(week_start) AS cohort_week, list(week_start) AS active_weeks
    FROM (${complete_week_facts})
    WHERE project_group_id IS NOT NULL AND user_employee_code IS NOT NULL
    GROUP BY project_group_id, user_employee_code
),
followed AS (
    SELECT *, unnest(generate_series(0, (DATE '2025-02-24' - cohort_week) // 7))::INT AS weeks_since
    FROM members
)
SELECT
    project_group_id,
    cohort_week,
    weeks_since,
    count(*) AS cohort_size,
    count(*) FILTER (list_contains(active_weeks, cohort_week + 7 * weeks_since)) AS active_agents,
    active_agents / cohort_size AS retention
FROM followed
GROUP BY 1, 2, 3
