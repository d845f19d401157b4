SELECT
    report_week,
    count(DISTINCT project_group_id) AS active_projects,
    count(DISTINCT project_id) AS active_workflows,
    count(DISTINCT user_employee_code) AS active_agents,
    count(*) AS num_rows
FROM (${report_window_extract})
GROUP BY report_week
