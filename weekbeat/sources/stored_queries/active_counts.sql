-- Projects, workflows and agents at work in each of the two weeks before a report date.
SELECT
    if(delivery_date >= date_sub(:report_date, 7), 'current', 'previous') AS report_week,
    count(DISTINCT project_group_id) AS active_projects,
    count(DISTINCT project_id) AS active_workflows,
    count(DISTINCT user_employee_code) AS active_agents,
    count(*) AS num_rows
FROM {agent_productivity}
WHERE delivery_date >= date_sub(:report_date, 14) AND delivery_date < :report_date
GROUP BY report_week
