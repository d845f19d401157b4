SELECT
    project_group_id,
    delivery_date + days_on::INT AS as_of,
    count(DISTINCT user_employee_code) FILTER (days_on <= 7) AS num_agents,
    if(max(days_on) > 7, count(DISTINCT user_employee_code) FILTER (days_on > 7), NULL)
        AS num_agents_prev,
    sum(total_submission_count) FILTER (days_on <= 7) AS num_submissions,
    sum(total_submission_count) FILTER (days_on > 7) AS num_submissions_prev,
    (num_agents - num_agents_prev) / num_agents_prev AS num_agents_movt,
    (num_submissions - num_submissions_prev) / num_submissions_prev AS num_submissions_movt
FROM (SELECT *, unnest(generate_series(1, 14)) AS days_on FROM (${dated_facts}))
WHERE project_group_id IS NOT NULL
GROUP BY 1, 2
HAVING min(days_on) <= 7
