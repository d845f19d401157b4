-- The eight metrics of every project and calendar week.
SELECT
    project_group_id,
    project_group_name,
    date_trunc('week', delivery_date)::DATE AS week_start,
    count(DISTINCT project_id) AS num_workflows,
    count(DISTINCT user_employee_code) AS num_agents,
    sum(total_submission_count) AS num_submissions,
    sum(total_submission_count) / nullif(avg(avg_submission_duration_minutes), 0)
        AS submission_rate_mins,
    avg(first_good_submission_percentage) AS avg_first_good_submission_rate,
    avg(total_rejection_count / nullif(total_submission_count, 0)) AS avg_rejection_rate,
    avg(avg_score) AS avg_quality_score,
    avg(avg_rework_submission_duration_minutes) AS avg_rework_time
FROM agent_productivity
WHERE delivery_date IS NOT NULL
GROUP BY ALL
