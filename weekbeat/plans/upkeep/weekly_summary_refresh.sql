WITH arrivals AS (
    SELECT *, CASE
        WHEN loaded_at < TIMESTAMP '2025-01-01' THEN 1
        WHEN loaded_at < TIMESTAMP '2025-02-01' THEN 2
        WHEN loaded_at < TIMESTAMP '2025-03-03' THEN 3
        ELSE 4
    END AS refresh_no
    FROM agent_productivity
    WHERE delivery_date IS NOT NULL
)
SELECT
    project_group_id,
    date_trunc('week', delivery_date)::DATE AS week_start,
    count(*) AS num_rows,
    count(DISTINCT user_employee_code) AS num_agents,
    sum(total_submission_count) AS num_submissions,
    avg(avg_score) AS avg_quality_score,
    min(refresh_no) AS first_refresh,
    max(refresh_no) AS last_refresh
FROM arrivals
GROUP BY ALL
