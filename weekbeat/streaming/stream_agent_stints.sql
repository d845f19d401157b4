WITH daily AS (
    SELECT
        user_employee_code,
        project_group_id,
        delivery_date,
        sum(total_submission_count) AS submissions,
        delivery_date - lag(delivery_date) OVER by_day > 7 AS after_gap
    FROM (${staffed_facts})
    GROUP BY 1, 2, 3
    WINDOW by_day AS (PARTITION BY user_employee_code, project_group_id ORDER BY delivery_date)
),
numbered AS (
    SELECT *, count(*) FILTER (after_gap) OVER by_day AS stint
    FROM daily
    WINDOW by_day AS (PARTITION BY user_employee_code, project_group_id ORDER BY delivery_date)
)
SELECT
    user_employee_code,
    project_group_id,
    min(delivery_date) AS first_day,
    max(delivery_date) AS last_day,
    count(*)::INT AS active_days,
    coalesce(sum(submissions), 0) AS num_submissions
FROM numbered
GROUP BY user_employee_code, project_group_id, stint
