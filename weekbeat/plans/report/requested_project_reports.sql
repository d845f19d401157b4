WITH events AS (${resolved_requests}),
seen AS (
    SELECT event_id, user_employee_code, total_submission_count,
        as_of - delivery_date <= num_days AS is_current
    FROM events AS e
    JOIN agent_productivity AS f
        ON (e.project_group_id IS NULL OR e.project_group_id = f.project_group_id)
        AND as_of - delivery_date BETWEEN 1 AND 2::BIGINT * num_days
    WHERE is_valid
),
figures AS (
    SELECT
        event_id,
        count(DISTINCT user_employee_code) FILTER (is_current) AS agents,
        count(DISTINCT user_employee_code) FILTER (NOT is_current) AS agents_prev,
        sum(total_submission_count) FILTER (is_current) AS num_submissions,
        sum(total_submission_count) FILTER (NOT is_current) AS num_submissions_prev
    FROM seen
    GROUP BY event_id
)
SELECT
    event_id,
    if(is_valid, 'ok', 'rejected') AS status,
    if(is_valid, as_of, NULL) AS as_of,
    if(is_valid, coalesce(agents, 0), NULL) AS num_agents,
    if(is_valid, coalesce(agents_prev, 0), NULL) AS num_agents_prev,
    num_submissions,
    num_submissions_prev,
    (num_submissions - num_submissions_prev) / num_submissions_prev AS num_submissions_movt
FROM events LEFT JOIN figures USING (event_id)
