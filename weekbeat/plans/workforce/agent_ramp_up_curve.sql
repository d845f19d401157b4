WITH worked AS (
    SELECT
        *,
        (delivery_date - min(delivery_date) OVER (PARTITION BY project_id, user_employee_code))::INT
            // 7 AS experience_week
    FROM (${complete_week_facts})
    WHERE project_id IS NOT NULL
        AND user_employee_code IS NOT NULL
        AND total_rejection_count IS NOT NULL
        AND total_submission_count > 0
        AND avg_submission_duration_minutes > 0
),
curve AS (
    SELECT
        project_id,
        experience_week,
        count(DISTINCT user_employee_code) AS num_agents,
        sum(avg_submission_duration_minutes * total_submission_count) / sum(total_submission_count)
            AS minutes_per_submission,
        sum(total_rejection_count) / sum(total_submission_count) AS rejection_rate
    FROM worked
    GROUP BY 1, 2
)
SELECT curve.*, curve.minutes_per_submission / novice.minutes_per_submission AS relative_minutes
FROM curve JOIN curve AS novice USING (project_id)
WHERE novice.experience_week = 0
