WITH ranked AS (
    SELECT
        project_id,
        avg_submission_duration_minutes AS duration,
        sum(total_submission_count) OVER (PARTITION BY project_id ORDER BY duration) AS covered,
        sum(total_submission_count) OVER (PARTITION BY project_id) AS total
    FROM agent_productivity
    WHERE project_id IS NOT NULL AND total_submission_count > 0 AND duration > 0
)
SELECT
    project_id,
    max(total) AS num_submissions,
    min(duration) FILTER (2 * covered >= total) AS median_minutes,
    min(duration) FILTER (10 * covered >= 9 * total) AS p90_minutes,
    max(duration) AS max_minutes
FROM ranked
GROUP BY project_id
