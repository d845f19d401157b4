SELECT
    project_group_id,
    week_start,
    avg(total_rejection_count / weight) AS plain_rejection_rate,
    sum(total_rejection_count) / sum(weight) FILTER (total_rejection_count IS NOT NULL)
        AS pooled_rejection_rate,
    avg(avg_score) AS plain_score,
    sum(avg_score * weight) / sum(weight) FILTER (avg_score IS NOT NULL) AS weighted_score,
    sum(weight) FILTER (duration > 0) / sum(weight * duration) FILTER (duration > 0)
        AS submissions_per_minute
FROM (
    SELECT *, total_submission_count AS weight, avg_submission_duration_minutes AS duration
    FROM (${dated_facts})
)
WHERE weight > 0
GROUP BY ALL
