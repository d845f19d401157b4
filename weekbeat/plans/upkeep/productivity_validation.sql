SELECT *, concat_ws(
    ',',
    CASE WHEN project_group_id IS NULL OR project_group_name IS NULL
        OR project_id IS NULL OR delivery_date IS NULL THEN 'missing_key' END,
    CASE WHEN year(delivery_date) < 2000 OR delivery_date > loaded_at::DATE THEN 'bad_date' END,
    CASE WHEN 0 IN (total_submission_count, avg_submission_duration_minutes)
        THEN 'zero_divisor' END,
    CASE WHEN least(
        total_submission_count, total_rejection_count, avg_submission_duration_minutes,
        first_good_submission_percentage, avg_score, avg_rework_submission_duration_minutes
    ) < 0 THEN 'negative' END,
    CASE WHEN total_rejection_count > total_submission_count THEN 'excess_rejections' END,
    CASE WHEN greatest(first_good_submission_percentage, avg_score) > 100 THEN 'over_100' END
) AS broken_rules
FROM agent_productivity
WHERE broken_rules <> ''
