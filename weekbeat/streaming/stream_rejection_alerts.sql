SELECT
    project_id,
    window_start,
    window_start + 6 AS window_end,
    sum(total_submission_count) AS num_submissions,
    sum(total_rejection_count) AS num_rejections,
    num_rejections / num_submissions AS rejection_rate
FROM (SELECT *, delivery_date - unnest(range(7))::INT AS window_start FROM (${dated_facts}))
WHERE project_id IS NOT NULL AND total_rejection_count IS NOT NULL AND total_submission_count > 0
GROUP BY project_id, window_start
HAVING num_submissions >= 100 AND 5 * num_rejections > num_submissions
