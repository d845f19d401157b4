SELECT
    if(DATE '2025-03-03' - delivery_date <= 7, 'current', 'previous') AS report_week,
    * EXCLUDE (loaded_at),
    total_rejection_count / nullif(total_submission_count, 0) AS rejection_rate
FROM agent_productivity
WHERE DATE '2025-03-03' - delivery_date BETWEEN 1 AND 14
