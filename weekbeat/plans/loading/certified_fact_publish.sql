WITH deduplicated AS MATERIALIZED (
    SELECT * EXCLUDE (versions) FROM (${productivity_deduplicate})
),
corrected AS MATERIALIZED (
    WITH agent_productivity AS (FROM deduplicated) FROM (${productivity_upsert})
),
broken AS (
    WITH agent_productivity AS (FROM corrected) FROM (${productivity_validation})
),
published AS (
    FROM (FROM corrected EXCEPT ALL SELECT * EXCLUDE (broken_rules) FROM broken)
    WHERE coalesce(total_submission_count % 1 = 0 AND total_submission_count < pow(2, 63), true)
        AND coalesce(total_rejection_count % 1 = 0 AND total_rejection_count < pow(2, 63), true)
)
SELECT
    stage,
    project_group_id,
    date_trunc('week', delivery_date)::DATE AS week_start,
    count(*) AS num_rows,
    count(DISTINCT user_employee_code) AS num_agents,
    sum(total_submission_count) AS num_submissions,
    sum(total_rejection_count) AS num_rejections
FROM (
    SELECT 'raw' AS stage, * FROM agent_productivity
    UNION ALL SELECT 'deduplicated', * FROM deduplicated
    UNION ALL SELECT 'corrected', * FROM corrected
    UNION ALL SELECT 'published', * FROM published
)
GROUP BY ALL
