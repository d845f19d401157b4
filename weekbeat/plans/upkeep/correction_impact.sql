WITH both_states AS (
    SELECT false AS corrected, * FROM agent_productivity
    UNION ALL BY NAME
    SELECT true AS corrected, * FROM (${productivity_upsert})
)
SELECT
    project_group_id,
    date_trunc('week', delivery_date)::DATE AS week_start,
    count(*) FILTER (NOT corrected) AS rows_before,
    count(*) FILTER (corrected) AS rows_after,
    coalesce(sum(total_submission_count) FILTER (NOT corrected), 0) AS submissions_before,
    coalesce(sum(total_submission_count) FILTER (corrected), 0) AS submissions_after,
    coalesce(sum(total_rejection_count) FILTER (NOT corrected), 0) AS rejections_before,
    coalesce(sum(total_rejection_count) FILTER (corrected), 0) AS rejections_after
FROM both_states
WHERE delivery_date IS NOT NULL
GROUP BY 1, 2
HAVING rows_before <> rows_after
    OR submissions_before <> submissions_after
    OR rejections_before <> rejections_after
