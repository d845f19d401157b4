WITH weekly AS (
    SELECT
        project_group_id,
        project_id,
        week_start,
        sum(total_submission_count) AS volume,
        sum(total_rejection_count) / volume AS rate
    FROM (${dated_facts})
    WHERE total_submission_count > 0 AND total_rejection_count IS NOT NULL
    GROUP BY 1, 2, 3
),
common AS (
    SELECT
        project_group_id,
        cur.week_start,
        cur.rate,
        prev.rate AS rate_prev,
        cur.volume / sum(cur.volume) OVER project_week AS part,
        prev.volume / sum(prev.volume) OVER project_week AS part_prev
    FROM weekly AS cur
    JOIN weekly AS prev USING (project_group_id, project_id)
    WHERE prev.week_start = cur.week_start - 7
    WINDOW project_week AS (PARTITION BY project_group_id, cur.week_start)
)
SELECT
    project_group_id,
    week_start,
    count(*) AS common_workflows,
    sum(rate * part) AS pooled_rate,
    sum(rate_prev * part_prev) AS pooled_rate_prev,
    sum((rate - rate_prev) * (part + part_prev) / 2) AS rate_effect,
    sum((part - part_prev) * (rate + rate_prev) / 2) AS mix_effect
FROM common
GROUP BY ALL
