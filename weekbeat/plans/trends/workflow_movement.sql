WITH paired AS (
    SELECT
        project_group_id,
        project_id,
        week_start + days_later AS week_start,
        sum(total_submission_count) FILTER (days_later = 0) AS num_submissions,
        sum(total_submission_count) FILTER (days_later = 7) AS num_submissions_prev
    FROM (SELECT *, unnest([0, 7]) AS days_later FROM (${complete_week_facts}))
    WHERE project_group_id IS NOT NULL
    GROUP BY 1, 2, 3
)
SELECT
    *,
    (num_submissions - num_submissions_prev) / num_submissions_prev AS movt,
    (coalesce(num_submissions, 0) - coalesce(num_submissions_prev, 0))
        / nullif(sum(num_submissions_prev) OVER (PARTITION BY project_group_id, week_start), 0)
        AS contribution
FROM paired
WHERE week_start <= DATE '2025-02-24'
