-- The submissions of each project in every complete week with rows.
SELECT project_group_id, week_start, sum(total_submission_count) AS total
FROM (${complete_week_facts})
WHERE project_group_id IS NOT NULL
GROUP BY ALL
