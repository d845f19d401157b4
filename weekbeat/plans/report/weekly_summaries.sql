-- The summary of every Monday's report.
WITH weekly AS (${weekly_metrics})
SELECT
    cur.week_start + 7 AS as_of,
    cur.project_group_id,
    cur.project_group_name,
    cur.num_workflows,
    prev.num_workflows AS num_workflows_prev,
    cur.num_agents,
    prev.num_agents AS num_agents_prev,
    cur.num_submissions,
    prev.num_submissions AS num_submissions_prev,
    cur.submission_rate_mins,
    prev.submission_rate_mins AS submission_rate_mins_prev,
    cur.avg_first_good_submission_rate,
    prev.avg_first_good_submission_rate AS avg_first_good_submission_rate_prev,
    cur.avg_rejection_rate,
    prev.avg_rejection_rate AS avg_rejection_rate_prev,
    cur.avg_quality_score,
    prev.avg_quality_score AS avg_quality_score_prev,
    cur.avg_rework_time,
    prev.avg_rework_time AS avg_rework_time_prev
FROM weekly AS cur
LEFT JOIN weekly AS prev
    ON prev.project_group_id = cur.project_group_id
    AND prev.project_group_name = cur.project_group_name
    AND prev.week_start = cur.week_start - 7
