-- The rounded values and movement of every metric in every Monday's report.
WITH metrics AS (
    SELECT as_of, project_group_id, project_group_name, metric, cur, prev
    FROM (${weekly_summaries}), LATERAL (VALUES
        ('Number of workflows', num_workflows, num_workflows_prev),
        ('Number of Agents', num_agents, num_agents_prev),
        ('Number of Submissions', num_submissions, num_submissions_prev),
        ('Submission rate per minute', submission_rate_mins, submission_rate_mins_prev),
        ('Rate of first good submision %',
            avg_first_good_submission_rate, avg_first_good_submission_rate_prev),
        ('Rejection rate %', avg_rejection_rate, avg_rejection_rate_prev),
        ('Average quality score', avg_quality_score, avg_quality_score_prev),
        ('Average rework time', avg_rework_time, avg_rework_time_prev)
    ) AS metric_values(metric, cur, prev)
)
SELECT
    as_of,
    metric,
    project_group_id,
    project_group_name,
    round_even(cur * 100, 0) / 100 + 0 AS current_week_value,
    round_even(prev * 100, 0) / 100 + 0 AS previous_week_value,
    round_even((cur - prev) / prev * 100, 0) / 100 + 0 AS movt
FROM metrics
