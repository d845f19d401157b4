WITH moved AS (
    SELECT
        *,
        (num_workflows - num_workflows_prev) / num_workflows_prev AS num_workflows_movt,
        (num_agents - num_agents_prev) / num_agents_prev AS num_agents_movt,
        (num_submissions - num_submissions_prev) / num_submissions_prev AS num_submissions_movt,
        (submission_rate_mins - submission_rate_mins_prev)
            / submission_rate_mins_prev AS submission_rate_mins_movt,
        (avg_first_good_submission_rate - avg_first_good_submission_rate_prev)
            / avg_first_good_submission_rate_prev AS avg_first_good_submission_rate_movt,
        (avg_rejection_rate - avg_rejection_rate_prev)
            / avg_rejection_rate_prev AS avg_rejection_rate_movt,
        (avg_quality_score - avg_quality_score_prev)
            / avg_quality_score_prev AS avg_quality_score_movt,
        (avg_rework_time - avg_rework_time_prev) / avg_rework_time_prev AS avg_rework_time_movt
    FROM (${project_week_summary})
)
SELECT
    project_group_id,
    project_group_name,
    num_workflows,
    num_workflows_prev,
    num_agents,
    num_agents_prev,
    round_even(COLUMNS('^(num_submissions.*|submission_.*|avg_.*|.*_movt)$') * 100, 0) / 100 + 0,
    list_count(list_value(*COLUMNS('_movt$'))) = 0 AS is_missing
FROM moved
