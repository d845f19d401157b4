WITH marked AS (
    SELECT
        *,
        project_id IS NULL OR user_employee_code IS NULL OR delivery_date IS NULL AS keyless
    FROM agent_productivity
)
SELECT * EXCLUDE (keyless), if(keyless, 1, count(*) OVER same_work) AS versions
FROM marked
WINDOW same_work AS (PARTITION BY project_id, user_employee_code, delivery_date)
QUALIFY keyless OR row_number() OVER (
    same_work
    ORDER BY
        loaded_at DESC,
        project_group_id DESC NULLS LAST,
        project_group_name DESC NULLS LAST,
        total_submission_count DESC NULLS LAST,
        total_rejection_count DESC NULLS LAST,
        avg_submission_duration_minutes DESC NULLS LAST,
        first_good_submission_percentage DESC NULLS LAST,
        avg_score DESC NULLS LAST,
        avg_rework_submission_duration_minutes DESC NULLS LAST
) = 1
