WITH candidates AS (
    SELECT
        as_of - 7 AS week_start,
        unnest(['max', 'min']) AS extremum,
        project_group_id,
        project_group_name,
        num_submissions AS current_week_value,
        num_submissions_prev AS previous_week_value,
        round_even((num_submissions - num_submissions_prev) / num_submissions_prev * 100, 0) / 100
            AS movt
    FROM (${weekly_summaries})
    WHERE NOT isnan(movt)
)
SELECT *
FROM candidates
QUALIFY row_number() OVER (
    PARTITION BY week_start, extremum
    ORDER BY if(extremum = 'max', -movt, movt), project_group_id, project_group_name
) = 1
