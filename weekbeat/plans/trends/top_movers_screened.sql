WITH weekly AS (
    SELECT
        project_group_id,
        project_group_name,
        week_start,
        count(DISTINCT project_id)::DOUBLE AS num_workflows,
        count(DISTINCT user_employee_code)::DOUBLE AS num_agents,
        sum(total_submission_count) AS num_submissions
    FROM (${complete_week_facts})
    GROUP BY ALL
),
figures AS (UNPIVOT weekly ON COLUMNS('^num_') INTO NAME metric VALUE figure),
moves AS (
    SELECT
        cur.* EXCLUDE (figure),
        cur.figure AS current_week_value,
        prev.figure AS previous_week_value,
        (cur.figure - prev.figure) / prev.figure AS movt,
        if(movt > 0, 'up', 'down') AS direction
    FROM figures AS cur
    JOIN figures AS prev USING (project_group_id, project_group_name, metric)
    WHERE prev.week_start = cur.week_start - 7
        AND cur.figure > 0 AND prev.figure > 0 AND movt NOT IN (0, 1)
)
SELECT
    week_start,
    metric,
    direction,
    (row_number() OVER (
        PARTITION BY week_start, metric, direction
        ORDER BY abs(movt) DESC, project_group_id, project_group_name
    ))::INT AS place,
    project_group_id,
    project_group_name,
    current_week_value,
    previous_week_value,
    movt
FROM moves
QUALIFY place <= 5
