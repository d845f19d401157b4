WITH events AS MATERIALIZED (
    SELECT
        {'workflow': project_id, 'agent': user_employee_code, 'day': delivery_date} AS work,
        moment,
        change_id,
        CASE WHEN change_kind IS DISTINCT FROM 'delete' THEN struct_pack(
            project_group_id, project_group_name, project_id, user_employee_code, delivery_date,
            total_submission_count, total_rejection_count, avg_submission_duration_minutes,
            first_good_submission_percentage, avg_score, avg_rework_submission_duration_minutes
        ) END AS state
    FROM (
        SELECT *, loaded_at AS moment FROM agent_productivity
        UNION ALL BY NAME
        SELECT *, changed_at AS moment FROM productivity_changes
        WHERE change_kind IN ('upsert', 'delete')
    )
    WHERE project_id IS NOT NULL AND user_employee_code IS NOT NULL AND delivery_date IS NOT NULL
),
states AS (
    SELECT asked.work, asked.moment, known.state
    FROM (SELECT DISTINCT work, moment FROM events) AS asked
    JOIN events AS known ON known.work = asked.work AND known.moment <= asked.moment
    QUALIFY row_number() OVER (
        PARTITION BY asked.work, asked.moment
        ORDER BY
            change_id IS NULL,
            known.moment DESC,
            change_id DESC,
            state.project_group_id DESC NULLS LAST,
            state.project_group_name DESC NULLS LAST,
            state.total_submission_count DESC NULLS LAST,
            state.total_rejection_count DESC NULLS LAST,
            state.avg_submission_duration_minutes DESC NULLS LAST,
            state.first_good_submission_percentage DESC NULLS LAST,
            state.avg_score DESC NULLS LAST,
            state.avg_rework_submission_duration_minutes DESC NULLS LAST
    ) = 1
),
turns AS (
    FROM states QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY work ORDER BY moment)
),
periods AS (
    SELECT *, lead(moment) OVER (PARTITION BY work ORDER BY moment) AS valid_to FROM turns
)
SELECT
    state.*,
    (row_number() OVER (PARTITION BY work ORDER BY moment))::INT AS version,
    moment AS valid_from,
    valid_to
FROM periods
WHERE state IS NOT NULL
