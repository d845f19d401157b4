WITH agents AS (
    SELECT
        project_group_id,
        week_start,
        user_employee_code,
        sum(coalesce(total_submission_count, 0) - coalesce(total_rejection_count, 0)) AS accepted
    FROM (${staffed_facts})
    GROUP BY ALL
)
SELECT
    project_group_id,
    week_start,
    (row_number() OVER (team ORDER BY accepted DESC, user_employee_code))::INT AS place,
    user_employee_code,
    accepted AS accepted_submissions,
    count(*) OVER team AS team_size,
    if(sum(accepted) OVER team > 0, accepted / sum(accepted) OVER team, NULL) AS team_share
FROM agents
WINDOW team AS (PARTITION BY project_group_id, week_start)
QUALIFY place <= 3
