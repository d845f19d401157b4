WITH winners AS (${winning_changes})
SELECT *
FROM agent_productivity ANTI JOIN winners USING (project_id, user_employee_code, delivery_date)
UNION ALL BY NAME
SELECT * EXCLUDE (change_id, changed_at, change_kind), changed_at AS loaded_at
FROM winners
WHERE change_kind = 'upsert'
