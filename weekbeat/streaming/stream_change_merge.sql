SELECT
    project_id,
    user_employee_code,
    delivery_date,
    change_id,
    changed_at,
    change_kind = 'delete' AS is_deleted,
    if(change_kind = 'delete', NULL, COLUMNS('^(project_group_|total_|avg_|first_good_)'))
FROM (${winning_changes})
