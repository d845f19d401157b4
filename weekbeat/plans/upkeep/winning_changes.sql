-- The change that counts for each work key.
SELECT *
FROM productivity_changes
WHERE change_kind IN ('upsert', 'delete')
    AND project_id IS NOT NULL AND user_employee_code IS NOT NULL AND delivery_date IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY project_id, user_employee_code, delivery_date
    ORDER BY changed_at DESC, change_id DESC
) = 1
