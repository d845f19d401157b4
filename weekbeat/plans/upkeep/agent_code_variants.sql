SELECT
    user_employee_code,
    count(*) AS num_rows,
    max(delivery_date) AS last_day,
    first_value(user_employee_code) OVER alike AS usual_code,
    first_value(count(*)) OVER alike AS usual_rows
FROM agent_productivity
WHERE user_employee_code IS NOT NULL
GROUP BY user_employee_code
WINDOW alike AS (
    PARTITION BY regexp_extract_all(
        translate(user_employee_code, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^ \t\r\n]+'
    )
    ORDER BY count(*) DESC, user_employee_code
)
QUALIFY user_employee_code <> usual_code
