WITH cards AS (
    SELECT
        user_employee_code,
        week_start,
        count(DISTINCT delivery_date)::INT AS active_days,
        coalesce(sum(total_submission_count), 0) AS num_submissions,
        avg(avg_score) AS avg_quality_score
    FROM (${dated_facts})
    WHERE user_employee_code IS NOT NULL
    GROUP BY 1, 2
)
SELECT
    cur.*,
    (cur.num_submissions - prev.num_submissions) / prev.num_submissions AS movt,
    cume_dist() OVER (PARTITION BY cur.week_start ORDER BY cur.num_submissions) AS volume_percentile
FROM cards AS cur
LEFT JOIN cards AS prev
    ON prev.user_employee_code = cur.user_employee_code AND prev.week_start = cur.week_start - 7
