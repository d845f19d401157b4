WITH daily AS (
    SELECT
        project_group_id,
        week_start,
        delivery_date,
        lower(strftime(delivery_date, '%a')) AS day_name,
        sum(total_submission_count) AS total
    FROM (${dated_facts})
    GROUP BY ALL
)
SELECT
    project_group_id,
    week_start,
    max(total) FILTER (day_name = 'mon') AS mon,
    max(total) FILTER (day_name = 'tue') AS tue,
    max(total) FILTER (day_name = 'wed') AS wed,
    max(total) FILTER (day_name = 'thu') AS thu,
    max(total) FILTER (day_name = 'fri') AS fri,
    max(total) FILTER (day_name = 'sat') AS sat,
    max(total) FILTER (day_name = 'sun') AS sun,
    count(*)::INT AS active_days,
    sum(total) / count(*) AS per_active_day,
    first(day_name ORDER BY total DESC, delivery_date) FILTER (total IS NOT NULL) AS busiest_day
FROM daily
GROUP BY 1, 2
