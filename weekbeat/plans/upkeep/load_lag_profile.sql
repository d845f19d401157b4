WITH arrivals AS (
    SELECT delivery_date, project_group_id, (loaded_at::DATE - delivery_date)::INT AS lag_days
    FROM agent_productivity
    WHERE delivery_date IS NOT NULL
),
projects AS (
    SELECT delivery_date, project_group_id, max(lag_days) AS last_lag FROM arrivals GROUP BY ALL
),
lags AS (SELECT delivery_date, lag_days, count(*) AS num_rows FROM arrivals GROUP BY ALL)
SELECT
    *,
    sum(num_rows) OVER (PARTITION BY delivery_date ORDER BY lag_days)
        / sum(num_rows) OVER (PARTITION BY delivery_date) AS cumulative_share,
    (
        SELECT count(project_group_id)
        FROM projects
        WHERE projects.delivery_date = lags.delivery_date AND last_lag <= lag_days
    ) AS projects_complete
FROM lags
